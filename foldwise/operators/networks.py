"""A feed-forward network for probabilities, fitted on all folds at once by averaging."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import cut_lineage

Weights = list[np.ndarray]


def forward(x: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Hidden activations and the probability of each row."""
    hidden = np.maximum(x @ w[0] + w[1], 0)
    return hidden, 1 / (1 + np.exp(-np.clip(hidden @ w[2] + w[3], -30, 30)))


def train_pass(x: np.ndarray, y: np.ndarray, w: Weights, rate: float, rng: np.random.Generator, batch: int = 256) -> Weights:
    """One pass of Adam over shuffled rows; ``y`` may be any probability."""
    flat = np.concatenate([p.ravel() for p in w])
    m, v = np.zeros_like(flat), np.zeros_like(flat)
    w = [part.reshape(p.shape) for part, p in zip(np.split(flat, np.cumsum([p.size for p in w])[:-1]), w)]  # views of flat
    order = rng.permutation(len(x))
    x, y = x[order], y[order]
    for step, at in enumerate(range(0, len(x), batch), 1):
        rows, told = x[at : at + batch], y[at : at + batch]
        hidden, p = forward(rows, w)
        miss = (p - told) / len(rows)
        back = np.outer(miss, w[2]) * (hidden > 0)
        s = np.concatenate([(rows.T @ back + 1e-4 * w[0]).ravel(), back.sum(axis=0), hidden.T @ miss + 1e-4 * w[2], miss.sum(keepdims=True)])
        m += 0.1 * (s - m)
        v += 0.001 * (s**2 - v)
        flat -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def fit_networks(df: DataFrame, features: Sequence[str], target: str, fold: str, folds: Sequence[int], hidden: int = 16,
                 rounds: int = 10, rate: float = 0.01, seed: int = 0) -> Column:
    """The mean probability of one network per fold, each fitted without its fold.

    In every round each task trains all networks on its own rows, starting from shared weights,
    and the weights are averaged by rows, so only weights leave a task.  Features are scaled by
    mean and deviation; nulls count as the mean.
    """
    features = list(features)
    rows = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(target).cast("double").alias("y_"), F.col(fold).alias("f_"))
    tasks = df.sparkSession.sparkContext.defaultParallelism
    n = rows.count()
    rows = cut_lineage(rows.repartition(max(min(tasks, n // 2000), 1)))
    stats = rows.agg(*[F.avg(c) for c in features], *[F.stddev_pop(c) for c in features]).first()
    mean = np.array([x or 0.0 for x in stats[: len(features)]])
    spread = np.array([x or 1.0 for x in stats[len(features) :]])

    def scaled(part: pd.DataFrame) -> np.ndarray:
        return np.nan_to_num((part[features].to_numpy(np.float64, na_value=np.nan) - mean) / spread)

    rng = np.random.default_rng(seed)
    nets = [[rng.normal(0, len(features) ** -0.5, (len(features), hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
            for _ in folds]
    sizes = np.cumsum([w.size for w in nets[0]])[:-1]

    def unpack(flat: np.ndarray) -> Weights:
        return [p.reshape(w.shape) for p, w in zip(np.split(flat, sizes), nets[0])]

    for turn in range(rounds):
        def train(batches: Iterator[pd.DataFrame], turn: int = turn, start: list[Weights] = nets) -> Iterator[pd.DataFrame]:
            now, seen = start, [0] * len(folds)
            for part in batches:
                x, y, f = scaled(part), part["y_"].to_numpy(), part["f_"].to_numpy()
                for i, k in enumerate(folds):
                    used = f != k
                    if used.any():
                        now = [train_pass(x[used], y[used], w, rate * 0.8**turn, np.random.default_rng([seed, turn, i])) if i == j else w
                               for j, w in enumerate(now)]
                        seen[i] += int(used.sum())
            yield pd.DataFrame({"i": range(len(folds)), "n": seen, "w": [np.concatenate([p.ravel() for p in w]).tolist() for w in now]})

        found = rows.mapInPandas(train, "i int, n long, w array<double>").toPandas()
        found = found[found["n"] > 0]
        merged = {i: unpack(np.average(np.stack(g["w"]), axis=0, weights=g["n"])) for i, g in found.groupby("i")}
        nets = [merged.get(i, w) for i, w in enumerate(nets)]

    def score(part: pd.DataFrame) -> pd.Series:
        return pd.Series(np.mean([forward(scaled(part), w)[1] for w in nets], axis=0))

    return F.pandas_udf(score, "double")(F.struct(*[F.col(c).cast("double").alias(c) for c in features]))
