"""Model inspection and feature selection on the market panel: per-row Shapley
attributions of a linear model, partial dependence of a boosted-tree model, and
backward elimination by cross-validated per-era correlation.

Models are fitted on the eras before the median era and inspected on the others,
so no row explains the model that was fitted on it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.joins import with_scalars
from foldwise.operators.models import assembler
from foldwise.plans.market import ERA, FEATURES, panel
from foldwise.functions.numeric import guarded_pearson
from foldwise.session import cut_lineage


def split_by_median_era(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    med = df.select(ERA).distinct().agg(F.percentile(ERA, 0.5).alias("__m"))
    tagged = with_scalars(df, med)
    return (tagged.where(F.col(ERA) < F.col("__m")).drop("__m"),
            tagged.where(F.col(ERA) >= F.col("__m")).drop("__m"))


def linear_model(features, reg: float = 1e-3) -> Pipeline:
    return Pipeline(stages=[assembler(features), LinearRegression(
        featuresCol="features", labelCol="target", regParam=reg, solver="normal")])


def shapley_values(df: DataFrame, features, coefs, means: DataFrame) -> DataFrame:
    """Exact Shapley attributions of a linear model with independent features:
    phi_j = w_j * (x_j - mean_j), one column ``phi_<feature>`` per feature."""
    j = with_scalars(df, means)
    return j.withColumns({f"phi_{c}": F.lit(float(w)) * (F.col(c) - F.col(f"__mean_{c}"))
                          for c, w in zip(features, coefs)}).drop(*[f"__mean_{c}" for c in features])


def shapley_importance(spark: SparkSession, data_dir: str, q: float = 0.5) -> DataFrame:
    """Mean absolute attribution per feature over later eras, its share of the total,
    and whether the share lies above the ``q`` quantile of all shares."""
    train, test = split_by_median_era(panel(spark, data_dir))
    model = linear_model(FEATURES).fit(cut_lineage(train))
    coefs = model.stages[-1].coefficients.toArray()
    means = train.agg(*[F.avg(c).alias(f"__mean_{c}") for c in FEATURES])
    phi = shapley_values(test, FEATURES, coefs, means)
    agg = phi.agg(*[F.avg(F.abs(f"phi_{c}")).alias(c) for c in FEATURES])
    longf = agg.unpivot([], FEATURES, "feature", "mean_abs")
    total = longf.agg(F.sum("mean_abs").alias("__t"))
    out = with_scalars(longf, total).withColumn("share", F.try_divide(F.col("mean_abs"), F.col("__t")))
    cut = out.agg(F.percentile("share", q).alias("__cut"))
    return with_scalars(out, cut).select("feature", "mean_abs", "share",
                                         (F.col("share") > F.col("__cut")).alias("selected"))


def partial_dependence(spark: SparkSession, data_dir: str, feature: str = "f_0", points: int = 30
                       ) -> DataFrame:
    """Mean prediction of a boosted-tree model over later eras with ``feature`` set
    to each of ``points`` evenly spaced values between its 1st and 99th percentiles.

    The grid is a fixed-size broadcast table, so the work is one scoring pass over
    rows x points; the mean per grid value is a plain aggregate.
    """
    train, test = split_by_median_era(panel(spark, data_dir))
    gbt = Pipeline(stages=[assembler(FEATURES), GBTRegressor(
        featuresCol="features", labelCol="target", maxIter=20, maxDepth=4, seed=7)])
    model = gbt.fit(cut_lineage(train))
    lo, hi = train.agg(F.percentile(feature, 0.01), F.percentile(feature, 0.99)).first()
    grid = spark.createDataFrame([(i, float(lo + (hi - lo) * i / (points - 1))) for i in range(points)],
                                 "point int, grid_value double")
    rows = test.drop(feature).crossJoin(F.broadcast(grid)).withColumn(feature, F.col("grid_value"))
    scored = model.transform(rows)
    return scored.groupBy("point", "grid_value").agg(F.avg("prediction").alias("mean_prediction"),
                                                     F.count(F.lit(1)).alias("n_rows"))


def era_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per era and block, the summed products of a one and ``columns`` with each other, as one matrix.

    Rows with a missing value take no part.
    """
    columns, size = list(columns), len(columns) + 1

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for key, rows in batch.dropna().groupby([ERA, "__block"]):
                z = np.column_stack([np.ones(len(rows)), rows[columns].to_numpy(np.float64)])
                totals[key] = totals.get(key, 0) + z.T @ z
        yield pd.DataFrame([(*key, total.tobytes()) for key, total in totals.items()], columns=[ERA, "__block", "sums"])

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(m) for m in parts["sums"]], axis=0)
        return parts.iloc[:1].assign(sums=[total.reshape(size, size).tobytes()])

    schema = f"{ERA} long, __block int, sums binary"
    rows = df.select(ERA, "__block", *[F.col(c).cast("double").alias(c) for c in columns])
    return rows.mapInPandas(add_up, schema).groupBy(ERA, "__block").applyInPandas(merge, schema)


def block_moments(eras: DataFrame, k: int) -> np.ndarray:
    """The moments of each of the ``k`` blocks: one small matrix per task and block reaches the driver."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, rows in batch.groupby("__block"):
                yield pd.DataFrame({"__block": [block], "sums": [np.sum([np.frombuffer(m) for m in rows["sums"]], axis=0).tobytes()]})

    found = eras.select("__block", "sums").mapInPandas(add_up, "__block int, sums binary").collect()
    parts = [[np.frombuffer(r["sums"]) for r in found if r["__block"] == f] for f in range(k)]
    size = max((len(m) for ms in parts for m in ms), default=1)
    return np.stack([np.sum([np.zeros(size), *ms], axis=0).reshape(int(size**0.5), -1) for ms in parts])


def spread(moments: np.ndarray) -> np.ndarray:
    """Covariances of all columns; what only rounding has left counts as none."""
    n = max(moments[0, 0], 1.0)
    out = moments / n - np.outer(moments[0], moments[0]) / n**2
    flat = np.diag(out) <= 1e-12 * np.diag(moments) / n
    out[flat], out[:, flat] = 0.0, 0.0
    return out


def linear_weights(moments: np.ndarray, at: Sequence[int], reg: float = 1e-3) -> np.ndarray:
    """Coefficients of ``linear_model`` for the columns ``at``, with the last column as target."""
    cov = spread(moments)
    sd = np.sqrt(np.diag(cov))
    scale, y = np.where(sd[at] > 0, sd[at], 1.0), sd[-1] or 1.0
    alike = cov[np.ix_(at, at)] / np.outer(scale, scale) + reg / y * np.eye(len(at))
    return np.linalg.solve(alike, cov[at, -1] / (scale * y)) * y / scale


def era_cv_score(eras: DataFrame, blocks: np.ndarray, at: Sequence[int]) -> float:
    """Mean per-era correlation of out-of-fold predictions over contiguous era blocks (each
    block predicted by a model fitted on the others), from the moments of eras and blocks."""
    weights = [linear_weights(blocks.sum(axis=0) - b, at) for b in blocks]

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for block, sums in zip(batch["__block"], batch["sums"]):
                m = np.frombuffer(sums)
                cov, w = spread(m.reshape(int(len(m) ** 0.5), -1)), weights[block]
                size = np.sqrt(max(w @ cov[np.ix_(at, at)] @ w, 0.0) * cov[-1, -1])
                out.append(float(w @ cov[at, -1] / size) if size > 0 else None)
            yield pd.DataFrame({"c": pd.Series(out, dtype="object")})

    return eras.mapInPandas(correlate, "c double").agg(F.avg("c")).first()[0]


def backward_select(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """One ordered pass over the features: each is dropped when the cross-validated
    score without it is strictly higher than the current score.

    Linear fits and their correlations need only the summed products of the columns, so the
    rows are read once, however many features are tried."""
    df = panel(spark, data_dir)
    bounds = df.agg(F.min(ERA).alias("__lo"), F.max(ERA).alias("__hi"))
    df = with_scalars(df, bounds).withColumn(
        "__block", F.least(F.floor((F.col(ERA) - F.col("__lo")) * k / (F.col("__hi") - F.col("__lo") + 1)),
                           F.lit(k - 1)).cast("int")).drop("__lo", "__hi")
    eras = cut_lineage(era_moments(df, [*FEATURES, "target"]))
    blocks, place = block_moments(eras, k), {c: i for i, c in enumerate(FEATURES, start=1)}
    kept = list(FEATURES)
    best = era_cv_score(eras, blocks, list(place.values()))
    log = [(0, None, best, False, len(kept))]
    for i, c in enumerate(FEATURES, start=1):
        trial = [x for x in kept if x != c]
        s = era_cv_score(eras, blocks, [place[x] for x in trial]) if trial else float("-inf")
        dropped = s > best
        if dropped:
            kept, best = trial, s
        log.append((i, c, s, dropped, len(kept)))
    return spark.createDataFrame(log, "step int, feature string, score double, dropped boolean, n_kept int")
