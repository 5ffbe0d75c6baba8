"""Nearest neighbours by cosine through low-dimensional stable projections.

A Gaussian projection to a few dimensions keeps distances in a known distribution: the
squared projected distance, divided by the squared true one, follows chi-square.  A kd-tree
over the projections therefore tells in which order to look at vectors, and when to stop:
once a vector still unseen would have had to be projected improbably far to be nearer than
those found.  The tree's upper levels deal the vectors out to tasks, its lower ones lie
inside each task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.llm.common import read_table
from foldwise.session import cut_lineage

#: Projected dimensions (even, for the closed form below) and the certainty of the stopping test.
DIMENSIONS, CERTAINTY = 8, 0.98
#: Vectors per block, the unit of a task's work, and per leaf of the tree inside it.
BLOCK, LEAF = 2048, 256
#: The upper tree is fitted on at most this many vectors and has at most so many levels.
SAMPLE, LEVELS = 20_000, 10


def chi_square(x: np.ndarray) -> np.ndarray:
    """The distribution function of chi-square with ``DIMENSIONS`` degrees of freedom."""
    half, term, total = x / 2, np.ones_like(x), np.ones_like(x)
    for i in range(1, DIMENSIONS // 2):
        term = term * half / i
        total = total + term
    with np.errstate(invalid="ignore"):
        return np.where(np.isinf(x), 1.0, 1 - np.exp(-half) * total)


class KdTree:
    """A complete tree of median cuts; cells are numbered from left to right."""

    def __init__(self, points: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros(2**levels, np.int64), np.zeros(2**levels)
        self.low = np.full((2**levels, points.shape[1]), -np.inf)
        self.high = -self.low
        self._split(points, 1, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))

    def _split(self, points: np.ndarray, node: int, low: np.ndarray, high: np.ndarray) -> None:
        if node >= 2**self.levels:
            self.low[node - 2**self.levels], self.high[node - 2**self.levels] = low, high
            return
        axis = int(np.argmax(points.max(axis=0) - points.min(axis=0))) if len(points) else 0
        cut = float(np.median(points[:, axis])) if len(points) else 0.0
        self.axis[node], self.cut[node] = axis, cut
        right, side = points[:, axis] > cut, np.arange(len(low)) == axis
        self._split(points[~right], 2 * node, low, np.where(side, cut, high))
        self._split(points[right], 2 * node + 1, np.where(side, cut, low), high)

    def cells(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - 2**self.levels


def box_distance(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each box."""
    return (np.maximum(np.maximum(low - point, point - high), 0) ** 2).sum(axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]


def projection(width: int) -> np.ndarray:
    return np.random.default_rng(7).standard_normal((width, DIMENSIONS))


def _stacked(column: pd.Series, width: int) -> np.ndarray:
    return np.stack([np.pad(np.asarray(v, np.float64), (0, width - len(v))) for v in column])


def search_block(vectors: np.ndarray, first: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, vector)`` places of the up to ``k`` nearest vectors of a block that each query finds.

    In each turn every query looks at its next leaf, nearest projection first, until the
    chi-square test says that no leaf left can hold anything nearer than what it has, or
    than its bound.  Queries at the same leaf are scored together.
    """
    near, own, look = unit(vectors), unit(queries), projection(vectors.shape[1])
    tree = KdTree(near @ look, max(0, ceil(log2(len(near) / LEAF))))
    cells = tree.cells(near @ look)
    order = np.argsort(cells, kind="stable")
    starts = np.searchsorted(cells[order], np.arange(2**tree.levels + 1))
    far = np.stack([box_distance(point, tree.low, tree.high) for point in own @ look])
    turns, best, open_ = np.argsort(far, axis=1), bounds.copy(), np.ones(len(own), bool)
    scores, places = np.full((len(own), k), -np.inf), np.full((len(own), k), -1)
    for leaves in turns.T:
        open_ &= chi_square(far[np.arange(len(own)), leaves] / np.maximum(best, 1e-12)) < CERTAINTY
        for leaf in np.unique(leaves[open_]):
            who, new = np.flatnonzero(open_ & (leaves == leaf)), order[starts[leaf] : starts[leaf + 1]]
            s = np.hstack([scores[who], own[who] @ near[new].T])
            at = np.hstack([places[who], np.broadcast_to(new, (len(who), len(new)))])
            top = np.argpartition(-s, k - 1, axis=1)[:, :k]
            last = np.take_along_axis(s, top, 1).min(axis=1)
            for i in np.flatnonzero((s >= last[:, None] - 1e-12).sum(axis=1) > k):  # ties go to smaller ids
                top[i] = np.lexsort((first[at[i]], -s[i].round(12)))[:k]
            scores[who], places[who] = np.take_along_axis(s, top, 1), np.take_along_axis(at, top, 1)
            best[who] = np.minimum(best[who], np.maximum(2 - 2 * last, 0))
    found = (places >= 0) & (2 - 2 * scores <= bounds[:, None] + 1e-9)
    return np.nonzero(found)[0], places[found]


def _search(width: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ids that queries find in the block they visit, with their scores.

    Rows come by block, its vectors before its queries: a task holds the vectors of one block
    and one batch of queries, however many queries visit it.
    """
    def search(near: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        vectors, queries, ids = _stacked(near["vector"], width), _stacked(asked["vector"], width), near["ids"]
        who, at = search_block(vectors, np.array([i[0] for i in ids]), queries, asked["bound"].to_numpy(), k)
        length = lambda v: np.sqrt((v * v).sum(axis=1))
        score = (queries[who] * vectors[at]).sum(axis=1) / (length(queries)[who] * length(vectors)[at])
        return pd.DataFrame({"asked": asked["asked"].to_numpy(np.int64)[who], "id": ids.to_numpy()[at], "score": score})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held = None, []
        for batch in batches:
            out = []
            for key, rows in batch.groupby("block", sort=False):
                if key != block:
                    block, held = key, []
                query = rows["asked"].notna().to_numpy()
                if not query.all():
                    held.append(rows[~query])
                if query.any() and held:
                    held = [pd.concat(held)] if len(held) > 1 else held
                    out.append(search(held[0], rows[query]))
            if out:
                yield pd.concat(out).explode("id")
    return run


#: Visits that are put into one batch.
VISITS = 10_000


def nearest_neighbours(vectors: DataFrame, every: int = 50, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors by cosine for each row whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's id and ``score``, the cosine in
    double precision; a row is no neighbour of its own, ties go to the smaller id, and where
    fewer than ``k`` others exist all are returned.  Each true neighbour is found with a
    probability of ``CERTAINTY`` or more.  Rows with a null id take no part, nor do vectors that are null, zero or hold null or
    non-finite components; shorter vectors count as filled up with zeros; rows of one id and
    vector count once; an empty table gives an empty result; other columns are not used.

    Equal vectors take part once, with their ``k + 1`` smallest ids, which is all that a
    result can hold of them.  Each query first searches the block it lies in; its result
    bounds which other blocks it has to visit.
    """
    number, value = F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(number.alias("id"), value.alias("vector")).where(F.col("id").isNotNull() & sound).distinct()
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    classes = cut_lineage(rows.withColumn("n", first).where(F.col("n") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")).withColumn("first", F.col("ids")[0]))
    queries = cut_lineage(rows.where(F.col("id") % every == 0).join(classes.select("vector", "first"), "vector").select("id", "first", "vector"))
    asked = queries.select("first", "vector").dropDuplicates(["first"])

    count, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    sample = classes.orderBy(F.xxhash64("first")).limit(SAMPLE).select("vector").toPandas()["vector"]  # bounded by SAMPLE
    look, levels = projection(width), min(LEVELS, max(0, ceil(log2(max(count, 1) / BLOCK))))
    tree = KdTree(unit(_stacked(sample, width)) @ look if len(sample) else np.zeros((0, DIMENSIONS)), levels)
    parts = max(1, ceil(count / 2**levels / BLOCK))  # blocks per cell, where the upper tree is at its limit

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cells = tree.cells(unit(_stacked(batch["vector"], width)) @ look)
                yield batch.assign(block=cells * parts + batch["first"] % parts)

    def visits(home: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if not len(batch):
                    continue
                points, out = unit(_stacked(batch["vector"], width)) @ look, []

                def told(out: list[tuple[int, int]]) -> pd.DataFrame:
                    at = [i for i, _ in out]
                    return pd.DataFrame({"asked": batch["first"].to_numpy()[at], "vector": batch["vector"].to_numpy()[at],
                                         "bound": batch["bound"].to_numpy()[at], "block": [b for _, b in out]})
                own = tree.cells(points) * parts + batch["first"].to_numpy() % parts
                for i, (point, bound) in enumerate(zip(points, batch["bound"], strict=True)):
                    if home:
                        out.append((i, own[i]))
                        continue
                    open_ = chi_square(box_distance(point, tree.low, tree.high) / max(bound, 1e-12)) < CERTAINTY
                    blocks = (np.flatnonzero(open_)[:, None] * parts + np.arange(parts)).ravel()
                    out += [(i, b) for b in blocks if b != own[i]]
                    while len(out) >= VISITS:
                        yield told(out[:VISITS])
                        out = out[VISITS:]
                yield told(out)
        return run

    blocks = cut_lineage(classes.mapInPandas(place, "vector array<double>, ids array<long>, first long, block long")).select(
        "block", F.lit(None).cast("long").alias("asked"), "ids", "vector", F.lit(None).cast("double").alias("bound"))

    def found(home: bool, bounded: DataFrame) -> DataFrame:
        sent = bounded.mapInPandas(visits(home), "asked long, vector array<double>, bound double, block long")
        both = blocks.unionByName(sent.withColumn("ids", F.lit(None).cast("array<long>")))
        return cut_lineage(both.repartition("block").sortWithinPartitions("block", F.asc_nulls_first("asked")).mapInPandas(
            _search(width, k + 1), "asked long, id long, score double"))

    near = found(True, asked.withColumn("bound", F.lit(float("inf"))))
    best = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("score"), "id"))
    bounds = near.withColumn("n", best).where(F.col("n") == k + 1).select(F.col("asked").alias("first"), (F.lit(2.0) - 2 * F.col("score")).alias("bound"))
    bounded = asked.join(bounds, "first", "left").select("first", "vector", F.greatest(F.coalesce("bound", F.lit(float("inf"))), F.lit(0.0)).alias("bound"))
    all_found = near.union(found(False, bounded)).withColumn("n", best).where(F.col("n") <= k + 1)

    pairs = queries.select(F.col("id").alias("query_id"), F.col("first").alias("asked")).join(all_found.drop("n"), "asked").where("query_id <> id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors for every fiftieth row of the ``embeddings`` table."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"))
