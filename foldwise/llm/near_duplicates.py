"""Near-duplicate documents: sketches propose clusters, full shingle sets confirm links.

Each document's set of word shingles is summed up in a SetSketch: registers that hold
exponentially spaced, truncated minima of hashed shingles.  Registers of a union are the
larger registers, and registers of similar sets often agree, so bands of registers serve
as hash keys.  Within a band's bucket the likelihood of both sketches together, given the
known set sizes, says which documents may be linked.  Links among the resulting clusters
are then computed on the full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.common import in_block_pairs, read_table, whole_groups
from foldwise.llm.components import connected_components
from foldwise.session import cut_lineage

#: Words in a shingle.
WIDTH = 5
#: Registers, in bands of five.  At a similarity of 0.85 two documents share one of the 24
#: bands with a probability of 0.999999.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
#: Spacing of the register scale and rate of the exponential values.
BASE, RATE = 1.001, 20.0
#: Sketches estimate a similarity with a standard error of about 0.035; pairs are examined
#: from five errors below the wanted similarity.
MARGIN = 0.17
#: What one task compares at once: sketches in a bucket, shingles in a cluster.
BUCKET_ROWS, CLUSTER_SHINGLES = 8192, 4_000_000

_RNG = np.random.default_rng(20240229)
_MULTIPLY = _RNG.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ADD = _RNG.integers(0, 2**32, REGISTERS, dtype=np.uint32)
_PLACE = _RNG.integers(0, 2**62, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND = _RNG.integers(0, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles, A-Z in lower case.

    A text of fewer words than a shingle counts as one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if len(words) < WIDTH:
        return np.array([xxhash.xxh3_64_intdigest(b"\n".join(words))] if words else [], dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = hashed[: len(words) - WIDTH + 1] * _PLACE[0]
    for k in range(1, WIDTH):
        total = _mixed(total) + hashed[k : len(words) - WIDTH + 1 + k] * _PLACE[k]
    return np.unique(_mixed(total))


def lowest_hashes(shingles: np.ndarray) -> np.ndarray:
    """Per register the least of the set's hashes under that register's hash function."""
    low = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        values = short[at : at + 1024, None] * _MULTIPLY
        values += _ADD
        np.minimum(low, values.min(axis=0), out=low)
    return low


def registers(low: np.ndarray) -> np.ndarray:
    """SetSketch registers: the minima as exponential values on a logarithmic scale."""
    values = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 65535).astype(np.uint16)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, n_shingles, same, sketch)`` per document; ``same`` is equal for equal sets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, n, same = np.empty((len(batch), REGISTERS), np.uint32), [], []
            for i, text in enumerate(batch["text"]):
                found = shingle_set(text)
                low[i] = lowest_hashes(found)
                n.append(len(found))
                same.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            yield pd.DataFrame({"id": batch["id"], "n_shingles": n, "same": same,
                                "sketch": [x.tobytes() for x in registers(low)]})
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, "id long, n_shingles long, same binary, sketch binary")


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            r = np.frombuffer(b"".join(batch["sketch"]), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            key = np.zeros(r.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                key = _mixed(key + r[:, :, k] * _BAND[:, k])
            yield pd.DataFrame({"band": key.view(np.int64).ravel(), "id": np.repeat(batch["id"].to_numpy(), BANDS)})


def forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join ``n`` items into the components of ``near`` without listing all pairs.

    ``near(i, others)`` marks which of ``others`` item ``i`` is linked with.  Every pair is
    compared unless both ends are known to be connected already.
    """
    links, unseen, queue = [], np.arange(n), []
    while len(unseen):
        if not queue:
            queue, unseen = [int(unseen[0])], unseen[1:]
            continue
        i = queue.pop()
        hit = near(i, unseen)
        if hit.any():
            queue.extend(new := unseen[hit].tolist())
            links.extend((i, j) for j in new)
            unseen = unseen[~hit]
    return links


def likely(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity of two sketches, given the set sizes, is ``least`` or more.

    The log-likelihood of the counts of larger, smaller and equal registers is concave in
    the similarity, so it is enough to see whether it still rises at ``least``.
    """
    larger, smaller = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    share = n_a / (n_a + n_b)

    def fit(j: float) -> np.ndarray:
        chance = lambda x: -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)
        up, down = chance(share - (1 - share) * j), chance(1 - share - share * j)
        return larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(
            np.maximum(1 - up - down, 1e-9))
    return fit(least + 1e-4) >= fit(least - 1e-4)


def _runs(cells: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(cells)) + 1
    return list(zip(np.r_[0, edges].tolist(), np.r_[edges, len(cells)].tolist(), strict=True))


def _candidates(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame | None]:
    least = percent / 100 - MARGIN

    def work(rows: pd.DataFrame) -> pd.DataFrame | None:
        sketch = np.frombuffer(b"".join(rows["sketch"]), np.uint16).reshape(-1, REGISTERS)
        n, ids, links = rows["n_shingles"].to_numpy(np.float64), rows["id"].to_numpy(), []

        def near(i, others):
            fits = 100 * np.minimum(n[i], n[others]) >= percent * np.maximum(n[i], n[others])
            return fits & likely(sketch[i], sketch[others], n[i], n[others], least)
        runs = _runs(rows["cell"].to_numpy())
        pairs = np.array([s for s, e in runs if e - s == 2], dtype=np.int64)
        if len(pairs):
            fits = 100 * np.minimum(n[pairs], n[pairs + 1]) >= percent * np.maximum(n[pairs], n[pairs + 1])
            hit = pairs[fits & likely(sketch[pairs], sketch[pairs + 1], n[pairs], n[pairs + 1], least)]
            links.append(np.stack([ids[hit], ids[hit + 1]], axis=1))
        for s, e in runs:
            if e - s > 2 and (found := forest(e - s, lambda i, others, s=s: near(i + s, others + s))):
                links.append(ids[np.array(found) + s])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"]).drop_duplicates() if links else None
    return work


def set_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A forest over the pairs of sets whose intersection is ``percent`` of their union or more."""
    sizes = np.array([len(x) for x in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(len(distinct), dtype=np.int64)
    pool = {"of": np.arange(len(sets)), "codes": codes, "at": starts[:-1]}

    def near(i: int, others: np.ndarray) -> np.ndarray:
        if len(others) * 2 < len(pool["of"]):  # drop the sets that are linked by now
            kept = [codes[starts[j] : starts[j + 1]] for j in others]
            pool.update(of=others, codes=np.concatenate(kept), at=np.r_[0, np.cumsum(sizes[others])][:-1])
        own = codes[starts[i] : starts[i + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[pool["codes"]], pool["at"])[np.searchsorted(pool["of"], others)]
        marked[own] = 0
        return 100 * shared >= percent * (sizes[i] + sizes[others] - shared)
    return forest(len(sets), near)


def _confirmed(percent: int) -> Callable[[pd.DataFrame], pd.DataFrame | None]:
    def work(rows: pd.DataFrame) -> pd.DataFrame | None:
        ids, links = rows["id"].to_numpy(), []
        for s, e in _runs(rows["cell"].to_numpy()):
            if found := set_links([shingle_set(x) for x in rows["text"].iloc[s:e]], percent):
                links.append(ids[np.array(found) + s])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b"]) if links else None
    return work


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    Returns per row of ``docs`` its id, ``n_shingles``, ``component_id`` (the least id that
    can be reached over links) and ``kept`` (true for that one document).  Two documents are
    linked when their intersection is ``percent`` of their union or more.  Null and empty
    texts have no shingles and are linked with nothing; rows of one id share its group, also
    with different texts; an empty table gives an empty result; other columns are not used.

    Equal sets are grouped first and take part once.  Sketches are compared only inside
    buckets, full sets only inside clusters of likely links, and both are cut into pairs of
    blocks where they exceed what a task should hold.
    """
    sketches = cut_lineage(sketch_documents(docs, id_col, text_col))
    classes = cut_lineage(sketches.where("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))

    keys = classes.where(f"n_shingles > 0").select("id", "sketch").mapInPandas(_bands, "band long, id long")
    crowded = keys.groupBy("band").agg(F.count(F.lit(1)).alias("weight")).where("weight > 1")
    buckets = (in_block_pairs(keys, crowded, "band", "id", BUCKET_ROWS).select("cell", "id")
               .join(classes.select("id", "n_shingles", "sketch"), "id"))
    likely_links = (buckets.repartition("cell").sortWithinPartitions("cell")
                    .mapInPandas(whole_groups("cell", _candidates(percent)), "a long, b long"))
    clusters = cut_lineage(connected_components(likely_links).withColumnRenamed("node", "id")
                           .join(classes.select("id", "n_shingles"), "id"))

    totals = clusters.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    cells = in_block_pairs(clusters, totals, "component", "id", CLUSTER_SHINGLES).select("cell", "id")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    links = (cells.join(texts, "id").repartition("cell").sortWithinPartitions("cell")
             .mapInPandas(whole_groups("cell", _confirmed(percent)), "a long, b long"))
    groups = connected_components(links).select(F.col("node").alias("first_id"), "component")

    firsts = classes.select("same", F.col("id").alias("first_id")).join(groups, "first_id", "left").select(
        "same", F.coalesce("component", "first_id").alias("component"))
    found = sketches.select("id", "n_shingles", "same").join(firsts, "same", "left")
    component = F.coalesce("component", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        (F.col("id") == component).alias("kept"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
