"""What several corpus operators share: words, tables and grouped streams of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text as an array; null and empty texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def fresh(df: DataFrame, name: str) -> str:
    """A column name derived from ``name`` that ``df`` does not have (names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_block_pairs(df: DataFrame, totals: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Cut heavy groups so that every pair of a group's items still meets in some task.

    ``totals`` holds the ``weight`` of each ``key`` that takes part.  A group up to
    ``limit`` is left whole.  A heavier one is hashed into blocks of about half the limit
    and each pair of blocks becomes a group of its own, so what one task holds stays
    bounded however large the group is.  Adds ``cell``, a hash of the group and its pair.
    """
    blocks = F.when(F.col("weight") <= limit, 1).otherwise(F.ceil(F.col("weight") * 2 / limit) + 1)
    own = F.pmod(F.xxhash64(F.lit("block"), F.col(item)), F.col("blocks_")).cast("int")
    others = F.when(F.col("blocks_") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks_") - 1), F.col("own_")))
    return (df.join(totals.select(key, blocks.cast("int").alias("blocks_")), key)
            .withColumn("own_", own).withColumn("other_", F.explode(others))
            .withColumn("cell", F.xxhash64(key, F.least("own_", "other_"), F.greatest("own_", "other_")))
            .drop("blocks_", "own_", "other_"))


def whole_groups(key: str, work: Callable[[pd.DataFrame], pd.DataFrame | None]
                 ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For ``mapInPandas`` over rows sorted by ``key``: call ``work`` with whole groups.

    Many small groups arrive in one call, which spares the cost per group that
    ``applyInPandas`` has; a group that spans several batches is put together first.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = batch[key].iloc[-1]
            if held and held[-1][key].iloc[-1] == last and batch[key].iloc[0] == last:
                held.append(batch)
                continue
            cut = int(batch[key].to_numpy().searchsorted(last))
            held.append(batch.iloc[:cut])
            ready = pd.concat(held) if len(held) > 1 else held[0]
            held = [batch.iloc[cut:]]
            if len(ready) and (out := work(ready.reset_index(drop=True))) is not None:
                yield out
        if held:
            out = work(pd.concat(held).reset_index(drop=True))
            if out is not None:
                yield out
    return run


def join_few(df: DataFrame, few: DataFrame, on: str | list[str], how: str = "left", limit: int = 100_000) -> DataFrame:
    """Join a large table with one that is usually short, without moving the large one.

    ``few`` must be materialized.  It is counted and sent to every executor up to ``limit``
    rows; beyond that both sides are shuffled on the key, with the same result.
    """
    return df.join(F.broadcast(few) if few.count() <= limit else few, on, how)


#: Bits of a filter that every task gets, whatever the size of the corpus.
FILTER_BITS = 1 << 26


def bit_filter(df: DataFrame, key: Column) -> np.ndarray:
    """A bit field of fixed size that marks the 64-bit hashes ``key`` of ``df``.

    Use it to leave rows out before a shuffle: :func:`passes` is true for every marked hash and,
    the more are marked, for some others too, so an exact join or count must follow.
    """
    place = key.bitwiseAND(F.lit(FILTER_BITS - 1))
    marked = (df.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
              .agg(F.bit_or(F.expr("shiftleft(1L, CAST(place & 63 AS INT))")).alias("bits")).toPandas())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[marked["at"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit ``keys`` a :func:`bit_filter` may hold."""
    place = keys & np.uint64(FILTER_BITS - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
