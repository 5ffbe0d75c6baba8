"""Joins: enrichment, lookups, range labels, known-value overrides, scalar attachment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ONE = "__one"


def with_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (totals, a median, a minimum) to every row.

    Written as an equi-join on a constant key against a broadcast side of exactly one
    row, so it is a hash lookup without a shuffle and never a Cartesian product.
    """
    left = df.withColumn(_ONE, F.lit(1))
    right = F.broadcast(scalars.withColumn(_ONE, F.lit(1)))
    return left.join(right, _ONE).drop(_ONE)


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left equi-join the fact table to each dimension on its key columns.

    The planner picks broadcast or sort-merge per dimension from its measured size
    (adaptive execution), so a dimension that grows with the data is never forced
    into memory.
    """
    out = fact
    for dim, keys in dims:
        out = out.join(dim, list(keys), "left")
    return out


def inner_lookup(left: DataFrame, right: DataFrame, left_on: Sequence[str],
                 right_on: Sequence[str]) -> DataFrame:
    """Inner equi-join where the key names differ on the two sides."""
    cond = [left[a] == right[b] for a, b in zip(left_on, right_on)]
    return left.join(right, cond, "inner")


def map_values(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str,
               out: str) -> DataFrame:
    """Dictionary lookup through a mapping table; a miss gives null."""
    m = mapping.select(F.col(key).alias("__mk"), F.col(value).alias(out))
    return df.join(m, df[col] == m["__mk"], "left").drop("__mk")


def pending_items(items: DataFrame, qualified: DataFrame, done: DataFrame,
                  owner: str, item: str) -> DataFrame:
    """Items of qualifying owners that are not processed yet (semi then anti join)."""
    return (items.join(qualified.select(owner), owner, "left_semi")
            .join(done.select(item), item, "left_anti"))


def label_segments(df: DataFrame, pos: str, ranges: DataFrame, lo: str = "lo", hi: str = "hi",
                   label: str = "segment") -> DataFrame:
    """Label each row by the half-open range ``lo <= pos < hi`` that contains it.

    ``ranges`` is a caller-supplied table of boundaries whose size is fixed by the
    caller (a handful of segments), so it is broadcast and the join is a range
    lookup without a shuffle.  Rows in no range get null.
    """
    r = F.broadcast(ranges.select(F.col(lo).alias("__lo"), F.col(hi).alias("__hi"),
                                  F.col(label)))
    cond = (df[pos] >= r["__lo"]) & (df[pos] < r["__hi"])
    return df.join(r, cond, "left").drop("__lo", "__hi")


def override_known(df: DataFrame, truth: DataFrame, keys: Sequence[str], col: str,
                   out: str) -> DataFrame:
    """Replace ``col`` by a corrected value where ``truth`` has one for the key."""
    t = truth.select(*keys, F.col(col).alias("__truth"))
    return (df.join(t, list(keys), "left")
            .withColumn(out, F.coalesce(F.col("__truth"), F.col(col))).drop("__truth"))


def holiday_flag(df: DataFrame, ts: str, region: str, calendar: DataFrame,
                 cal_region: str, cal_date: str, out: str = "is_holiday") -> DataFrame:
    """True when the row's date is a holiday in its region's calendar."""
    cal = calendar.select(F.col(cal_region).alias("__region"), F.col(cal_date).alias("__date"),
                          F.lit(True).alias("__hit")).distinct()
    joined = df.join(cal, (df[region] == cal["__region"]) & (F.to_date(df[ts]) == cal["__date"]),
                     "left")
    return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop(
        "__region", "__date", "__hit")


def null_safe_key(c: str | Column) -> Column:
    """A join key under which null matches null (null is a level of its own)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.struct(x.isNull().alias("n"), x.alias("v"))
