"""Ordered running totals and ranks that stay parallel when groups are few and large.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one
task.  That is fine for many small groups (series, eras) but not for folds
stratified by a binary target, AUC over a whole table or a global ranking, where a
group may hold half of all rows.  ``running_totals`` therefore cuts each group into
``buckets`` ranges of its first sort key (approximate quantiles), totals each range,
turns those totals into offsets on a table of ``groups x buckets`` rows, and only
then runs the window inside each range.  Equal keys always share a range, so the
result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.session import cut_lineage

_GROUP = "__rt_group"
_BUCKET = "__rt_bucket"
_EDGES = "__rt_edges"


def _order_cols(order: Sequence[str | Column], descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() if descending else c.asc() for c in cols]


def _edges_below(edges: Column, below: Callable[[Column], Column], count: int) -> Column:
    """How many of ``count`` ascending edges are ``below``: every n-th edge first, then those between."""
    step = max(2, round(count ** 0.5))
    coarse = F.array(*[F.get(edges, F.lit(i)) for i in range(step - 1, count, step)])
    passed = F.size(F.filter(coarse, below)) * step
    return passed + F.size(F.filter(F.slice(edges, passed + 1, F.lit(step - 1)), below))


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                   sums: dict[str, Column], *, descending: bool = False,
                   few_groups: bool = True, buckets: int = 256, ranges: Column | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order`` within ``groups``.

    ``order[0]`` must be numeric; the full ``order`` list should be unique within a
    group when a strict rank is wanted (ties in it are ordered arbitrarily).
    With ``few_groups=False`` a plain window is used, which is right for many
    bounded groups.  ``ranges`` may give each row's range, rising along the order, where
    even ranges are known beforehand, as for hashes; no quantiles are needed then.
    """
    groups = list(groups)
    if not few_groups:
        w = (Window.partitionBy(*groups).orderBy(*_order_cols(order, descending))
             .rowsBetween(Window.unboundedPreceding, 0))
        return df.withColumns({name: F.sum(expr).over(w) for name, expr in sums.items()})

    key = F.col(order[0]).cast("double")
    keyed = df.withColumn(_GROUP, F.struct(*[F.col(g) for g in groups]) if groups else F.lit(0))
    if ranges is not None:
        tagged = keyed.withColumn(_BUCKET, ranges)
    else:
        fracs = [i / buckets for i in range(1, buckets)]
        # Range edges per group: groups x buckets numbers, broadcast by construction.
        edges = keyed.groupBy(_GROUP).agg(
            F.percentile_approx(key, fracs, 10 * buckets).alias(_EDGES))
        if descending:
            bucket = buckets - 1 - _edges_below(F.col(_EDGES), lambda e: e <= key, buckets - 1)
            null_bucket = F.lit(buckets)
        else:
            bucket = _edges_below(F.col(_EDGES), lambda e: e < key, buckets - 1)
            null_bucket = F.lit(-1)
        tagged = (keyed.join(F.broadcast(edges), _GROUP)
                  .withColumn(_BUCKET, F.when(key.isNull(), null_bucket).otherwise(bucket))
                  .drop(_EDGES))
    # Totals per range, then exclusive offsets along the ranges of each group.
    names = list(sums)
    part = tagged.groupBy(_GROUP, _BUCKET).agg(*[F.sum(sums[n]).alias(n) for n in names])
    wo = Window.partitionBy(_GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part.select(_GROUP, _BUCKET, *[
        F.coalesce(F.sum(n).over(wo), F.lit(0)).alias(f"__off_{n}") for n in names])
    wi = (Window.partitionBy(_GROUP, _BUCKET).orderBy(*_order_cols(order, descending))
          .rowsBetween(Window.unboundedPreceding, 0))
    out = tagged.join(F.broadcast(offsets), [_GROUP, _BUCKET])
    out = out.withColumns({n: F.col(f"__off_{n}") + F.sum(sums[n]).over(wi) for n in names})
    return out.drop(_GROUP, _BUCKET, *[f"__off_{n}" for n in names])


def ordinal_rank(df: DataFrame, groups: Sequence[str], order: Sequence[str], name: str = "rank",
                 *, descending: bool = False, few_groups: bool = True,
                 buckets: int = 256, ranges: Column | None = None) -> DataFrame:
    """1-based ordinal rank (``row_number``) in ``order`` within ``groups``."""
    out = running_totals(df, groups, order, {name: F.lit(1)}, descending=descending,
                         few_groups=few_groups, buckets=buckets, ranges=ranges)
    return out.withColumn(name, F.col(name).cast("int"))


def hash_key(seed: int | str, id_col: str) -> Column:
    """Pseudo-random but reproducible sort key from a seed and a row id.

    Independent of partitioning and of row order, unlike ``rand(seed)``.
    """
    return F.xxhash64(F.lit(str(seed)), F.col(id_col))


def hash_ranges(key: str) -> Column:
    """One of 256 even ranges of a hash, rising with it."""
    return F.shiftright(key, 56)


def dense_index(values: DataFrame, col: str, name: str = "index", partitions: int = 64
                ) -> DataFrame:
    """Zero-based position of each distinct non-null value of ``col`` in sorted
    (binary, i.e. code-point) order.

    The vocabulary is range-partitioned and sorted inside each partition; each value's
    position is its partition's offset (from a table of one count per partition)
    plus its place within the partition, so no task holds the whole vocabulary.  The
    sorted vocabulary is materialized: offsets and places must see the same partitions.
    """
    vocab = values.select(col).where(F.col(col).isNotNull()).distinct()
    ordered = vocab.repartitionByRange(partitions, col).sortWithinPartitions(col)
    tagged = cut_lineage(ordered.select(col, F.spark_partition_id().alias("__pid"),
                                        F.monotonically_increasing_id().alias("__mid")))
    sizes = tagged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__m0"))
    wo = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid", "__m0", F.coalesce(F.sum("__n").over(wo), F.lit(0)).alias("__off"))
    out = tagged.join(F.broadcast(offsets), "__pid")
    return out.select(col, (F.col("__off") + F.col("__mid") - F.col("__m0")).cast("int").alias(name))


def group_positions(df: DataFrame, group: str, id_col: str, seed: int | str, name: str = "pos",
                    salts: int = 64) -> DataFrame:
    """Zero-based pseudo-random position of each row within its group, plus the group size.

    Rows are spread over ``salts`` hash buckets per group; a table of one count per
    (group, bucket) gives each bucket its offset, and rows are numbered inside their
    bucket only.  A group holding a large share of all rows is therefore numbered by
    ``salts`` tasks, never one.  Adds ``name`` and ``{name}_n`` (the group size).
    """
    h = F.xxhash64(F.lit(f"{seed}:pos"), F.col(id_col))
    tagged = df.withColumns({"__gp_h": h, "__gp_b": F.pmod(h, F.lit(salts))})
    counts = tagged.groupBy(group, "__gp_b").agg(F.count(F.lit(1)).alias("__gp_c"))
    wo = Window.partitionBy(group).orderBy("__gp_b").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(group)
    offsets = counts.select(group, "__gp_b", F.coalesce(F.sum("__gp_c").over(wo), F.lit(0)).alias("__gp_off"),
                            F.sum("__gp_c").over(wt).alias(f"{name}_n"))
    wi = Window.partitionBy(group, "__gp_b").orderBy("__gp_h", id_col)
    out = tagged.join(offsets, [group, "__gp_b"])
    out = out.withColumn(name, (F.col("__gp_off") + F.row_number().over(wi) - 1).cast("long"))
    return out.drop("__gp_h", "__gp_b", "__gp_off")
