"""Sampling and validation splits, reproducible from a seed and the row ids.

Every pseudo-random choice orders rows by a hash of the seed and the id, so the
result does not depend on partitioning, row order or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.operators.joins import with_scalars
from foldwise.operators.ranks import hash_key, hash_ranges, ordinal_rank


def stratified_kfold(df: DataFrame, id_col: str, strata: Sequence[str], k: int = 5, seed: int = 0,
                     out: str = "fold", few_groups: bool = True) -> DataFrame:
    """Folds balanced within each stratum: rank rows by a seeded hash inside the
    stratum and deal ranks round-robin, so fold sizes differ by at most one and the
    first ``n mod k`` folds hold the extra rows."""
    keyed = df.withColumn("__h", hash_key(seed, id_col))
    r = ordinal_rank(keyed, list(strata), ["__h", id_col], "__r", few_groups=few_groups, ranges=hash_ranges("__h"))
    return r.withColumn(out, F.pmod(F.col("__r") - 1, F.lit(k)).cast("int")).drop("__h", "__r")


def kfold(df: DataFrame, id_col: str, k: int = 5, seed: int | None = 0, order: str | None = None,
          out: str = "fold") -> DataFrame:
    """Shuffled (seeded) or contiguous (by ``order``) folds of near-equal size."""
    if seed is None:
        r = ordinal_rank(df, [], [order or id_col, id_col], "__r")
        n = df.agg(F.count(F.lit(1)).alias("__n"))
        r = with_scalars(r, n)
        return r.withColumn(out, F.floor((F.col("__r") - 1) * k / F.col("__n")).cast("int")).drop(
            "__r", "__n")
    return stratified_kfold(df, id_col, [], k, seed, out)


def sample_by_class(df: DataFrame, id_col: str, y: str, shares: dict, seed: int = 0) -> DataFrame:
    """Exactly ``round(p n)`` rows (half to even) of each class, without replacement."""
    keyed = df.withColumn("__h", hash_key(seed, id_col))
    r = ordinal_rank(keyed, [y], ["__h", id_col], "__r", ranges=hash_ranges("__h"))
    sizes = df.groupBy(y).agg(F.count(F.lit(1)).alias("__n"))
    share = F.create_map(*[x for k, v in shares.items() for x in (F.lit(k), F.lit(float(v)))])
    sizes = sizes.withColumn("__keep", F.bround(F.col("__n") * share[F.col(y)], 0))
    return r.join(F.broadcast(sizes), y).where(F.col("__r") <= F.col("__keep")).drop(
        "__h", "__r", "__n", "__keep")


def group_kfold(df: DataFrame, groups: Sequence[str], k: int = 5, out: str = "fold") -> DataFrame:
    """Whole groups dealt to folds largest first, round-robin, so no group spans two
    folds and fold sizes differ by at most the largest group."""
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy(F.col("__n").desc(), *[F.col(g) for g in groups])
    dealt = sizes.withColumn(out, F.pmod(F.row_number().over(w) - 1, F.lit(k)).cast("int"))
    return df.join(dealt.drop("__n"), list(groups))


def embargo_folds(eras: DataFrame, era: str, k: int = 5, embargo: int = 50) -> DataFrame:
    """Contiguous test blocks of equal era count (the last takes the remainder); train
    eras lie more than ``embargo`` away from every test era of the block.  ``eras`` is
    one row per distinct era; the result has (fold, era, role)."""
    r = ordinal_rank(eras, [], [era], "__pos").withColumn("__pos", F.col("__pos") - 1)
    n = eras.agg(F.count(F.lit(1)).alias("__E"))
    r = with_scalars(r, n).withColumn("__size", F.floor(F.col("__E") / k))
    block = F.least(F.floor(F.col("__pos") / F.col("__size")), F.lit(k - 1)).cast("int")
    r = r.withColumn("__block", F.when(F.col("__size") > 0, block))
    bounds = r.groupBy("__block").agg(F.min(era).alias("__lo"), F.max(era).alias("__hi"))
    # The k block bounds travel as one array on every era row and are exploded there.
    blocks = bounds.where(F.col("__block").isNotNull()).agg(F.collect_list(
        F.struct(F.col("__block").alias("fold"), "__lo", "__hi")).alias("__blocks"))
    j = with_scalars(r.select(era, "__block"), blocks).select(
        era, "__block", F.explode("__blocks").alias("__b")).select(era, "__block", "__b.*")
    role = (F.when(F.col("__block") == F.col("fold"), "test")
            .when((F.col(era) < F.col("__lo") - embargo) | (F.col(era) > F.col("__hi") + embargo), "train"))
    return j.select(F.col("fold").cast("int").alias("fold"), era, role.alias("role")).where(
        F.col("role").isNotNull())
