"""Aggregations: exact quantiles and medians at scale, long-form profiles,
histograms, correlations and group-relative features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.ranks import running_totals


def value_counts_cumulative(df: DataFrame, col: str, groups: Sequence[str] = ()) -> DataFrame:
    """Distinct non-null values with their count and the running count up to and
    including each value, per group.  Hot values collapse to one row before any
    ordering, and the running count is bucketed (``running_totals``)."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(*groups, col)
              .agg(F.count(F.lit(1)).alias("__cnt")))
    return running_totals(counts, list(groups), [col], {"__cum": F.col("__cnt")})


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float], name: str = "quantiles",
                    discrete: bool = False) -> DataFrame:
    """One row holding the exact quantiles of ``col`` at ``probs`` as an array.

    Linear interpolation between order statistics (position ``(n - 1) q``), or with
    ``discrete`` the lower order statistic at position ``ceil(n q) - 1`` (the lower
    middle value for the median).  Values are counted per distinct value and located
    by running counts, so no task ever holds the whole column.
    """
    cum = value_counts_cumulative(df, col)
    n = cum.agg(F.sum("__cnt").alias("__n"))
    targets = []
    for i, q in enumerate(probs):
        targets.append(F.struct(F.lit(i).alias("i"), F.lit(float(q)).alias("q")))
    wanted = n.select("__n", F.explode(F.array(*targets)).alias("t"))
    if discrete:
        pos = F.greatest(F.ceil(F.col("__n") * F.col("t.q")) - 1, F.lit(0))
        wanted = wanted.select("t.i", "t.q", pos.alias("lo"), pos.alias("hi"))
    else:
        h = (F.col("__n") - 1) * F.col("t.q")
        wanted = wanted.select("t.i", "t.q", h.alias("h"), F.floor(h).alias("lo"),
                               F.ceil(h).alias("hi"))
    # Each target index is a value whose cumulative range [cum - cnt, cum) contains it;
    # the target table has len(probs) rows and is broadcast.
    pts = F.broadcast(wanted.select("i", "lo").unionByName(wanted.select("i", F.col("hi").alias("lo")))
                      .distinct())
    hit = cum.join(pts, (F.col("lo") >= F.col("__cum") - F.col("__cnt")) & (F.col("lo") < F.col("__cum")))
    vals = hit.select("i", F.col("lo").alias("idx"), F.col(col).cast("double").alias("v"))
    lo_v = vals.withColumnRenamed("idx", "lo").withColumnRenamed("v", "v_lo")
    hi_v = vals.withColumnRenamed("idx", "hi").withColumnRenamed("v", "v_hi")
    res = F.broadcast(wanted).join(lo_v, ["i", "lo"]).join(hi_v, ["i", "hi"])
    if discrete:
        val = F.col("v_lo")
    else:
        val = F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * (F.col("h") - F.col("lo"))
    return res.agg(F.transform(F.array_sort(F.collect_list(F.struct("i", val.alias("v")))),
                               lambda s: s["v"]).alias(name))


def lower_median(df: DataFrame, col: str, name: str = "median") -> DataFrame:
    """One row with the lower middle value of ``col`` (exact)."""
    return exact_quantiles(df, col, [0.5], "__q", discrete=True).select(F.col("__q")[0].alias(name))


def null_profile(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Share of missing values per group and column, in long form."""
    wide = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                 *[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols])
    return wide.unpivot([*keys, "n"], list(cols), "column", "null_share")


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (column, value) rows, values as strings, so many columns
    can share one aggregate instead of one distinct-count each."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    return df.select(*keep, F.expr(f"stack({len(cols)}, {pairs}) AS (column, value)"))


def long_numbers(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric ``cols`` into (column, value double) rows."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    return df.select(*keep, F.expr(f"stack({len(cols)}, {pairs}) AS (column, value)"))


def histogram(df: DataFrame, keys: Sequence[str], col: str, lo: float, hi: float, bins: int
              ) -> DataFrame:
    """Equal-width counts per group as shares of the group's rows; the last bin is
    closed, values outside [lo, hi] are uncounted."""
    width = (hi - lo) / bins
    x = F.col(col)
    b = F.when(x == hi, bins - 1).otherwise(F.floor((x - lo) / width)).cast("int")
    tagged = df.withColumn("bin", F.when((x >= lo) & (x <= hi), b))
    totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    counts = tagged.where(F.col("bin").isNotNull()).groupBy(*keys, "bin").agg(
        F.count(F.lit(1)).alias("count"))
    out = counts.join(totals, list(keys))
    return out.withColumn("share", F.col("count") / F.col("__n")).drop("__n")


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form.

    The Gramian is tree-aggregated by MLlib over complete rows; only the
    ``len(cols)`` square matrix reaches the driver.  A constant column gives null.
    """
    import math

    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    vec = VectorAssembler(inputCols=list(cols), outputCol="__v", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double") for c in cols]))
    m = Correlation.corr(vec, "__v", "pearson").first()[0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i != j:
                v = float(m[i, j])
                rows.append((a, b, None if math.isnan(v) else v))
    return df.sparkSession.createDataFrame(rows, "a string, b string, corr double")


def group_relative(df: DataFrame, keys: Sequence[str], col: str, prefix: str) -> DataFrame:
    """Ratio, difference and z-score of ``col`` against its group's mean and sample
    std.  The group statistics come from a partial aggregate joined back, so a group
    holding a large share of rows is reduced map-side, not sent to one task."""
    stats = df.groupBy(*keys).agg(F.avg(col).alias("__mean"), F.stddev_samp(col).alias("__std"))
    j = df.join(stats, list(keys), "left")
    x = F.col(col)
    return j.withColumns({
        f"{prefix}_ratio": F.try_divide(x, F.when(F.col("__mean") != 0, F.col("__mean"))),
        f"{prefix}_diff": x - F.col("__mean"),
        f"{prefix}_z": F.try_divide(x - F.col("__mean"), F.when(F.col("__std") != 0, F.col("__std"))),
    }).drop("__mean", "__std")


def count_by_value(df: DataFrame, col: str, out: str) -> DataFrame:
    """How many rows share the row's value of ``col``; null is a value of its own."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(out)).withColumnRenamed(col, "__v")
    return df.join(counts, df[col].eqNullSafe(counts["__v"]), "left").drop("__v")

