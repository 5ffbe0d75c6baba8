"""Blending jobs: combine several models' predictions into one.

The energy blends take four naive hourly forecasters of each meter series as their
models (the reading one hour, one day and one week earlier, and the trailing
24-hour mean), so they run over every reading of the given tables.  The class vote
takes three softmax heads cut from each embedding.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import arrays
from foldwise.functions.numeric import guarded_pearson
from foldwise.operators.vectors import valid_vectors
from foldwise.plans.energy import SERIES, clean_readings, hour_of_year, readings
from foldwise.sources.tables import load

MODELS = ["prev_hour", "prev_day", "prev_week", "trailing_day"]


# ---------------------------------------------------------------- class vote

def soft_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum three softmax heads of each embedding (first, middle and last ten
    elements) and vote for the first class of largest total."""
    e = valid_vectors(load(spark, data_dir, "embeddings"), "embedding", None, common_length=False)
    d = F.transform("embedding", lambda x: x.cast("double"))
    n = F.size("embedding")
    heads = [arrays.softmax(F.slice(d, 1, 10)), arrays.softmax(F.slice(d, 28, 10)),
             arrays.softmax(F.slice(d, n - 9, 10))]
    summed = heads[0]
    for h in heads[1:]:
        summed = arrays.zip_add(summed, h)
    return e.select("vec_id", summed.alias("summed")).select(
        "vec_id", first_argmax(F.col("summed")).alias("vote"), "summed")


def first_argmax(a) -> "F.Column":
    """Zero-based position of the first largest element."""
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def _softmax_sql(x: str) -> str:
    return (f"list_transform({x}, lambda v: exp(v - list_max({x})) / "
            f"list_sum(list_transform({x}, lambda u: exp(u - list_max({x})))))")


SOFT_VOTE_SQL = f"""
WITH v AS (SELECT vec_id, list_transform(embedding, lambda x: CAST(x AS DOUBLE)) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0),
h AS (SELECT vec_id, {_softmax_sql('e[1:10]')} AS a, {_softmax_sql('e[28:37]')} AS b,
             {_softmax_sql('e[len(e) - 9:len(e)]')} AS c FROM v),
s AS (SELECT vec_id, list_transform(list_zip(a, b, c), lambda z: z[1] + z[2] + z[3]) AS summed FROM h)
SELECT vec_id, CAST(list_position(summed, list_max(summed)) - 1 AS INTEGER) AS vote, summed FROM s
"""


# ---------------------------------------------------------------- energy forecasts

def naive_forecasts(r: DataFrame) -> DataFrame:
    """Four naive forecasts of each reading from its own series' history.

    All four share one window partitioning (series, hour): exact-offset range frames
    give the readings one hour, one day and one week earlier (null when that hour is
    missing), and a 24-hour range frame ending the hour before gives the trailing mean.
    """
    h = r.withColumn("__h", hour_of_year())
    w = Window.partitionBy(*SERIES).orderBy("__h")

    def at(offset: int):
        return F.max("meter_reading").over(w.rangeBetween(-offset, -offset))

    return h.withColumns({
        "prev_hour": at(1), "prev_day": at(24), "prev_week": at(168),
        "trailing_day": F.avg("meter_reading").over(w.rangeBetween(-24, -1)),
    }).drop("__h")


def forecast_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their site and the four naive forecasts."""
    b = load(spark, data_dir, "buildings").select("building_id", "site_id")
    return naive_forecasts(clean_readings(readings(spark, data_dir))).join(b, "building_id")


def low_correlation_weights(df: DataFrame, keys, models, floor: float = 0.7) -> DataFrame:
    """Per group, a weight per model from the correlations of model pairs.

    Pairs whose log-space correlation lies in [floor, 1) are sorted ascending; pair n
    of m (from 0) gets weight (m - n) / m, so the least correlated pairs count most,
    and each model receives half of every pair weight it takes part in, normalized
    to sum 1.  A group with no such pair weights all models equally.  One grouped
    aggregate computes all pair correlations; the result has one row per group.
    """
    pairs = list(itertools.combinations(models, 2))
    logs = {m: F.log1p(F.col(m)) for m in models}
    corr = df.groupBy(*keys).agg(*[
        guarded_pearson(logs[a], logs[b]).alias(f"__c{i}") for i, (a, b) in enumerate(pairs)])
    long = corr.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(f"__c{i}").alias("corr")) for i in range(len(pairs))]))
        .alias("__p")).select(*keys, "__p.pair", "__p.corr")
    kept = long.where((F.col("corr") >= floor) & (F.col("corr") < 1))
    w = Window.partitionBy(*keys).orderBy("corr", "pair")
    m = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    kept = kept.withColumn("__w", (m - (F.row_number().over(w) - 1)) / m)
    per_model = []
    for name in models:
        ids = [i for i, p in enumerate(pairs) if name in p]
        per_model.append(F.sum(F.when(F.col("pair").isin(ids), F.col("__w") / 2).otherwise(0.0)).alias(name))
    sums = kept.groupBy(*keys).agg(*per_model)
    total = sum(F.col(name) for name in models)
    groups = df.select(*keys).distinct().join(sums, list(keys), "left")
    return groups.select(*keys, *[
        F.when(total > 0, F.col(name) / total).otherwise(F.lit(1.0 / len(models))).alias(f"w_{name}")
        for name in models])


def blend_with_weights(df: DataFrame, keys, models, weights: DataFrame) -> DataFrame:
    """expm1 of the weighted mean of log1p forecasts; weights renormalized over the
    models present on each row."""
    j = df.join(weights, list(keys), "left")
    num = sum(F.coalesce(F.col(f"w_{m}") * F.log1p(F.col(m)), F.lit(0.0)) for m in models)
    den = sum(F.when(F.col(m).isNotNull(), F.col(f"w_{m}")).otherwise(0.0) for m in models)
    return j.withColumn("blend", F.when(den > 0, F.expm1(num / den)))


def energy_blend_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site blend of the naive forecasts, weighting weakly correlated pairs more.

    The weight table has one row per site; adaptive execution broadcasts it once its
    measured size is under the broadcast threshold and sort-merges otherwise."""
    t = forecast_table(spark, data_dir)
    weights = low_correlation_weights(t, ["site_id"], MODELS)
    out = blend_with_weights(t, ["site_id"], MODELS, weights)
    return out.select("site_id", "building_id", "meter", "timestamp", "meter_reading", *MODELS,
                      *[f"w_{m}" for m in MODELS], "blend")


# ---------------------------------------------------------------- weight search

def weight_grid(n_models: int, step: float = 0.1,
                totals: tuple[float, ...] = (0.94, 0.96, 0.98, 1.0, 1.02)) -> list[tuple]:
    """Every split of 1 among the models in steps of ``step``, scaled to each of ``totals``."""
    k = round(1 / step)
    splits = [c for c in itertools.product(range(k + 1), repeat=n_models) if sum(c) == k]
    return [tuple(round(x * total / k, 10) for x in c) for total in totals for c in splits]


def _partial_sse(models, grid: np.ndarray, y: str, chunk: int = 4096):
    def run(batches):
        sse = np.zeros(len(grid))
        n = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            p = pdf[models].to_numpy(dtype=float)
            ly = np.log1p(pdf[y].to_numpy(dtype=float))
            for s in range(0, len(p), chunk):
                pred = np.maximum(p[s:s + chunk] @ grid.T, 0.0)
                sse += ((np.log1p(pred) - ly[s:s + chunk, None]) ** 2).sum(axis=0)
            n += len(pdf)
        yield pd.DataFrame({"combo": np.arange(len(grid)), "sse": sse, "n": np.full(len(grid), n)})
    return run


def search_blend_weights(df: DataFrame, models, y: str, grid: list[tuple]) -> DataFrame:
    """RMSLE of every grid weight vector against ``y``.

    Each task evaluates all candidates on its rows at once (a rows x candidates
    matrix product in NumPy) and emits one partial sum of squared log errors per
    candidate; the partials are then summed by candidate.  Work grows with the rows,
    the shuffle only with partitions x candidates.
    """
    g = np.array(grid, dtype=float)
    rows = df.select(*models, y).dropna()
    part = rows.mapInPandas(_partial_sse(list(models), g, y), "combo long, sse double, n long")
    tot = part.groupBy("combo").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"))
    spark = df.sparkSession
    cand = spark.createDataFrame([(i, *map(float, c)) for i, c in enumerate(grid)],
                                 ["combo", *[f"w_{m}" for m in models]])
    out = tot.join(F.broadcast(cand), "combo").withColumn("rmsle", F.sqrt(F.col("sse") / F.col("n")))
    return out.withColumn("rank", F.row_number().over(Window.orderBy("rmsle", "combo")))


def blend_weight_search(spark: SparkSession, data_dir: str, step: float = 0.1) -> DataFrame:
    """Blend weights of the naive forecasts, summing to about one, ranked by RMSLE."""
    t = forecast_table(spark, data_dir)
    grid = weight_grid(len(MODELS), step)
    out = search_blend_weights(t, MODELS, "meter_reading", grid)
    return out.select("rank", *[f"w_{m}" for m in MODELS], "rmsle", "n")
