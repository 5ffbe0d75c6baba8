"""Ion-channel signal jobs: 10 kHz recordings keyed by ``series_id`` and ordered by
``time``.

Window features stay inside Spark windows per recording; recurrences (Kalman
smoothing, IIR filters) run per recording in Arrow-batched pandas functions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import aggregates, filters, metrics, windows
from foldwise.operators.joins import label_segments
from foldwise.operators.ranks import ordinal_rank
from foldwise.sources.tables import load

KEY = ["series_id"]
ORDER = "time"


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "channel_signal")


def signal_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, leads, gradient and centred rolling means of each recording's signal."""
    df = recordings(spark, data_dir)
    out = windows.lag_lead(df, KEY, [ORDER], ["signal"], [-1, -2, -3, 1, 2, 3])
    out = windows.gradient(out, KEY, [ORDER], "signal", "grad", 1)
    out = windows.rolling_centered(out, KEY, [ORDER], "signal", 15, "roll_c15")
    out = windows.rolling_centered(out, KEY, [ORDER], "signal", 50, "roll_c50")
    return out.select("series_id", "time", "signal", "open_channels", "lag_1", "lead_1", "lag_3",
                      "lead_3", "grad", "roll_c15", "roll_c50")


def write_signal_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    signal_feature_table(spark, data_dir).write.mode("overwrite").parquet(out_dir)


SIGNAL_FEATURE_TABLE_SQL = """
SELECT series_id, time, signal, open_channels,
  lag(signal, 1) OVER w AS lag_1, lead(signal, 1) OVER w AS lead_1,
  lag(signal, 3) OVER w AS lag_3, lead(signal, 3) OVER w AS lead_3,
  CASE WHEN lag(signal) OVER w IS NOT NULL AND lead(signal) OVER w IS NOT NULL
         THEN (lead(signal) OVER w - lag(signal) OVER w) / 2
       WHEN lead(signal) OVER w IS NOT NULL THEN lead(signal) OVER w - signal
       WHEN lag(signal) OVER w IS NOT NULL THEN signal - lag(signal) OVER w END AS grad,
  CASE WHEN count(signal) OVER (w ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) = 15
       THEN avg(signal) OVER (w ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) END AS roll_c15,
  CASE WHEN count(signal) OVER (w ROWS BETWEEN 25 PRECEDING AND 24 FOLLOWING) = 50
       THEN avg(signal) OVER (w ROWS BETWEEN 25 PRECEDING AND 24 FOLLOWING) END AS roll_c50
FROM channel_signal WINDOW w AS (PARTITION BY series_id ORDER BY time)
"""


def gaussian_weights(half: int, std: float) -> list[float]:
    """Weights exp(-k^2 / (2 std^2)) for offsets -half..half."""
    return [math.exp(-(k * k) / (2.0 * std * std)) for k in range(-half, half + 1)]


def signal_gaussian_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centred Gaussian-weighted mean (11 rows, std 2) and the signal's ratio to it."""
    df = recordings(spark, data_dir)
    out = windows.rolling_weighted(df, KEY, [ORDER], "signal", gaussian_weights(5, 2.0), "gauss")
    ratio = F.try_divide(F.col("signal"), F.when(F.col("gauss") != 0, F.col("gauss")))
    return out.select("series_id", "time", "gauss", ratio.alias("ratio"))


def _gauss_sql() -> str:
    ws = gaussian_weights(5, 2.0)
    total = sum(ws)
    terms, present = [], []
    for k, wt in zip(range(-5, 6), ws):
        v = "signal" if k == 0 else (f"lag(signal, {-k}) OVER w" if k < 0 else f"lead(signal, {k}) OVER w")
        terms.append(f"{wt!r} * {v}")
        present.append(f"CASE WHEN {v} IS NOT NULL THEN 1 ELSE 0 END")
    return f"""WITH g AS (SELECT series_id, time, signal, ({" + ".join(terms)}) / {total!r} AS s,
  ({" + ".join(present)}) AS n FROM channel_signal WINDOW w AS (PARTITION BY series_id ORDER BY time))
SELECT series_id, time, CASE WHEN n = 11 THEN s END AS gauss,
  CASE WHEN n = 11 AND s <> 0 THEN signal / s END AS ratio FROM g"""


SIGNAL_GAUSSIAN_ROLLING_SQL = _gauss_sql()


def signal_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histogram (64 bins over [-4, 12]) of each recording, as shares."""
    df = recordings(spark, data_dir)
    out = aggregates.histogram(df, KEY, "signal", -4.0, 12.0, 64)
    return out.select("series_id", "bin", "count", "share")


SIGNAL_HISTOGRAM_SQL = """
WITH b AS (SELECT series_id, CASE WHEN signal = 12 THEN 63 ELSE CAST(floor((signal + 4) / 0.25) AS INTEGER) END AS bin,
                  signal >= -4 AND signal <= 12 AS inside FROM channel_signal),
t AS (SELECT series_id, count(*) AS n FROM channel_signal GROUP BY series_id)
SELECT series_id, bin, count(*) AS count, count(*) / any_value(t.n) AS share
FROM b JOIN t USING (series_id) WHERE inside GROUP BY series_id, bin
"""


def stand_in_prediction():
    """Rounding classifier: round((signal + 2.73) / 1.23) half to even, clipped 0-10."""
    p = F.bround((F.col("signal") + 2.73) / 1.23, 0)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(10.0)).cast("int")


_PRED_EXPR = "CAST(least(greatest(round_even((signal + 2.73) / 1.23, 0), 0), 10) AS INTEGER)"


def channel_agreement_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true against predicted channels per recording."""
    df = recordings(spark, data_dir).withColumn("pred", stand_in_prediction())
    return df.groupBy("series_id", "open_channels", "pred").agg(F.count(F.lit(1)).alias("n"))


CHANNEL_AGREEMENT_TABLE_SQL = f"""
SELECT series_id, open_channels, {_PRED_EXPR} AS pred, count(*) AS n FROM channel_signal GROUP BY ALL
"""


def signal_multiclass_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, macro, weighted and micro F1 of the rounding classifier."""
    df = recordings(spark, data_dir).withColumn("pred", stand_in_prediction())
    return metrics.f_scores(df, "open_channels", "pred", "class").select("kind", "class", "f1", "support")


SIGNAL_MULTICLASS_F1_SQL = f"""
WITH r AS (SELECT CAST(open_channels AS INTEGER) AS y, {_PRED_EXPR} AS p FROM channel_signal),
c AS (SELECT y AS cls FROM r UNION SELECT p FROM r),
s AS (SELECT cls, (SELECT count(*) FROM r WHERE y = cls) AS support,
             (SELECT count(*) FROM r WHERE p = cls) AS pp,
             (SELECT count(*) FROM r WHERE y = cls AND p = cls) AS tp FROM c),
f AS (SELECT *, CASE WHEN support + pp > 0 THEN 2.0 * tp / (support + pp) ELSE 0 END AS f1 FROM s)
SELECT 'class' AS kind, cls AS class, f1, support FROM f
UNION ALL SELECT 'macro', NULL, avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted', NULL, sum(f1 * support) / sum(support), sum(support) FROM f
UNION ALL SELECT 'micro', NULL, 2.0 * sum(tp) / (sum(support) + sum(pp)), sum(support) FROM f
"""


def segment_ranges(spark: SparkSession, width: float = 0.5, n: int = 10) -> DataFrame:
    """Stand-in range table: segment s covers [width s, width (s + 1))."""
    return spark.createDataFrame([(s, width * s, width * (s + 1)) for s in range(n)],
                                 "segment int, lo double, hi double")


def signal_segment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row labelled by the half-open time range that contains it."""
    df = recordings(spark, data_dir).select("series_id", "time")
    return label_segments(df, "time", segment_ranges(spark)).select("series_id", "time", "segment")


SIGNAL_SEGMENT_LABELS_SQL = """
SELECT series_id, time, CASE WHEN time >= 0 AND time < 5 THEN CAST(floor(time / 0.5) AS INTEGER) END AS segment
FROM channel_signal
"""


def signal_sequence_chunks(spark: SparkSession, data_dir: str, n: int = 4000) -> DataFrame:
    """Each recording cut into arrays of 4000 signals with aligned channel targets."""
    df = recordings(spark, data_dir)
    return windows.sequence_chunks(df, KEY, ORDER, {"signal": "signals", "open_channels": "channels"}, n)


SIGNAL_SEQUENCE_CHUNKS_SQL = """
WITH r AS (SELECT *, CAST((row_number() OVER (PARTITION BY series_id ORDER BY time) - 1) // 4000 AS INTEGER) AS chunk
           FROM channel_signal)
SELECT series_id, chunk, CAST(count(*) AS INTEGER) AS length, list(signal ORDER BY time) AS signals,
       list(open_channels ORDER BY time) AS channels FROM r GROUP BY series_id, chunk
"""


def signal_group_kfold(spark: SparkSession, data_dir: str, block: int = 4000, k: int = 5) -> DataFrame:
    """Blocks of 4000 rows per recording dealt to folds, largest first, round-robin."""
    df = recordings(spark, data_dir).select("series_id", "time")
    from pyspark.sql import Window
    w = Window.partitionBy(*KEY).orderBy(ORDER)
    df = df.withColumn("block", ((F.row_number().over(w) - 1) / block).cast("int"))
    sizes = df.groupBy("series_id", "block").agg(F.count(F.lit(1)).alias("__n"))
    ranked = ordinal_rank(sizes.withColumn("__neg", -F.col("__n")), [], ["__neg", "series_id", "block"], "__r")
    dealt = ranked.select("series_id", "block", F.pmod(F.col("__r") - 1, F.lit(k)).cast("int").alias("fold"))
    return df.join(dealt, ["series_id", "block"]).select("series_id", "time", "block", "fold")


# ---------------------------------------------------------------- recurrences

def signal_kalman_smooth(spark: SparkSession, data_dir: str, q: float = 0.1, r: float = 0.0015
                         ) -> DataFrame:
    """Random-walk Kalman smoothing per recording and the signal's ratio to it."""
    df = recordings(spark, data_dir)
    out = filters.apply_per_series(df, KEY, ORDER, "signal",
                                   {"smooth": lambda x: filters.kalman_random_walk(x, q, r)},
                                   "series_id long, time double, smooth double")
    out = out.join(df.select("series_id", "time", "signal"), ["series_id", "time"])
    ratio = F.try_divide(F.col("signal"), F.when(F.col("smooth") != 0, F.col("smooth")))
    return out.select("series_id", "time", "smooth", ratio.alias("ratio"))


LOWPASS_CUTOFFS = [10 ** -2, 10 ** -1.15, 10 ** -0.3]


def signal_lowpass(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-order low-pass at three cutoffs, causal and zero-phase, per recording."""
    df = recordings(spark, data_dir)
    outputs, schema = {}, ["series_id long", "time double"]
    for i, wn in enumerate(LOWPASS_CUTOFFS):
        b, a = filters.butter_lowpass_1(wn)
        outputs[f"lp_causal_{i}"] = lambda x, b=b, a=a: filters.iir_filter(b, a, x)
        outputs[f"lp_zero_{i}"] = lambda x, b=b, a=a: filters.zero_phase(b, a, x)
        schema += [f"lp_causal_{i} double", f"lp_zero_{i} double"]
    return filters.apply_per_series(df, KEY, ORDER, "signal", outputs, ", ".join(schema))


def signal_notch_filter(spark: SparkSession, data_dir: str, f0: float = 50.0, q: float = 100.0,
                        fs: float = 10000.0) -> DataFrame:
    """Zero-phase removal of 50 Hz hum from each 10 kHz recording."""
    df = recordings(spark, data_dir)
    b, a = filters.notch(f0, q, fs)
    return filters.apply_per_series(df, KEY, ORDER, "signal",
                                    {"clean": lambda x: filters.zero_phase(b, a, x)},
                                    "series_id long, time double, clean double")


JOBS = [
    "signal_feature_table",
    "signal_gaussian_rolling",
    "signal_histogram",
    "channel_agreement_table",
    "signal_multiclass_f1",
    "signal_segment_labels",
    "signal_sequence_chunks",
    "signal_group_kfold",
    "signal_kalman_smooth",
    "signal_lowpass",
    "signal_notch_filter",
]
