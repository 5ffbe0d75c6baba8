"""Ion-channel recordings that drift: straightening the signal and counting open channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.operators import windows
from foldwise.operators.boosting import Boosted, fit_boosted
from foldwise.operators.drift import level_histogram, remove_drift
from foldwise.operators.ranks import ordinal_rank
from foldwise.sources.tables import distinct_on, load

CHANNELS = 11
FEATURES = ["corrected", "lag_1", "lag_2", "lead_1", "lead_2", "near", "wide", "signal_group"]


def signal_drift_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recording of ``channel_signal`` without its slow drift.

    A recording starts without drift, so its first 5,000 samples are the clean stretch that the
    later windows are matched with.
    """
    df = distinct_on(load(spark, data_dir, "channel_signal"), ["series_id", "time"])
    first = df.withColumn("at_", F.row_number().over(Window.partitionBy("series_id").orderBy("time"))).where("at_ <= 5000")
    out = remove_drift(df, ["series_id"], "time", "signal", level_histogram(first, ["series_id"], "signal"))
    return out.select("series_id", "time", "signal", "open_channels", "drift", "corrected")


def straightened(spark: SparkSession, data_dir: str) -> DataFrame:
    """All samples of ``recording_signal``; drifting recordings are matched with the clean ones of their group."""
    about = load(spark, data_dir, "recordings").dropDuplicates(["recording_id"])
    df = distinct_on(load(spark, data_dir, "recording_signal"), ["recording_id", "time"]).join(about, "recording_id", "left")
    clean = level_histogram(df.where("NOT drifted"), ["signal_group"], "signal")
    clean = about.where("drifted").join(clean, "signal_group").select("recording_id", "bin", "share")
    return remove_drift(df, ["recording_id"], "time", "signal", clean)


def deal_blocks(df: DataFrame, key: str, order: str, rows: int = 4000, folds: int = 5) -> DataFrame:
    """Cut each series into blocks of ``rows`` in order and deal whole blocks to ``folds``, largest first."""
    at = F.row_number().over(Window.partitionBy(key).orderBy(order)) - 1
    df = df.withColumn("block_", F.floor(at / rows))
    blocks = df.groupBy(key, "block_").agg((-F.count(F.lit(1))).alias("less_"))
    blocks = ordinal_rank(blocks, [], ["less_", key, "block_"], "rank_")
    blocks = blocks.select(key, "block_", ((F.col("rank_") - 1) % folds).cast("int").alias("fold"))
    return df.join(blocks, [key, "block_"]).drop("block_")


def fit_channels(df: DataFrame) -> Boosted:
    """One classifier of open channels per fold; a row weighs one over the rows of its class."""
    sizes = df.groupBy("open_channels").agg((1 / F.count(F.lit(1))).alias("weight_"))
    known = F.transform(F.sequence(F.lit(0), F.lit(CHANNELS - 1)), lambda k: (k == F.col("open_channels")).cast("double"))
    return fit_boosted(df.join(F.broadcast(sizes), "open_channels"), FEATURES, known, CHANNELS, "fold", range(5),
                       F.col("weight_"), rounds=30, patience=2, gain=0.02, rate=0.6, by_f1=True)


def signal_channel_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Open channels at every sample, each scored by a model that did not see its block.

    ``model_dir`` takes the fold models and, under ``scores``, the macro F1 of each fold.
    """
    df = deal_blocks(straightened(spark, data_dir), "recording_id", "time")
    df = windows.lag_lead(df, ["recording_id"], ["time"], ["corrected"], [-1, -2, 1, 2])
    df = windows.rolling_centered(df, ["recording_id"], ["time"], "corrected", 5, "near")
    df = windows.rolling_centered(df, ["recording_id"], ["time"], "corrected", 101, "wide")
    model = fit_channels(df)
    if model_dir:
        model.save(spark, f"{model_dir}/model")
        f1 = [1 - min(s[m] for s in model.scores) for m in range(5)]
        spark.createDataFrame([*((str(i), x) for i, x in enumerate(f1)), ("mean", sum(f1) / 5)], "fold string, macro_f1 double").write.mode(
            "overwrite").parquet(f"{model_dir}/scores")
    scored = df.withColumn("probs", model.score("fold"))
    pred = F.array_position("probs", F.array_max("probs")).cast("int") - 1
    return scored.select("recording_id", "time", "open_channels", "fold", "probs", pred.alias("pred"))
