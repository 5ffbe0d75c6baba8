"""Online scoring of the market panel: each arriving era is featurized from its own
rows and scored by models fitted on history; history grows by appended eras.

Arrivals are Parquet files, one era per file (e.g. one ``time_id=<era>`` folder
each).  A micro-batch takes whole files (``maxFilesPerTrigger``), so an era never
spans two batches, which is what makes its era means correct; era means are
grouped by era inside the batch, so a batch holding several eras scores each from
its own rows, exactly as one era per batch would.  Each batch is written to a folder named by its
batch id with overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it, and the checkpoint folder lets a stopped query
resume after the last committed batch.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions.numeric import guarded_pearson
from foldwise.plans.market import ERA, FEATURES, STAT_COLS, _regressor, era_means, market_features, row_statistics
from foldwise.session import cut_lineage

ONLINE_FEATURES = [*FEATURES, *STAT_COLS, *[f"era_mean_{c}" for c in FEATURES]]


def fit_history(history: DataFrame, features=ONLINE_FEATURES) -> PipelineModel:
    """Fit the linear model on history rows featurized era by era."""
    return _regressor(list(features))().fit(cut_lineage(market_features(history)))


def score_batch(batch: DataFrame, model: PipelineModel) -> DataFrame:
    """Features of one batch from that batch alone, then the model's prediction."""
    feats = era_means(row_statistics(batch))
    return model.transform(feats).select("row_id", F.col(ERA).cast("int").alias(ERA),
                                         F.col("prediction").alias("pred"))


def start_era_scoring(spark: SparkSession, arrivals_dir: str, schema, model: PipelineModel,
                      out_dir: str, checkpoint_dir: str, available_now: bool = True, eras_per_batch: int = 1):
    """Start the stream: ``eras_per_batch`` arrival files (whole eras) per batch,
    scored and written idempotently under ``out_dir/batch=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        score_batch(batch, model).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", eras_per_batch)
              .parquet(arrivals_dir))
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def online_scores(spark: SparkSession, history: DataFrame, arrivals_dir: str, out_dir: str,
                  checkpoint_dir: str, eras_per_batch: int = 1) -> DataFrame:
    """Fit on history, score every arrived era once, and return all scored rows."""
    model = fit_history(history)
    schema = spark.read.parquet(arrivals_dir).schema
    q = start_era_scoring(spark, arrivals_dir, schema, model, out_dir, checkpoint_dir,
                          eras_per_batch=eras_per_batch)
    q.awaitTermination()
    return spark.read.parquet(out_dir).select("row_id", ERA, "pred")


def refresh(history_dir: str, arrivals: DataFrame, top: int = 10, min_rows: int = 2
            ) -> tuple[DataFrame, PipelineModel]:
    """Append arrived eras to the history table, reselect features by per-era
    correlation over the grown history, and refit.

    Appending is keyed by era: eras already in history are not appended again, so a
    repeated refresh with the same arrivals leaves history unchanged.  Returns the
    selected features (feature, score, rank) and the refitted model.
    """
    spark = arrivals.sparkSession
    history = spark.read.parquet(history_dir)
    new = cut_lineage(arrivals.join(history.select(ERA).distinct(), ERA, "left_anti"))
    new.write.mode("append").parquet(history_dir)
    grown = spark.read.parquet(history_dir)
    chosen = select_panel_features(grown, top, min_rows=min_rows)
    feats = [r["feature"] for r in chosen.collect()]
    model = fit_history(grown, [*feats, *STAT_COLS, *[f"era_mean_{c}" for c in feats]])
    return chosen, model


def select_panel_features(panel: DataFrame, top: int = 10, last: int = 1000, min_rows: int = 31) -> DataFrame:
    """Top features by absolute mean per-era correlation over the latest eras."""
    eras = panel.groupBy(ERA).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > min_rows)
    latest = eras.withColumn("__k", F.row_number().over(Window.orderBy(F.col(ERA).desc()))).where(
        F.col("__k") <= last).select(ERA)
    per = panel.join(latest, ERA).groupBy(ERA).agg(*[guarded_pearson(c, "target").alias(c) for c in FEATURES])
    scores = per.unpivot([ERA], FEATURES, "feature", "corr").groupBy("feature").agg(
        F.abs(F.avg("corr")).alias("score"))
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)

