"""Scores of unlabelled rows from models that also learn from their own first guesses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators.boosting import fit_boosted
from foldwise.operators.encoders import target_encode_all, target_encode_oof
from foldwise.operators.networks import fit_networks
from foldwise.operators.splits import stratified_kfold
from foldwise.plans.categorical import rows
from foldwise.plans.categorical_models import CATEGORICAL, NUMERIC, stateless_codes
from foldwise.session import cut_lineage

CODES = [f"te_{c}" for c in CATEGORICAL]
FEATURES = [*NUMERIC, *CODES]


def pseudo_label_ensemble(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probabilities of ``target = 1`` for the rows whose id leaves 4 when divided by 5.

    Their targets count as unknown and reach no encoder or model.  Trees fitted on the other rows
    give ``p_first``; then trees and networks learn from all rows, with ``p_first`` as soft label
    of the unknown ones, in five folds stratified by label.  ``out_dir`` takes the scores as CSV
    and the cross entropy of the known rows per fold.
    """
    df = stateless_codes(rows(spark, data_dir)).withColumn("known", F.pmod("id", F.lit(5)) != 4)
    label = F.when(F.col("known"), F.col("target").cast("double"))
    df = df.select("id", "known", label.alias("label"), *NUMERIC, *CATEGORICAL)
    labelled = cut_lineage(stratified_kfold(df.where("known"), "id", ["label"], 5, seed=3))
    hidden = target_encode_all(labelled, df.where("NOT known"), CATEGORICAL, "label", 50, 5)
    coded = target_encode_oof(labelled, CATEGORICAL, "label", "fold", 50, 5, "te_")
    coded, hidden = cut_lineage(coded.select("id", "label", *FEATURES)), cut_lineage(hidden.select("id", *FEATURES))

    share = F.array(1 - F.col("label"), F.col("label"))
    first = fit_boosted(coded, FEATURES, share, 2, rounds=15, depth=3)
    hidden = cut_lineage(hidden.withColumn("p_first", first.score()[1]))
    both = coded.unionByName(hidden.withColumnRenamed("p_first", "label"))
    both = cut_lineage(stratified_kfold(both.withColumn("side", F.col("label") >= 0.5), "id", ["side"], 5, seed=4))
    trees = fit_boosted(both, FEATURES, share, 2, "fold", range(5), rounds=20, patience=3, depth=3)
    scored = hidden.withColumns({"p_boosted": trees.score()[1], "p_neural": fit_networks(both, FEATURES, "label", "fold", range(5))})
    out = cut_lineage(scored.select("id", "p_first", "p_boosted", "p_neural")).withColumn(
        "p_final", (F.col("p_boosted") + F.col("p_neural")) / 2)
    if out_dir:
        out.write.mode("overwrite").option("header", True).csv(f"{out_dir}/scores")
        spark.createDataFrame([(k, float(min(s[k] for s in trees.scores))) for k in range(5)], "fold int, cross_entropy double").write.mode(
            "overwrite").parquet(f"{out_dir}/folds")
    return out
