"""Cross-validated text classifier for short posts with a tuned decision threshold.

Tokens and hashed term counts need no fitting, so they are made once.  The text model
(inverse document frequency and logistic regression of MLlib) is fitted per fold on the other
folds; the vocabulary is hashed, so no fitted dictionary grows with the corpus.  The
threshold is chosen on the pooled out-of-fold scores.
"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import clean_text
from foldwise.operators import metrics, splits
from foldwise.operators.joins import with_scalars
from foldwise.plans.categorical_models import fit_partitions
from foldwise.plans.tweets import model_input, posts
from foldwise.session import cut_lineage

K = 5


def hashed_counts(df: DataFrame, features: int = 1 << 16) -> DataFrame:
    """Hashed counts of lower-cased word tokens (``tf1``) and word pairs (``tf2``) of ``input``."""
    tok = RegexTokenizer(inputCol="input", outputCol="words", pattern="[^\\w#@']+", toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf1 = HashingTF(inputCol="words", outputCol="tf1", numFeatures=features)
    tf2 = HashingTF(inputCol="pairs", outputCol="tf2", numFeatures=features)
    return PipelineModel(stages=[tok, pairs, tf1, tf2]).transform(df).drop("input", "words", "pairs")


def text_vectors(weights: PipelineModel, df: DataFrame) -> DataFrame:
    """Weighted counts as ``features``, without the assembler's notes on each of their many
    positions: those would be sent along with every task of every optimizer step."""
    return weights.transform(df).withColumn("features", F.col("features").alias("features", metadata={}))


def fit_text_model(train: DataFrame, reg: float = 0.01) -> tuple[PipelineModel, LogisticRegressionModel]:
    """Weights of hashed counts by IDF, and an L2-regularized logistic regression on them."""
    idf1 = IDF(inputCol="tf1", outputCol="idf1", minDocFreq=2)
    idf2 = IDF(inputCol="tf2", outputCol="idf2", minDocFreq=2)
    asm = VectorAssembler(inputCols=["idf1", "idf2"], outputCol="features")
    weights = Pipeline(stages=[idf1, idf2, asm]).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=30)
    return weights, lr.fit(cut_lineage(text_vectors(weights, train).select("features", "label")))


def model_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Cleaned model inputs with five folds stratified by target."""
    t = posts(spark, data_dir).withColumn("text", clean_text(F.col("text")))
    t = t.select("id", "target", F.col("target").cast("double").alias("label"), model_input().alias("input"))
    return cut_lineage(splits.stratified_kfold(t, "id", ["target"], K, seed))


def oof_text_scores(df: DataFrame) -> DataFrame:
    """Out-of-fold probability of every post from a model fitted on the other folds."""
    df, outs = cut_lineage(hashed_counts(fit_partitions(df))), []
    for k in range(K):
        weights, model = fit_text_model(df.where(F.col("fold") != k))
        outs.append(model.transform(text_vectors(weights, df.where(F.col("fold") == k))).select(
            "id", "fold", "target", vector_to_array("probability")[1].alias("score")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


def with_threshold(scores: DataFrame) -> DataFrame:
    """Attach the best-F1 threshold of the pooled scores and the prediction score > t."""
    best = metrics.best_f1_threshold(scores, "target", "score").select("threshold")
    s = with_scalars(scores, best)
    return s.withColumn("pred", (F.col("score") > F.col("threshold")).cast("tinyint"))


def tweet_text_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold disaster score and thresholded label of every post."""
    scores = cut_lineage(oof_text_scores(model_rows(spark, data_dir)))
    return with_threshold(scores).select("id", F.col("fold").cast("int"), "score", "pred")


def write_text_predictions(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write one prediction per input id as CSV (count checked against the input) and
    return the chosen threshold with per-fold F1 (fold -1 is all rows)."""
    scores = cut_lineage(oof_text_scores(model_rows(spark, data_dir)))
    pred = cut_lineage(with_threshold(scores))
    ids = posts(spark, data_dir).select("id")
    sub = ids.join(pred.select("id", F.col("pred").alias("target")), "id", "left")
    n_in, n_out = ids.count(), sub.where(F.col("target").isNotNull()).count()
    if n_in != n_out:
        raise ValueError(f"{n_in} posts but {n_out} predictions")
    sub.coalesce(1).write.mode("overwrite").option("header", True).csv(os.path.join(out_dir, "predictions"))
    tp = F.count_if((F.col("pred") == 1) & (F.col("target") == 1))
    fp = F.count_if((F.col("pred") == 1) & (F.col("target") != 1))
    fn = F.count_if((F.col("pred") != 1) & (F.col("target") == 1))
    f1 = F.try_divide(2.0 * tp, 2 * tp + fp + fn)
    per = pred.groupBy("fold", "threshold").agg(f1.alias("f1"))
    pooled = pred.groupBy("threshold").agg(f1.alias("f1")).withColumn("fold", F.lit(-1))
    return per.unionByName(pooled)
