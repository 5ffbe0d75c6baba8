"""The text classifier: scores of every post, and small optimizer steps."""

from pyspark.sql import functions as F

from foldwise.plans import tweet_models as T


def test_classifier_scores_every_post_better_than_all_ones(spark, sf):
    out = T.tweet_text_classifier(spark, sf).join(T.posts(spark, sf).select("id", "target"), "id").cache()
    assert out.count() == T.posts(spark, sf).count() and out.where("score BETWEEN 0 AND 1").count() == out.count()
    f1 = lambda p: 2 * F.count_if((p == 1) & (F.col("target") == 1)) / (F.count_if(p == 1) + F.count_if(F.col("target") == 1))
    row = out.agg(f1(F.col("pred")).alias("ours"), f1(F.lit(1)).alias("ones")).first()
    assert row.ours > row.ones


def test_vectors_carry_no_notes_on_their_positions(spark, sf):
    rows = T.hashed_counts(T.model_rows(spark, sf))
    weights, model = T.fit_text_model(rows)
    assert model.numFeatures == 1 << 17
    assert T.text_vectors(weights, rows).schema["features"].metadata == {}
