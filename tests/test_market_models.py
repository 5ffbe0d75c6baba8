"""Linear Shapley attributions add up to the model's prediction."""

from pyspark.sql import functions as F

from foldwise.operators.joins import with_scalars
from foldwise.plans import market_models as M
from foldwise.plans.market import FEATURES, panel


def test_shapley_values_sum_to_prediction(spark, sf):
    train, test = M.split_by_median_era(panel(spark, sf))
    model = M.linear_model(FEATURES).fit(train)
    lr = model.stages[-1]
    means = train.agg(*[F.avg(c).alias(f"__mean_{c}") for c in FEATURES])
    phi = M.shapley_values(model.transform(test), FEATURES, lr.coefficients.toArray(), means)
    base = float(lr.intercept) + sum(float(w) * m for w, m in zip(
        lr.coefficients.toArray(), train.agg(*[F.avg(c) for c in FEATURES]).first()))
    total = sum(F.col(f"phi_{c}") for c in FEATURES) + F.lit(base)
    assert phi.where(F.abs(total - F.col("prediction")) > 1e-6).count() == 0


def test_partial_dependence_has_every_point(spark, sf):
    out = M.partial_dependence(spark, sf, points=30)
    rows = out.collect()
    assert sorted(r["point"] for r in rows) == list(range(30))
    assert len({r["n_rows"] for r in rows}) == 1


def test_scores_from_moments_match_fitted_models(spark, sf):
    df = panel(spark, sf).withColumn("__block", (F.col("time_id") % 3).cast("int")).cache()
    some = FEATURES[2:7]
    scored = None
    for f in range(3):
        part = M.linear_model(some).fit(df.where(F.col("__block") != f)).transform(df.where(F.col("__block") == f))
        scored = part if scored is None else scored.unionByName(part)
    per = scored.groupBy("time_id").agg(M.guarded_pearson("prediction", "target").alias("c"))
    eras = M.era_moments(df, [*FEATURES, "target"])
    ours = M.era_cv_score(eras, M.block_moments(eras, 3), [3, 4, 5, 6, 7])
    assert abs(ours - per.agg(F.avg("c")).first()[0]) < 1e-6
