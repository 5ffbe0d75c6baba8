"""Properties of the market jobs that have no single right answer in SQL."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from foldwise.plans import market


def test_neutralized_scores_are_orthogonal_to_exposures(spark, sf):
    out = market.neutralize_by_era(spark, sf).join(
        market.panel(spark, sf).select("row_id", "f_1", "f_2"), "row_id").toPandas()
    out = out.dropna()
    for _, g in out.groupby("time_id"):
        if len(g) >= 4:
            x = g[["f_1", "f_2"]].to_numpy(float)
            assert np.abs(x.T @ g["neutral"].to_numpy()).max() < 1e-6 * len(g) * 10


def test_knn_matches_brute_force(spark, sf):
    got = market.panel_knn_regress(spark, sf).toPandas().set_index("row_id")
    p = market.panel(spark, sf).toPandas()
    med = p["time_id"].median()
    cols = ["f_0", "f_1", "f_2", "f_3"]
    for _, row in p[p["time_id"] >= med].head(40).iterrows():
        train = p[(p["time_id"] < med) & (p["investment_id"] == row["investment_id"])].sort_values("row_id")
        d = ((train[cols].to_numpy(float) - row[cols].to_numpy(float)) ** 2).sum(axis=1)
        idx = np.argsort(d, kind="stable")[:10]
        expect = train["target"].to_numpy(float)[idx].mean() if len(train) else None
        r = got.loc[row["row_id"]]
        assert r["n_neighbors"] == min(10, len(train))
        if expect is None:
            assert pd.isna(r["pred"])
        else:
            assert abs(r["pred"] - expect) < 1e-9


def test_pca_scores_match_numpy(spark, sf):
    p = market.panel(spark, sf).toPandas()
    got = market.panel_pca_features(spark, sf).toPandas().set_index("row_id")
    x = p[market.FEATURES].to_numpy(float)
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    vals, vecs = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    k = int(np.searchsorted(np.cumsum(vals) / vals.sum(), 0.95 - 1e-12) + 1)
    for c in range(k):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] *= -1
    expect = z @ vecs[:, :k]
    mine = np.array([got.loc[r]["scores"] for r in p["row_id"]])
    assert mine.shape == expect.shape and np.allclose(mine, expect, atol=1e-6)


def test_embargo_cv_beats_nothing_and_never_sees_its_test_eras(spark, sf):
    pred = market.market_embargo_cv_model(spark, sf)
    folds = market.embargo_folds(spark, sf)
    test = folds.where(F.col("role") == "test").select("fold", "time_id")
    assert pred.join(test, ["fold", "time_id"], "left_anti").count() == 0
    assert pred.count() == test.join(market.panel(spark, sf), "time_id").count()
