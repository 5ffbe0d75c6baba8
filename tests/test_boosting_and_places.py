"""Boosted trees, drift removal, places on the globe, and the jobs built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldwise.operators.drift import level_histogram, match_shifts, remove_drift
from foldwise.plans.recordings import deal_blocks, signal_channel_classifier, signal_drift_removal


@pytest.fixture(scope="module")
def rings(spark):
    """Three classes by distance from the origin; a tenth of one column is null."""
    rng = np.random.default_rng(0)
    a, b = rng.uniform(-1, 1, (2, 1500))
    c = np.digitize(a**2 + b**2, [0.3, 0.8])
    rows = pd.DataFrame({"id": range(1500), "a": a, "b": np.where(np.arange(1500) % 10 == 3, np.nan, b), "c": c, "fold": np.arange(1500) % 3})
    return spark.createDataFrame(rows)


def shares(classes):
    return F.transform(F.sequence(F.lit(0), F.lit(classes - 1)), lambda k: (k == F.col("c")).cast("double"))


def signal(n=20_000, seed=0):
    rng = np.random.default_rng(seed)
    return rng.integers(0, 3, n) * 1.2 + rng.normal(0, 0.2, n)


def test_added_drift_is_recovered(spark):
    t = np.arange(20_000)
    hump = 1.3 * np.sin(np.pi * t / 20_000)
    parts = [pd.DataFrame({"id": i, "t": t, "x": signal(seed=i) + add}) for i, add in enumerate([0 * hump, hump, -hump])]
    df = spark.createDataFrame(pd.concat(parts))
    clean = level_histogram(df.where("id = 0"), [], "x").crossJoin(spark.createDataFrame([(1,), (2,)], "id long"))
    out = remove_drift(df, ["id"], "t", "x", clean).toPandas().sort_values(["id", "t"])
    for i, add in enumerate([0 * hump, hump, -hump]):
        assert np.abs(out.loc[out["id"] == i, "drift"].to_numpy() - add).max() < 0.06  # bins are 0.05 wide


def test_shifts_move_ten_bins_at_most():
    clean = np.zeros(60)
    clean[20] = 1
    windows = np.array([np.roll(clean, s) for s in (0, 9, 18, 30, 30)])
    assert match_shifts(windows, clean).tolist() == [0, 9, 18, 28, 30] or np.abs(np.diff(match_shifts(windows, clean))).max() <= 10


def test_blocks_are_dealt_evenly(spark):
    df = spark.createDataFrame([(s, t) for s, n in enumerate([25, 7, 13]) for t in range(n)], "s long, t long")
    out = deal_blocks(df, "s", "t", rows=4, folds=3).toPandas()
    assert np.ptp(np.bincount(out["fold"])) <= 4
    assert (out.groupby([out["s"], out["t"] // 4])["fold"].nunique() == 1).all()


def test_clean_channel_signal_stays(spark, sf):
    assert signal_drift_removal(spark, sf).agg(F.max(F.abs("drift"))).first()[0] < 0.06
