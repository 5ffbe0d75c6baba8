"""Forests for later hours, soft labels, and the network they share."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from foldwise.operators.networks import fit_networks
from foldwise.operators.splits import stratified_kfold
from foldwise.plans.energy import energy_training_table
from foldwise.plans.pseudo_labels import pseudo_label_ensemble


def test_network_learns_soft_labels(spark):
    rng = np.random.default_rng(3)
    a, b = rng.uniform(-1, 1, (2, 4000))
    rows = pd.DataFrame({"a": a, "b": b, "y": 1 / (1 + np.exp(-6 * a * (b > 0))), "fold": np.arange(4000) % 2})
    df = spark.createDataFrame(rows)
    out = df.withColumn("p", fit_networks(df, ["a", "b"], "y", "fold", range(2), rounds=25, rate=0.03)).toPandas()
    assert np.abs(out["p"] - out["y"]).mean() < 0.1


@pytest.mark.parametrize("job", [pseudo_label_ensemble])
def test_odd_tables_run(spark, odd, job):
    job(spark, odd).write.format("noop").mode("overwrite").save()


def test_folds_are_dealt_without_quantiles(spark):
    df = spark.range(5000).withColumn("side", F.col("id") % 3 == 0)
    dealt = stratified_kfold(df, "id", ["side"], 5, seed=4)
    assert "percentile_approx" not in dealt._jdf.queryExecution().toString()
    plain = {r["id"]: r["fold"] for r in stratified_kfold(df, "id", ["side"], 5, seed=4, few_groups=False).collect()}
    assert {r["id"]: r["fold"] for r in dealt.collect()} == plain
