"""Cases at the edges: many ties, groups without test rows, partitions planned anew."""

import numpy as np
import pandas as pd

from foldwise.operators.ranks import dense_index
from foldwise.plans.market import _knn_group


def test_group_without_test_rows_is_empty_text(spark):
    rows = pd.DataFrame({"row_id": ["a"], "x": [1.0], "target": [1.0], "__train": [True]})
    out = _knn_group(["x"], 3)(rows)
    assert out.empty and out["row_id"].dtype == object


def test_codes_are_consecutive_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        codes = dense_index(spark.range(300_000).selectExpr("hex(id) AS v"), "v").toPandas()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert np.array_equal(codes.sort_values("v")["index"], np.arange(300_000))
