"""Samplers and vector jobs: fixed counts and label relations, brute-force neighbours."""

import numpy as np
from foldwise.operators.ranks import group_positions


def test_group_positions_are_a_permutation(spark):
    # made-up rows: one group holds most rows, one holds a single row, one a null key
    data = [(i, "hot" if i % 10 else "cold") for i in range(1, 400)] + [(1000, "solo"), (1001, None)]
    df = spark.createDataFrame(data, "id long, g string")
    out = group_positions(df, "g", "id", 7, salts=8).collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append(r["pos"])
        assert r["pos_n"] == sum(1 for _, g in data if g == r["g"])
    for g, ps in by.items():
        assert sorted(ps) == list(range(len(ps)))
