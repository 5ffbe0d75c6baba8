"""Hand-sized cases for the operators, and properties of folds and samples."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from foldwise.operators import  splits
from foldwise.operators.aggregates import exact_quantiles, lower_median
from foldwise.operators.ranks import dense_index, ordinal_rank
from foldwise.plans import fraud


def series(spark, values):
    return spark.createDataFrame([(1, i, None if v is None else float(v)) for i, v in enumerate(values)],
                                 "k long, t long, x double")


def ordered(df, col):
    return [r[col] for r in df.orderBy("t").collect()]


def test_amount_parts(spark):
    df = spark.createDataFrame([(12.5,), (12.0,), (0.0,), (3.141,)], "transaction_amt double")
    c, d = fraud.amount_parts()
    got = [(r.c, r.d) for r in df.select(c.alias("c"), d.alias("d")).collect()]
    assert got == [(500, 1), (0, 0), (0, 0), (141, 3)]


def test_embargo_example(spark):
    eras = spark.range(10).select(F.col("id").cast("int").alias("era"))
    out = splits.embargo_folds(eras, "era", 2, 1).collect()
    got = {(r.fold, r.role): sorted(x.era for x in out if x.fold == r.fold and x.role == r.role) for r in out}
    assert got[(0, "test")] == [0, 1, 2, 3, 4] and got[(0, "train")] == [6, 7, 8, 9]
    assert got[(1, "test")] == [5, 6, 7, 8, 9] and got[(1, "train")] == [0, 1, 2, 3]


def test_exact_quantiles_and_median(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4, 4]], "x double")
    q = exact_quantiles(df, "x", [0, 0.25, 0.5, 1]).first()[0]
    assert q == pytest.approx([1, 2.25, 3.5, 5])
    assert lower_median(df, "x").first()[0] == 3


def test_ordinal_rank_is_a_permutation_and_partition_free(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 2).alias("g"),
                                  F.xxhash64("id").alias("h")).repartition(7)
    r = ordinal_rank(df, ["g"], ["h", "id"], "r", buckets=16)
    per = r.groupBy("g").agg(F.min("r"), F.max("r"), F.countDistinct("r"), F.count("*")).collect()
    assert all(x[1] == 1 and x[2] == x[3] == x[4] == 2500 for x in per)
    plain = ordinal_rank(df, ["g"], ["h", "id"], "r", few_groups=False)
    assert r.join(plain, ["id", "r"]).count() == 5000


def test_dense_index_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("a",), (None,), ("a",)], "v string")
    got = {r.v: r.i for r in dense_index(df, "v", "i", 3).collect()}
    assert got == {"B": 0, "a": 1, "b": 2}


def test_stratified_folds_balanced_and_seeded(spark):
    df = spark.range(1003).select("id", (F.col("id") % 3 == 0).cast("int").alias("y"))
    f = splits.stratified_kfold(df, "id", ["y"], 5, seed=7)
    sizes = {(r.y, r.fold): r["count"] for r in f.groupBy("y", "fold").count().collect()}
    for y in (0, 1):
        n = df.where(F.col("y") == y).count()
        assert [sizes[(y, k)] for k in range(5)] == [n // 5 + (1 if k < n % 5 else 0) for k in range(5)]
    again = splits.stratified_kfold(df.repartition(3), "id", ["y"], 5, seed=7)
    assert f.join(again, ["id", "fold"]).count() == 1003


def test_sample_by_class_exact_counts(spark):
    df = spark.range(1001).select("id", (F.col("id") % 4 == 0).cast("int").alias("y"))
    s = splits.sample_by_class(df, "id", "y", {1: 1.0, 0: 0.5}, seed=1)
    got = {r.y: r["count"] for r in s.groupBy("y").count().collect()}
    assert got == {1: 251, 0: 375}
    assert s.select("id").distinct().count() == s.count()


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("buckets", [2, 7, 256])
def test_rank_is_a_row_number_for_any_bucket_count(spark, buckets, descending):
    x = F.when(F.col("id") % 97 == 0, None).otherwise((F.col("id") * 7919 % 501) / 10)
    df = spark.range(5000).select("id", (F.col("id") % 2).alias("g"), x.alias("x"))
    order = [F.col(c).desc() if descending else F.col(c).asc() for c in ("x", "id")]
    ranked = ordinal_rank(df, ["g"], ["x", "id"], "r", descending=descending, buckets=buckets)
    window = Window.partitionBy("g").orderBy(*order)
    assert ranked.withColumn("n", F.row_number().over(window)).where("r <> n").count() == 0
    assert ranked.count() == 5000
