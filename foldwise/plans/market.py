"""Market-panel jobs: one row per era (``time_id``) and investment.

Eras are a fixed calendar (the same 1,220 eras at every scale), so per-era tables
are bounded and broadcast; per-era windows hold one era each.  An investment has at
most one row per era, which bounds every per-investment group too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import arrays
from foldwise.functions.numeric import guarded_pearson, inverse_normal_sql
from foldwise.operators import aggregates, metrics, splits
from foldwise.operators.joins import with_scalars
from foldwise.sources.tables import load

FEATURES = [f"f_{i}" for i in range(24)]
ERA = "time_id"


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "market_panel")


# ---------------------------------------------------------------- features

def row_statistics(df: DataFrame, cols=FEATURES) -> DataFrame:
    """Per-row mean, sample std, median and 10/50/90% quantiles, nulls skipped."""
    s = arrays.dense(cols)
    out = df.withColumn("__s", s)
    return out.withColumns({
        "row_mean": arrays.array_mean(F.col("__s")),
        "row_std": arrays.array_std(F.col("__s"), 1),
        "row_median": arrays.sorted_quantile(F.col("__s"), 0.5),
        "row_q10": arrays.sorted_quantile(F.col("__s"), 0.1),
        "row_q50": arrays.sorted_quantile(F.col("__s"), 0.5),
        "row_q90": arrays.sorted_quantile(F.col("__s"), 0.9),
    }).drop("__s")


def era_means(df: DataFrame, cols=FEATURES, source: DataFrame | None = None) -> DataFrame:
    """Attach each feature's mean over the rows of the same era (from ``source``)."""
    src = df if source is None else source
    means = src.groupBy(ERA).agg(*[F.avg(c).alias(f"era_mean_{c}") for c in cols])
    return df.join(F.broadcast(means), ERA, "left")


def market_features(df: DataFrame) -> DataFrame:
    return era_means(row_statistics(df))


STAT_COLS = ["row_mean", "row_std", "row_median", "row_q10", "row_q50", "row_q90"]


def market_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row statistics and per-era feature means added to the panel."""
    out = market_features(panel(spark, data_dir))
    return out.select("row_id", ERA, "investment_id", *STAT_COLS,
                      *[f"era_mean_{c}" for c in FEATURES], "target")


def write_market_feature_table(spark: SparkSession, data_dir: str, out_dir: str,
                               block: int = 100) -> None:
    """Write the feature table partitioned by era block (``time_id div block``)."""
    t = market_feature_table(spark, data_dir).withColumn("era_block", F.floor(F.col(ERA) / block))
    t.write.mode("overwrite").partitionBy("era_block").parquet(out_dir)


def _row_stats_sql() -> str:
    lst = "list_sort(list_filter([" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES) + "], lambda x: x IS NOT NULL))"
    return lst


MARKET_FEATURE_TABLE_SQL = f"""
WITH r AS (SELECT *, {_row_stats_sql()} AS s FROM market_panel),
q AS (SELECT *, len(s) AS n, list_avg(s) AS m FROM r),
e AS (SELECT time_id, {", ".join(f"avg({c}) AS era_mean_{c}" for c in FEATURES)} FROM market_panel GROUP BY time_id)
SELECT row_id, time_id, investment_id, m AS row_mean,
  CASE WHEN n > 1 THEN sqrt(list_sum(list_transform(s, lambda x: (x - m) * (x - m))) / (n - 1)) END AS row_std,
  quantile_cont_list AS row_median, q10 AS row_q10, quantile_cont_list AS row_q50, q90 AS row_q90,
  {", ".join(f"e.era_mean_{c}" for c in FEATURES)}, target
FROM (SELECT *, list_extract(s, CAST(floor((n - 1) * 0.5) AS INTEGER) + 1)
                 + (list_extract(s, least(CAST(floor((n - 1) * 0.5) AS INTEGER) + 2, n))
                    - list_extract(s, CAST(floor((n - 1) * 0.5) AS INTEGER) + 1))
                   * ((n - 1) * 0.5 - floor((n - 1) * 0.5)) AS quantile_cont_list,
             list_extract(s, CAST(floor((n - 1) * 0.1) AS INTEGER) + 1)
                 + (list_extract(s, least(CAST(floor((n - 1) * 0.1) AS INTEGER) + 2, n))
                    - list_extract(s, CAST(floor((n - 1) * 0.1) AS INTEGER) + 1))
                   * ((n - 1) * 0.1 - floor((n - 1) * 0.1)) AS q10,
             list_extract(s, CAST(floor((n - 1) * 0.9) AS INTEGER) + 1)
                 + (list_extract(s, least(CAST(floor((n - 1) * 0.9) AS INTEGER) + 2, n))
                    - list_extract(s, CAST(floor((n - 1) * 0.9) AS INTEGER) + 1))
                   * ((n - 1) * 0.9 - floor((n - 1) * 0.9)) AS q90
      FROM q) x JOIN e USING (time_id)
"""


# ---------------------------------------------------------------- folds

def era_table(df: DataFrame) -> DataFrame:
    """One row per era with its row count."""
    return df.groupBy(ERA).agg(F.count(F.lit(1)).alias("n_rows"))


def embargo_folds(spark: SparkSession, data_dir: str, k: int = 5, embargo: int = 50) -> DataFrame:
    """Contiguous test blocks of eras; train eras more than ``embargo`` away."""
    eras = era_table(panel(spark, data_dir))
    f = splits.embargo_folds(eras.select(ERA), ERA, k, embargo)
    return f.join(F.broadcast(eras), ERA).select("fold", ERA, "role", "n_rows")


EMBARGO_FOLDS_SQL = """
WITH e AS (SELECT time_id, count(*) AS n_rows FROM market_panel GROUP BY time_id),
p AS (SELECT *, row_number() OVER (ORDER BY time_id) - 1 AS pos, count(*) OVER () AS E FROM e),
b AS (SELECT *, CASE WHEN floor(E / 5) > 0 THEN least(floor(pos / floor(E / 5)), 4) END AS block FROM p),
bounds AS (SELECT block AS fold, min(time_id) AS lo, max(time_id) AS hi FROM b WHERE block IS NOT NULL GROUP BY block)
SELECT CAST(f.fold AS INTEGER) AS fold, b.time_id,
  CASE WHEN b.block = f.fold THEN 'test' ELSE 'train' END AS role, b.n_rows
FROM b, bounds f
WHERE b.block = f.fold OR b.time_id < f.lo - 50 OR b.time_id > f.hi + 50
"""


# ---------------------------------------------------------------- era scores

def era_correlation_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-era Pearson correlation of f_0 with the target, its std and Sharpe."""
    return metrics.era_correlation(panel(spark, data_dir), ERA, "target", "f_0")


ERA_CORRELATION_SCORE_SQL = """
WITH c AS (SELECT time_id, covar_samp(f_0, target) / (stddev_samp(f_0) * stddev_samp(target)) AS corr
           FROM market_panel GROUP BY time_id
           HAVING count(*) >= 2 AND stddev_samp(f_0) > 0 AND stddev_samp(target) > 0)
SELECT count(*) AS n_eras, avg(corr) AS mean_corr, stddev_samp(corr) AS std_corr,
       CASE WHEN stddev_samp(corr) <> 0 THEN avg(corr) / stddev_samp(corr) END AS sharpe FROM c
"""


def gaussian_rank(df: DataFrame, era: str, col: str, tie: str, out: str) -> DataFrame:
    """Inverse normal of (ordinal rank - 0.5) / n within each era."""
    w = Window.partitionBy(era)
    r = df.withColumns({"__r": F.row_number().over(Window.partitionBy(era).orderBy(col, tie)),
                        "__n": F.count(F.lit(1)).over(w)})
    return r.withColumn(out, F.expr(inverse_normal_sql("(__r - 0.5) / __n"))).drop("__r", "__n")


def gaussian_rank_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """f_0 mapped to normal scores by its rank within each era."""
    out = gaussian_rank(panel(spark, data_dir), ERA, "f_0", "row_id", "g_f_0")
    return out.select("row_id", ERA, "g_f_0")


GAUSSIAN_RANK_BY_ERA_SQL = f"""
WITH r AS (SELECT row_id, time_id, row_number() OVER (PARTITION BY time_id ORDER BY f_0, row_id) AS rk,
                  count(*) OVER (PARTITION BY time_id) AS n FROM market_panel)
SELECT row_id, time_id, {inverse_normal_sql("(rk - 0.5) / n")} AS g_f_0 FROM r
"""


def select_by_era_correlation(spark: SparkSession, data_dir: str, last: int = 1000,
                              min_rows: int = 31, top: int = 10) -> DataFrame:
    """Top features by absolute mean per-era correlation over the latest eligible eras."""
    df = panel(spark, data_dir)
    eras = era_table(df).where(F.col("n_rows") > min_rows)
    latest = eras.withColumn("__k", F.row_number().over(Window.orderBy(F.col(ERA).desc()))).where(
        F.col("__k") <= last).select(ERA)
    per = df.join(F.broadcast(latest), ERA).groupBy(ERA).agg(
        *[guarded_pearson(c, "target").alias(c) for c in FEATURES])
    longf = per.unpivot([ERA], FEATURES, "feature", "corr")
    scores = longf.groupBy("feature").agg(F.abs(F.avg("corr")).alias("score"))
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


SELECT_BY_ERA_CORRELATION_SQL = "WITH e AS (SELECT time_id FROM market_panel GROUP BY time_id HAVING count(*) > 31 ORDER BY time_id DESC LIMIT 1000),\nc AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, time_id, CASE WHEN count(*) >= 2 AND stddev_samp({c}) > 0 AND stddev_samp(target) > 0
  THEN covar_samp({c}, target) / (stddev_samp({c}) * stddev_samp(target)) END AS corr
FROM market_panel JOIN e USING (time_id) GROUP BY time_id""" for c in FEATURES) + """),
s AS (SELECT feature, abs(avg(corr)) AS score FROM c GROUP BY feature)
SELECT feature, score, CAST(rank AS INTEGER) AS rank FROM
  (SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, feature) AS rank FROM s) WHERE rank <= 10
"""


NEUTRAL_SCHEMA = "row_id string, time_id int, neutral double"


def _neutralize_era(exposures, proportion):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        g = pdf["__g"].to_numpy(dtype=float)
        x = pdf[list(exposures)].to_numpy(dtype=float)
        resid = g - proportion * (x @ (np.linalg.pinv(x) @ g))
        sd = resid.std()
        neutral = resid / sd if sd > 0 else np.full(len(resid), np.nan)
        out = pd.DataFrame({"row_id": pdf["row_id"], "time_id": pdf["time_id"], "neutral": neutral})
        out.loc[~np.isfinite(out["neutral"]), "neutral"] = None
        return out
    return run


def neutralize(df: DataFrame, era: str, pred: str, exposures, proportion: float = 1.0,
               tie: str = "row_id") -> DataFrame:
    """Per era: Gaussian-rank the prediction, remove ``proportion`` of its least-squares
    projection on the exposures (no intercept, minimum-norm), divide by the
    population std.  The rank is a Spark window; the projection is a small solve per
    era in an Arrow-batched pandas function (an era is bounded in size)."""
    g = gaussian_rank(df, era, pred, tie, "__g")
    cols = ["row_id", era, "__g", *exposures]
    return g.select(*cols).groupBy(era).applyInPandas(_neutralize_era(exposures, proportion),
                                                      NEUTRAL_SCHEMA)


def neutralize_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    """f_0 neutralized against f_1 and f_2 within each era."""
    return neutralize(panel(spark, data_dir), ERA, "f_0", ["f_1", "f_2"], 1.0)


# ---------------------------------------------------------------- exposures and balance

def spearman_with(df: DataFrame, id_col: str, target: str, cols) -> DataFrame:
    """Spearman correlation (Pearson of average ranks) of each column with ``target``.

    Average ranks come from running counts of each distinct value per column, so ties
    share the mean of their positions and no column is ranked in a single task."""
    allc = [*cols, target]
    longf = aggregates.long_numbers(df, allc, [id_col])
    ranks = aggregates.value_counts_cumulative(longf, "value", ["column"]).select(
        "column", "value", (F.col("__cum") - F.col("__cnt") + (F.col("__cnt") + 1) / 2.0).alias("rk"))
    lr = longf.join(ranks, ["column", "value"])
    tr = lr.where(F.col("column") == target).select(id_col, F.col("rk").alias("__rt"))
    j = lr.where(F.col("column") != target).join(tr, id_col)
    return j.groupBy("column").agg(guarded_pearson("rk", "__rt").alias("exposure"))


def feature_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman exposure of the target (as a stand-in prediction) to every feature."""
    e = spearman_with(panel(spark, data_dir), "row_id", "target", FEATURES)
    feats = e.select(F.lit("feature").alias("kind"), F.col("column").alias("feature"), "exposure",
                     F.lit(None).cast("double").alias("max_abs"), F.lit(None).cast("double").alias("rms"))
    summ = e.agg(F.max(F.abs("exposure")).alias("max_abs"),
                 F.sqrt(F.avg(F.col("exposure") * F.col("exposure"))).alias("rms")).select(
        F.lit("summary").alias("kind"), F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("double").alias("exposure"), "max_abs", "rms")
    return feats.unionByName(summ)


FEATURE_EXPOSURE_SQL = "WITH t AS (SELECT row_id, rank() OVER (ORDER BY target) + (count(*) OVER (PARTITION BY target) - 1) / 2.0 AS rt FROM market_panel),\ne AS (" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, corr(r, rt) AS exposure FROM
  (SELECT row_id, rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS r FROM market_panel)
  JOIN t USING (row_id)""" for c in FEATURES) + """)
SELECT 'feature' AS kind, feature, exposure, NULL::DOUBLE AS max_abs, NULL::DOUBLE AS rms FROM e
UNION ALL
SELECT 'summary', NULL, NULL, max(abs(exposure)), sqrt(avg(exposure * exposure)) FROM e
"""


def fold_balance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Feature and target means inside and outside each fold (investment_id mod 5)."""
    df = panel(spark, data_dir).withColumn("fold", F.pmod("investment_id", F.lit(k)).cast("int"))
    cols = [*FEATURES, "target"]
    longf = aggregates.long_numbers(df, cols, ["fold"])
    per = longf.groupBy("fold", "column").agg(F.sum("value").alias("__s"), F.count("value").alias("__n"))
    tot = per.groupBy("column").agg(F.sum("__s").alias("__sum_all"), F.sum("__n").alias("__n_all"))
    j = per.join(F.broadcast(tot), "column")
    mean_in = F.col("__s") / F.col("__n")
    mean_out = F.try_divide(F.col("__sum_all") - F.col("__s"), F.col("__n_all") - F.col("__n"))
    return j.select("fold", "column", mean_in.alias("mean_in"), mean_out.alias("mean_out"),
                    (mean_in - mean_out).alias("diff"))


FOLD_BALANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST(f.fold AS INTEGER) AS fold, '{c}' AS "column",
  (SELECT avg({c}) FROM market_panel WHERE investment_id % 5 = f.fold) AS mean_in,
  (SELECT avg({c}) FROM market_panel WHERE investment_id % 5 <> f.fold) AS mean_out,
  (SELECT avg({c}) FROM market_panel WHERE investment_id % 5 = f.fold)
    - (SELECT avg({c}) FROM market_panel WHERE investment_id % 5 <> f.fold) AS diff
FROM (SELECT DISTINCT investment_id % 5 AS fold FROM market_panel) f""" for c in [*FEATURES, "target"])


# ---------------------------------------------------------------- blends and scaling

def blend_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-wise mean and median of four stand-in model predictions (f_0..f_3)."""
    s = arrays.dense(["f_0", "f_1", "f_2", "f_3"])
    df = panel(spark, data_dir).withColumn("__s", s)
    return df.select("row_id", arrays.array_mean(F.col("__s")).alias("blend_mean"),
                     arrays.sorted_quantile(F.col("__s"), 0.5).alias("blend_median"))


BLEND_MEAN_MEDIAN_SQL = """
SELECT row_id, list_avg(s) AS blend_mean, list_median(s) AS blend_median FROM
  (SELECT row_id, list_filter([CAST(f_0 AS DOUBLE), CAST(f_1 AS DOUBLE), CAST(f_2 AS DOUBLE),
                               CAST(f_3 AS DOUBLE)], lambda x: x IS NOT NULL) AS s FROM market_panel)
"""


def median_era(df: DataFrame) -> DataFrame:
    """One row: the median time_id over rows (linear interpolation)."""
    return aggregates.exact_quantiles(df, ERA, [0.5], "__q").select(F.col("__q")[0].alias("__median"))


def standardize_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """f_0 standardized and min-max scaled with statistics of the early (train) rows."""
    from foldwise.operators import encoders
    df = panel(spark, data_dir)
    j = with_scalars(df, median_era(df))
    train = j.where(F.col(ERA) < F.col("__median"))
    stats = encoders.standardize_fit(train, ["f_0"])
    return encoders.scale_columns(df, stats, ["f_0"]).select("row_id", "z_f_0", "mm_f_0")


STANDARDIZE_MINMAX_SQL = """
WITH m AS (SELECT quantile_cont(time_id, 0.5) AS med FROM market_panel),
s AS (SELECT avg(f_0) AS mu, stddev_samp(f_0) AS sd, min(f_0) AS lo, max(f_0) AS hi
      FROM market_panel, m WHERE time_id < m.med)
SELECT row_id, CASE WHEN sd <> 0 THEN (f_0 - mu) / sd END AS z_f_0,
       CASE WHEN hi - lo <> 0 THEN (f_0 - lo) / (hi - lo) END AS mm_f_0 FROM market_panel, s
"""


def panel_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of panel features and the target."""
    return aggregates.correlation_long(panel(spark, data_dir), [*FEATURES, "target"])


PANEL_CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0
  THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END AS corr FROM market_panel"""
    for a in [*FEATURES, "target"] for b in [*FEATURES, "target"] if a != b)


# ---------------------------------------------------------------- models

def _regressor(features, reg: float = 1e-3):
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import LinearRegression
    from foldwise.operators.models import assembler
    return lambda: Pipeline(stages=[assembler(features), LinearRegression(
        featuresCol="features", labelCol="target", regParam=reg, elasticNetParam=0.0,
        standardization=True, solver="normal")])


MODEL_FEATURES = [*FEATURES, *[f"era_mean_{c}" for c in FEATURES]]


def embargo_cv(df: DataFrame, k: int = 5, embargo: int = 50):
    """Fit a linear regressor per embargoed fold on its train eras and predict its
    test eras.  Returns (out-of-fold predictions, fold models)."""
    from foldwise.session import cut_lineage
    feats = cut_lineage(era_means(df))
    eras = era_table(df).select(ERA)
    folds = splits.embargo_folds(eras, ERA, k, embargo)
    fold_ids = [r.fold for r in folds.select("fold").distinct().orderBy("fold").collect()]
    fit = _regressor(MODEL_FEATURES)
    preds, models = [], []
    for j in fold_ids:
        roles = F.broadcast(folds.where(F.col("fold") == j).select(ERA, "role"))
        part = feats.join(roles, ERA)
        model = fit().fit(part.where(F.col("role") == "train"))
        scored = model.transform(part.where(F.col("role") == "test"))
        preds.append(scored.select("row_id", ERA, F.lit(j).cast("int").alias("fold"), "target",
                                   F.col("prediction").alias("pred")))
        models.append(model)
    out = preds[0]
    for p in preds[1:]:
        out = out.unionByName(p)
    return out, models


def market_embargo_cv_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold predictions of a regressor fitted per embargoed fold."""
    out, _ = embargo_cv(panel(spark, data_dir))
    return out


def fold_era_scores(pred: DataFrame) -> DataFrame:
    """Per fold: mean per-era correlation of prediction and target, and its Sharpe."""
    per = pred.groupBy("fold", ERA).agg(guarded_pearson("pred", "target").alias("corr")).where(
        F.col("corr").isNotNull())
    return per.groupBy("fold").agg(F.avg("corr").alias("mean_corr"),
                                   F.stddev_samp("corr").alias("std_corr")).withColumn(
        "sharpe", F.try_divide(F.col("mean_corr"), F.when(F.col("std_corr") != 0, F.col("std_corr"))))


def run_market_embargo_cv(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fit, save the fold models and predictions, and return per-fold era scores."""
    from foldwise.operators.models import save_models
    pred, models = embargo_cv(panel(spark, data_dir))
    save_models(models, f"{out_dir}/models", MODEL_FEATURES)
    pred.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    return fold_era_scores(spark.read.parquet(f"{out_dir}/predictions"))


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = 7, k: int = 5
                           ) -> DataFrame:
    """Mean over folds of the per-era correlation lost when one feature is shuffled
    across the fold's held-out rows.

    One permutation per fold (rows matched by position in two seeded hash orders) supplies every feature's shuffled value.  The regressor is linear, so
    a shuffled feature changes a prediction by exactly ``coef * (shuffled - own)``,
    and all features are rescored in one long-form aggregate."""
    from foldwise.operators.ranks import hash_key, ordinal_rank
    from foldwise.session import cut_lineage
    df = cut_lineage(panel(spark, data_dir).withColumn(
        "fold", F.pmod("investment_id", F.lit(k)).cast("int")))
    fit = _regressor(FEATURES)
    scored = []
    for j in range(k):
        model = fit().fit(df.where(F.col("fold") != j))
        coefs = model.stages[-1].coefficients.toArray().tolist()
        held = model.transform(df.where(F.col("fold") == j)).select(
            "row_id", ERA, "fold", "target", "prediction", *FEATURES)
        scored.append((held, coefs))
    rows = []
    for held, coefs in scored:
        pos = ordinal_rank(held.withColumn("__o", hash_key(0, "row_id")), ["fold"], ["__o", "row_id"],
                           "__p").drop("__o")
        hpos = ordinal_rank(held.withColumn("__h", hash_key(seed, "row_id")).select(
            "fold", "__h", "row_id", *[F.col(c).alias(f"__x_{c}") for c in FEATURES]),
            ["fold"], ["__h", "row_id"], "__p").drop("__h", "row_id")
        paired = pos.join(hpos, ["fold", "__p"])
        pairs = ", ".join(f"'{c}', prediction + {coefs[i]!r} * (`__x_{c}` - `{c}`)"
                          for i, c in enumerate(FEATURES))
        longf = paired.select("fold", ERA, "target", "prediction",
                              F.expr(f"stack({len(FEATURES)}, {pairs}) AS (feature, permuted)"))
        rows.append(longf)
    allr = rows[0]
    for r in rows[1:]:
        allr = allr.unionByName(r)
    per_era = allr.groupBy("fold", "feature", ERA).agg(
        guarded_pearson("prediction", "target").alias("before"),
        guarded_pearson("permuted", "target").alias("after"))
    per_fold = per_era.groupBy("fold", "feature").agg(F.avg("before").alias("b"), F.avg("after").alias("a"))
    return per_fold.groupBy("feature").agg(F.avg(F.col("b") - F.col("a")).alias("importance"))


# ---------------------------------------------------------------- neighbours and components

KNN_SCHEMA = "row_id string, n_neighbors int, pred double"


def _knn_group(cols, k):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["__train"]].sort_values("row_id")
        test = pdf[~pdf["__train"]]
        if len(test) == 0:
            return pd.DataFrame({"row_id": pd.Series(dtype=object), "n_neighbors": pd.Series(dtype="int32"),
                                 "pred": pd.Series(dtype=float)})
        if len(train) == 0:
            return pd.DataFrame({"row_id": test["row_id"].to_numpy(), "n_neighbors": 0, "pred": None})
        a = train[cols].to_numpy(dtype=float)
        y = train["target"].to_numpy(dtype=float)
        q = test[cols].to_numpy(dtype=float)
        m = min(k, len(train))
        preds = np.empty(len(test))
        for start in range(0, len(test), 512):
            block = q[start:start + 512]
            d = ((block[:, None, :] - a[None, :, :]) ** 2).sum(axis=2)
            # stable sort keeps train rows in row_id order among equal distances
            idx = np.argsort(d, axis=1, kind="stable")[:, :m]
            preds[start:start + len(block)] = y[idx].mean(axis=1)
        return pd.DataFrame({"row_id": test["row_id"].to_numpy(), "n_neighbors": m, "pred": preds})
    return run


def panel_knn_regress(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each later row's target predicted by the mean target of its k nearest earlier
    rows of the same investment (Euclidean over f_0..f_3, ties by row_id).

    Distances are computed inside one task per investment with NumPy, in blocks of
    query rows; an investment has at most one row per era, which bounds the group."""
    cols = ["f_0", "f_1", "f_2", "f_3"]
    df = panel(spark, data_dir)
    j = with_scalars(df, median_era(df)).withColumn("__train", F.col(ERA) < F.col("__median"))
    sel = j.select("row_id", "investment_id", "target", "__train", *[F.col(c).cast("double") for c in cols])
    return sel.groupBy("investment_id").applyInPandas(_knn_group(cols, k), KNN_SCHEMA)


def pca_scores(df: DataFrame, cols, variance: float = 0.95, out: str = "scores") -> DataFrame:
    """Project standardized columns on the fewest leading principal components whose
    eigenvalue share reaches ``variance``; each component's largest loading is
    positive.  The covariance is one distributed aggregate of the standardized
    columns; only the small square matrix is decomposed on the driver."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    z = {c: F.try_divide(F.coalesce(F.col(c), F.lit(stats[f"m_{c}"])) - F.lit(stats[f"m_{c}"]),
                         F.lit(stats[f"s_{c}"])) for c in cols}
    zdf = df.withColumns({f"__z_{c}": z[c] for c in cols})
    p = len(cols)
    sums = zdf.agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(f"__z_{a}") * F.col(f"__z_{b}")).alias(f"{i}_{j}")
                                               for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]).first()
    n = sums["n"]
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = (sums[f"{i}_{j}"] or 0.0) / (n - 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(p):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    share = np.cumsum(vals) / vals.sum()
    kk = int(np.searchsorted(share, variance - 1e-12) + 1)
    comps = []
    for c in range(kk):
        e = F.lit(0.0)
        for i, name in enumerate(cols):
            e = e + F.lit(float(vecs[i, c])) * F.col(f"__z_{name}")
        comps.append(e)
    return zdf.withColumn(out, F.array(*comps)).drop(*[f"__z_{c}" for c in cols])


def panel_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardized panel features projected on the components explaining 95%."""
    df = panel(spark, data_dir)
    return pca_scores(df, FEATURES).select("row_id", "scores")


# Named jobs of this module, in the order they are documented.
JOBS = [
    "market_feature_table",
    "embargo_folds",
    "market_embargo_cv_model",
    "era_correlation_score",
    "gaussian_rank_by_era",
    "select_by_era_correlation",
    "neutralize_by_era",
    "feature_exposure",
    "fold_balance",
    "blend_mean_median",
    "standardize_minmax",
    "panel_correlation_matrix",
    "permutation_importance",
    "panel_knn_regress",
    "panel_pca_features",
]
