"""Card-fraud jobs: transactions joined to device identity.

``card1`` is heavily skewed (one card number holds about a tenth of all rows), so
per-card statistics are partial aggregates joined back (reduced map-side, and split
by adaptive skew handling when the join shuffles) rather than windows, which would
send a whole card to one task.  Orderings over the whole table use the bucketed
ranking helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.text import after_first, before_first, canonicalize, nonempty
from foldwise.operators import aggregates, metrics
from foldwise.operators.joins import with_scalars
from foldwise.operators.ranks import ordinal_rank
from foldwise.sources.tables import load

NUMERIC_COLS = ["transaction_dt", "transaction_amt", "card1", "card2", "card3", "card5", "addr1",
                "addr2", "dist1", "c1", "c13", "d1", "d15", "v258"]
STRING_COLS = ["product_cd", "card4", "card6", "p_emaildomain", "r_emaildomain", "m4", "m6"]


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "card_transactions")


# ---------------------------------------------------------------- amounts

def amount_parts(amt: str = "transaction_amt"):
    """(thousandths of the fractional part, decimals used 0-3) in exact decimal
    arithmetic on the shortest decimal form of the amount."""
    d = F.col(amt).cast("decimal(38,10)")
    frac = d - F.floor(d)
    cents = F.round(frac * 1000, 0).cast("int")
    decimals = (F.when(frac == 0, 0).when((d * 10) == F.floor(d * 10), 1)
                .when((d * 100) == F.floor(d * 100), 2).otherwise(3))
    return cents, decimals.cast("int")


def amount_decimal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fractional part of each amount in thousandths and the number of decimals."""
    cents, decimals = amount_parts()
    return transactions(spark, data_dir).select("transaction_id", cents.alias("cents"),
                                                decimals.alias("decimals"))


_AMOUNT_EXPR = """CAST(round((CAST(transaction_amt AS DECIMAL(38,10))
                   - floor(CAST(transaction_amt AS DECIMAL(38,10)))) * 1000, 0) AS INTEGER)"""
_DECIMALS_EXPR = """CAST(CASE WHEN CAST(transaction_amt AS DECIMAL(38,10)) = floor(CAST(transaction_amt AS DECIMAL(38,10))) THEN 0
  WHEN CAST(transaction_amt AS DECIMAL(38,10)) * 10 = floor(CAST(transaction_amt AS DECIMAL(38,10)) * 10) THEN 1
  WHEN CAST(transaction_amt AS DECIMAL(38,10)) * 100 = floor(CAST(transaction_amt AS DECIMAL(38,10)) * 100) THEN 2
  ELSE 3 END AS INTEGER)"""

AMOUNT_DECIMAL_FEATURES_SQL = f"""
SELECT transaction_id, {_AMOUNT_EXPR} AS cents, {_DECIMALS_EXPR} AS decimals FROM card_transactions
"""


# ---------------------------------------------------------------- identity strings

# Ordered canonical device families: (text contained, family, ignore case).
DEVICE_FAMILY_RULES = [("QX-", "QX", True), ("Trellis", "Trellis", False),
                       ("Lumen", "Lumen", False), ("rv:", "RV", False)]


def device_fields(df: DataFrame) -> DataFrame:
    """Split device, operating system, browser and screen strings into parts."""
    info = F.col("device_info")
    name = nonempty(F.trim(F.element_at(F.split(info, " Build|/", 2), 1)))
    os_name, os_version = before_first(F.col("id_30"), " "), after_first(F.col("id_30"), " ")
    br_name, br_version = before_first(F.col("id_31"), " "), after_first(F.col("id_31"), " ")
    screen = F.col("id_33")
    has_x = F.instr(screen, "x") > 0
    w = F.when(has_x, before_first(screen, "x").try_cast("int"))
    h = F.when(has_x, after_first(screen, "x").try_cast("int"))
    return df.withColumns({
        "device_name": name,
        "device_version": nonempty(after_first(info, "/")),
        "device_family": canonicalize(name, DEVICE_FAMILY_RULES),
        "os_name": nonempty(os_name), "os_version": nonempty(os_version),
        "browser_name": nonempty(br_name), "browser_version": nonempty(br_version),
        "screen_w": w, "screen_h": h,
    })


def device_string_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, OS, browser and screen parts and canonical device families."""
    out = device_fields(load(spark, data_dir, "tx_identity"))
    return out.select("transaction_id", "device_name", "device_version", "device_family", "os_name",
                      "os_version", "browser_name", "browser_version", "screen_w", "screen_h")


DEVICE_STRING_FIELDS_SQL = """
WITH s AS (
  SELECT transaction_id, device_info, id_30, id_31, id_33,
    nullif(trim(CASE WHEN regexp_matches(device_info, ' Build|/')
                     THEN device_info[1:strpos(device_info, regexp_extract(device_info, ' Build|/')) - 1]
                     ELSE device_info END), '') AS device_name
  FROM tx_identity
)
SELECT transaction_id, device_name,
  nullif(CASE WHEN strpos(device_info, '/') > 0 THEN device_info[strpos(device_info, '/') + 1:] END, '')
    AS device_version,
  CASE WHEN strpos(lower(device_name), 'qx-') > 0 THEN 'QX'
       WHEN strpos(device_name, 'Trellis') > 0 THEN 'Trellis'
       WHEN strpos(device_name, 'Lumen') > 0 THEN 'Lumen'
       WHEN strpos(device_name, 'rv:') > 0 THEN 'RV' ELSE device_name END AS device_family,
  nullif(split_part(id_30, ' ', 1), '') AS os_name,
  nullif(CASE WHEN strpos(id_30, ' ') > 0 THEN id_30[strpos(id_30, ' ') + 1:] END, '') AS os_version,
  nullif(split_part(id_31, ' ', 1), '') AS browser_name,
  nullif(CASE WHEN strpos(id_31, ' ') > 0 THEN id_31[strpos(id_31, ' ') + 1:] END, '') AS browser_version,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(split_part(id_33, 'x', 1) AS INTEGER) END AS screen_w,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(id_33[strpos(id_33, 'x') + 1:] AS INTEGER) END AS screen_h
FROM s
"""


# ---------------------------------------------------------------- per-card features

def card_amount_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount against its card's mean and sample std: ratio, difference, z."""
    t = transactions(spark, data_dir).select("transaction_id", "card1", "transaction_amt")
    out = aggregates.group_relative(t, ["card1"], "transaction_amt", "amt")
    return out.select("transaction_id", "card1", "amt_ratio", "amt_diff", "amt_z")


CARD_AMOUNT_RELATIVE_SQL = """
WITH s AS (SELECT card1, avg(transaction_amt) AS m, stddev_samp(transaction_amt) AS sd
           FROM card_transactions GROUP BY card1)
SELECT t.transaction_id, t.card1,
  CASE WHEN s.m <> 0 THEN t.transaction_amt / s.m END AS amt_ratio,
  t.transaction_amt - s.m AS amt_diff,
  CASE WHEN s.sd <> 0 THEN (t.transaction_amt - s.m) / s.sd END AS amt_z
FROM card_transactions t JOIN s USING (card1)
"""


COUNT_COLS = ["card1", "card2", "addr1", "p_emaildomain"]


def count_encode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card and address codes replaced by how often each value occurs (null is a value)."""
    t = transactions(spark, data_dir).select("transaction_id", *COUNT_COLS)
    for c in COUNT_COLS:
        t = aggregates.count_by_value(t, c, f"{c}_count")
    return t.select("transaction_id", *[f"{c}_count" for c in COUNT_COLS])


COUNT_ENCODE_CARDS_SQL = "SELECT transaction_id, " + ", ".join(
    f"count(*) OVER (PARTITION BY {c}) AS {c}_count" for c in COUNT_COLS) + " FROM card_transactions"


def card_address_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct addresses per card, and how many cards have each such number."""
    t = transactions(spark, data_dir)
    pairs = t.where(F.col("addr1").isNotNull()).select("card1", "addr1").distinct()
    cards = t.select("card1").distinct()
    per_card = cards.join(pairs.groupBy("card1").agg(F.count(F.lit(1)).alias("n_distinct")),
                          "card1", "left").fillna(0, ["n_distinct"])
    card_rows = per_card.select(F.lit("card").alias("kind"), "card1", "n_distinct",
                                F.lit(None).cast("bigint").alias("n_cards"))
    hist = per_card.groupBy("n_distinct").agg(F.count(F.lit(1)).alias("n_cards")).select(
        F.lit("histogram").alias("kind"), F.lit(None).cast("bigint").alias("card1"), "n_distinct",
        "n_cards")
    return card_rows.unionByName(hist)


CARD_ADDRESS_PROFILE_SQL = """
WITH c AS (SELECT card1, count(DISTINCT addr1) AS n_distinct FROM card_transactions GROUP BY card1)
SELECT 'card' AS kind, card1, n_distinct, NULL::BIGINT AS n_cards FROM c
UNION ALL
SELECT 'histogram', NULL, n_distinct, count(*) FROM c GROUP BY n_distinct
"""


MIN_DOMAIN_COUNT = 200


def collapse_rare(df: DataFrame, col: str, out: str, min_count: int = MIN_DOMAIN_COUNT) -> DataFrame:
    """Values seen fewer than ``min_count`` times become "other"; null stays null."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    j = df.join(counts, col, "left")
    return j.withColumn(out, F.when(F.col(col).isNull(), None)
                        .when(F.col("__c") < min_count, "other").otherwise(F.col(col))).drop("__c")


def collapse_rare_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email domains seen fewer than 200 times replaced by one "other" level."""
    t = transactions(spark, data_dir).select("transaction_id", "p_emaildomain", "r_emaildomain")
    t = collapse_rare(t, "p_emaildomain", "p_domain_level")
    t = collapse_rare(t, "r_emaildomain", "r_domain_level")
    return t.select("transaction_id", "p_domain_level", "r_domain_level")


COLLAPSE_RARE_DOMAINS_SQL = """
SELECT transaction_id,
  CASE WHEN p_emaildomain IS NULL THEN NULL
       WHEN count(*) OVER (PARTITION BY p_emaildomain) < 200 THEN 'other' ELSE p_emaildomain END
    AS p_domain_level,
  CASE WHEN r_emaildomain IS NULL THEN NULL
       WHEN count(*) OVER (PARTITION BY r_emaildomain) < 200 THEN 'other' ELSE r_emaildomain END
    AS r_domain_level
FROM card_transactions
"""


# ---------------------------------------------------------------- AUC

def roc_auc_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the amount as a fraud score, per product code and overall."""
    t = transactions(spark, data_dir).select("product_cd", "transaction_amt", "is_fraud")
    both = t.unionByName(t.withColumn("product_cd", F.lit(None).cast("string")).withColumn(
        "__all", F.lit(True)), allowMissingColumns=True).fillna(False, ["__all"])
    out = metrics.roc_auc(both, "is_fraud", "transaction_amt", ["__all", "product_cd"])
    return out.select("product_cd", "n_pos", "n_neg", "auc")


ROC_AUC_BY_PRODUCT_SQL = """
WITH t AS (SELECT product_cd, transaction_amt AS s, is_fraud AS y FROM card_transactions
           UNION ALL SELECT NULL, transaction_amt, is_fraud FROM card_transactions),
c AS (SELECT product_cd, s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y <> 1) AS neg
      FROM t GROUP BY ALL),
r AS (SELECT *, sum(neg) OVER (PARTITION BY product_cd ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING
      AND 1 PRECEDING) AS below FROM c)
SELECT product_cd, sum(pos) AS n_pos, sum(neg) AS n_neg,
  CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN
    sum(pos * (coalesce(below, 0) + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY product_cd
"""


# ---------------------------------------------------------------- time halves

def with_half(t: DataFrame) -> DataFrame:
    """Add ``early``: transaction_dt below the lower middle value of transaction_dt."""
    med = aggregates.lower_median(t, "transaction_dt", "__median")
    return with_scalars(t, med).withColumn("early", F.col("transaction_dt") < F.col("__median")) \
        .drop("__median")


def uninformative_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with at most one distinct value in the early or late half, or mostly null."""
    t = with_half(transactions(spark, data_dir))
    cols = [c for c in t.columns if c not in ("transaction_id", "is_fraud", "early")]
    longf = aggregates.long_values(t, cols, ["early"]).where(F.col("value").isNotNull())
    distinct = longf.distinct().groupBy("column").agg(
        F.count_if(F.col("early")).alias("distinct_early"),
        F.count_if(~F.col("early")).alias("distinct_late"))
    nulls = t.agg(*[F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols]).unpivot(
        [], cols, "column", "null_share")
    j = nulls.join(distinct, "column", "left").fillna(0, ["distinct_early", "distinct_late"])
    drop = (F.col("distinct_early") <= 1) | (F.col("distinct_late") <= 1) | (F.col("null_share") > 0.9)
    return j.select("column", "distinct_early", "distinct_late", "null_share", drop.alias("drop"))


def _median_sql() -> str:
    return "(SELECT quantile_disc(transaction_dt, 0.5) FROM card_transactions)"


def _uninformative_sql() -> str:
    cols = NUMERIC_COLS + STRING_COLS
    parts = []
    for c in cols:
        parts.append(f"""SELECT '{c}' AS "column",
  count(DISTINCT CASE WHEN transaction_dt < m THEN {c} END) AS distinct_early,
  count(DISTINCT CASE WHEN transaction_dt >= m THEN {c} END) AS distinct_late,
  avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS null_share FROM t""")
    body = "\nUNION ALL\n".join(parts)
    return f"""WITH t AS (SELECT *, {_median_sql()} AS m FROM card_transactions),
u AS ({body})
SELECT "column", distinct_early, distinct_late, null_share,
       distinct_early <= 1 OR distinct_late <= 1 OR null_share > 0.9 AS drop FROM u"""


UNINFORMATIVE_COLUMNS_SQL = _uninformative_sql()


def ks_drift_by_time(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Two-sample KS test of each numeric column between early and late rows."""
    t = with_half(transactions(spark, data_dir))
    cols = [c for c in NUMERIC_COLS]
    longf = aggregates.long_numbers(t, cols, ["early"])
    ks = metrics.ks_two_sample(longf, "column", "value", "early")
    names = t.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    j = names.join(ks, "column", "left")
    return j.select("column", F.coalesce("n_a", F.lit(0)).alias("n_early"),
                    F.coalesce("n_b", F.lit(0)).alias("n_late"), "statistic", "p_value",
                    F.coalesce(F.col("p_value") <= alpha, F.lit(False)).alias("drifted"))


def _ks_sql() -> str:
    parts = [f"""SELECT '{c}' AS "column", CAST({c} AS DOUBLE) AS v, early FROM t""" for c in NUMERIC_COLS]
    js = "range(1, 101)"
    alt = f"2 * list_sum(list_transform({js}, lambda j: pow(-1.0, j - 1) * exp(-2.0 * j * j * L * L)))"
    theta = (f"1 - sqrt(2 * pi()) / L * list_sum(list_transform({js}, lambda j: "
             f"exp(-pow(2 * j - 1, 2) * pi() * pi() / (8.0 * L * L))))")
    return f"""WITH t AS (SELECT *, transaction_dt < {_median_sql()} AS early FROM card_transactions),
l AS ({" UNION ALL ".join(parts)}),
c AS (SELECT "column", v, count(*) FILTER (WHERE early) AS a, count(*) FILTER (WHERE NOT early) AS b
      FROM l WHERE v IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(a) OVER w AS ca, sum(b) OVER w AS cb,
             sum(a) OVER (PARTITION BY "column") AS na, sum(b) OVER (PARTITION BY "column") AS nb
      FROM c WINDOW w AS (PARTITION BY "column" ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
s AS (SELECT "column", any_value(na) AS na, any_value(nb) AS nb, max(abs(ca / na - cb / nb)) AS stat
      FROM r GROUP BY "column"),
p AS (SELECT *, sqrt(na * nb / (na + nb)) * stat AS L FROM s),
q AS (SELECT "column", na, nb, stat,
        least(greatest(CASE WHEN L <= 0 THEN 1.0 WHEN L < 1 THEN {theta} ELSE {alt} END, 0.0), 1.0) AS pv
      FROM p),
names AS (SELECT unnest({NUMERIC_COLS!r}) AS "column")
SELECT n."column", coalesce(q.na, 0) AS n_early, coalesce(q.nb, 0) AS n_late,
  CASE WHEN q.na > 0 AND q.nb > 0 THEN q.stat END AS statistic,
  CASE WHEN q.na > 0 AND q.nb > 0 THEN q.pv END AS p_value,
  coalesce(q.na > 0 AND q.nb > 0 AND q.pv <= 0.01, false) AS drifted
FROM names n LEFT JOIN q USING ("column")"""


KS_DRIFT_BY_TIME_SQL = _ks_sql()


# ---------------------------------------------------------------- ranges and bins

INT_TYPES = [("tinyint", -128, 127), ("smallint", -32768, 32767),
             ("int", -2147483648, 2147483647), ("bigint", -9223372036854775808, 9223372036854775807)]
FLOAT_MAX = 3.4028234663852886e38
DOUBLE_MAX = 1.7976931348623157e308


def downcast_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type whose bounds strictly contain each numeric column's range."""
    t = transactions(spark, data_dir)
    numeric = [f.name for f in t.schema.fields
               if f.dataType.typeName() in ("byte", "short", "integer", "long", "float", "double")]
    stats = t.agg(*[F.struct(
        F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max"),
        F.count_if(F.col(c).isNull()).alias("nulls"),
        F.count_if(F.col(c).cast("double") != F.floor(F.col(c).cast("double"))).alias("fractional"),
        F.count(F.col(c)).alias("present")).alias(c) for c in numeric])
    longf = stats.unpivot([], numeric, "column", "s").select("column", "s.*")
    types = {f.name: f.dataType.simpleString() for f in t.schema.fields}
    own = F.create_map(*[x for c in numeric for x in (F.lit(c), F.lit(types[c]))])
    lo, hi = F.col("min"), F.col("max")
    whole = (F.col("nulls") == 0) & (F.col("fractional") == 0)
    int_choice = None
    for name, tmin, tmax in reversed(INT_TYPES):
        cond = (F.lit(float(tmin)) < lo) & (hi < F.lit(float(tmax)))
        int_choice = F.when(cond, F.lit(name)) if int_choice is None else \
            F.when(cond, F.lit(name)).otherwise(int_choice)
    float_choice = F.when((F.lit(-FLOAT_MAX) < lo) & (hi < F.lit(FLOAT_MAX)), "float").otherwise("double")
    chosen = (F.when(F.col("present") == 0, own[F.col("column")])
              .when(whole, F.coalesce(int_choice, F.lit("double"))).otherwise(float_choice))
    return longf.select("column", "min", "max", chosen.alias("chosen"))


def _downcast_sql() -> str:
    parts = []
    for c, typ in [("transaction_id", "bigint"), ("is_fraud", "tinyint"), ("transaction_dt", "bigint"),
                   ("transaction_amt", "double"), ("card1", "bigint"), ("card2", "double"),
                   ("card3", "double"), ("card5", "double"), ("addr1", "double"), ("addr2", "double"),
                   ("dist1", "double"), ("c1", "double"), ("c13", "double"), ("d1", "double"),
                   ("d15", "double"), ("v258", "double")]:
        x = f"CAST({c} AS DOUBLE)"
        ints = " ".join(f"WHEN {float(lo)!r} < mn AND mx < {float(hi)!r} THEN '{n}'" for n, lo, hi in INT_TYPES)
        parts.append(f"""SELECT '{c}' AS column, mn AS min, mx AS max,
  CASE WHEN present = 0 THEN '{typ}'
       WHEN nulls = 0 AND frac = 0 THEN CASE {ints} ELSE 'double' END
       WHEN -{FLOAT_MAX!r} < mn AND mx < {FLOAT_MAX!r} THEN 'float' ELSE 'double' END AS chosen
FROM (SELECT min({x}) AS mn, max({x}) AS mx, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
             count(*) FILTER (WHERE {x} <> floor({x})) AS frac, count({c}) AS present FROM card_transactions)""")
    return "\nUNION ALL\n".join(parts)


DOWNCAST_BY_RANGE_SQL = _downcast_sql()


def quantile_bins(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Equal-frequency right-closed bins of the amount; repeated edges merged."""
    t = transactions(spark, data_dir).select("transaction_id", "transaction_amt")
    edges = aggregates.exact_quantiles(t, "transaction_amt", [i / n for i in range(n + 1)], "__e")
    edges = edges.select(F.array_sort(F.array_distinct("__e")).alias("__e"))
    j = with_scalars(t, edges)
    x = F.col("transaction_amt")
    b = F.greatest(F.size(F.filter("__e", lambda e: e < x)) - 1, F.lit(0))
    b = F.least(b, F.greatest(F.size("__e") - 2, F.lit(0)))
    j = j.withColumn("bin", b.cast("int"))
    return j.select("transaction_id", "bin", F.element_at("__e", F.col("bin") + 1).alias("lo"),
                    F.element_at("__e", F.col("bin") + 2).alias("hi"))


QUANTILE_BINS_SQL = """
WITH e AS (SELECT list_sort(list_distinct(quantile_cont(transaction_amt,
             [i / 50 for i in range(51)]))) AS e FROM card_transactions),
b AS (SELECT transaction_id, e,
        CAST(least(greatest(len(list_filter(e, lambda x: x < transaction_amt)) - 1, 0),
                   greatest(len(e) - 2, 0)) AS INTEGER) AS bin
      FROM card_transactions, e)
SELECT transaction_id, bin, e[bin + 1] AS lo, e[bin + 2] AS hi FROM b
"""


# ---------------------------------------------------------------- time folds

def time_positions(t: DataFrame) -> DataFrame:
    """0-based position of each transaction in (transaction_dt, transaction_id) order,
    from the bucketed global ranking."""
    r = ordinal_rank(t, [], ["transaction_dt", "transaction_id"], "__rank")
    return r.withColumn("pos", F.col("__rank").cast("long") - 1).drop("__rank")


def fraud_time_splits(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window time folds: fold j tests one block and trains on all before it."""
    t = transactions(spark, data_dir).select("transaction_id", "transaction_dt")
    p = time_positions(t)
    n = t.agg(F.count(F.lit(1)).alias("__n"))
    p = with_scalars(p, n).withColumn("__b", F.floor(F.col("__n") / (k + 1)))
    folds = F.sequence(F.lit(0), F.lit(k - 1))
    role = F.transform(folds, lambda j: F.struct(
        j.alias("fold"),
        F.when((F.col("pos") >= F.col("__n") - (F.lit(k) - j) * F.col("__b"))
               & (F.col("pos") <= F.col("__n") - (F.lit(k - 1) - j) * F.col("__b") - 1), "test")
        .when(F.col("pos") < F.col("__n") - (F.lit(k) - j) * F.col("__b"), "train").alias("role")))
    out = p.select("transaction_id", F.explode(F.filter(role, lambda s: s["role"].isNotNull())).alias("s"))
    return out.select(F.col("s.fold").cast("int").alias("fold"), "transaction_id", "s.role")


FRAUD_TIME_SPLITS_SQL = """
WITH p AS (SELECT transaction_id, row_number() OVER (ORDER BY transaction_dt, transaction_id) - 1 AS pos,
                  count(*) OVER () AS n FROM card_transactions),
f AS (SELECT *, floor(n / 6) AS b, unnest(range(5)) AS fold FROM p)
SELECT CAST(fold AS INTEGER) AS fold, transaction_id,
  CASE WHEN pos >= n - (5 - fold) * b AND pos <= n - (4 - fold) * b - 1 THEN 'test' ELSE 'train' END AS role
FROM f WHERE pos <= n - (4 - fold) * b - 1
"""


# ---------------------------------------------------------------- feature table

def fraud_features(t: DataFrame, ident: DataFrame) -> DataFrame:
    """Transactions left-joined to identity with string, amount, time, count and
    cross features."""
    j = t.join(ident, "transaction_id", "left")
    cents, decimals = amount_parts()
    dt = F.col("transaction_dt")
    dom = F.lower("p_emaildomain")
    j = j.withColumns({
        "hour": F.pmod(F.floor(dt / 3600), F.lit(24)).cast("int"),
        "weekday": F.floor(F.pmod(dt / 86400.0 - 1, F.lit(7.0))).cast("int"),
        "cents": cents, "decimals": decimals,
        "p_domain": before_first(dom, "."), "p_suffix": after_first(dom, "."),
        "os_name": before_first(F.col("id_30"), " "),
        "browser": before_first(F.col("id_31"), " "),
        "screen_w": F.when(F.instr("id_33", "x") > 0, before_first(F.col("id_33"), "x").try_cast("int")),
        "screen_h": F.when(F.instr("id_33", "x") > 0, after_first(F.col("id_33"), "x").try_cast("int")),
        "card1_addr1": F.concat(F.col("card1").cast("string"), F.lit("_"),
                                F.col("addr1").cast("bigint").cast("string")),
    })
    stats = t.groupBy("card1").agg(F.count(F.lit(1)).alias("card1_count"),
                                   F.avg("transaction_amt").alias("__card_mean"))
    j = j.join(stats, "card1", "left")
    return j.withColumn("amt_to_card_mean", F.try_divide(
        F.col("transaction_amt"), F.when(F.col("__card_mean") != 0, F.col("__card_mean")))).drop(
        "__card_mean")


FEATURE_COLUMNS = ["transaction_id", "is_fraud", "transaction_dt", "transaction_amt", "hour", "weekday",
                   "cents", "decimals", "p_domain", "p_suffix", "os_name", "browser", "screen_w",
                   "screen_h", "device_type", "card1_addr1", "card1_count", "amt_to_card_mean"]


def fraud_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fraud model's feature table: one row per transaction."""
    t = transactions(spark, data_dir)
    ident = load(spark, data_dir, "tx_identity")
    return fraud_features(t, ident).select(*FEATURE_COLUMNS)


def orphan_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity rows without a transaction (must be empty)."""
    return load(spark, data_dir, "tx_identity").join(
        transactions(spark, data_dir).select("transaction_id"), "transaction_id", "left_anti")


def write_fraud_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Check that every identity row matches a transaction, then write the table."""
    orphans = orphan_identities(spark, data_dir).limit(1).count()
    if orphans:
        raise ValueError("identity rows without a matching transaction")
    fraud_feature_table(spark, data_dir).write.mode("overwrite").parquet(out_dir)


FRAUD_FEATURE_TABLE_SQL = f"""
WITH j AS (SELECT * FROM card_transactions t LEFT JOIN tx_identity i USING (transaction_id)),
s AS (SELECT card1, count(*) AS c, avg(transaction_amt) AS m FROM card_transactions GROUP BY card1)
SELECT transaction_id, is_fraud, transaction_dt, transaction_amt,
  CAST(((floor(transaction_dt / 3600) % 24) + 24) % 24 AS INTEGER) AS hour,
  CAST(floor(((transaction_dt / 86400.0 - 1) % 7 + 7) % 7) AS INTEGER) AS weekday,
  {_AMOUNT_EXPR} AS cents, {_DECIMALS_EXPR} AS decimals,
  split_part(lower(p_emaildomain), '.', 1) AS p_domain,
  CASE WHEN strpos(p_emaildomain, '.') > 0 THEN lower(p_emaildomain)[strpos(p_emaildomain, '.') + 1:] END
    AS p_suffix,
  split_part(id_30, ' ', 1) AS os_name, split_part(id_31, ' ', 1) AS browser,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(split_part(id_33, 'x', 1) AS INTEGER) END AS screen_w,
  CASE WHEN strpos(id_33, 'x') > 0 THEN TRY_CAST(id_33[strpos(id_33, 'x') + 1:] AS INTEGER) END AS screen_h,
  device_type,
  CAST(card1 AS VARCHAR) || '_' || CAST(CAST(addr1 AS BIGINT) AS VARCHAR) AS card1_addr1,
  s.c AS card1_count, CASE WHEN s.m <> 0 THEN transaction_amt / s.m END AS amt_to_card_mean
FROM j JOIN s USING (card1)
"""


# Named jobs of this module, in the order they are documented.
JOBS = [
    "amount_decimal_features",
    "device_string_fields",
    "card_amount_relative",
    "count_encode_cards",
    "card_address_profile",
    "collapse_rare_domains",
    "roc_auc_by_product",
    "uninformative_columns",
    "ks_drift_by_time",
    "downcast_by_range",
    "quantile_bins",
    "fraud_time_splits",
    "fraud_feature_table",
]
