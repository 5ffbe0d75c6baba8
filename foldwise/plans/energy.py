"""Energy jobs: hourly meter readings, building metadata and site weather.

Readings are keyed by (building_id, meter, timestamp); a series is one
(building_id, meter).  Exact repeated rows are copies and count once.  Every
window is partitioned by series or by site, whose length is bounded by the hours
of a year, so no single task ever holds more than one series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldwise.functions import weather as wx
from foldwise.operators import joins, repair, windows
from foldwise.operators.ranks import ordinal_rank
from foldwise.sources.tables import distinct_on, load

SERIES = ["building_id", "meter"]
READING_KEY = ["building_id", "meter", "timestamp"]
WEATHER_KEY = ["site_id", "timestamp"]
WEATHER_COLS = ["air_temperature", "cloud_coverage", "dew_temperature", "precip_depth_1_hr",
                "sea_level_pressure", "wind_direction", "wind_speed"]
YEAR_START = "TIMESTAMP_NTZ'2016-01-01 00:00:00'"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings (exact repeated rows once)."""
    return distinct_on(load(spark, data_dir, "meter_readings"), READING_KEY)


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weather rows (exact repeated rows once)."""
    return distinct_on(load(spark, data_dir, "site_weather"), WEATHER_KEY)


def hour_of_year(ts: str = "timestamp"):
    return F.expr(f"timestampdiff(HOUR, {YEAR_START}, {ts})")


def weekday(ts: str = "timestamp"):
    """Monday = 0."""
    return F.weekday(ts)


# ---------------------------------------------------------------- daily totals

def meter_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums by site and by primary use, each with and without meter, in one
    grouping-sets aggregate (one scan and one shuffle instead of four)."""
    r = readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    b = load(spark, data_dir, "buildings").select("building_id", "site_id", "primary_use")
    j = r.join(b, "building_id").withColumn("day", F.to_date("timestamp"))
    g = j.groupingSets(
        [["site_id", "day"], ["site_id", "meter", "day"], ["primary_use", "day"],
         ["primary_use", "meter", "day"]],
        "site_id", "primary_use", "meter", "day",
    ).agg(F.sum("meter_reading").alias("total"), F.count(F.lit(1)).alias("n"),
          F.grouping_id().alias("__gid"))
    name = (F.when(F.col("__gid") == 6, "site").when(F.col("__gid") == 4, "site_meter")
            .when(F.col("__gid") == 10, "use").otherwise("use_meter"))
    return g.select(name.alias("grouping"), "site_id", "primary_use",
                    F.col("meter").cast("tinyint"), "day", "total", "n")


METER_DAILY_TOTALS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (building_id, meter, timestamp) * FROM meter_readings
), j AS (
  SELECT r.meter, r.meter_reading, b.site_id, b.primary_use, CAST(r.timestamp AS DATE) AS day
  FROM r JOIN buildings b USING (building_id) WHERE r.meter_reading IS NOT NULL
)
SELECT 'site' AS grouping, site_id, NULL::VARCHAR AS primary_use, NULL::TINYINT AS meter, day,
       sum(meter_reading) AS total, count(*) AS n FROM j GROUP BY site_id, day
UNION ALL
SELECT 'site_meter', site_id, NULL, meter, day, sum(meter_reading), count(*) FROM j
GROUP BY site_id, meter, day
UNION ALL
SELECT 'use', NULL, primary_use, NULL, day, sum(meter_reading), count(*) FROM j GROUP BY primary_use, day
UNION ALL
SELECT 'use_meter', NULL, primary_use, meter, day, sum(meter_reading), count(*) FROM j
GROUP BY primary_use, meter, day
"""


# ---------------------------------------------------------------- weekly means

def _week_end(ts: str = "timestamp"):
    d = F.to_date(ts)
    return F.date_add(d, (F.lit(6) - F.weekday(d)))


def meter_weekly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading per series and Monday-to-Sunday week, labelled by its Sunday;
    weeks without readings inside a series' span appear with a null mean."""
    r = readings(spark, data_dir).withColumn("week_end", _week_end())
    agg = r.groupBy(*SERIES, "week_end").agg(F.avg("meter_reading").alias("mean_reading"),
                                            F.count("meter_reading").alias("n"))
    span = agg.groupBy(*SERIES).agg(F.min("week_end").alias("lo"), F.max("week_end").alias("hi"))
    grid = span.select(*SERIES, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS")))
                       .alias("week_end"))
    out = grid.join(agg, [*SERIES, "week_end"], "left")
    return out.select("building_id", F.col("meter").cast("tinyint"), "week_end", "mean_reading",
                      F.coalesce("n", F.lit(0)).alias("n"))


METER_WEEKLY_MEAN_SQL = """
WITH r AS (
  SELECT DISTINCT ON (building_id, meter, timestamp) building_id, meter, meter_reading,
    CAST(timestamp AS DATE) + CAST(6 - (isodow(timestamp) - 1) AS INTEGER) AS week_end
  FROM meter_readings
), agg AS (
  SELECT building_id, meter, week_end, avg(meter_reading) AS mean_reading, count(meter_reading) AS n
  FROM r GROUP BY ALL
), span AS (
  SELECT building_id, meter, min(week_end) AS lo, max(week_end) AS hi FROM agg GROUP BY ALL
), grid AS (
  SELECT building_id, meter, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end
  FROM span
)
SELECT g.building_id, g.meter, g.week_end, a.mean_reading, coalesce(a.n, 0) AS n
FROM grid g LEFT JOIN agg a USING (building_id, meter, week_end)
"""


# ---------------------------------------------------------------- coverage

def meter_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of all timestamps each series lacks, and series absent at each timestamp."""
    r = readings(spark, data_dir).select(*READING_KEY)
    totals = r.agg(F.countDistinct("timestamp").alias("H"),
                   F.countDistinct("building_id", "meter").alias("S"))
    per_series = r.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("c"))
    per_hour = r.groupBy("timestamp").agg(F.count(F.lit(1)).alias("c"))
    s = joins.with_scalars(per_series, totals).select(
        F.lit("series").alias("kind"), "building_id", F.col("meter").cast("tinyint"),
        F.lit(None).cast("timestamp_ntz").alias("hour"),
        (1.0 - F.col("c") / F.col("H")).alias("missing_share"),
        F.lit(None).cast("bigint").alias("absent"))
    h = joins.with_scalars(per_hour, totals).select(
        F.lit("hour").alias("kind"), F.lit(None).cast("bigint").alias("building_id"),
        F.lit(None).cast("tinyint").alias("meter"), F.col("timestamp").alias("hour"),
        F.lit(None).cast("double").alias("missing_share"),
        (F.col("S") - F.col("c")).alias("absent"))
    return s.unionByName(h)


METER_COVERAGE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT building_id, meter, timestamp FROM meter_readings),
t AS (SELECT count(DISTINCT timestamp) AS H, count(DISTINCT (building_id, meter)) AS S FROM r)
SELECT 'series' AS kind, building_id, meter, NULL::TIMESTAMP AS hour,
       1.0 - count(*) / any_value(t.H) AS missing_share, NULL::BIGINT AS absent
FROM r, t GROUP BY building_id, meter
UNION ALL
SELECT 'hour', NULL, NULL, timestamp, NULL, any_value(t.S) - count(*) FROM r, t GROUP BY timestamp
"""


# ---------------------------------------------------------------- runs

def meter_flat_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop stuck-meter stretches: a run of equal readings longer than 24 rows keeps
    only its first row."""
    r = readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    out = windows.drop_flat_runs(r, SERIES, ["timestamp"], "meter_reading", 24)
    return out.select("building_id", F.col("meter").cast("tinyint"), "timestamp",
                      "meter_reading", "run_length")


METER_FLAT_RUNS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (building_id, meter, timestamp) * FROM meter_readings
  WHERE meter_reading IS NOT NULL
), c AS (
  SELECT *, CASE WHEN lag(meter_reading) OVER w IS NULL OR lag(meter_reading) OVER w <> meter_reading
            THEN 1 ELSE 0 END AS chg
  FROM r WINDOW w AS (PARTITION BY building_id, meter ORDER BY timestamp)
), g AS (
  SELECT *, sum(chg) OVER (PARTITION BY building_id, meter ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c
), l AS (
  SELECT *, count(*) OVER (PARTITION BY building_id, meter, run) AS run_length,
         min(timestamp) OVER (PARTITION BY building_id, meter, run) AS first_ts FROM g
)
SELECT building_id, meter, timestamp, meter_reading, CAST(run_length AS INTEGER) AS run_length
FROM l WHERE run_length <= 24 OR timestamp = first_ts
"""


def _zero_runs(r: DataFrame) -> DataFrame:
    """Annotate rows with their zero run: length, first and last hour of year."""
    r = r.withColumn("__zero", F.col("meter_reading") == 0).withColumn("__hour", hour_of_year())
    r = windows.run_ids(r, SERIES, ["timestamp"], F.col("__zero"), "__run")
    wr = Window.partitionBy(*SERIES, "__run")
    return r.withColumns({
        "__len": F.count(F.lit(1)).over(wr),
        "__first_h": F.min("__hour").over(wr),
        "__last_h": F.max("__hour").over(wr),
    }).withColumn("run_length", F.when(F.col("__zero"), F.col("__len")).otherwise(0).cast("int"))


def flag_zero_runs(r: DataFrame, min_len: int = 48, summer=(3000, 7500),
                   winter_start=(0, 500), winter_end=(8283, 8783)) -> DataFrame:
    """Per-meter rules for suspicious zero runs (adds ``run_length`` and ``bad``).

    Meter 0: every zero.  Meters 2 and 3: runs of at least ``min_len`` rows unless
    the run lies wholly inside the summer hours.  Meter 1: runs of at least
    ``min_len`` rows, except that a series having long runs both starting in the
    first winter window and ending in the last one keeps those runs.
    """
    z = _zero_runs(r)
    long_run = F.col("__zero") & (F.col("__len") >= min_len)
    in_jan = long_run & F.col("__first_h").between(*winter_start)
    in_dec = long_run & F.col("__last_h").between(*winter_end)
    ws = Window.partitionBy(*SERIES)
    z = z.withColumns({"__has_jan": F.max(in_jan.cast("int")).over(ws) == 1,
                       "__has_dec": F.max(in_dec.cast("int")).over(ws) == 1})
    inside_summer = (F.col("__first_h") >= summer[0]) & (F.col("__last_h") <= summer[1])
    bad = (F.when(F.col("meter") == 0, F.col("__zero"))
           .when(F.col("meter").isin(2, 3), long_run & ~inside_summer)
           .when(F.col("meter") == 1,
                 long_run & ~(F.col("__has_jan") & F.col("__has_dec") & (in_jan | in_dec)))
           .otherwise(F.lit(False)))
    return z.withColumn("bad", F.coalesce(bad, F.lit(False))).drop(
        "__zero", "__hour", "__run", "__len", "__first_h", "__last_h", "__has_jan", "__has_dec")


def meter_zero_run_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings in suspicious zero runs by the per-meter rules."""
    r = readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    out = flag_zero_runs(r)
    return out.select("building_id", F.col("meter").cast("tinyint"), "timestamp", "run_length", "bad")


METER_ZERO_RUN_FLAGS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (building_id, meter, timestamp) building_id, meter, timestamp, meter_reading,
         meter_reading = 0 AS z, date_diff('hour', TIMESTAMP '2016-01-01', timestamp) AS h
  FROM meter_readings WHERE meter_reading IS NOT NULL
), c AS (
  SELECT *, CASE WHEN lag(z) OVER w IS NULL OR lag(z) OVER w <> z THEN 1 ELSE 0 END AS chg
  FROM r WINDOW w AS (PARTITION BY building_id, meter ORDER BY timestamp)
), g AS (
  SELECT *, sum(chg) OVER (PARTITION BY building_id, meter ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c
), l AS (
  SELECT *, count(*) OVER p AS len, min(h) OVER p AS fh, max(h) OVER p AS lh
  FROM g WINDOW p AS (PARTITION BY building_id, meter, run)
), f AS (
  SELECT *, z AND len >= 48 AS long_run,
         z AND len >= 48 AND fh BETWEEN 0 AND 500 AS in_jan,
         z AND len >= 48 AND lh BETWEEN 8283 AND 8783 AS in_dec FROM l
), s AS (
  SELECT *, bool_or(in_jan) OVER (PARTITION BY building_id, meter) AS has_jan,
         bool_or(in_dec) OVER (PARTITION BY building_id, meter) AS has_dec FROM f
)
SELECT building_id, meter, timestamp, CAST(CASE WHEN z THEN len ELSE 0 END AS INTEGER) AS run_length,
  coalesce(CASE WHEN meter = 0 THEN z
       WHEN meter IN (2, 3) THEN long_run AND NOT (fh >= 3000 AND lh <= 7500)
       WHEN meter = 1 THEN long_run AND NOT (has_jan AND has_dec AND (in_jan OR in_dec))
       ELSE false END, false) AS bad
FROM s
"""


# ---------------------------------------------------------------- differences and errors

def meter_log_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed-log difference of each reading from the previous row of its series."""
    r = readings(spark, data_dir)
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    sl = F.signum("meter_reading") * F.log1p(F.abs("meter_reading"))
    r = r.withColumn("__l", sl)
    return r.select("building_id", F.col("meter").cast("tinyint"), "timestamp",
                    (F.col("__l") - F.lag("__l").over(w)).alias("log_diff"))


METER_LOG_DIFFERENCE_SQL = """
WITH r AS (SELECT DISTINCT ON (building_id, meter, timestamp) building_id, meter, timestamp,
             sign(meter_reading) * ln(1 + abs(meter_reading)) AS l FROM meter_readings)
SELECT building_id, meter, timestamp,
       l - lag(l) OVER (PARTITION BY building_id, meter ORDER BY timestamp) AS log_diff FROM r
"""


def meter_error_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and RMSLE of the previous-row forecast per series, worst first, plus the
    unweighted mean over series.  The ranking over all series is bucketed by value
    (see ``ordinal_rank``) rather than run as one global window."""
    r = readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    w = Window.partitionBy(*SERIES).orderBy("timestamp")
    r = r.withColumn("f", F.lag("meter_reading").over(w)).where(F.col("f").isNotNull())
    y, f = F.col("meter_reading"), F.col("f")
    per = r.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((y - f) * (y - f))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.log1p(y) - F.log1p(f), 2))).alias("rmsle"))
    ranked = ordinal_rank(per.withColumn("__neg", -F.col("rmse")), [],
                          ["__neg", "building_id", "meter"], "rank").drop("__neg")
    series = ranked.select("building_id", F.col("meter").cast("tinyint"), "n", "rmse", "rmsle",
                           "rank")
    overall = per.agg(F.sum("n").alias("n"), F.avg("rmse").alias("rmse"),
                      F.avg("rmsle").alias("rmsle")).select(
        F.lit(None).cast("bigint").alias("building_id"), F.lit(None).cast("tinyint").alias("meter"),
        "n", "rmse", "rmsle", F.lit(None).cast("int").alias("rank"))
    return series.unionByName(overall)


METER_ERROR_BY_GROUP_SQL = """
WITH r AS (SELECT DISTINCT ON (building_id, meter, timestamp) * FROM meter_readings
           WHERE meter_reading IS NOT NULL),
f AS (SELECT *, lag(meter_reading) OVER (PARTITION BY building_id, meter ORDER BY timestamp) AS f FROM r),
per AS (
  SELECT building_id, meter, count(*) AS n,
         sqrt(avg((meter_reading - f) * (meter_reading - f))) AS rmse,
         sqrt(avg(pow(ln(1 + meter_reading) - ln(1 + f), 2))) AS rmsle
  FROM f WHERE f IS NOT NULL GROUP BY building_id, meter
)
SELECT building_id, meter, n, rmse, rmsle,
       CAST(row_number() OVER (ORDER BY rmse DESC, building_id, meter) AS INTEGER) AS rank FROM per
UNION ALL
SELECT NULL, NULL, sum(n), avg(rmse), avg(rmsle), NULL FROM per
"""


# ---------------------------------------------------------------- exclusion rules

EXCLUSION_CUTOFF = "2016-05-20 00:00:00"


def exclusion_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings joined to buildings, with one boolean column per named rule."""
    r = load(spark, data_dir, "meter_readings")
    b = load(spark, data_dir, "buildings").select("building_id", "site_id")
    first_site = b.agg(F.min("site_id").alias("__first_site"))
    j = joins.with_scalars(r.join(b, "building_id"), first_site)
    rules = {
        "early_site": (F.col("meter") == 0)
        & (F.col("timestamp") < F.lit(EXCLUSION_CUTOFF).cast("timestamp_ntz"))
        & (F.col("site_id") == F.col("__first_site")),
        "extreme": F.col("meter_reading") > 100000,
        "null_reading": F.col("meter_reading").isNull(),
    }
    return j.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in rules.items()}).drop(
        "__first_site")


def meter_exclusion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matched by each named exclusion rule, and rows matching none."""
    j = exclusion_flags(spark, data_dir)
    names = ["early_site", "extreme", "null_reading"]
    none = ~(F.col(names[0]) | F.col(names[1]) | F.col(names[2]))
    counts = j.agg(*[F.count_if(F.col(n)).alias(n) for n in names],
                   F.count_if(none).alias("kept"))
    return counts.unpivot([], [*names, "kept"], "rule", "n_matched")


def write_kept_readings(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the readings that match no exclusion rule as Parquet."""
    j = exclusion_flags(spark, data_dir)
    kept = j.where(~(F.col("early_site") | F.col("extreme") | F.col("null_reading")))
    kept.select("building_id", "meter", "timestamp", "meter_reading").write.mode(
        "overwrite").parquet(out_dir)


METER_EXCLUSION_RULES_SQL = """
WITH j AS (
  SELECT r.*, b.site_id,
    coalesce(r.meter = 0 AND r.timestamp < TIMESTAMP '2016-05-20 00:00:00'
             AND b.site_id = (SELECT min(site_id) FROM buildings), false) AS early_site,
    coalesce(r.meter_reading > 100000, false) AS extreme,
    r.meter_reading IS NULL AS null_reading
  FROM meter_readings r JOIN buildings b USING (building_id)
)
SELECT 'early_site' AS rule, count(*) FILTER (WHERE early_site) AS n_matched FROM j
UNION ALL SELECT 'extreme', count(*) FILTER (WHERE extreme) FROM j
UNION ALL SELECT 'null_reading', count(*) FILTER (WHERE null_reading) FROM j
UNION ALL SELECT 'kept', count(*) FILTER (WHERE NOT (early_site OR extreme OR null_reading)) FROM j
"""


# ---------------------------------------------------------------- caps and signatures

def meter_cap_quantile(df: DataFrame, q: float = 0.995) -> DataFrame:
    """Cap each reading at the floor of its series' exact ``q`` quantile."""
    w = Window.partitionBy(*SERIES)
    cap = F.floor(F.percentile("meter_reading", q).over(w)).cast("double")
    return df.withColumn("cap", cap).withColumn(
        "capped", F.when(F.col("meter_reading").isNotNull(), F.least("meter_reading", "cap")))


def cap_by_group_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading capped at its series' 99.5th percentile truncated to an integer."""
    out = meter_cap_quantile(readings(spark, data_dir))
    return out.select("building_id", F.col("meter").cast("tinyint"), "timestamp", "cap", "capped")


CAP_BY_GROUP_QUANTILE_SQL = """
WITH r AS (SELECT DISTINCT ON (building_id, meter, timestamp) * FROM meter_readings),
c AS (SELECT *, CAST(floor(quantile_cont(meter_reading, 0.995) OVER (PARTITION BY building_id, meter))
                     AS DOUBLE) AS cap FROM r)
SELECT building_id, meter, timestamp, cap,
       CASE WHEN meter_reading IS NOT NULL THEN least(meter_reading, cap) END AS capped FROM c
"""


def building_meter_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each building's set of meters as one sorted "_"-joined category."""
    r = load(spark, data_dir, "meter_readings")
    meters = r.groupBy("building_id").agg(F.array_sort(F.collect_set("meter")).alias("__m"))
    b = load(spark, data_dir, "buildings").select("building_id")
    j = b.join(meters, "building_id", "left")
    m = F.coalesce(F.col("__m"), F.array().cast("array<tinyint>"))
    return j.select("building_id",
                    F.array_join(F.transform(m, lambda x: x.cast("string")), "_").alias("signature"),
                    F.size(m).cast("int").alias("n_meters"))


BUILDING_METER_SIGNATURE_SQL = """
WITH m AS (SELECT building_id, list_sort(list(DISTINCT meter)) AS ms FROM meter_readings GROUP BY 1)
SELECT b.building_id, coalesce(array_to_string(m.ms, '_'), '') AS signature,
       CAST(coalesce(len(m.ms), 0) AS INTEGER) AS n_meters
FROM buildings b LEFT JOIN m USING (building_id)
"""


def building_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Height, volume, surface and age from area and floors (3 m per floor; a
    missing floor count is one floor; square footprint)."""
    b = load(spark, data_dir, "buildings")
    height = (F.lit(3) * F.coalesce("floor_count", F.lit(1))).cast("int")
    x = F.col("square_feet")
    return b.select("building_id", height.alias("height"),
                    (height * x).alias("volume"),
                    (2.0 * (x + 2.0 * F.sqrt(x) * height)).alias("surface"),
                    (F.lit(2016) - F.col("year_built")).cast("int").alias("age"))


BUILDING_FEATURES_SQL = """
SELECT building_id, CAST(3 * coalesce(floor_count, 1) AS INTEGER) AS height,
       3 * coalesce(floor_count, 1) * square_feet AS volume,
       2 * (square_feet + 2 * sqrt(square_feet) * 3 * coalesce(floor_count, 1)) AS surface,
       CAST(2016 - year_built AS INTEGER) AS age
FROM buildings
"""


# ---------------------------------------------------------------- calendar

HOLIDAY_DATES = ["2016-01-01", "2016-05-30", "2016-07-04", "2016-11-24", "2016-12-26"]


def site_calendar(spark: SparkSession, data_dir: str, dates=HOLIDAY_DATES) -> DataFrame:
    """A (site_id, date) holiday table for every site in buildings."""
    sites = load(spark, data_dir, "buildings").select("site_id").distinct()
    arr = F.array(*[F.lit(d).cast("date") for d in dates])
    return sites.select("site_id", F.explode(arr).alias("date"))


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stored reading whose date is a holiday at its building's site."""
    r = load(spark, data_dir, "meter_readings")
    b = load(spark, data_dir, "buildings").select("building_id", "site_id")
    j = r.join(b, "building_id")
    out = joins.holiday_flag(j, "timestamp", "site_id", site_calendar(spark, data_dir),
                             "site_id", "date")
    return out.select("building_id", F.col("meter").cast("tinyint"), "timestamp", "is_holiday")


HOLIDAY_FLAG_SQL = """
WITH cal AS (SELECT DISTINCT site_id, d AS date FROM buildings,
  (SELECT unnest([DATE '2016-01-01', DATE '2016-05-30', DATE '2016-07-04', DATE '2016-11-24',
                  DATE '2016-12-26']) AS d))
SELECT r.building_id, r.meter, r.timestamp,
       EXISTS (SELECT 1 FROM cal WHERE cal.site_id = b.site_id AND cal.date = CAST(r.timestamp AS DATE))
         AS is_holiday
FROM meter_readings r JOIN buildings b USING (building_id)
"""


# ---------------------------------------------------------------- weather repair

def weather_on_grid(w: DataFrame, cols=WEATHER_COLS, bounds: DataFrame | None = None) -> DataFrame:
    """Distinct weather on a complete hourly grid per site, gaps filled linearly in time."""
    grid = repair.complete_time_grid(w, ["site_id"], "timestamp", "1 hour", bounds=bounds)
    pos = F.expr(f"timestampdiff(SECOND, {YEAR_START}, timestamp)")
    return repair.interpolate_linear(grid, ["site_id"], pos, cols)


def weather_hourly_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site on a complete hourly grid, missing weather filled linearly in time."""
    out = weather_on_grid(weather(spark, data_dir))
    return out.select("site_id", "timestamp", "observed", *WEATHER_COLS)


def _interp_sql(c: str) -> str:
    return f"""CASE WHEN {c} IS NOT NULL THEN {c}
      WHEN p_{c}.v IS NOT NULL AND n_{c}.v IS NOT NULL THEN
        CASE WHEN n_{c}.p = p_{c}.p THEN p_{c}.v
             ELSE p_{c}.v + (n_{c}.v - p_{c}.v) * (pos - p_{c}.p) / (n_{c}.p - p_{c}.p) END
      WHEN p_{c}.v IS NOT NULL THEN p_{c}.v ELSE n_{c}.v END AS {c}"""


def _interp_windows_sql(cols) -> str:
    parts = []
    for c in cols:
        point = f"CASE WHEN {c} IS NOT NULL THEN {{'p': pos, 'v': {c}}} END"
        parts.append(f"last({point} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY pos "
                     f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p_{c}")
        parts.append(f"first({point} IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY pos "
                     f"ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS n_{c}")
    return ",\n  ".join(parts)


WEATHER_HOURLY_REPAIR_SQL = f"""
WITH w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather),
span AS (SELECT site_id, min(timestamp) AS lo, max(timestamp) AS hi FROM w GROUP BY site_id),
grid AS (SELECT site_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM span),
g AS (
  SELECT g.site_id, g.timestamp, w.site_id IS NOT NULL AS observed,
         CAST(epoch(g.timestamp) AS DOUBLE) AS pos, {", ".join("w." + c for c in WEATHER_COLS)}
  FROM grid g LEFT JOIN w USING (site_id, timestamp)
), n AS (
  SELECT *, {_interp_windows_sql(WEATHER_COLS)} FROM g
)
SELECT site_id, timestamp, observed, {", ".join(_interp_sql(c) for c in WEATHER_COLS)} FROM n
"""


def weather_rolling_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-row mean and sample std of air temperature per site."""
    w = weather(spark, data_dir)
    out = windows.rolling_trailing(w, ["site_id"], ["timestamp"], "air_temperature", 24,
                                   "temp_mean24", "temp_std24")
    return out.select("site_id", "timestamp", "air_temperature", "temp_mean24", "temp_std24")


WEATHER_ROLLING_TRAILING_SQL = """
WITH w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather)
SELECT site_id, timestamp, air_temperature,
  avg(air_temperature) OVER x AS temp_mean24, stddev_samp(air_temperature) OVER x AS temp_std24
FROM w WINDOW x AS (PARTITION BY site_id ORDER BY timestamp ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""


def weather_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values per site and weather column (rows as stored)."""
    w = load(spark, data_dir, "site_weather")
    wide = w.groupBy("site_id").agg(F.count(F.lit(1)).alias("n"),
                                    *[F.avg(F.col(c).isNull().cast("double")).alias(c)
                                      for c in WEATHER_COLS])
    return wide.unpivot(["site_id", "n"], WEATHER_COLS, "column", "null_share").select(
        "site_id", "column", "n", "null_share")


WEATHER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT site_id, '{c}' AS column, count(*) AS n, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END)"
    f" AS null_share FROM site_weather GROUP BY site_id" for c in WEATHER_COLS)


def weather_calendar_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing temperature filled with the rounded mean of the same site, month and day."""
    w = weather(spark, data_dir).withColumns({"__m": F.month("timestamp"),
                                             "__d": F.dayofmonth("timestamp")})
    out = repair.impute_calendar_mean(w, ["site_id", "__m", "__d"], "air_temperature", "filled")
    return out.select("site_id", "timestamp", "filled", "imputed")


WEATHER_CALENDAR_IMPUTE_SQL = """
WITH w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather),
m AS (SELECT *, round_even(avg(CAST(air_temperature AS DECIMAL(28,10))) OVER (PARTITION BY site_id, month(timestamp),
                                                       day(timestamp)), 1) AS m FROM w)
SELECT site_id, timestamp, coalesce(air_temperature, m) AS filled,
       air_temperature IS NULL AND m IS NOT NULL AS imputed FROM m
"""


def weather_weighted_window_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing pressure from up to ten observed neighbours each side, triangular weights."""
    w = weather(spark, data_dir)
    out = repair.impute_weighted_window(w, ["site_id"], ["timestamp"], "sea_level_pressure",
                                        "filled_pressure", 10, 1)
    return out.select("site_id", "timestamp", "filled_pressure")


def _weighted_sql() -> str:
    num, den = [], []
    for d in range(1, 11):
        for fn in ("lag", "lead"):
            v = f"{fn}(CAST(sea_level_pressure AS DECIMAL(28,10)), {d}) OVER x"
            num.append(f"coalesce({v} * {11 - d}, 0)")
            den.append(f"CASE WHEN {v} IS NOT NULL THEN {11 - d} ELSE 0 END")
    return f"({' + '.join(num)}) AS num, ({' + '.join(den)}) AS den"


WEATHER_WEIGHTED_WINDOW_IMPUTE_SQL = f"""
WITH w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather),
s AS (SELECT site_id, timestamp, sea_level_pressure, {_weighted_sql()}
      FROM w WINDOW x AS (PARTITION BY site_id ORDER BY timestamp))
SELECT site_id, timestamp,
  CASE WHEN sea_level_pressure IS NOT NULL THEN sea_level_pressure
       WHEN den > 0 THEN round_even(num / den, 1) END AS filled_pressure FROM s
"""


# ---------------------------------------------------------------- wind and local time

from foldwise.functions.weather import BEAUFORT_EDGES


def wind_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compass sector (16) and Beaufort class (right-closed bins) of each weather row."""
    w = weather(spark, data_dir)
    from foldwise.functions.weather import beaufort, compass
    return w.select("site_id", "timestamp", compass("wind_direction").alias("compass"),
                    beaufort("wind_speed").alias("beaufort"))


WIND_CLASSES_SQL = f"""
WITH w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather)
SELECT site_id, timestamp,
  CAST(((CAST(round_even(wind_direction / 22.5 + 0.5, 0) AS BIGINT) % 16) + 16) % 16 AS INTEGER) AS compass,
  CASE WHEN wind_speed > 0 AND wind_speed <= 33 THEN
    CAST(len(list_filter({BEAUFORT_EDGES}, lambda e: e < wind_speed)) - 1 AS INTEGER) END AS beaufort
FROM w
"""


def local_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in site offsets: site s is ``-(s mod 5) - 4`` hours from UTC."""
    sites = load(spark, data_dir, "site_weather").select("site_id").distinct()
    return sites.withColumn("offset_hours", -F.pmod("site_id", F.lit(5)) - 4)


def to_local_time(df: DataFrame, ts: str, key: str, offsets: DataFrame, out: str = "local_ts"
                  ) -> DataFrame:
    """Shift ``ts`` by a fixed number of hours per key (no daylight saving)."""
    j = df.join(offsets.select(key, "offset_hours"), key, "left")
    return j.withColumn(out, F.expr(f"timestampadd(HOUR, offset_hours, {ts})")).drop("offset_hours")


def local_time_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather timestamps moved to local time with per-site fixed offsets."""
    w = load(spark, data_dir, "site_weather")
    out = to_local_time(w, "timestamp", "site_id", local_offsets(spark, data_dir))
    return out.select("site_id", "timestamp", "local_ts", F.hour("local_ts").alias("local_hour"),
                      F.to_date("local_ts").alias("local_date"))


LOCAL_TIME_SHIFT_SQL = """
SELECT site_id, timestamp, timestamp + to_hours(CAST(-(site_id % 5) - 4 AS BIGINT)) AS local_ts,
  CAST(hour(timestamp + to_hours(CAST(-(site_id % 5) - 4 AS BIGINT))) AS INTEGER) AS local_hour,
  CAST(timestamp + to_hours(CAST(-(site_id % 5) - 4 AS BIGINT)) AS DATE) AS local_date
FROM site_weather
"""


# ---------------------------------------------------------------- training table

TRAIN_WEATHER_COLS = ["air_temperature", "dew_temperature", "sea_level_pressure", "wind_speed"]
BUILDING_COLS = ["site_id", "primary_use", "square_feet", "year_built", "floor_count"]


def clean_readings(r: DataFrame, min_len: int = 48) -> DataFrame:
    """Drop null readings, every zero of meter 0, and for other meters every reading
    inside a run of at least ``min_len`` consecutive zeros of its series."""
    r = r.where(F.col("meter_reading").isNotNull())
    z = _zero_runs(r)
    bad = (F.col("meter_reading") == 0) & ((F.col("meter") == 0) | (F.col("__len") >= min_len))
    return z.where(~bad).drop("__zero", "__hour", "__run", "__len", "__first_h", "__last_h",
                              "run_length")


def site_weather_for(readings_by_site: DataFrame, w: DataFrame, cols=TRAIN_WEATHER_COLS
                     ) -> DataFrame:
    """Hourly weather per site covering both the weather's and the readings' span,
    gaps filled linearly in time (nearest value past either end)."""
    spans = (w.select("site_id", "timestamp")
             .unionByName(readings_by_site.select("site_id", "timestamp"))
             .groupBy("site_id").agg(F.min("timestamp").alias("__lo"),
                                     F.max("timestamp").alias("__hi")))
    return weather_on_grid(w.select("site_id", "timestamp", *cols), cols, bounds=spans)


def energy_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready hourly table: clean readings, building columns, repaired weather,
    calendar fields and the log target."""
    b = load(spark, data_dir, "buildings").select("building_id", *BUILDING_COLS)
    r = clean_readings(readings(spark, data_dir)).join(b, "building_id")
    w = site_weather_for(r, weather(spark, data_dir))
    j = r.join(w.drop("observed"), ["site_id", "timestamp"], "left")
    return j.select(
        "building_id", F.col("meter").cast("tinyint"), "timestamp", "meter_reading",
        F.log1p("meter_reading").alias("log_reading"), *BUILDING_COLS, *TRAIN_WEATHER_COLS,
        F.hour("timestamp").alias("hour"), weekday().alias("weekday"),
        F.month("timestamp").alias("month"))


def write_energy_training_table(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the training table as Parquet partitioned by meter."""
    energy_training_table(spark, data_dir).write.mode("overwrite").partitionBy("meter").parquet(
        out_dir)


ENERGY_TRAINING_TABLE_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (building_id, meter, timestamp) * FROM meter_readings
  WHERE meter_reading IS NOT NULL
), c AS (
  SELECT *, CASE WHEN lag(meter_reading = 0) OVER w IS NULL OR lag(meter_reading = 0) OVER w
                      <> (meter_reading = 0) THEN 1 ELSE 0 END AS chg
  FROM r WINDOW w AS (PARTITION BY building_id, meter ORDER BY timestamp)
), g AS (
  SELECT *, sum(chg) OVER (PARTITION BY building_id, meter ORDER BY timestamp
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM c
), l AS (SELECT *, count(*) OVER (PARTITION BY building_id, meter, run) AS len FROM g),
kept AS (
  SELECT l.*, b.site_id, b.primary_use, b.square_feet, b.year_built, b.floor_count
  FROM l JOIN buildings b USING (building_id)
  WHERE NOT (meter_reading = 0 AND (meter = 0 OR len >= 48))
), w AS (SELECT DISTINCT ON (site_id, timestamp) * FROM site_weather),
span AS (
  SELECT site_id, min(timestamp) AS lo, max(timestamp) AS hi FROM
  (SELECT site_id, timestamp FROM w UNION ALL SELECT site_id, timestamp FROM kept) GROUP BY site_id
), grid AS (SELECT site_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp FROM span),
gw AS (
  SELECT g.site_id, g.timestamp, CAST(epoch(g.timestamp) AS DOUBLE) AS pos,
         {", ".join("w." + c for c in TRAIN_WEATHER_COLS)}
  FROM grid g LEFT JOIN w USING (site_id, timestamp)
), n AS (SELECT *, {_interp_windows_sql(TRAIN_WEATHER_COLS)} FROM gw),
filled AS (SELECT site_id, timestamp, {", ".join(_interp_sql(c) for c in TRAIN_WEATHER_COLS)} FROM n)
SELECT k.building_id, k.meter, k.timestamp, k.meter_reading, ln(1 + k.meter_reading) AS log_reading,
  k.site_id, k.primary_use, k.square_feet, k.year_built, k.floor_count,
  {", ".join("f." + c for c in TRAIN_WEATHER_COLS)},
  CAST(hour(k.timestamp) AS INTEGER) AS hour, CAST(isodow(k.timestamp) - 1 AS INTEGER) AS weekday,
  CAST(month(k.timestamp) AS INTEGER) AS month
FROM kept k LEFT JOIN filled f USING (site_id, timestamp)
"""


# Named jobs of this module, in the order they are documented.
JOBS = [
    "meter_daily_totals",
    "meter_weekly_mean",
    "meter_coverage_report",
    "meter_flat_runs",
    "meter_zero_run_flags",
    "meter_log_difference",
    "meter_error_by_group",
    "meter_exclusion_rules",
    "cap_by_group_quantile",
    "building_meter_signature",
    "building_features",
    "holiday_flag",
    "weather_hourly_repair",
    "weather_rolling_trailing",
    "weather_null_profile",
    "weather_calendar_impute",
    "weather_weighted_window_impute",
    "wind_classes",
    "local_time_shift",
    "energy_training_table",
]


# ---------------------------------------------------------------- weather extras

def comfort_indices(w: DataFrame) -> DataFrame:
    """Humidity, heat index, wind chill, feels-like temperature, wind load and dew spread.

    Wind load is the dynamic pressure of the wind on a surface, 0.5 * rho * v^2 (Pa)
    with sea-level air density 1.225 kg/m3; dew spread is air minus dew temperature.
    """
    t, d, v = F.col("air_temperature"), F.col("dew_temperature"), F.col("wind_speed")
    rh = wx.relative_humidity(t, d)
    return w.withColumns({
        "relative_humidity": rh,
        "heat_index_f": wx.heat_index(t, rh),
        "wind_chill_f": wx.wind_chill(t, v),
        "feels_like_f": wx.feels_like(t, rh, v),
        "wind_load": 0.5 * 1.225 * v * v,
        "dew_spread": t - d,
    })


def weather_comfort_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort and load indices for every distinct weather row."""
    out = comfort_indices(weather(spark, data_dir))
    return out.select("site_id", "timestamp", "air_temperature", "dew_temperature", "wind_speed",
                      "relative_humidity", "heat_index_f", "wind_chill_f", "feels_like_f", "wind_load",
                      "dew_spread")


def float_fit(df: DataFrame, cols, max_loss: float = 1e-3, avg_loss: float = 1e-3) -> DataFrame:
    """Whether each double column survives a cast to float within both error limits
    with the same null and distinct counts.

    One unpivot to (column, value) and one grouped aggregate: the relative error
    |x - float(x)| / max(|x|, 1e-12) over non-null values, and the counts before and
    after the cast.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in cols])).alias("__v"))
    long = long.select("__v.column", "__v.x").withColumn("y", F.col("x").cast("float").cast("double"))
    err = F.abs(F.col("x") - F.col("y")) / F.greatest(F.abs(F.col("x")), F.lit(1e-12))
    agg = long.groupBy("column").agg(
        F.max(err).alias("max_error"), F.avg(err).alias("mean_error"),
        F.count_if(F.col("x").isNull()).alias("__nx"), F.count_if(F.col("y").isNull()).alias("__ny"),
        F.count_distinct("x").alias("__dx"), F.count_distinct("y").alias("__dy"))
    ok = ((F.col("max_error") <= max_loss) & (F.col("mean_error") <= avg_loss)
          & (F.col("__nx") == F.col("__ny")) & (F.col("__dx") == F.col("__dy")))
    return agg.select("column", "max_error", "mean_error",
                      F.when(ok, F.lit("float")).otherwise(F.lit("double")).alias("chosen"))


def downcast_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest float type per weather column within the error limits."""
    return float_fit(load(spark, data_dir, "site_weather"), WEATHER_COLS)


def _float_fit_sql(c: str) -> str:
    e = f"abs({c} - CAST(CAST({c} AS FLOAT) AS DOUBLE)) / greatest(abs({c}), 1e-12)"
    return f"""SELECT '{c}' AS "column", max({e}) AS max_error, avg({e}) AS mean_error,
      count(DISTINCT {c}) = count(DISTINCT CAST({c} AS FLOAT)) AS same_distinct FROM site_weather"""


DOWNCAST_CHECKED_SQL = "SELECT \"column\", max_error, mean_error, CASE WHEN max_error <= 1e-3 AND " \
    "mean_error <= 1e-3 AND same_distinct THEN 'float' ELSE 'double' END AS chosen FROM (" + \
    " UNION ALL ".join(_float_fit_sql(c) for c in WEATHER_COLS) + ")"


def seasonal_fill(df: DataFrame, keys, ts: str, col: str, period: int = 24, max_missing: float = 0.4,
                  digits: int = 1) -> DataFrame:
    """Fill gaps of an hourly series around its daily profile.

    The series is put on a complete hourly grid; the mean of each phase (hour of the
    period) is removed, the residual is interpolated linearly in time, and the phase
    mean is added back, rounded half to even.  Only series with less than
    ``max_missing`` of their grid missing are filled; the others keep their gaps.
    """
    grid = repair.complete_time_grid(df.select(*keys, ts, col), list(keys), ts, "1 hour")
    phase = F.pmod(F.floor(F.expr(f"timestampdiff(HOUR, {YEAR_START}, {ts})")), F.lit(period))
    grid = grid.withColumn("__phase", phase)
    wp = Window.partitionBy(*keys, "__phase")
    ws = Window.partitionBy(*keys)
    grid = grid.withColumns({
        "__pm": F.avg(col).over(wp),
        "__miss": F.avg(F.col(col).isNull().cast("double")).over(ws),
    }).withColumn("__res", F.col(col) - F.col("__pm"))
    pos = F.expr(f"timestampdiff(HOUR, {YEAR_START}, {ts})")
    filled = repair.interpolate_linear(grid, list(keys), pos, ["__res"])
    value = F.bround(F.col("__pm") + F.col("__res"), digits)
    out = filled.withColumn(
        "filled", F.when(F.col(col).isNotNull(), F.col(col))
        .when(F.col("__miss") < max_missing, value))
    return out.withColumnRenamed("__miss", "missing_share").drop("__phase", "__pm", "__res")


def seasonal_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly air temperature per site with gaps filled around the daily profile."""
    out = seasonal_fill(weather(spark, data_dir), ["site_id"], "timestamp", "air_temperature")
    return out.select("site_id", "timestamp", "observed", "air_temperature", "filled", "missing_share")
