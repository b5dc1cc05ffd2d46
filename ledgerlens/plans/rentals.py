"""Daily bike-rental queries: profiling, distribution fits and features.

The target ``total_users`` is NULL on unlabelled days; learned state is
fitted on labelled days only.  NaN measurements count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import evaluation as E
from ledgerlens.operators import features as FE
from ledgerlens.operators import inference as I
from ledgerlens.operators import profiling as PR
from ledgerlens.sources.tables import read_table

MEASURES = ["temperature", "feels_like_temp", "humidity", "wind_speed", "total_users"]
WEATHER = ["temperature", "feels_like_temp", "humidity", "wind_speed"]


def rentals_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rentals")


def labelled(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("total_users").isNotNull())


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return PR.describe_numeric(rentals_table(spark, base), MEASURES)


def box_stats(spark: SparkSession, base: str) -> DataFrame:
    return PR.box_stats(rentals_table(spark, base), "total_users", "season_id")


def pearson_matrix(spark: SparkSession, base: str) -> DataFrame:
    return PR.pearson_matrix(rentals_table(spark, base), MEASURES)


def histogram(spark: SparkSession, base: str) -> DataFrame:
    return PR.histogram(rentals_table(spark, base), "total_users", 20)


def normal_fit(spark: SparkSession, base: str) -> DataFrame:
    return I.normal_fit(rentals_table(spark, base), "total_users", 100)


def gaussian_score(spark: SparkSession, base: str) -> DataFrame:
    return I.gaussian_score(rentals_table(spark, base), "id", "temperature", "feels_like_temp")


SEASONS = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Autumn"}


def season_weekday_rentals(spark: SparkSession, base: str) -> DataFrame:
    """Total rentals of all stations and years per named season and stored weekday; unknown seasons are NULL."""
    season = FE.recode(F.col("season_id"), SEASONS).alias("season")
    return labelled(rentals_table(spark, base)).groupBy(season, "weekday").agg(F.sum("total_users").alias("total_users"))


def rental_features(spark: SparkSession, base: str) -> DataFrame:
    return FE.rental_features(rentals_table(spark, base))


def random_split(spark: SparkSession, base: str) -> DataFrame:
    return FE.random_split(rentals_table(spark, base), "id", 0.2, 42)


def standard_scale(spark: SparkSession, base: str) -> DataFrame:
    r = rentals_table(spark, base)
    return FE.standard_scale(labelled(r), r, WEATHER).select("id", *WEATHER)


def minmax_scale(spark: SparkSession, base: str) -> DataFrame:
    r = rentals_table(spark, base)
    return FE.minmax_scale(labelled(r), r, ["humidity"]).select("id", "humidity")


def robust_scale(spark: SparkSession, base: str) -> DataFrame:
    r = rentals_table(spark, base)
    return FE.robust_scale(labelled(r), r, ["wind_speed"]).select("id", "wind_speed")


def regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics of the fixed stand-in forecast 900 + 150 x temperature."""
    r = PR.missing_as_null(labelled(rentals_table(spark, base)), ["temperature"])
    scored = r.filter(F.col("temperature").isNotNull()).select(
        F.col("total_users").alias("label"), (900 + 150 * F.col("temperature")).alias("prediction")
    )
    return E.regression_metrics(scored)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

_CLEAN = """
WITH r AS (
  SELECT id, season_id, total_users,
    CASE WHEN (lower(CAST(temperature AS VARCHAR)) = 'nan') THEN NULL ELSE temperature END AS temperature,
    CASE WHEN (lower(CAST(feels_like_temp AS VARCHAR)) = 'nan') THEN NULL ELSE feels_like_temp END AS feels_like_temp,
    CASE WHEN (lower(CAST(humidity AS VARCHAR)) = 'nan') THEN NULL ELSE humidity END AS humidity,
    CASE WHEN (lower(CAST(wind_speed AS VARCHAR)) = 'nan') THEN NULL ELSE wind_speed END AS wind_speed
  FROM rentals
)
"""

DESCRIBE_NUMERIC_SQL = _CLEAN + """
, l AS (UNPIVOT (SELECT temperature, feels_like_temp, humidity, wind_speed, CAST(total_users AS DOUBLE) AS total_users FROM r)
        ON temperature, feels_like_temp, humidity, wind_speed, total_users INTO NAME "column" VALUE v)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM l GROUP BY 1"""

BOX_STATS_SQL = """
WITH x AS (SELECT season_id, CAST(total_users AS DOUBLE) AS x FROM rentals WHERE total_users IS NOT NULL),
q AS (SELECT season_id, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM x GROUP BY 1)
SELECT season_id, q1, median, q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM x JOIN q USING (season_id) GROUP BY season_id, q1, median, q3"""

_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp(a) = 0 OR stddev_samp(b) = 0 THEN NULL "
    f"ELSE covar_samp(a, b) / (stddev_samp(a) * stddev_samp(b)) END AS correlation FROM "
    f"(SELECT CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END AS a, "
    f"CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END AS b FROM r)"
    for a in MEASURES
    for b in MEASURES
)
PEARSON_MATRIX_SQL = _CLEAN + _PAIRS

SEASON_WEEKDAY_RENTALS_SQL = """
SELECT CASE season_id WHEN 1 THEN 'Winter' WHEN 2 THEN 'Spring' WHEN 3 THEN 'Summer' WHEN 4 THEN 'Autumn' END AS season,
       weekday, CAST(sum(total_users) AS BIGINT) AS total_users
FROM rentals WHERE total_users IS NOT NULL GROUP BY 1, 2"""

HISTOGRAM_SQL = """
WITH x AS (SELECT CAST(total_users AS DOUBLE) AS x FROM rentals WHERE total_users IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM x),
b AS (SELECT least(CAST(floor((x - lo) / w) AS INTEGER), 19) AS bin, count(*) AS c FROM x, s GROUP BY 1)
SELECT CAST(g.i AS INTEGER) AS bin, lo + g.i * w AS lower, lo + (g.i + 1) * w AS upper, coalesce(b.c, 0) AS count
FROM s, range(0, 20) g(i) LEFT JOIN b ON b.bin = g.i"""

NORMAL_FIT_SQL = """
WITH x AS (SELECT CAST(total_users AS DOUBLE) AS x FROM rentals WHERE total_users IS NOT NULL),
s AS (SELECT avg(x) AS mean, stddev_pop(x) AS sd, min(x) AS lo, max(x) AS hi FROM x),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + (hi - lo) * i / 99 AS x, mean, sd FROM s, range(0, 100) t(i))
SELECT point, x, exp(-((x - mean) / sd) * ((x - mean) / sd) / 2) / (sd * sqrt(2 * pi())) AS density, mean, sd FROM g"""

GAUSSIAN_SCORE_SQL = _CLEAN + """
, d AS (SELECT id, temperature AS x, feels_like_temp AS y FROM r WHERE temperature IS NOT NULL AND feels_like_temp IS NOT NULL),
m AS (SELECT avg(x) AS mx, avg(y) AS my, var_samp(x) AS sxx, var_samp(y) AS syy, covar_samp(x, y) AS sxy FROM d),
k AS (SELECT *, sxx * syy - sxy * sxy AS det FROM m),
i AS (SELECT *, syy / det AS ixx, sxx / det AS iyy, -sxy / det AS ixy FROM k),
s AS (SELECT d.id, d.x - mx AS dx, d.y - my AS dy, ixx, iyy, ixy, det FROM d, i)
SELECT id,
  exp(-(dx * dx * ixx + 2 * dx * dy * ixy + dy * dy * iyy) / 2) / (2 * pi() * sqrt(det)) AS density,
  -(ixx * dx + ixy * dy) AS score_x, -(ixy * dx + iyy * dy) AS score_y,
  sqrt(pow(ixx * dx + ixy * dy, 2) + pow(ixy * dx + iyy * dy, 2)) AS magnitude,
  atan2(-(ixy * dx + iyy * dy), -(ixx * dx + ixy * dy)) AS direction
FROM s"""

RENTAL_FEATURES_SQL = """
WITH r AS (
  SELECT id, is_holiday, weekday, wind_speed,
    CASE WHEN (lower(CAST(temperature AS VARCHAR)) = 'nan') THEN NULL ELSE temperature END AS t,
    CASE WHEN (lower(CAST(humidity AS VARCHAR)) = 'nan') THEN NULL ELSE humidity END AS h,
    CASE WHEN (lower(CAST(feels_like_temp AS VARCHAR)) = 'nan') THEN NULL ELSE feels_like_temp END AS fl,
    CASE WHEN (lower(CAST(wind_speed AS VARCHAR)) = 'nan') THEN NULL ELSE wind_speed END AS ws,
    CAST(try_strptime(split_part(trim(date), ' ', 1), '%d-%m-%Y') AS DATE) AS d
  FROM rentals
), c AS (
  SELECT *, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
         CAST(dayofyear(d) AS INTEGER) AS day_of_year, CAST(week(d) AS INTEGER) AS iso_week FROM r
)
SELECT id, d AS date, month, day, day_of_year, iso_week,
  CAST(is_holiday = 1 AND weekday >= 5 AS INTEGER) AS holiday_weekend,
  t * t AS temp_sq, fl - t AS feels_diff, t * h / 100 AS temp_humidity, ws * t AS wind_temp,
  CASE WHEN t >= 80 THEN 0.5 * (t + 61 + 1.2 * (t - 68) + 0.094 * h) ELSE t END AS heat_index,
  sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
  sin(2 * pi() * day / 31) AS day_sin, cos(2 * pi() * day / 31) AS day_cos,
  sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
  sin(2 * pi() * day_of_year / 365) AS day_of_year_sin, cos(2 * pi() * day_of_year / 365) AS day_of_year_cos,
  sin(2 * pi() * iso_week / 52) AS week_sin, cos(2 * pi() * iso_week / 52) AS week_cos
FROM c"""

RANDOM_SPLIT_SQL = """
SELECT id, CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.2
  THEN 'test' ELSE 'train' END AS split FROM rentals"""

STANDARD_SCALE_SQL = _CLEAN + """
, f AS (SELECT avg(temperature) AS mt, coalesce(nullif(stddev_pop(temperature), 0), 1) AS st,
               avg(feels_like_temp) AS mf, coalesce(nullif(stddev_pop(feels_like_temp), 0), 1) AS sf,
               avg(humidity) AS mh, coalesce(nullif(stddev_pop(humidity), 0), 1) AS sh,
               avg(wind_speed) AS mw, coalesce(nullif(stddev_pop(wind_speed), 0), 1) AS sw
        FROM r WHERE total_users IS NOT NULL)
SELECT id, (temperature - mt) / st AS temperature, (feels_like_temp - mf) / sf AS feels_like_temp,
       (humidity - mh) / sh AS humidity, (wind_speed - mw) / sw AS wind_speed FROM r, f"""

MINMAX_SCALE_SQL = _CLEAN + """
, f AS (SELECT min(humidity) AS lo, max(humidity) AS hi FROM r WHERE total_users IS NOT NULL)
SELECT id, (humidity - lo) / CASE WHEN hi = lo THEN 1 ELSE hi - lo END AS humidity FROM r, f"""

ROBUST_SCALE_SQL = _CLEAN + """
, f AS (SELECT quantile_cont(wind_speed, 0.25) AS q1, quantile_cont(wind_speed, 0.5) AS med,
               quantile_cont(wind_speed, 0.75) AS q3 FROM r WHERE total_users IS NOT NULL)
SELECT id, (wind_speed - med) / CASE WHEN q3 = q1 THEN 1 ELSE q3 - q1 END AS wind_speed FROM r, f"""

REGRESSION_METRICS_SQL = _CLEAN + """
, s AS (SELECT CAST(total_users AS DOUBLE) AS y, 900 + 150 * temperature AS p FROM r
        WHERE total_users IS NOT NULL AND temperature IS NOT NULL)
SELECT avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2, avg(abs(y - p)) AS mae,
       100 * avg(abs(y - p) / abs(y)) FILTER (WHERE y <> 0) AS mape
FROM s"""
