"""Model fits, feature selection and nearest-neighbour prediction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import models as MD
from ledgerlens.operators import profiling as PR
from ledgerlens.operators import selection as SE
from ledgerlens.operators.neighbours import knn_candidates
from ledgerlens.plans.matches import matches_table
from ledgerlens.plans.patients import patients_table
from ledgerlens.plans.rentals import rentals_table

FIT_FEATURES = ["temperature", "humidity", "wind_speed", "is_workingday"]
KNN_COORDS = ["temperature", "humidity", "wind_speed"]
RENTAL_SELECTION = [
    "temperature", "feels_like_temp", "humidity", "wind_speed", "season_id", "year", "month", "is_holiday",
    "weekday", "is_workingday", "weather_condition",
]
MATCH_FEATURES = [
    "wcm", "dif_inter_match", "dif_inter_match_won", "dif_inter_match_lost", "dif_inter_match_tie",
    "dif_inter_goals_sco", "dif_inter_goals_con", "dif_wc_match", "dif_wc_match_won", "dif_wc_match_lost",
    "dif_wc_match_tied", "dif_wc_goals_sco", "dif_wc_goals_con",
]
LOGISTIC_FEATURES = ["tumor_size", "radiation_sessions", "weight"]


def _fit_rows(spark: SparkSession, base: str) -> DataFrame:
    r = PR.missing_as_null(rentals_table(spark, base), ["temperature", "humidity", "wind_speed"])
    return r.filter(
        F.col("total_users").isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("humidity").isNotNull()
        & F.col("wind_speed").isNotNull()
    )


def _terms(spark: SparkSession, coefs: list[tuple[str, float]]) -> DataFrame:
    return spark.createDataFrame(coefs, "term string, coefficient double")


def linear_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    return _terms(spark, MD.least_squares(_fit_rows(spark, base), FIT_FEATURES, "total_users"))


def ridge_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    return _terms(spark, MD.least_squares(_fit_rows(spark, base), FIT_FEATURES, "total_users", ridge=0.1))


def lasso_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    return _terms(spark, MD.lasso(_fit_rows(spark, base), FIT_FEATURES, "total_users", alpha=0.1))


def logistic_regression_fit(spark: SparkSession, base: str) -> DataFrame:
    p = PR.missing_as_null(patients_table(spark, base), ["weight"]).filter(F.col("weight").isNotNull())
    return _terms(spark, MD.logistic_newton(p, LOGISTIC_FEATURES, "label", C=1.0))


def _knn_sides(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    r = PR.missing_as_null(rentals_table(spark, base), KNN_COORDS).filter(
        F.col("temperature").isNotNull() & F.col("humidity").isNotNull() & F.col("wind_speed").isNotNull()
    )
    refs = r.filter(F.col("total_users").isNotNull()).select(
        F.col("id").alias("rid"), F.col("total_users").cast("double").alias("y"), *KNN_COORDS
    )
    queries = r.filter(F.col("total_users").isNull()).select(F.col("id").alias("qid"), *KNN_COORDS)
    return queries, refs


def knn_regression(spark: SparkSession, base: str) -> DataFrame:
    queries, refs = _knn_sides(spark, base)
    nb = knn_candidates(queries, refs, KNN_COORDS, k=5)
    return MD.knn_predict(nb, 5).select(F.col("qid").alias("id"), "prediction")


def knn_regression_approx(spark: SparkSession, base: str) -> DataFrame:
    queries, refs = _knn_sides(spark, base)
    nb = MD.knn_approx_candidates(queries, refs, KNN_COORDS, k=5)
    return MD.knn_predict(nb, 5).select(F.col("qid").alias("id"), "prediction")


def _labelled(spark: SparkSession, base: str) -> DataFrame:
    return rentals_table(spark, base).filter(F.col("total_users").isNotNull())


def select_by_correlation(spark: SparkSession, base: str) -> DataFrame:
    return SE.select_by_correlation(_labelled(spark, base), RENTAL_SELECTION, "total_users")


def select_by_f_regression(spark: SparkSession, base: str) -> DataFrame:
    return SE.select_by_f_regression(_labelled(spark, base), RENTAL_SELECTION, "total_users")


def select_by_mutual_info(spark: SparkSession, base: str) -> DataFrame:
    return SE.select_by_mutual_info(_labelled(spark, base), RENTAL_SELECTION, "total_users", k=10)


def select_by_vote(spark: SparkSession, base: str) -> DataFrame:
    d = _labelled(spark, base)
    return SE.select_by_vote(
        [
            SE.select_by_correlation(d, RENTAL_SELECTION, "total_users"),
            SE.select_by_f_regression(d, RENTAL_SELECTION, "total_users"),
            SE.select_by_mutual_info(d, RENTAL_SELECTION, "total_users", k=10),
        ]
    )


def _played(spark: SparkSession, base: str) -> DataFrame:
    return matches_table(spark, base).filter(F.col("status").isNotNull())


def select_by_anova(spark: SparkSession, base: str) -> DataFrame:
    return SE.select_by_anova(_played(spark, base), MATCH_FEATURES, "status", k=15)


def select_by_forest(spark: SparkSession, base: str) -> DataFrame:
    return SE.select_by_forest(_played(spark, base), MATCH_FEATURES, "status", k=15)


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

KNN_REGRESSION_SQL = """
WITH r AS (
  SELECT id, CAST(total_users AS DOUBLE) AS y, temperature AS a, humidity AS b, wind_speed AS c FROM rentals
  WHERE lower(CAST(temperature AS VARCHAR)) <> 'nan' AND lower(CAST(humidity AS VARCHAR)) <> 'nan'
    AND lower(CAST(wind_speed AS VARCHAR)) <> 'nan'
), q AS (SELECT * FROM r WHERE y IS NULL), f AS (SELECT * FROM r WHERE y IS NOT NULL),
d AS (
  SELECT q.id, f.y, row_number() OVER (PARTITION BY q.id ORDER BY sqrt(pow(q.a - f.a, 2) + pow(q.b - f.b, 2) + pow(q.c - f.c, 2)), f.id) AS rk
  FROM q, f
)
SELECT id, avg(y) AS prediction FROM d WHERE rk <= 5 GROUP BY id"""

_SEL = """
WITH r AS (
  SELECT CAST(total_users AS DOUBLE) AS y,
    CASE WHEN lower(CAST(temperature AS VARCHAR)) = 'nan' THEN NULL ELSE temperature END AS temperature,
    CASE WHEN lower(CAST(feels_like_temp AS VARCHAR)) = 'nan' THEN NULL ELSE feels_like_temp END AS feels_like_temp,
    CASE WHEN lower(CAST(humidity AS VARCHAR)) = 'nan' THEN NULL ELSE humidity END AS humidity,
    CASE WHEN lower(CAST(wind_speed AS VARCHAR)) = 'nan' THEN NULL ELSE wind_speed END AS wind_speed,
    CAST(season_id AS DOUBLE) AS season_id, CAST(year AS DOUBLE) AS year, CAST(month AS DOUBLE) AS month,
    CAST(is_holiday AS DOUBLE) AS is_holiday, CAST(weekday AS DOUBLE) AS weekday,
    CAST(is_workingday AS DOUBLE) AS is_workingday, CAST(weather_condition AS DOUBLE) AS weather_condition
  FROM rentals WHERE total_users IS NOT NULL
), l AS (
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS x, y FROM r WHERE {c} IS NOT NULL" for c in RENTAL_SELECTION
) + ")\n"

SELECT_BY_CORRELATION_SQL = _SEL + """
, c AS (SELECT feature, CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL
                             ELSE covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
        FROM l GROUP BY 1)
SELECT feature, correlation FROM c WHERE abs(correlation) > 0.3"""

SELECT_BY_MUTUAL_INFO_SQL = _SEL + """
, rg AS (SELECT feature, min(x) AS xlo, max(x) AS xhi, min(y) AS ylo, max(y) AS yhi, count(*) AS n FROM l GROUP BY 1),
b AS (
  SELECT l.feature, n,
    CASE WHEN xhi = xlo THEN 0 ELSE least(CAST(floor((x - xlo) / ((xhi - xlo) / 10)) AS INTEGER), 9) END AS bx,
    CASE WHEN yhi = ylo THEN 0 ELSE least(CAST(floor((y - ylo) / ((yhi - ylo) / 10)) AS INTEGER), 9) END AS by_
  FROM l JOIN rg USING (feature)
), j AS (SELECT feature, n, bx, by_, count(*) AS c FROM b GROUP BY 1, 2, 3, 4),
px AS (SELECT feature, bx, count(*) AS cx FROM b GROUP BY 1, 2),
py AS (SELECT feature, by_, count(*) AS cy FROM b GROUP BY 1, 2),
mi AS (SELECT j.feature, sum(c / n * ln(c * n / (cx * cy))) AS mutual_info
       FROM j JOIN px USING (feature, bx) JOIN py USING (feature, by_) GROUP BY 1)
SELECT feature, mutual_info, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY mutual_info DESC, feature) AS rank FROM mi) WHERE rank <= 10"""

SELECT_BY_ANOVA_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS x, status FROM matches WHERE status IS NOT NULL AND {c} IS NOT NULL"
    for c in MATCH_FEATURES
) + """),
pc AS (SELECT feature, status, count(*) AS nc, avg(x) AS mc, coalesce(var_samp(x), 0) AS vc FROM l GROUP BY 1, 2),
t AS (SELECT feature, count(*) AS n, avg(x) AS m FROM l GROUP BY 1),
a AS (SELECT feature, any_value(n) AS n, sum(nc * pow(mc - m, 2)) AS ssb, sum((nc - 1) * vc) AS ssw, count(*) AS c
      FROM pc JOIN t USING (feature) GROUP BY 1),
f AS (SELECT feature, (ssb / (c - 1)) / (ssw / (n - c)) AS f_value FROM a)
SELECT feature, f_value, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (ORDER BY f_value DESC, feature) AS rank FROM f) WHERE rank <= 15"""
