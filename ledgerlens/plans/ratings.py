"""Rating-matrix and trust-graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profiling as PR
from ledgerlens.operators import ratings as RT
from ledgerlens.sources.tables import read_table


def _tables(spark: SparkSession, base: str):
    return (
        read_table(spark, base, "ratings"),
        read_table(spark, base, "trust_edges"),
        read_table(spark, base, "rating_pairs"),
    )


def kde(spark: SparkSession, base: str) -> DataFrame:
    return PR.kde(read_table(spark, base, "ratings"), "label", 200)


def interaction_overview(spark: SparkSession, base: str) -> DataFrame:
    r, t, _ = _tables(spark, base)
    return RT.interaction_overview(r, t)


def item_stats(spark: SparkSession, base: str) -> DataFrame:
    return RT.item_stats(read_table(spark, base, "ratings"))


def top_items(spark: SparkSession, base: str) -> DataFrame:
    return RT.top_items(RT.item_stats(read_table(spark, base, "ratings")))


def user_activity(spark: SparkSession, base: str) -> DataFrame:
    return RT.user_activity(read_table(spark, base, "ratings"))


def trust_degrees(spark: SparkSession, base: str) -> DataFrame:
    return RT.trust_degrees(read_table(spark, base, "trust_edges"))


def clean_trust_edges(spark: SparkSession, base: str) -> DataFrame:
    return RT.clean_trust_edges(read_table(spark, base, "trust_edges"))


def dedup_ratings(spark: SparkSession, base: str) -> DataFrame:
    return RT.dedup_ratings(read_table(spark, base, "ratings"))


def duplicate_ratings(spark: SparkSession, base: str) -> DataFrame:
    return RT.duplicate_ratings(read_table(spark, base, "ratings"))


def trusted_rating(spark: SparkSession, base: str) -> DataFrame:
    r, t, p = _tables(spark, base)
    return RT.trusted_rating(p, RT.dedup_ratings(r), RT.clean_trust_edges(t))


def rating_features(spark: SparkSession, base: str) -> DataFrame:
    r, t, p = _tables(spark, base)
    return RT.rating_features(p, RT.dedup_ratings(r), RT.clean_trust_edges(t))


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

_VALID = "(SELECT user_id, item_id, label FROM ratings WHERE label IS NOT NULL AND NOT (lower(CAST(label AS VARCHAR)) = 'nan'))"
_DEDUP = f"(SELECT user_id, item_id, max(label) AS label FROM {_VALID} GROUP BY 1, 2)"
_CLEAN = ("(SELECT user_id_trustor, user_id_trustee, max(trust_value) AS trust_value FROM trust_edges "
          "WHERE user_id_trustor <> user_id_trustee GROUP BY 1, 2)")

KDE_SQL = f"""
WITH v AS (SELECT label AS x FROM {_VALID}),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199 AS gx, n, h FROM s, range(0, 200) t(i))
SELECT point, gx AS x, sum(exp(-pow((gx - x) / h, 2) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY point, gx, n, h"""

INTERACTION_OVERVIEW_SQL = """
SELECT (SELECT count(DISTINCT user_id) FROM ratings) AS users, (SELECT count(DISTINCT item_id) FROM ratings) AS items,
  (SELECT count(*) FROM ratings) AS ratings, count(DISTINCT user_id_trustor) AS trustors,
  count(DISTINCT user_id_trustee) AS trustees, count(*) AS edges, min(trust_value) AS min_trust,
  max(trust_value) AS max_trust FROM trust_edges"""

ITEM_STATS_SQL = f"SELECT item_id, avg(label) AS mean_label, count(*) AS rating_count FROM {_VALID} GROUP BY 1"

TOP_ITEMS_SQL = f"""
WITH s AS (SELECT item_id, avg(label) AS mean_label, count(*) AS rating_count FROM {_VALID} GROUP BY 1),
b AS (SELECT 'best_rated' AS list, CAST(row_number() OVER (ORDER BY mean_label DESC, item_id) AS INTEGER) AS rank,
             item_id, mean_label, rating_count FROM s WHERE rating_count >= 10),
m AS (SELECT 'most_rated' AS list, CAST(row_number() OVER (ORDER BY rating_count DESC, item_id) AS INTEGER) AS rank,
             item_id, mean_label, rating_count FROM s)
SELECT * FROM b WHERE rank <= 5 UNION ALL SELECT * FROM m WHERE rank <= 5"""

USER_ACTIVITY_SQL = f"""
WITH s AS (SELECT user_id, count(*) AS rating_count, avg(label) AS mean_label, stddev_samp(label) AS std_label
           FROM {_VALID} GROUP BY 1)
SELECT *, CAST(row_number() OVER (ORDER BY rating_count DESC, user_id) AS INTEGER) AS activity_rank FROM s"""

TRUST_DEGREES_SQL = """
WITH o AS (SELECT user_id_trustor AS user_id, count(*) AS out_degree FROM trust_edges GROUP BY 1),
i AS (SELECT user_id_trustee AS user_id, count(*) AS in_degree FROM trust_edges GROUP BY 1),
d AS (SELECT coalesce(o.user_id, i.user_id) AS user_id, coalesce(out_degree, 0) AS out_degree,
             coalesce(in_degree, 0) AS in_degree FROM o FULL JOIN i ON o.user_id = i.user_id)
SELECT *, CAST(row_number() OVER (ORDER BY in_degree DESC, user_id) AS INTEGER) AS trusted_rank FROM d"""

CLEAN_TRUST_EDGES_SQL = f"SELECT * FROM {_CLEAN}"

DEDUP_RATINGS_SQL = f"SELECT * FROM {_DEDUP}"

DUPLICATE_RATINGS_SQL = """
SELECT user_id, item_id, label, count(*) OVER (PARTITION BY user_id, item_id) AS copies FROM ratings QUALIFY copies > 1"""

_TRUSTED = f"""
WITH r AS {_DEDUP}, e AS {_CLEAN},
t AS (SELECT p.id, avg(r.label) AS tm FROM rating_pairs p JOIN e ON e.user_id_trustor = p.user_id
      JOIN r ON r.user_id = e.user_id_trustee AND r.item_id = p.item_id GROUP BY 1),
im AS (SELECT item_id, avg(label) AS item_mean, count(*) AS item_count FROM r GROUP BY 1),
um AS (SELECT user_id, avg(label) AS user_mean, count(*) AS user_count FROM r GROUP BY 1),
j AS (SELECT p.id, p.user_id, p.item_id, t.tm, im.item_mean, im.item_count FROM rating_pairs p
      LEFT JOIN t ON t.id = p.id LEFT JOIN im ON im.item_id = p.item_id)
"""

TRUSTED_RATING_SQL = _TRUSTED + """
SELECT id, coalesce(tm, item_mean) AS trusted_mean,
       CASE WHEN tm IS NOT NULL THEN 'trust' WHEN item_mean IS NOT NULL THEN 'item' END AS source FROM j"""

RATING_FEATURES_SQL = _TRUSTED + """
SELECT j.id, um.user_mean, coalesce(um.user_count, 0) AS user_count, j.item_mean,
       coalesce(j.item_count, 0) AS item_count, coalesce(tm, item_mean) AS trusted_mean
FROM j LEFT JOIN um ON um.user_id = j.user_id"""
