"""Opinion-poll and drug-trial queries: pooled shares, tests and cohort selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import inference as I
from ledgerlens.operators import profiling as PR
from ledgerlens.operators import smoothing as SM
from ledgerlens.operators.features import recode
from ledgerlens.sources.tables import read_table

CANDIDATES = {"cand_a": "cand_a_pct", "cand_b": "cand_b_pct"}
TRIAL_METRICS = ["wbc", "rbc", "num_effects", "age"]


def polls_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "polls")


def trial_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "trial_subjects")


def poll_pooled_share(spark: SparkSession, base: str) -> DataFrame:
    return I.pooled_shares(polls_table(spark, base), CANDIDATES, "sample_size")


def poll_spread_test(spark: SparkSession, base: str) -> DataFrame:
    pooled = I.pooled_shares(polls_table(spark, base), {"cand_a": "cand_a_pct"}, "sample_size")
    return I.spread_test(pooled)


def poll_lowess_trend(spark: SparkSession, base: str) -> DataFrame:
    """Robust LOWESS of candidate A's share over poll start dates (10% of polls per fit)."""
    polls = polls_table(spark, base).select(
        F.datediff("start_date", F.lit("1970-01-01").cast("date")).cast("double").alias("x"),
        F.col("cand_a_pct").alias("y"),
    )
    fit = SM.lowess(polls, "x", "y", frac=0.1, iterations=3)
    return fit.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("x").cast("int")).alias("start_date"), "fitted")


def drop_missing(spark: SparkSession, base: str) -> DataFrame:
    p = polls_table(spark, base)
    return p.filter(~F.isnan("cand_a_pct") & ~F.isnan("cand_b_pct") & ~F.isnan("sample_size")).na.drop()


def trial_welch_test(spark: SparkSession, base: str) -> DataFrame:
    return I.welch_test(trial_table(spark, base), "trx", "Drug", "Placebo", TRIAL_METRICS).drop("n_a", "n_b")


def trial_effects_by_week(spark: SparkSession, base: str) -> DataFrame:
    """Drug against Placebo in each week, so that no subject counts twice; no evidence where no test is possible."""
    effects = recode(F.col("adverse_effects"), {"Yes": 1, "No": 0})
    subjects = trial_table(spark, base).withColumn("adverse_effects", effects)
    tests = I.welch_test(subjects, "trx", "Drug", "Placebo", ["wbc", "rbc", "num_effects", "adverse_effects"], by=["week"])
    return tests.withColumn("evidence", F.when(F.col("p_value").isNotNull(), F.col("evidence")))


def group_summary(spark: SparkSession, base: str) -> DataFrame:
    return PR.group_summary(trial_table(spark, base), ["trx"], ["wbc", "rbc", "num_effects"])


def select_cohort(spark: SparkSession, base: str) -> DataFrame:
    t = trial_table(spark, base)
    return t.filter(F.col("trx") == "Drug").drop("trx", "adverse_effects", "num_effects")


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

POLL_POOLED_SHARE_SQL = """
WITH s AS (
  SELECT 'cand_a' AS candidate, sum(sample_size) AS n, sum(sample_size * cand_a_pct / 100) / sum(sample_size) AS share
  FROM polls WHERE sample_size IS NOT NULL
  UNION ALL
  SELECT 'cand_b', sum(sample_size), sum(sample_size * cand_b_pct / 100) / sum(sample_size)
  FROM polls WHERE sample_size IS NOT NULL
)
SELECT candidate, n, share, share - 1.959963984540054 * sqrt(share * (1 - share) / n) AS ci_low,
       share + 1.959963984540054 * sqrt(share * (1 - share) / n) AS ci_high FROM s"""

DROP_MISSING_SQL = """
SELECT * FROM polls WHERE poll_id IS NOT NULL AND pollster IS NOT NULL AND mode IS NOT NULL
  AND start_date IS NOT NULL AND end_date IS NOT NULL AND cand_a_pct IS NOT NULL AND NOT (lower(CAST(cand_a_pct AS VARCHAR)) = 'nan')
  AND cand_b_pct IS NOT NULL AND NOT (lower(CAST(cand_b_pct AS VARCHAR)) = 'nan') AND sample_size IS NOT NULL AND NOT (lower(CAST(sample_size AS VARCHAR)) = 'nan')"""

GROUP_SUMMARY_SQL = """
WITH l AS (
  SELECT trx, 'wbc' AS metric, CASE WHEN (lower(CAST(wbc AS VARCHAR)) = 'nan') THEN NULL ELSE wbc END AS v FROM trial_subjects
  UNION ALL
  SELECT trx, 'rbc', CASE WHEN (lower(CAST(rbc AS VARCHAR)) = 'nan') THEN NULL ELSE rbc END FROM trial_subjects
  UNION ALL
  SELECT trx, 'num_effects', CAST(num_effects AS DOUBLE) FROM trial_subjects
)
SELECT trx, metric, avg(v) AS mean, stddev_samp(v) AS std, count(v) AS count, sum(v) AS sum FROM l GROUP BY 1, 2"""

TRIAL_EFFECTS_BY_WEEK_SQL = """
WITH l AS (
  UNPIVOT (
    SELECT week, trx, CASE WHEN isnan(wbc) THEN NULL ELSE wbc END AS wbc, CASE WHEN isnan(rbc) THEN NULL ELSE rbc END AS rbc,
           CAST(num_effects AS DOUBLE) AS num_effects,
           CAST(CASE adverse_effects WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS DOUBLE) AS adverse_effects
    FROM trial_subjects WHERE trx IN ('Drug', 'Placebo')
  ) ON wbc, rbc, num_effects, adverse_effects INTO NAME metric VALUE v
), m AS (
  SELECT week, metric, count(v) FILTER (trx = 'Drug') AS n_a, count(v) FILTER (trx = 'Placebo') AS n_b,
         avg(v) FILTER (trx = 'Drug') AS mean_a, avg(v) FILTER (trx = 'Placebo') AS mean_b,
         var_samp(v) FILTER (trx = 'Drug') / count(v) FILTER (trx = 'Drug') AS va,
         var_samp(v) FILTER (trx = 'Placebo') / count(v) FILTER (trx = 'Placebo') AS vb
  FROM l GROUP BY 1, 2
)
SELECT week, metric, n_a, n_b, mean_a, mean_b, CASE WHEN va + vb > 0 THEN (mean_a - mean_b) / sqrt(va + vb) END AS t,
       CASE WHEN va + vb > 0 THEN (va + vb) ** 2 / (va ** 2 / (n_a - 1) + vb ** 2 / (n_b - 1)) END AS df FROM m"""

SELECT_COHORT_SQL = """
SELECT subject_id, week, age, sex, wbc, rbc FROM trial_subjects WHERE trx = 'Drug'"""
