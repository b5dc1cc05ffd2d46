"""Payment-history queries: each takes a session and the folder holding the tables.

The report window is ``[as_of - 90 days, as_of]`` with ``as_of`` =
2026-04-01 00:00 UTC; copies of a stored transaction count once.  The SQL
constants state the same results for DuckDB over the same tables and are used
by the tests as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import inference as I
from ledgerlens.operators import reports as R
from ledgerlens.operators.validation import derive_fees as _derive_fees
from ledgerlens.session import use_utc
from ledgerlens.sources.messages import encode_payment_messages as _encode
from ledgerlens.sources.tables import read_table


def payments_table(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "payments")


def report_window(
    spark: SparkSession, base: str, *columns: str, as_of=R.AS_OF, lookback_days: int = R.LOOKBACK_DAYS
) -> DataFrame:
    """Id, time and ``columns`` of the distinct payments in the report window."""
    history = R.history_window(payments_table(spark, base), as_of, lookback_days)
    return R.distinct_payments(history.select("transaction_id", "timestamp", *columns))


def daily_volume(spark: SparkSession, base: str) -> DataFrame:
    return R.daily_volume(report_window(spark, base, "amount"))


def merchant_peaks(spark: SparkSession, base: str) -> DataFrame:
    return R.merchant_peaks(report_window(spark, base, "merchant_category", "amount"))


def customer_metrics(spark: SparkSession, base: str) -> DataFrame:
    return R.customer_metrics(report_window(spark, base, "customer_id", "merchant_category", "amount"))


def segment_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.segment_stats(R.customer_metrics(report_window(spark, base, "customer_id", "merchant_category", "amount")))


def category_segments(spark: SparkSession, base: str) -> DataFrame:
    tx = report_window(spark, base, "customer_id", "merchant_category", "amount")
    return R.category_segments(tx, R.customer_metrics(tx))


def category_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.category_stats(report_window(spark, base, "customer_id", "merchant_category", "amount", "commission_amount"))


def category_stats_approx(spark: SparkSession, base: str) -> DataFrame:
    return R.category_stats_approx(report_window(spark, base, "customer_id", "merchant_category", "amount"))


def category_time_of_day(spark: SparkSession, base: str) -> DataFrame:
    return R.category_time_of_day(report_window(spark, base, "merchant_category", "amount"))


def time_of_day_stats(spark: SparkSession, base: str) -> DataFrame:
    return R.time_of_day_stats(report_window(spark, base, "customer_id", "amount"))


def weekly_spend(spark: SparkSession, base: str) -> DataFrame:
    return R.weekly_spend(report_window(spark, base, "amount", lookback_days=365))


def commission_by_category(spark: SparkSession, base: str) -> DataFrame:
    return R.commission_by_category(report_window(spark, base, "merchant_id", "merchant_category", "amount", "commission_amount"))


def commission_trends(spark: SparkSession, base: str) -> DataFrame:
    return R.commission_trends(report_window(spark, base, "merchant_category", "amount", "commission_amount"))


def commission_what_if(spark: SparkSession, base: str) -> DataFrame:
    return R.commission_what_if(report_window(spark, base, "merchant_category", "amount", "commission_amount"))


def customer_baseline(spark: SparkSession, base: str) -> DataFrame:
    return R.customer_baseline(
        R.distinct_payments(payments_table(spark, base).select("transaction_id", "customer_id", "amount"))
    )


def history_window(spark: SparkSession, base: str) -> DataFrame:
    return R.history_window(payments_table(spark, base))


def history_retention(spark: SparkSession, base: str) -> DataFrame:
    return R.apply_retention(payments_table(spark, base))


def duplicate_payments(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_payments(payments_table(spark, base))


def time_of_day_labels(spark: SparkSession, base: str) -> DataFrame:
    tx = R.distinct_payments(payments_table(spark, base).select("transaction_id", "timestamp"))
    return R.with_time_of_day(tx).select("transaction_id", "date", "hour", "time_of_day")


def derive_fees(spark: SparkSession, base: str) -> DataFrame:
    return _derive_fees(
        R.distinct_payments(
            payments_table(spark, base).select(
                "transaction_id", "amount", "commission_amount", "vat_amount", "total_amount"
            )
        )
    )


def encode_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    return _encode(R.distinct_payments(payments_table(spark, base)))


EXCEEDANCE_THRESHOLD = 10_000_000
NOMINAL_DECLINE_RATE = 0.05


def total_moments(spark: SparkSession, base: str) -> DataFrame:
    tx = R.distinct_payments(payments_table(spark, base).select("transaction_id", "customer_id", "amount"))
    return I.total_moments(tx, "customer_id", "amount")


def exceedance_probability(spark: SparkSession, base: str) -> DataFrame:
    tx = R.distinct_payments(payments_table(spark, base).select("transaction_id", "customer_id", "amount"))
    return I.exceedance_probability(tx, "customer_id", "amount", EXCEEDANCE_THRESHOLD)


def interval_coverage(spark: SparkSession, base: str) -> DataFrame:
    tx = R.distinct_payments(
        payments_table(spark, base).select("transaction_id", "merchant_category", "timestamp", "status")
    )
    return I.interval_coverage(
        tx,
        [F.col("merchant_category"), F.to_date("timestamp")],
        F.col("status") == "declined",
        NOMINAL_DECLINE_RATE,
    )


def customer_velocity_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each customer's largest number of payments within two minutes, to tune the velocity limit.

    A window that holds the most payments can start at its first one.  Payments
    meet in groups of one customer and four minutes, so no task holds a
    customer's history.
    """
    width = 120_000_000
    tx = (
        read_table(spark, base, "payments")
        .select("transaction_id", "customer_id", F.unix_micros("timestamp").alias("us"))
        .where("customer_id is not null and us is not null")
        .distinct()
        .withColumn("slot", F.floor(F.col("us") / width))
    )
    near = tx.withColumn("group", F.explode(F.array("slot", F.col("slot") - 1)))
    ahead = Window.partitionBy("customer_id", "group").orderBy("us").rangeBetween(0, width - 1)
    counted = near.withColumn("payments", F.count(F.lit(1)).over(ahead)).where("group = slot")
    return counted.groupBy("customer_id").agg(F.max("payments").alias("max_payments"))


CUSTOMER_VELOCITY_PROFILE_SQL = """
WITH tx AS (
  SELECT DISTINCT transaction_id, customer_id, epoch_us("timestamp") AS us FROM payments WHERE customer_id IS NOT NULL
), counted AS (
  SELECT customer_id, count(*) OVER (PARTITION BY customer_id ORDER BY us RANGE BETWEEN CURRENT ROW AND 119999999 FOLLOWING) AS n
  FROM tx
)
SELECT customer_id, max(n) AS max_payments FROM counted GROUP BY customer_id
"""


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL over the same tables.

_WINDOW = """
WITH w AS (
  SELECT DISTINCT transaction_id, timezone('UTC', "timestamp") AS ts, customer_id, merchant_id,
         merchant_category, amount, commission_amount
  FROM payments
  WHERE "timestamp" BETWEEN TIMESTAMPTZ '{start}+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
"""
_W90 = _WINDOW.format(start="2026-01-01 00:00:00")
_W365 = _WINDOW.format(start="2025-04-01 00:00:00")
_TOD = """CASE WHEN hour(ts) BETWEEN 6 AND 11 THEN 'morning' WHEN hour(ts) BETWEEN 12 AND 16 THEN 'afternoon'
  WHEN hour(ts) BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END"""

DAILY_VOLUME_SQL = _W90 + """
SELECT CAST(ts AS DATE) AS date, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM w GROUP BY 1"""

MERCHANT_PEAKS_SQL = _W90 + """
SELECT merchant_category, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount
FROM w GROUP BY 1, 2, 3"""

_METRICS = """
, m AS (
  SELECT customer_id, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_spend,
         sum(amount) / count(*) AS avg_spend, count(DISTINCT merchant_category) AS category_variety,
         CAST(max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) AS INTEGER) AS active_days
  FROM w GROUP BY 1
), s AS (
  SELECT *, CASE WHEN total_spend >= 1000 AND transaction_count >= 5 THEN 'high_value'
                 WHEN transaction_count >= 10 THEN 'frequent'
                 WHEN active_days <= 7 THEN 'new' ELSE 'regular' END AS segment
  FROM m
)
"""

CUSTOMER_METRICS_SQL = _W90 + _METRICS + "SELECT * FROM s"

SEGMENT_STATS_SQL = _W90 + _METRICS + """
SELECT segment, count(*) AS customer_count, avg(transaction_count) AS avg_transactions,
       avg(total_spend) AS avg_spend, CAST(sum(total_spend) AS BIGINT) AS total_spend
FROM s GROUP BY 1"""

CATEGORY_SEGMENTS_SQL = _W90 + _METRICS + """
SELECT w.merchant_category, s.segment, count(*) AS transaction_count
FROM w JOIN s USING (customer_id) GROUP BY 1, 2"""

CATEGORY_STATS_SQL = _W90 + """
SELECT merchant_category, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       avg(amount) AS avg_amount, CAST(sum(commission_amount) AS BIGINT) AS total_commission,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(commission_amount) / sum(amount) END AS commission_rate,
       count(DISTINCT customer_id) AS unique_customers,
       quantile_cont(amount, 0.5) AS median_amount
FROM w GROUP BY 1"""

CATEGORY_TIME_OF_DAY_SQL = _W90 + f"""
SELECT merchant_category, {_TOD} AS time_of_day, count(*) AS transaction_count,
       CAST(sum(amount) AS BIGINT) AS total_amount
FROM w GROUP BY 1, 2"""

TIME_OF_DAY_STATS_SQL = _W90 + f"""
SELECT {_TOD} AS time_of_day, count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount,
       avg(amount) AS avg_amount, count(DISTINCT customer_id) AS unique_customers
FROM w GROUP BY 1"""

WEEKLY_SPEND_SQL = _W365 + """
SELECT CAST(isoyear(CAST(ts AS DATE)) AS INTEGER) AS iso_year, CAST(week(CAST(ts AS DATE)) AS INTEGER) AS iso_week,
       count(*) AS transaction_count, CAST(sum(amount) AS BIGINT) AS total_amount, avg(amount) AS avg_amount
FROM w GROUP BY 1, 2"""

COMMISSION_BY_CATEGORY_SQL = _W90 + """
SELECT merchant_category, CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(commission_amount) AS BIGINT) AS total_commission, avg(commission_amount) AS avg_commission,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(commission_amount) / sum(amount) END AS commission_ratio,
       count(DISTINCT merchant_id) AS unique_merchants
FROM w GROUP BY 1"""

COMMISSION_TRENDS_SQL = _W90 + """
SELECT merchant_category, strftime(ts, '%Y-%m') AS month, CAST(sum(amount) AS BIGINT) AS total_amount,
       CAST(sum(commission_amount) AS BIGINT) AS total_commission,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(commission_amount) / sum(amount) END AS commission_ratio
FROM w GROUP BY 1, 2"""

COMMISSION_WHAT_IF_SQL = _W90 + """
, t AS (SELECT merchant_category, CAST(sum(amount) AS BIGINT) AS tot,
               CAST(sum(commission_amount) AS BIGINT) AS com FROM w GROUP BY 1)
SELECT merchant_category, tot AS current_total_amount, com AS current_total_commission,
       0.025 * CAST(tot AS DOUBLE) AS flat_rate_projection_commission,
       CASE WHEN tot <= 10000 THEN 0.03 * CAST(tot AS DOUBLE)
            WHEN tot <= 50000 THEN 300 + 0.02 * CAST(tot - 10000 AS DOUBLE)
            ELSE 1100 + 0.015 * CAST(tot - 50000 AS DOUBLE) END AS tiered_projection_commission,
       CASE WHEN tot < 10000 THEN 0.02 * CAST(tot AS DOUBLE)
            WHEN tot < 50000 THEN 0.018 * CAST(tot AS DOUBLE)
            ELSE 0.015 * CAST(tot AS DOUBLE) END AS volume_based_projection_commission
FROM t"""

CUSTOMER_BASELINE_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, customer_id, amount FROM payments)
SELECT customer_id, avg(amount) AS avg_amount FROM d GROUP BY 1"""

HISTORY_WINDOW_SQL = """
SELECT * FROM payments
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2026-01-01 00:00:00+00' AND TIMESTAMPTZ '2026-04-01 00:00:00+00'"""

HISTORY_RETENTION_SQL = """
SELECT * FROM payments WHERE created_at > TIMESTAMPTZ '2026-03-31 00:00:00+00'"""

DUPLICATE_PAYMENTS_SQL = """
SELECT transaction_id, customer_id, "timestamp", created_at, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM payments QUALIFY copies > 1"""

TIME_OF_DAY_LABELS_SQL = """
WITH w AS (SELECT DISTINCT transaction_id, timezone('UTC', "timestamp") AS ts FROM payments)
SELECT transaction_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INTEGER) AS hour, """ + _TOD + """ AS time_of_day
FROM w"""

DERIVE_FEES_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, amount, commission_amount, vat_amount, total_amount FROM payments),
f AS (
  SELECT *, CAST(trunc(amount * 2 / 100) AS BIGINT) AS c, CAST(trunc(amount * 9 / 100) AS BIGINT) AS v FROM d
)
SELECT transaction_id, amount, c AS commission_amount, v AS vat_amount, amount + c + v AS total_amount,
       coalesce(commission_amount = c AND vat_amount = v AND total_amount = amount + c + v, false) AS matches
FROM f"""

_PER_CUSTOMER = """
WITH d AS (SELECT DISTINCT transaction_id, customer_id, amount FROM payments),
g AS (SELECT avg(amount) AS mu, var_pop(amount) AS var FROM d),
c AS (SELECT customer_id, count(*) AS n, CAST(sum(amount) AS DOUBLE) AS total, sum(amount) / count(*) AS average
      FROM d GROUP BY 1)
"""

TOTAL_MOMENTS_SQL = _PER_CUSTOMER + """
SELECT n, count(*) AS customers, avg(total) AS mean_total, stddev_pop(total) AS sd_total, avg(average) AS mean_average,
       stddev_pop(average) AS sd_average, n * any_value(mu) AS expected_total, sqrt(n * any_value(var)) AS expected_sd_total,
       sqrt(any_value(var) / n) AS expected_sd_average
FROM c, g GROUP BY n"""

INTERVAL_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT transaction_id, merchant_category, CAST(timezone('UTC', "timestamp") AS DATE) AS day, status
           FROM payments),
g AS (SELECT merchant_category, day, count(*) AS n, avg(CAST(status = 'declined' AS DOUBLE)) AS p FROM d GROUP BY 1, 2),
c AS (SELECT p - 1.959963984540054 * sqrt(p * (1 - p) / n) <= 0.05
             AND p + 1.959963984540054 * sqrt(p * (1 - p) / n) >= 0.05 AS covered FROM g)
SELECT count(*) AS groups, CAST(sum(CAST(covered AS INTEGER)) AS BIGINT) AS covered,
       sum(CAST(covered AS INTEGER)) / count(*) AS coverage FROM c"""
