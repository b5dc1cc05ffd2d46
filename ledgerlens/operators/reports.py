"""Batch reports over the stored payment history.

All reports take a DataFrame of payments with one row per ``transaction_id``
(see :func:`distinct_payments`).  Every statistic is a sum, count, moment or
a partially aggregated distinct count, so each report runs as a map-side
partial aggregate followed by one small shuffle: a hot customer or category
only ever sends per-partition partial results across the network.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.time import iso_year, time_of_day, utc_instant
from ledgerlens.operators.quantiles import grouped_quantiles

AS_OF = "2026-04-01T00:00:00+00:00"
LOOKBACK_DAYS = 90
RETENTION_SECONDS = 86_400


def window_bounds(as_of: str | datetime, lookback_days: int) -> tuple[datetime, datetime]:
    end = utc_instant(as_of)
    return end - timedelta(days=lookback_days), end


def history_window(history: DataFrame, as_of=AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stored rows with ``timestamp`` in [as_of - lookback, as_of], both ends inclusive.

    The bounds are literals on the raw column, so the predicate reaches the
    Parquet scan (and prunes ``date`` partitions of a partitioned history).
    """
    start, end = window_bounds(as_of, lookback_days)
    cond = F.col("timestamp").between(F.lit(start), F.lit(end))
    if "date" in history.columns:
        cond = cond & F.col("date").between(F.lit(start.date()), F.lit(end.date()))
    return history.filter(cond)


def apply_retention(history: DataFrame, as_of=AS_OF, ttl_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Rows whose load time has not expired: ``created_at`` strictly after as_of - ttl."""
    cutoff = utc_instant(as_of) - timedelta(seconds=ttl_seconds)
    return history.filter(F.col("created_at") > F.lit(cutoff))


def distinct_payments(history: DataFrame) -> DataFrame:
    """One row per ``transaction_id``.

    Stored copies are identical, so whole rows are compared: select the needed
    columns first, and both shuffle and hash table hold only those.
    """
    return history.distinct()


def with_time_of_day(tx: DataFrame) -> DataFrame:
    """Add UTC ``date``, ``hour`` and ``time_of_day``."""
    return tx.withColumns(
        {
            "date": F.to_date("timestamp"),
            "hour": F.hour("timestamp"),
        }
    ).withColumn("time_of_day", time_of_day(F.col("hour")))


def _volume() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
    ]


def daily_volume(tx: DataFrame) -> DataFrame:
    return tx.groupBy(F.to_date("timestamp").alias("date")).agg(*_volume())


def merchant_peaks(tx: DataFrame) -> DataFrame:
    return tx.groupBy(
        "merchant_category",
        F.to_date("timestamp").alias("date"),
        F.hour("timestamp").alias("hour"),
    ).agg(*_volume())


@dataclass(frozen=True)
class SegmentRules:
    """Customer segments; the first rule that holds wins."""

    high_value_spend: int = 1000
    high_value_count: int = 5
    frequent_count: int = 10
    new_max_days: int = 7


def customer_metrics(tx: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    day = F.to_date("timestamp")
    m = tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_spend"),
        F.count_distinct("merchant_category").alias("category_variety"),
        F.datediff(F.max(day), F.min(day)).alias("active_days"),
    )
    segment = (
        F.when(
            (F.col("total_spend") >= rules.high_value_spend)
            & (F.col("transaction_count") >= rules.high_value_count),
            "high_value",
        )
        .when(F.col("transaction_count") >= rules.frequent_count, "frequent")
        .when(F.col("active_days") <= rules.new_max_days, "new")
        .otherwise("regular")
    )
    return m.select(
        "customer_id",
        "transaction_count",
        "total_spend",
        (F.col("total_spend") / F.col("transaction_count")).alias("avg_spend"),
        "category_variety",
        "active_days",
        segment.alias("segment"),
    )


def segment_stats(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("transaction_count").alias("avg_transactions"),
        F.avg("total_spend").alias("avg_spend"),
        F.sum("total_spend").alias("total_spend"),
    )


def category_segments(tx: DataFrame, metrics: DataFrame) -> DataFrame:
    """Payments per category and customer segment.

    Payments are first reduced to counts per (customer, category), so the join
    to the per-customer segments moves at most customers x categories rows and
    a hot customer never lands whole in one join task.
    """
    per_customer = tx.groupBy("customer_id", "merchant_category").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_customer.join(metrics.select("customer_id", "segment"), "customer_id")
        .groupBy("merchant_category", "segment")
        .agg(F.sum("n").alias("transaction_count"))
    )


def category_stats(tx: DataFrame) -> DataFrame:
    """Category volume ranking with an exact median."""
    stats = tx.groupBy("merchant_category").agg(
        *_volume(),
        F.avg("amount").alias("avg_amount"),
        F.sum("commission_amount").alias("total_commission"),
        F.try_divide(F.sum("commission_amount"), F.sum("amount")).alias("commission_rate"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )
    medians = grouped_quantiles(tx, ["merchant_category"], "amount", {"median_amount": 0.5})
    same = F.col("s.merchant_category").eqNullSafe(F.col("m.merchant_category"))
    return stats.alias("s").join(medians.alias("m"), same, "left").select("s.*", "m.median_amount")


def category_stats_approx(tx: DataFrame, accuracy: int = 10_000, rsd: float = 0.01) -> DataFrame:
    """Category volume with sketch-based median (GK) and distinct count (HLL++).

    Both sketches have fixed-size state per group, so this form holds for any
    history size; the rank error is 1/accuracy and the distinct-count error
    about ``rsd``.
    """
    return tx.groupBy("merchant_category").agg(
        *_volume(),
        F.percentile_approx("amount", F.lit(0.5), F.lit(accuracy)).alias("approx_median_amount"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers"),
    )


def category_time_of_day(tx: DataFrame) -> DataFrame:
    return tx.groupBy(
        "merchant_category", time_of_day(F.hour("timestamp")).alias("time_of_day")
    ).agg(*_volume())


def time_of_day_stats(tx: DataFrame) -> DataFrame:
    return tx.groupBy(time_of_day(F.hour("timestamp")).alias("time_of_day")).agg(
        *_volume(),
        F.avg("amount").alias("avg_amount"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def weekly_spend(tx: DataFrame) -> DataFrame:
    """Volume per ISO week-numbering year and ISO week of the UTC date."""
    day = F.to_date("timestamp")
    return tx.groupBy(
        iso_year(day).alias("iso_year"), F.weekofyear(day).alias("iso_week")
    ).agg(*_volume(), F.avg("amount").alias("avg_amount"))


def commission_by_category(tx: DataFrame) -> DataFrame:
    return tx.groupBy("merchant_category").agg(
        F.sum("amount").alias("total_amount"),
        F.sum("commission_amount").alias("total_commission"),
        F.avg("commission_amount").alias("avg_commission"),
        F.try_divide(F.sum("commission_amount"), F.sum("amount")).alias("commission_ratio"),
        F.count_distinct("merchant_id").alias("unique_merchants"),
    )


def commission_trends(tx: DataFrame) -> DataFrame:
    return tx.groupBy(
        "merchant_category", F.date_format("timestamp", "yyyy-MM").alias("month")
    ).agg(
        F.sum("amount").alias("total_amount"),
        F.sum("commission_amount").alias("total_commission"),
        F.try_divide(F.sum("commission_amount"), F.sum("amount")).alias("commission_ratio"),
    )


@dataclass(frozen=True)
class CommissionPlans:
    """Alternative commission plans applied to a category's total volume T."""

    flat_rate: float = 0.025
    # Tiered: marginal rates by band, upper band edges inclusive.
    tier_edges: tuple[int, int] = (10_000, 50_000)
    tier_rates: tuple[float, float, float] = (0.03, 0.02, 0.015)
    # Volume-based: one rate for the whole total, band edges exclusive.
    volume_edges: tuple[int, int] = (10_000, 50_000)
    volume_rates: tuple[float, float, float] = (0.02, 0.018, 0.015)


def _tiered(total: Column, p: CommissionPlans) -> Column:
    e1, e2 = p.tier_edges
    r1, r2, r3 = p.tier_rates
    band2_base = r1 * e1
    band3_base = band2_base + r2 * (e2 - e1)
    return (
        F.when(total <= e1, total * r1)
        .when(total <= e2, band2_base + (total - e1) * r2)
        .otherwise(band3_base + (total - e2) * r3)
    )


def _volume_based(total: Column, p: CommissionPlans) -> Column:
    e1, e2 = p.volume_edges
    r1, r2, r3 = p.volume_rates
    return F.when(total < e1, total * r1).when(total < e2, total * r2).otherwise(total * r3)


def commission_what_if(
    tx: DataFrame, by: str = "merchant_category", plans: CommissionPlans = CommissionPlans()
) -> DataFrame:
    """Reprice each group's total volume under the alternative plans, beside the actual commission."""
    totals = tx.groupBy(by).agg(
        F.sum("amount").alias("current_total_amount"),
        F.sum("commission_amount").alias("current_total_commission"),
    )
    t = F.col("current_total_amount").cast("double")
    return totals.select(
        by,
        "current_total_amount",
        "current_total_commission",
        (t * plans.flat_rate).alias("flat_rate_projection_commission"),
        _tiered(t, plans).alias("tiered_projection_commission"),
        _volume_based(t, plans).alias("volume_based_projection_commission"),
    )


def customer_baseline(history: DataFrame) -> DataFrame:
    """Mean amount per customer over the whole (deduplicated) history."""
    return history.groupBy("customer_id").agg(F.avg("amount").alias("avg_amount"))


def duplicate_payments(history: DataFrame) -> DataFrame:
    """Every stored row whose ``transaction_id`` occurs on more than one row.

    Counts per id are computed by a partial aggregate and joined back, rather
    than a window over the full rows, so only ids and counts are shuffled
    before the (id-partitioned) join.
    """
    copies = (
        history.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return history.select("transaction_id", "customer_id", "timestamp", "created_at").join(
        copies, "transaction_id"
    )


def pattern_reports(tx: DataFrame) -> dict[str, DataFrame]:
    """The nine transaction-pattern reports over one window of distinct payments."""
    metrics = customer_metrics(tx)
    return {
        "daily_volume": daily_volume(tx),
        "merchant_peaks": merchant_peaks(tx),
        "customer_metrics": metrics,
        "segment_stats": segment_stats(metrics),
        "category_segments": category_segments(tx, metrics),
        "category_stats": category_stats(tx),
        "category_time_of_day": category_time_of_day(tx),
        "time_of_day_stats": time_of_day_stats(tx),
        "weekly_spend": weekly_spend(tx),
    }


def commission_reports(tx: DataFrame) -> dict[str, DataFrame]:
    """The three commission reports over one window of distinct payments."""
    return {
        "commission_by_category": commission_by_category(tx),
        "commission_trends": commission_trends(tx),
        "commission_what_if": commission_what_if(tx),
    }
