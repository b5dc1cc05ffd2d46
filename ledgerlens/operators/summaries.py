"""Daily payment summaries that merge into the category report of any night.

Each payment is summarised once, by the nights whose report window holds it and
the first night on which it was loaded.  Sums merge exactly, medians and
customer counts through sketches, so a night reads small summaries of its days
instead of the payments, and past nights can be rebuilt as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.reports import LOOKBACK_DAYS

MEDIAN_SKETCH = 1000  # items a level; ranks are off by about 0.3% of the count
CUSTOMER_SKETCH = 14  # 2^14 registers; counts are off by about 0.8%


def next_midnight(time: Column) -> Column:
    """The date whose midnight (UTC) is the first at or after ``time``."""
    return F.date_add(F.to_date(F.timestamp_micros(F.unix_micros(time) - 1)), 1)


def daily_summaries(payments: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Summaries of distinct ``payments`` by category and the nights that list them.

    ``first_night`` and ``last_night`` bound the nights whose window of
    ``lookback_days``, both ends inclusive, holds the payments.  From
    ``seen_from`` on they were loaded; NULL means never.
    """
    first = next_midnight(F.col("timestamp"))
    return payments.groupBy(
        "merchant_category",
        first.alias("first_night"),
        F.date_add(F.to_date("timestamp"), lookback_days).alias("last_night"),
        F.when(F.col("created_at").isNotNull(), F.greatest(next_midnight(F.col("created_at")), first)).alias("seen_from"),
    ).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.sum("commission_amount").alias("commission"),
        F.kll_sketch_agg_bigint("amount", F.lit(MEDIAN_SKETCH)).alias("amounts"),
        F.hll_sketch_agg("customer_id", F.lit(CUSTOMER_SKETCH)).alias("customers"),
    )


def category_reports(summaries: DataFrame, first_night: str, last_night: str) -> DataFrame:
    """The category report of every night between two dates, as that night's run saw it.

    Payments of the window that were loaded only later are counted as missed.
    A category without any payment in a night's window has no row.
    """
    start = F.greatest("first_night", F.lit(first_night).cast("date"))
    end = F.least("last_night", F.lit(last_night).cast("date"))
    listed = summaries.where(start <= end).withColumn("night", F.explode(F.sequence(start, end)))
    seen = F.coalesce(F.col("night") >= F.col("seen_from"), F.lit(False))

    def total(value: str, kept: Column) -> Column:
        return F.coalesce(F.sum(F.when(kept, F.col(value))), F.lit(0))

    merged = listed.groupBy("night", "merchant_category").agg(
        total("payments", seen).alias("transaction_count"),
        total("amount", seen).alias("total_amount"),
        total("commission", seen).alias("total_commission"),
        F.kll_merge_agg_bigint(F.when(seen, F.col("amounts"))).alias("amounts"),
        F.hll_union_agg(F.when(seen, F.col("customers"))).alias("customers"),
        total("payments", ~seen).alias("missed_count"),
        total("amount", ~seen).alias("missed_amount"),
    )
    has_amounts = F.kll_sketch_get_n_bigint("amounts") > 0
    return merged.select(
        F.col("night").cast("timestamp").alias("as_of"),
        "merchant_category",
        "transaction_count",
        "total_amount",
        "total_commission",
        F.when(has_amounts, F.kll_sketch_get_quantile_bigint("amounts", F.lit(0.5))).alias("approx_median_amount"),
        F.coalesce(F.hll_sketch_estimate("customers"), F.lit(0)).alias("approx_unique_customers"),
        "missed_count",
        "missed_amount",
    )
