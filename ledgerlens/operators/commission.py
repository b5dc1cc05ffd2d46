"""Commission metrics over event-time windows of the payment stream.

Windows are epoch-aligned and half-open.  The functions work on batch or
streaming DataFrames; streams add the watermark from :data:`WATERMARKS`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WATERMARKS = {
    "commission_by_type": "5 minutes",
    "commission_ratio_windows": "15 minutes",
    "top_commission_windows": "10 minutes",
}


def _usable(tx: DataFrame, *cols: str) -> DataFrame:
    cond = F.col("timestamp").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return tx.filter(cond)


def commission_by_type(tx: DataFrame, window: str = "1 minute") -> DataFrame:
    """Total commission per commission type in tumbling windows."""
    return (
        _usable(tx, "commission_type", "commission_amount")
        .groupBy(F.window("timestamp", window).alias("w"), "commission_type")
        .agg(F.sum("commission_amount").alias("total_commission"))
        .select(F.col("w.start").alias("window_start"), "commission_type", "total_commission")
    )


def commission_ratio_windows(
    tx: DataFrame, min_count: int = 10, window: str = "5 minutes", slide: str = "1 minute"
) -> DataFrame:
    """Commission-to-volume ratio per category in sliding windows with more than ``min_count`` payments."""
    return (
        _usable(tx, "merchant_category", "commission_amount", "amount")
        .groupBy("merchant_category", F.window("timestamp", window, slide).alias("w"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.try_divide(F.sum("commission_amount"), F.sum("amount")).alias("commission_ratio"),
        )
        .filter(F.col("transaction_count") > min_count)
        .select(
            "merchant_category",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "transaction_count",
            "commission_ratio",
        )
    )


def top_commission(tx: DataFrame, by: str = "merchant_category", window: str = "5 minutes") -> DataFrame:
    """The key earning the most commission in each tumbling window; ties go to the smallest key.

    Two aggregations: sums per (window, key), then per window the minimum of
    (-sum, key), which picks the largest sum and breaks ties by key.
    """
    sums = (
        _usable(tx, by, "commission_amount")
        .groupBy(F.window("timestamp", window).alias("w"), by)
        .agg(F.sum("commission_amount").alias("total"))
    )
    best = sums.groupBy("w").agg(F.min(F.struct((-F.col("total")).alias("neg"), F.col(by).alias("key"))).alias("b"))
    return best.select(
        F.col("w.start").alias("window_start"),
        F.col("b.key").alias("top_merchant"),
        (-F.col("b.neg")).alias("max_commission"),
    )


def top_commission_stream(tx: DataFrame, by: str = "merchant_category", window: str = "5 minutes") -> DataFrame:
    """Streaming form: chained window aggregations carry event time through ``window_time``."""
    sums = (
        _usable(tx, by, "commission_amount")
        .groupBy(F.window("timestamp", window).alias("w"), by)
        .agg(F.sum("commission_amount").alias("total"))
        .select(F.window_time("w").alias("wt"), by, "total")
    )
    best = sums.groupBy(F.window("wt", window).alias("w")).agg(
        F.min(F.struct((-F.col("total")).alias("neg"), F.col(by).alias("key"))).alias("b")
    )
    return best.select(
        F.col("w.start").alias("window_start"),
        F.col("b.key").alias("top_merchant"),
        (-F.col("b.neg")).alias("max_commission"),
    )
