"""How far records trail the newest event time before them, in order of arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def greatest_before(df: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Adds, under each name in ``values``, the greatest such value among all rows before this one in ``order``.

    Rows are range-partitioned by ``order``.  Each partition finds its own
    running maximum and starts from the greatest value of those before it, so
    the history is scanned side by side.
    """
    checkpoint_root(df.sparkSession)
    part, own = "part_", {name: f"{name}_own_" for name in values}
    dealt = (
        df.withColumns({own[name]: value for name, value in values.items()})
        .repartitionByRange(*order)
        .withColumn(part, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    parts = dealt.groupBy(part).agg(*(F.max(c).alias(c) for c in own.values()))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # over one row a partition
    starts = parts.select(part, *(F.max(own[name]).over(earlier).alias(f"{name}_start_") for name in values))
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    running = dealt.withColumns({name: F.max(own[name]).over(inside) for name in values})
    return running.join(starts, part).select(
        *df.columns, *(F.greatest(name, f"{name}_start_").alias(name) for name in values)
    )


def with_newest_times(records: DataFrame, order: list[str]) -> DataFrame:
    """Adds the newest event time before each record, ``newest``, and the same without future-dated records.

    A record is future-dated if its ``timestamp`` lies after its own ``broker_ts``.
    """
    honest = F.when(F.col("timestamp") <= F.col("broker_ts"), F.col("timestamp"))
    return greatest_before(records, order, {"newest": F.col("timestamp"), "newest_honest": honest})


def is_late(minutes: int, newest: str = "newest") -> Column:
    """Whether a record trails the newest time by more than ``minutes``; never for the first record."""
    behind = F.unix_micros(newest) - F.unix_micros("timestamp")
    return F.coalesce(behind > minutes * 60_000_000, F.lit(False))


def count_late(records: DataFrame, order: list[str], delays: dict[str, int]) -> DataFrame:
    """For each named delay in minutes, how many records are late, with and without the effect of future-dated ones."""
    rows = with_newest_times(records, order)
    counts = {}
    for minutes in set(delays.values()):
        counts[f"late_{minutes}"] = F.count_if(is_late(minutes))
        counts[f"honest_{minutes}"] = F.count_if(is_late(minutes, "newest_honest"))
    totals = rows.agg(F.count(F.lit(1)).alias("records"), *(count.alias(name) for name, count in counts.items()))
    lines = [
        F.struct(
            F.lit(name).alias("result"), F.lit(minutes).alias("delay_minutes"), "records",
            F.col(f"late_{minutes}").alias("late"), F.col(f"honest_{minutes}").alias("late_without_future"),
        )
        for name, minutes in delays.items()
    ]
    return totals.select(F.inline(F.array(*lines)))
