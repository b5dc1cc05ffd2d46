"""Health of the payment topic: records, invalid ones, redeliveries and delay per five minutes.

Each micro-batch leaves two small tables that merge in any order: counts and
a sketch of delays per window, and the earliest record of every transaction.
A batch replayed after a restart overwrites its own files, so nothing counts
twice, and no record is too late to count.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.validation import validated_messages
from ledgerlens.streaming.jobs import start_query, state_partitions
from ledgerlens.streaming.topic import TopicSource, read_topic

WINDOW = "5 minutes"
DELAY_SKETCH = 1000  # items a level; ranks are off by about 0.3% of the count
PLACE = ["broker_ts", "kafka_partition", "kafka_offset"]


def window_counts(records: DataFrame) -> DataFrame:
    """Validated records per window of arrival, with a sketch of their delays in seconds."""
    delay = (F.unix_micros("broker_ts") - F.unix_micros("timestamp")) / 1e6
    return records.groupBy(F.window("broker_ts", WINDOW)["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.size("errors") > 0).alias("invalid"),
        F.count("transaction_id").alias("identified"),
        F.kll_sketch_agg_double(delay, F.lit(DELAY_SKETCH)).alias("delays"),
    )


def earliest(places: DataFrame) -> DataFrame:
    """The earliest ``place`` of every transaction, with its ``copies``: records stored at that same place."""
    copies = places.groupBy("transaction_id", "place").agg(F.sum("copies").alias("copies"))
    first = copies.groupBy("transaction_id").agg(F.min(F.struct("place", "copies")).alias("first"))
    return first.select("transaction_id", "first.*")


def start_topic_health(
    spark: SparkSession,
    source: TopicSource,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Watch the topic; :func:`read_topic_health` reads what ``sink`` holds at any time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = validated_messages(batch).persist()
        identified = records.where("transaction_id is not null and broker_ts is not null")
        places = identified.select("transaction_id", F.struct(*PLACE).alias("place"), F.lit(1).cast("long").alias("copies"))
        for name, table in {"windows": window_counts(records), "firsts": earliest(places)}.items():
            table.write.mode("overwrite").parquet(os.path.join(sink, name, f"batch_id={batch_id}"))
        records.unpersist()

    with state_partitions(spark, partitions):
        return start_query(read_topic(spark, source).writeStream.foreachBatch(handle), checkpoint, available_now)


def read_topic_health(spark: SparkSession, sink: str) -> DataFrame:
    """One row per window with a record.

    A record is redelivered if its transaction also has an earlier one, however
    long ago.  ``approx_p95_delay`` is NULL where no event time could be read.
    """
    windows = spark.read.parquet(os.path.join(sink, "windows")).groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in ("records", "invalid", "identified")],
        F.kll_merge_agg_double("delays").alias("delays"),
    )
    firsts = earliest(spark.read.parquet(os.path.join(sink, "firsts")))
    new = firsts.groupBy(F.window("place.broker_ts", WINDOW)["start"].alias("window_start")).agg(F.sum("copies").alias("new"))
    has_delays = F.kll_sketch_get_n_double("delays") > 0
    return windows.join(new, "window_start", "left").select(
        "window_start",
        "records",
        "invalid",
        (F.col("identified") - F.coalesce("new", F.lit(0))).alias("redelivered"),
        F.when(has_delays, F.kll_sketch_get_quantile_double("delays", F.lit(0.95))).alias("approx_p95_delay"),
    )
