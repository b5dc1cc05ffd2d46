"""Streaming jobs over the payment topic.

* :func:`start_payment_consumer` validates every record and writes dead
  letters and per-batch counts through ``foreachBatch``; each batch writes
  into its own ``batch_id=`` folder with overwrite, so a replayed batch after
  a restart replaces its earlier attempt instead of adding rows.
* :func:`start_fraud_detection` runs each fraud rule as its own query with
  its own watermark and checkpoint (one slow rule never holds back the
  others) into one alert feed folder, one sub-folder per rule.
* :func:`start_commission_streams` runs the three commission metrics as
  three independent queries.

File sinks keep a commit log, so restarts never emit a window twice.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.operators import commission as C
from ledgerlens.operators import fraud as FR
from ledgerlens.operators import validation as V
from ledgerlens.sources.messages import decode_payment_messages
from ledgerlens.streaming.topic import message_rows, not_control, read_topic, TopicSource

DEAD_LETTER_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("error_codes", T.ArrayType(T.StringType())),
        T.StructField("msg_value", T.StringType()),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
        T.StructField("rule_details", T.StringType()),
    ]
)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle (state store) partitions for queries started inside the block.

    A streaming query fixes its state partitioning in its checkpoint at the
    first start; the session's own setting is restored afterwards.  The
    default is the cluster's parallelism.
    """
    n = n or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


# JSON sinks keep full microsecond precision.
JSON_TIME = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _writer(df: DataFrame, sink: str | dict, name: str, key: str | None = None):
    """Append ``df`` as JSON to the folder ``sink/<name>``, or to the topic that Kafka options describe."""
    if isinstance(sink, dict):
        return message_rows(df, key).writeStream.format("kafka").options(**sink)
    return df.writeStream.format("json").option("path", os.path.join(sink, name))


def start_query(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a query every ten seconds, or once over all that is there."""
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ---------------------------------------------------------------------------
# Consumer: validation and dead letters


def start_payment_consumer(
    spark: SparkSession,
    source: TopicSource,
    error_sink: str,
    counts_sink: str,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> StreamingQuery:
    """Validate every record; dead letters go to ``error_sink`` as JSON, counts to ``counts_sink``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = V.validated_messages(batch).persist()
        V.dead_letters(validated).write.mode("overwrite").options(**JSON_TIME).json(
            os.path.join(error_sink, f"batch_id={batch_id}")
        )
        V.validation_summary(validated).withColumn("batch_id", F.lit(batch_id)).write.mode(
            "overwrite"
        ).json(os.path.join(counts_sink, f"batch_id={batch_id}"))
        validated.unpersist()

    raw = read_topic(spark, source)
    with state_partitions(spark, partitions):
        return start_query(raw.writeStream.foreachBatch(handle), checkpoint, available_now)


def read_dead_letters(spark: SparkSession, error_sink: str) -> DataFrame:
    return (
        spark.read.schema(DEAD_LETTER_SCHEMA)
        .options(**JSON_TIME)
        .json(error_sink)
        .select(*DEAD_LETTER_SCHEMA.names)
    )


# ---------------------------------------------------------------------------
# Fraud detection


def _decoded_stream(spark: SparkSession, source: TopicSource, keep: tuple[str, ...] = ()) -> DataFrame:
    return decode_payment_messages(read_topic(spark, source), keep).filter(
        F.col("transaction_id").isNotNull()
    )


# How long after a record arrived the topic may deliver it again.
REDELIVERY_DELAY = "1 day"


def fraud_rule_streams(
    spark: SparkSession, source: TopicSource, baseline: DataFrame, hours: DataFrame
) -> dict[str, DataFrame]:
    """The four rules as streaming DataFrames of alerts, keyed by fraud type."""
    tx = _decoded_stream(spark, source)

    def deduped(delay: str) -> DataFrame:
        return tx.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["transaction_id"])

    velocity = FR.fraud_velocity(deduped(FR.WATERMARKS[FR.VELOCITY]))
    geo = FR.fraud_geo_stream(deduped(FR.WATERMARKS[FR.GEO]))
    amount = FR.fraud_amount_stream(deduped(FR.WATERMARKS[FR.AMOUNT]), baseline)
    # late rows alert too, so copies are told by arrival instead of event time
    arrived = _decoded_stream(spark, source, keep=("broker_ts",)).withWatermark("broker_ts", REDELIVERY_DELAY)
    outside = FR.fraud_outside_hours(arrived.dropDuplicatesWithinWatermark(["transaction_id"]), hours)
    return {
        FR.VELOCITY: FR.velocity_alerts(not_control(velocity)),
        FR.GEO: FR.geo_alerts(not_control(geo)),
        FR.AMOUNT: FR.amount_alerts(not_control(amount)),
        FR.OUTSIDE_HOURS: FR.outside_hours_alerts(not_control(outside)),
    }


def start_fraud_detection(
    spark: SparkSession,
    source: TopicSource,
    baseline: DataFrame,
    hours: DataFrame,
    alert_sink: str | dict,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start one append-mode query per rule.

    ``alert_sink`` is a folder, which gets JSON files under ``<rule>``, or the
    options of a Kafka sink (``kafka.bootstrap.servers``, ``topic``), which
    gets a JSON message per alert, keyed by customer.
    """
    queries = []
    with state_partitions(spark, partitions):
        for rule, alerts in fraud_rule_streams(spark, source, baseline, hours).items():
            writer = _writer(alerts, alert_sink, rule, key="customer_id").outputMode("append")
            queries.append(start_query(writer, os.path.join(checkpoint, rule), available_now))
    return queries


def read_alert_feed(spark: SparkSession, alert_sink: str) -> DataFrame:
    """The published alert feed: every rule's committed alerts with a common schema."""
    feeds = []
    for rule in (FR.VELOCITY, FR.GEO, FR.AMOUNT, FR.OUTSIDE_HOURS):
        feeds.append(spark.read.schema(ALERT_SCHEMA).json(os.path.join(alert_sink, rule)))
    out = feeds[0]
    for df in feeds[1:]:
        out = out.unionByName(df)
    return out


# ---------------------------------------------------------------------------
# Commission metrics


def commission_streams(spark: SparkSession, source: TopicSource) -> dict[str, DataFrame]:
    tx = _decoded_stream(spark, source)

    def deduped(name: str) -> DataFrame:
        return tx.withWatermark("timestamp", C.WATERMARKS[name]).dropDuplicatesWithinWatermark(
            ["transaction_id"]
        )

    by_type = C.commission_by_type(deduped("commission_by_type"))
    ratio = C.commission_ratio_windows(deduped("commission_ratio_windows"))
    top = C.top_commission_stream(deduped("top_commission_windows"))
    return {
        "commission_by_type": by_type,
        "commission_ratio_windows": ratio,
        "top_commission_windows": top,
    }


def start_commission_streams(
    spark: SparkSession,
    source: TopicSource,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    queries = []
    with state_partitions(spark, partitions):
        for name, df in commission_streams(spark, source).items():
            writer = df.writeStream.format("parquet").outputMode("append").option("path", os.path.join(sink, name))
            queries.append(start_query(writer, os.path.join(checkpoint, name), available_now))
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
