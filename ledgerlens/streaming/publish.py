"""Publishing streamed results as JSON records, each kind to its own message topic."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import validation as V
from ledgerlens.streaming.jobs import commission_streams, fraud_rule_streams, start_query, state_partitions
from ledgerlens.streaming.topic import TopicSource, message_rows, read_topic

# The topic that each result goes to.
TOPICS = {
    "fraud_alerts": "fraud_alerts",
    "dead_letters": "error_logs",
    "commission_by_type": "commission_by_type",
    "commission_ratio_windows": "commission_ratio_per_merchant_category",
    "top_commission_windows": "top_merchant_commission",
}


def topic_records(rows: DataFrame, topic: str) -> DataFrame:
    """``rows`` as records of ``topic``, each row one JSON object."""
    return message_rows(rows).select(F.lit(topic).alias("topic"), "value")


def result_streams(spark: SparkSession, source: TopicSource, baseline: DataFrame, hours: DataFrame) -> dict[str, DataFrame]:
    """Records of all results of the payment topic, by the name of their stream.  Each fraud rule is a stream."""
    rules = fraud_rule_streams(spark, source, baseline, hours)
    streams = {f"fraud_alerts/{rule}": topic_records(alerts, TOPICS["fraud_alerts"]) for rule, alerts in rules.items()}
    letters = V.dead_letters(V.validated_messages(read_topic(spark, source)))
    streams["dead_letters"] = topic_records(letters, TOPICS["dead_letters"])
    metrics = commission_streams(spark, source)
    return streams | {name: topic_records(rows, TOPICS[name]) for name, rows in metrics.items()}


def start_publishing(
    spark: SparkSession,
    streams: dict[str, DataFrame],
    sink: str | dict,
    checkpoint: str,
    available_now: bool = False,
    partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start one query for each stream of records (``topic``, ``value``), with a checkpoint of its own.

    ``sink`` holds the options of a Kafka sink (``kafka.bootstrap.servers``),
    which routes each record by its topic, or names a folder, which gets
    Parquet files under the stream's name.
    """
    queries = []
    with state_partitions(spark, partitions):
        for name, records in streams.items():
            if isinstance(sink, dict):
                writer = records.writeStream.format("kafka").options(**sink)
            else:
                writer = records.writeStream.format("parquet").option("path", os.path.join(sink, name))
            queries.append(start_query(writer.outputMode("append"), os.path.join(checkpoint, name), available_now))
    return queries


def read_published(spark: SparkSession, sink: str, names: list[str]) -> DataFrame:
    """The records that :func:`start_publishing` wrote to a folder."""
    parts = [spark.read.schema("topic string, value string").parquet(os.path.join(sink, name)) for name in names]
    return reduce(DataFrame.unionByName, parts)
