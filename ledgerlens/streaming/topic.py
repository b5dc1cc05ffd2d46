"""The payment topic as a streaming source, and the end-of-input flush.

In production the topic is Kafka; for replays and tests it is a folder of
Parquet files holding Kafka-shaped rows.  Both give the same columns.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import PAYMENT_MESSAGES

# Customer id of the control record that closes every open window.
END_OF_INPUT = "__end_of_input__"
END_OF_INPUT_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class TopicSource:
    """Where the payment topic is read from.

    ``kafka``: options for the Kafka source (``kafka.bootstrap.servers``,
    ``subscribe``...); offsets start at ``latest`` and data loss does not fail
    the query unless overridden.  ``path``: a folder of Parquet files with the
    ``payment_messages`` columns.  ``control``: a folder for control records
    (see :func:`flush_open_windows`), unioned into the stream.
    """

    path: str | None = None
    control: str | None = None
    kafka: dict = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_offsets_per_trigger: int | None = None


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    if source.kafka:
        opts = {"startingOffsets": "latest", "failOnDataLoss": "false", **source.kafka}
        if source.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
        stream = (
            spark.readStream.format("kafka")
            .options(**opts)
            .load()
            .select(
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
                "topic",
                F.col("partition").alias("kafka_partition"),
                F.col("offset").alias("kafka_offset"),
                F.col("timestamp").alias("broker_ts"),
                F.col("timestampType").alias("ts_type"),
            )
        )
    else:
        reader = spark.readStream.schema(PAYMENT_MESSAGES)
        if source.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", source.max_files_per_trigger)
        stream = reader.parquet(source.path)
    if source.control:
        # an empty append creates the folder on any file system
        spark.createDataFrame([], PAYMENT_MESSAGES).write.mode("append").parquet(source.control)
        control = spark.readStream.schema(PAYMENT_MESSAGES).parquet(source.control)
        stream = stream.unionByName(control)
    return stream


def message_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as topic messages: ``value`` is the row as JSON, ``key`` the text of one column."""
    value = F.to_json(F.struct("*"), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value")
    return df.select(F.col(key).cast("string").alias("key"), value) if key else df.select(value)


def end_of_input_record() -> dict:
    """A valid payment far in the future: its event time moves every watermark past all windows."""
    payload = {
        "transaction_id": END_OF_INPUT,
        "timestamp": END_OF_INPUT_TIME.isoformat(),
        "customer_id": END_OF_INPUT,
        "merchant_id": END_OF_INPUT,
        "merchant_category": END_OF_INPUT,
        "payment_method": "pos",
        "amount": "0",
        "location": {"lat": "0.000000", "lng": "0.000000"},
        "device_info": None,
        "status": "approved",
        "commission_type": "flat",
        "commission_amount": "0",
        "vat_amount": "0",
        "total_amount": "0",
        "customer_type": "individual",
        "risk_level": "1",
        "failure_reason": None,
    }
    return payload


def flush_open_windows(spark: SparkSession, source: TopicSource) -> None:
    """Append the end-of-input control record so the next run closes all windows.

    Used when the input is finite (a replay); a live topic never needs it.
    """
    if not source.control:
        raise ValueError("the source has no control folder")
    value = json.dumps(end_of_input_record()).encode("utf-8")
    row = [(END_OF_INPUT.encode(), value, "control", -1, 0, END_OF_INPUT_TIME, 0)]
    spark.createDataFrame(row, PAYMENT_MESSAGES).write.mode("append").parquet(source.control)


def not_control(df: DataFrame) -> DataFrame:
    return df.filter(F.col("customer_id") != F.lit(END_OF_INPUT))
