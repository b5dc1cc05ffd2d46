"""Declared schemas and readers for the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOCATION = T.StructType(
    [T.StructField("lat", T.DecimalType(10, 6)), T.StructField("lng", T.DecimalType(10, 6))]
)
DEVICE = T.StructType(
    [
        T.StructField("os", T.StringType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("device_model", T.StringType()),
    ]
)

# The seventeen payment fields, in message order.
PAYMENT_FIELDS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("location", LOCATION),
        T.StructField("device_info", DEVICE),
        T.StructField("status", T.StringType()),
        T.StructField("commission_type", T.StringType()),
        T.StructField("commission_amount", T.LongType()),
        T.StructField("vat_amount", T.LongType()),
        T.StructField("total_amount", T.LongType()),
        T.StructField("customer_type", T.StringType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

# Stored history: the payment fields plus the load time.
PAYMENTS = T.StructType(PAYMENT_FIELDS.fields + [T.StructField("created_at", T.TimestampType())])

# Raw records of the payment topic, as a Kafka source delivers them.
PAYMENT_MESSAGES = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
    ]
)

MERCHANT_HOURS = T.StructType(
    [
        T.StructField("merchant_category", T.StringType()),
        T.StructField("opening_hour", T.IntegerType()),
        T.StructField("closing_hour", T.IntegerType()),
    ]
)

DECLARED = {
    "payments": PAYMENTS,
    "payment_messages": PAYMENT_MESSAGES,
    "merchant_hours": MERCHANT_HOURS,
}


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base``; payment tables use their declared schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(base, name))
