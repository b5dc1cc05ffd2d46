import pytest

from ledgerlens.plans import messages as M
from tests.frames import assert_matches_sql

CASES = [
    ("decode_payment_messages", M.DECODE_PAYMENT_MESSAGES_SQL),
    ("message_conformance", M.MESSAGE_CONFORMANCE_SQL),
    ("validate_payments", M.VALIDATE_PAYMENTS_SQL),
    ("dead_letters", M.DEAD_LETTERS_SQL),
    ("validation_summary", M.VALIDATION_SUMMARY_SQL),
    ("fraud_velocity", M.FRAUD_VELOCITY_SQL),
    ("fraud_geo", M.FRAUD_GEO_SQL),
    ("fraud_amount", M.FRAUD_AMOUNT_SQL),
    ("fraud_outside_hours", M.FRAUD_OUTSIDE_HOURS_SQL),
    ("commission_by_type", M.COMMISSION_BY_TYPE_SQL),
    ("commission_ratio_windows", M.COMMISSION_RATIO_WINDOWS_SQL),
    ("top_commission_windows", M.TOP_COMMISSION_WINDOWS_SQL),
    ("top_commission_merchants", M.TOP_COMMISSION_MERCHANTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_message_query_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(M, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_message_query_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(M, name)(spark, odd), sql, odd)


def test_encoded_messages_round_trip(spark, odd):
    from pyspark.sql import functions as F

    from ledgerlens.operators.reports import distinct_payments
    from ledgerlens.plans import payments as P
    from ledgerlens.sources import messages as SM
    from ledgerlens.sources.tables import PAYMENT_FIELDS

    enc = P.encode_payment_messages(spark, odd)
    raw = enc.select(
        F.col("msg_key").cast("binary").alias("msg_key"),
        F.col("msg_value").cast("binary").alias("msg_value"),
        F.lit("payments").alias("topic"),
        F.lit(0).alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("broker_ts"),
        F.lit(0).alias("ts_type"),
    )
    assert SM.message_conformance(raw).filter(~F.col("conforms")).count() == 0
    decoded = SM.decode_payment_messages(raw).drop("kafka_partition", "kafka_offset")
    stored = distinct_payments(P.payments_table(spark, odd)).select(*[f.name for f in PAYMENT_FIELDS.fields])
    got = sorted(map(tuple, decoded.collect()), key=repr)
    want = sorted(map(tuple, stored.collect()), key=repr)
    assert got == want
