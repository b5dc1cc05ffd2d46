"""Boundary cases worked from the rule definitions, on small hand-built rows.

All rows here are made up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from ledgerlens.operators import profiling as PR
from ledgerlens.operators import reports as R
from ledgerlens.operators import standings as ST
from ledgerlens.operators.features import standard_scale
from ledgerlens.operators.validation import derive_fees, validated_messages
from ledgerlens.sources.tables import PAYMENT_MESSAGES

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 31, 12, 0, tzinfo=UTC)


def message(ts: str, method="pos", device=None, total="1110", **over):
    payload = {
        "transaction_id": over.pop("transaction_id", "t1"), "timestamp": ts, "customer_id": "c1",
        "merchant_id": "m1", "merchant_category": "retail", "payment_method": method, "amount": "1000",
        "location": {"lat": "1.000000", "lng": "2.000000"}, "device_info": device, "status": "approved",
        "commission_type": "flat", "commission_amount": "20", "vat_amount": "90", "total_amount": total,
        "customer_type": "individual", "risk_level": "1", "failure_reason": None,
    }
    payload.update(over)
    return payload


def raw_rows(spark, payloads, broker=AS_OF):
    rows = [
        (b"c1", None if p is None else (p if isinstance(p, bytes) else json.dumps(p).encode()), "t", 0, i, broker, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, PAYMENT_MESSAGES)


def errors_of(spark, payloads):
    v = validated_messages(raw_rows(spark, payloads)).orderBy("kafka_offset")
    return [r["errors"] for r in v.collect()]


def test_time_boundaries(spark):
    one_day = AS_OF - dt.timedelta(days=1)
    us = dt.timedelta(microseconds=1)
    stamps = [AS_OF, one_day, AS_OF + us, one_day - us]
    errs = errors_of(spark, [message(t.isoformat()) for t in stamps])
    assert errs == [[], [], ["ERR_TIME"], ["ERR_TIME"]]


def test_device_rule(spark):
    ts = AS_OF.isoformat()
    ios = {"os": "iOS", "app_version": "1", "device_model": "x"}
    errs = errors_of(spark, [message(ts, "mobile", None), message(ts, "mobile", ios), message(ts, "pos", ios)])
    assert errs == [[], ["ERR_DEVICE"], []]


def test_errors_in_fixed_order_and_parse_failures(spark):
    ts = (AS_OF + dt.timedelta(hours=1)).isoformat()
    bad_os = {"os": "Symbian", "app_version": "1", "device_model": "x"}
    errs = errors_of(
        spark,
        [
            message(ts, "mobile", bad_os, total="1"),
            b'{"transaction_id": "t9", "timest',
            None,
            message(AS_OF.isoformat(), risk_level="4"),
            b"",
        ],
    )
    assert errs == [["ERR_AMOUNT", "ERR_TIME", "ERR_DEVICE"], ["ERR_PARSE"], ["ERR_PARSE"], ["ERR_PARSE"], ["ERR_PARSE"]]


def test_numbers_as_text_or_json_numbers_decode_alike(spark):
    from ledgerlens.sources.messages import decode_payment_messages

    as_text = message("2026-03-31T15:30:00+03:30")
    as_number = dict(as_text, amount=1000, commission_amount=20, vat_amount=90, total_amount=1110,
                     location={"lat": 1.0, "lng": 2.0}, transaction_id="t2")
    rows = decode_payment_messages(raw_rows(spark, [as_text, as_number])).orderBy("kafka_offset").collect()
    assert rows[0]["amount"] == rows[1]["amount"] == 1000
    assert rows[0]["location"] == rows[1]["location"]
    assert rows[0]["timestamp"] == dt.datetime(2026, 3, 31, 12, 0)


def test_fee_derivation(spark):
    df = spark.createDataFrame([("a", 50_049, 1_000, 4_504, 55_553), ("b", -50_049, -1_000, -4_504, -55_553)],
                               "transaction_id string, amount long, commission_amount long, vat_amount long, total_amount long")
    rows = {r["transaction_id"]: r for r in derive_fees(df).collect()}
    assert (rows["a"]["commission_amount"], rows["a"]["vat_amount"], rows["a"]["total_amount"]) == (1000, 4504, 55553)
    assert rows["a"]["matches"] and rows["b"]["matches"]


def test_time_of_day_labels(spark):
    hours = [5, 6, 11, 12, 16, 17, 20, 21]
    df = spark.createDataFrame([(str(h), dt.datetime(2026, 1, 1, h, 59, tzinfo=UTC)) for h in hours], "transaction_id string, timestamp timestamp")
    got = {r["hour"]: r["time_of_day"] for r in R.with_time_of_day(df).collect()}
    assert [got[h] for h in hours] == ["night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"]


def test_segment_rules(spark):
    def tx(cust, n, spend, days):
        rows = []
        for i in range(n):
            day = dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(days=days if i == n - 1 else 0)
            amount = spend - (n - 1) if i == 0 else 1
            rows.append((f"{cust}{i}", day, cust, "m", "retail", amount))
        return rows

    rows = tx("a", 5, 1000, 0) + tx("b", 10, 999, 0) + tx("c", 4, 5000, 7) + tx("d", 4, 5000, 8)
    df = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp, customer_id string, merchant_id string, merchant_category string, amount long")
    got = {r["customer_id"]: r["segment"] for r in R.customer_metrics(df).collect()}
    assert got == {"a": "high_value", "b": "frequent", "c": "new", "d": "regular"}


def test_what_if_plans(spark):
    df = spark.createDataFrame([("x", 10_000, 0), ("y", 50_000, 0), ("z", 100_000, 0)],
                               "merchant_category string, amount long, commission_amount long")
    got = {r[0]: r for r in R.commission_what_if(df).collect()}
    expect = {"x": (250, 300, 180), "y": (1250, 1100, 750), "z": (2500, 1850, 1500)}
    for k, (flat, tiered, volume) in expect.items():
        r = got[k]
        assert math.isclose(r["flat_rate_projection_commission"], flat)
        assert math.isclose(r["tiered_projection_commission"], tiered)
        assert math.isclose(r["volume_based_projection_commission"], volume)


def tx_frame(spark, rows):
    schema = ("transaction_id string, customer_id string, timestamp timestamp, amount long, merchant_category string, "
              "location struct<lat:decimal(10,6),lng:decimal(10,6)>")
    return spark.createDataFrame(rows, schema)


def test_cramers_v_yates(spark):
    rows = [("a", 0)] * 20 + [("a", 1)] * 10 + [("b", 0)] * 10 + [("b", 1)] * 20
    df = spark.createDataFrame(rows, "f string, label int")
    assert math.isclose(PR.cramers_v(df, ["f"], "label").first()["cramers_v"], 0.3, rel_tol=1e-12)


def test_standard_scale_population_deviation(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 4)], "x double")
    got = sorted(r["x"] for r in standard_scale(df, df, ["x"]).collect())
    assert math.isclose(got[0], -1.341641, rel_tol=1e-6)


def test_knockout_resolution(spark):
    df = spark.createDataFrame([(0.3, 0.4, 0.3)], "p_home double, p_draw double, p_away double")
    r = ST.resolve_outcome(df).first()
    assert (r["group_result"], r["knockout_result"]) == ("draw", "away")


def test_history_window_inclusive_bounds(spark):
    start, end = R.window_bounds(R.AS_OF, 90)
    us = dt.timedelta(microseconds=1)
    rows = [(str(i), t) for i, t in enumerate([start, end, start - us, end + us])]
    df = spark.createDataFrame(rows, "transaction_id string, timestamp timestamp")
    assert sorted(r[0] for r in R.history_window(df).collect()) == ["0", "1"]
