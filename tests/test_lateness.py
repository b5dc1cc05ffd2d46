import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.lateness import count_late, greatest_before
from ledgerlens.plans import messages as M


def slow_count(rows, order, minutes):
    """A plain loop over all records in order of arrival."""
    late = honest_late = 0
    newest = honest = None
    for r in sorted(rows, key=order):
        late += newest is not None and newest - r.timestamp > dt.timedelta(minutes=minutes)
        honest_late += honest is not None and honest - r.timestamp > dt.timedelta(minutes=minutes)
        newest = max(newest or r.timestamp, r.timestamp)
        if r.timestamp <= r.broker_ts:
            honest = max(honest or r.timestamp, r.timestamp)
    return len(rows), late, honest_late


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_audit_equals_a_plain_loop(spark, request, table):
    base = request.getfixturevalue(table)
    rows = M.arrivals(spark, base).collect()
    got = {r.result: tuple(r)[1:] for r in M.stream_lateness_audit(spark, base).collect()}
    assert {name: r[0] for name, r in got.items()} == {
        "fraud_velocity": 10, "fraud_geo": 15, "fraud_amount": 120,
        "commission_by_type": 5, "commission_ratio_windows": 15, "top_commission_windows": 10,
    }
    for minutes, *counts in got.values():
        assert tuple(counts) == slow_count(rows, lambda r: (r.broker_ts, r.kafka_partition, r.kafka_offset), minutes)


def test_shuffled_rows_and_ties(spark):
    pick = random.Random(5)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = [  # made-up records, many of which arrive at the same time
        (i, start + dt.timedelta(minutes=i // 9), start + dt.timedelta(minutes=i // 9 - pick.choice([0, 1, 5, 6, 300]) + (900 if i == 700 else 0)))
        for i in range(1500)
    ]
    pick.shuffle(rows)
    records = spark.createDataFrame(rows, "i int, broker_ts timestamp, timestamp timestamp").repartition(7)
    found = count_late(records, ["broker_ts", "i"], {"short": 5, "long": 60}).collect()
    for r in found:
        assert tuple(r)[2:] == slow_count(records.collect(), lambda r: (r.broker_ts, r.i), r.delay_minutes)
    none = count_late(records.limit(0), ["broker_ts", "i"], {"short": 5}).collect()
    assert [tuple(r) for r in none] == [("short", 5, 0, 0, 0)]
    first = greatest_before(records, ["broker_ts", "i"], {"g": F.col("i")}).orderBy("broker_ts", "i").first()
    assert first.g is None
