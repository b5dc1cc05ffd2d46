from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.validation import validated_messages
from ledgerlens.plans import jobs as J
from ledgerlens.plans import messages as M
from tests.test_summaries import is_near_rank

WINDOW = 300 * 10**6


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_equals_a_plain_count(spark, request, folder):
    base = request.getfixturevalue(folder)
    columns = [F.unix_micros("broker_ts").alias("at"), "kafka_partition", "kafka_offset", "transaction_id"]
    rows = validated_messages(M.raw_messages(spark, base)).select(
        *columns, F.unix_micros("timestamp").alias("event"), (F.size("errors") > 0).alias("bad")
    ).collect()
    first = {}
    for r in rows:
        first[r.transaction_id] = min(first.get(r.transaction_id, r[:3]), r[:3])
    records, invalid, again, delays = Counter(), Counter(), Counter(), defaultdict(list)
    for r in rows:
        start = r.at // WINDOW * WINDOW
        records[start] += 1
        invalid[start] += r.bad
        again[start] += r.transaction_id is not None and r[:3] > first[r.transaction_id]
        if r.event is not None:
            delays[start].append((r.at - r.event) / 1e6)
    got = J.topic_health(spark, base).withColumn("start", F.unix_micros("window_start")).collect()
    assert {r.start: (r.records, r.invalid, r.redelivered) for r in got} == {s: (n, invalid[s], again[s]) for s, n in records.items()}
    assert sum(again.values()) > 0 and sum(invalid.values()) == M.dead_letters(spark, base).count()
    for r in got:
        found = delays.get(r.start)
        assert is_near_rank(r.approx_p95_delay, found, 0.95) if found else r.approx_p95_delay is None
