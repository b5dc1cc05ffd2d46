import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.summaries import category_reports, daily_summaries
from ledgerlens.plans import jobs as J
from ledgerlens.session import scratch_path
from ledgerlens.sources.sinks import replace_nights
from ledgerlens.sources.tables import read_table

UTC = dt.timezone.utc
NIGHTS = [dt.datetime(2026, 1, 2, tzinfo=UTC) + dt.timedelta(days=i) for i in range(90)]


def plain_reports(payments):
    """(night, category) -> seen payments and missed ones, by looking at every payment for every night."""
    distinct = {p.transaction_id: p for p in payments}.values()
    found = defaultdict(lambda: ([], []))
    for night in NIGHTS:
        for p in distinct:
            if night - dt.timedelta(days=90) <= p.at <= night:
                found[night, p.merchant_category][not (p.loaded and p.loaded <= night)].append(p)
    return found


def is_near_rank(value, amounts, share, slack=0.01):
    low, high = sum(a < value for a in amounts), sum(a <= value for a in amounts)
    allowed = max(1, slack * len(amounts))
    return value in amounts and low - allowed <= share * len(amounts) <= high + allowed


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_past_reports_equal_a_plain_count(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = read_table(spark, base, "payments").withColumns({"at": F.unix_micros("timestamp"), "loaded": F.unix_micros("created_at")})
    payments = rows.drop("timestamp", "created_at").toPandas()
    for c in ("at", "loaded"):
        payments[c] = [None if m != m or m is None else dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=int(m)) for m in payments[c]]
    want = plain_reports([p for p in payments.itertuples() if p.at is not None])
    got = {(r.night, r.merchant_category): r for r in J.report_restatement(spark, base).withColumn("night", F.unix_seconds("as_of")).collect()}
    assert set(got) == {(int(n.timestamp()), c) for n, c in want}
    for (night, category), (seen, missed) in want.items():
        r = got[int(night.timestamp()), category]
        amounts = [p.amount for p in seen]
        assert (r.transaction_count, r.total_amount, r.total_commission) == (len(seen), sum(amounts), sum(p.commission_amount for p in seen))
        assert (r.missed_count, r.missed_amount) == (len(missed), sum(p.amount for p in missed))
        assert is_near_rank(r.approx_median_amount, amounts, 0.5) if seen else r.approx_median_amount is None
        customers = len({p.customer_id for p in seen} - {None})
        assert abs(r.approx_unique_customers - customers) <= 0.05 * customers


def test_window_edges_and_reruns(spark):
    """Both ends of the window count, and a night written again replaces its rows."""
    utc = lambda *at: dt.datetime(*at, tzinfo=UTC)
    # made-up payments: at the window's start, at its end, loaded too late, never loaded
    rows = [
        ("a", utc(2026, 1, 1), utc(2026, 1, 1), "c", "retail", 1, 1),
        ("b", utc(2026, 4, 1), utc(2026, 4, 1), "c", "retail", 2, 1),
        ("c", utc(2026, 3, 31), utc(2026, 4, 1, 0, 0, 1), "d", None, 4, 1),
        ("d", utc(2026, 3, 31), None, "d", "retail", 8, 1),
        ("e", utc(2025, 12, 31, 23, 59, 59), utc(2026, 1, 1), "d", "retail", 16, 1),
    ]
    names = "transaction_id string, timestamp timestamp, created_at timestamp, customer_id string, merchant_category string, amount long, commission_amount long"
    summaries = daily_summaries(spark.createDataFrame(rows, names))
    path = scratch_path(spark, "nights")
    replace_nights(spark, category_reports(summaries, "2026-03-31", "2026-04-01"), path)
    table = replace_nights(spark, category_reports(summaries, "2026-04-01", "2026-04-01"), path)
    last = {r.merchant_category: r for r in table.where("as_of = '2026-04-01'").collect()}
    assert table.count() == 4 and tuple(last["retail"])[2:] == (2, 3, 2, 1, 1, 1, 8)
    assert tuple(last[None])[2:] == (0, 0, 0, None, 0, 1, 4)
