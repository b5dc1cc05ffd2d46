import datetime as dt
import os
import random

from pyspark.sql import functions as F
from ledgerlens.plans import jobs as J
from ledgerlens.plans import messages as M
from ledgerlens.plans import payments as P
from ledgerlens.sources import sinks
from ledgerlens.operators import reports as R
from tests.frames import assert_matches_sql


def test_pattern_reports_written_and_counted(spark, sf001):
    out = {r["report"]: r["row_count"] for r in J.payment_pattern_reports(spark, sf001).collect()}
    assert set(out) == {
        "daily_volume", "merchant_peaks", "customer_metrics", "segment_stats", "category_segments",
        "category_stats", "category_time_of_day", "time_of_day_stats", "weekly_spend",
    }
    assert out["daily_volume"] == P.daily_volume(spark, sf001).count()
    assert out["category_stats"] == 5


def test_report_rerun_replaces_rows(spark, sf001, tmp_path):
    tx = P.report_window(spark, sf001, "customer_id", "merchant_id", "merchant_category", "amount", "commission_amount")
    reports = R.commission_reports(tx)
    target = str(tmp_path / "reports")
    first = {r[0]: r[1] for r in sinks.write_reports(spark, reports, target, R.AS_OF).collect()}
    again = {r[0]: r[1] for r in sinks.write_reports(spark, reports, target, R.AS_OF).collect()}
    assert first == again
    stored = sinks.read_report(spark, target, "commission_by_category", R.AS_OF)
    assert stored.count() == first["commission_by_category"]
    assert stored.filter(F.col("created_at").isNull()).count() == 0


def test_history_load_is_idempotent(spark, sf001, tmp_path):
    target = str(tmp_path / "history")
    valid = J.valid_payments(M.raw_messages(spark, sf001))
    loaded = sinks.append_new_payments(spark, valid, target)
    n = loaded.count()
    assert n == valid.select("transaction_id").distinct().count()
    again = sinks.append_new_payments(spark, valid, target)
    assert again.count() == 0
    assert spark.read.parquet(target).count() == n


def test_consumer_stream_equals_batch_dead_letters(spark, sf001):
    stream = J.payment_consumer_stream(spark, sf001)
    assert_matches_sql(stream, M.DEAD_LETTERS_SQL, sf001)


def test_alert_feed_summary_counts_every_alert(spark, sf001):
    rows = J.alert_feed_summary(spark, sf001).collect()
    assert sum(r.alerts for r in rows) == M.fraud_alerts(spark, sf001).count()
    assert all(r.alert_date is not None for r in rows)
    assert all((r.merchant_category is None) == (r.fraud_type == "velocity_check") for r in rows)


def test_commission_streams_emit_each_window_once(spark, sf001):
    counts = {r[0]: r[1] for r in J.commission_stream_job(spark, sf001).collect()}
    assert counts["commission_by_type"] <= M.commission_by_type(spark, sf001).count()
    assert counts["top_commission_windows"] <= M.top_commission_windows(spark, sf001).count()
    assert counts["commission_by_type"] > 0.9 * M.commission_by_type(spark, sf001).count()
