import pytest

from ledgerlens.plans import payments as P
from tests.frames import assert_matches_sql

CASES = [
    ("daily_volume", P.DAILY_VOLUME_SQL),
    ("merchant_peaks", P.MERCHANT_PEAKS_SQL),
    ("customer_metrics", P.CUSTOMER_METRICS_SQL),
    ("segment_stats", P.SEGMENT_STATS_SQL),
    ("category_segments", P.CATEGORY_SEGMENTS_SQL),
    ("category_stats", P.CATEGORY_STATS_SQL),
    ("category_time_of_day", P.CATEGORY_TIME_OF_DAY_SQL),
    ("time_of_day_stats", P.TIME_OF_DAY_STATS_SQL),
    ("weekly_spend", P.WEEKLY_SPEND_SQL),
    ("commission_by_category", P.COMMISSION_BY_CATEGORY_SQL),
    ("commission_trends", P.COMMISSION_TRENDS_SQL),
    ("commission_what_if", P.COMMISSION_WHAT_IF_SQL),
    ("customer_baseline", P.CUSTOMER_BASELINE_SQL),
    ("history_window", P.HISTORY_WINDOW_SQL),
    ("history_retention", P.HISTORY_RETENTION_SQL),
    ("duplicate_payments", P.DUPLICATE_PAYMENTS_SQL),
    ("time_of_day_labels", P.TIME_OF_DAY_LABELS_SQL),
    ("derive_fees", P.DERIVE_FEES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, sql):
    assert_matches_sql(getattr(P, name)(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_report_on_odd_rows(spark, odd, name, sql):
    assert_matches_sql(getattr(P, name)(spark, odd), sql, odd)
