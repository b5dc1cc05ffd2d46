import datetime as dt

import pytest

from ledgerlens.operators.standings import record_differences
from ledgerlens.plans import matches as MT
from tests.frames import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_matches_sql(MT.match_record_features(spark, base), MT.MATCH_RECORD_FEATURES_SQL, base)


def test_only_earlier_days_count(spark):
    day = lambda d: dt.date(2020, 1, d)
    # made-up matches: two on one day, one abandoned, one repeated row
    rows = [
        (1, day(1), "a", "b", 1, 3, 0, 1),
        (1, day(1), "a", "b", 1, 3, 0, 1),
        (2, day(1), "b", "a", 2, None, 1, 0),
        (3, day(2), "a", "c", None, 9, 9, 1),
        (4, day(3), "a", "b", 3, 0, 1, 0),
    ]
    names = "match_id long, match_date date, home_team string, away_team string, status int, home_goals int, away_goals int, wcm int"
    got = {r.match_id: tuple(r)[1:] for r in record_differences(spark.createDataFrame(rows, names)).collect()}
    assert got[1] == got[2] == (0.0,) * 12
    assert got[3] == (2, 1, 0, 1, 4, 0, 1, 1, 0, 0, 3, 0)
    assert got[4] == (0, 1, -1, 0, 4, -4, 0, 1, -1, 0, 3, -3)
