"""Calendar helpers.  Dates and hours follow the session zone, which jobs pin to UTC."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the day by UTC hour: morning 6-11, afternoon 12-16, evening 17-20, night otherwise.
TIME_OF_DAY_BOUNDS = (("morning", 6, 11), ("afternoon", 12, 16), ("evening", 17, 20))
NIGHT = "night"


def utc_instant(value: str | datetime) -> datetime:
    """An aware UTC datetime from ISO text or a datetime (naive means UTC)."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def time_of_day(hour: Column) -> Column:
    expr = None
    for label, lo, hi in TIME_OF_DAY_BOUNDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(NIGHT)


def iso_year(date: Column) -> Column:
    """ISO 8601 week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")


def first_token_date(text: Column, fmt: str) -> Column:
    """First whitespace-separated token of ``text`` read with ``fmt``; NULL when unreadable."""
    token = F.substring_index(F.trim(text), " ", 1)
    return F.try_to_timestamp(token, F.lit(fmt)).cast("date")
