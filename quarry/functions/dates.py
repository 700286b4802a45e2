"""Date helpers: text dates, ISO weeks, epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_short_date(c: Column) -> Column:
    """dd-MM-yy text as a date in 20yy; NULL when not a date."""
    return F.try_to_date(c, "dd-MM-yy") if hasattr(F, "try_to_date") else F.to_date(c, "dd-MM-yy")


def from_epoch(text: Column) -> Column:
    """Epoch-seconds text as a timestamp; NULL unless a whole number that a timestamp can hold."""
    seconds = text.try_cast("bigint")
    return F.when(seconds.between(-9_223_372_036_854, 9_223_372_036_854), F.timestamp_seconds(seconds))


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (1-53), without its year."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column) -> Column:
    """ISO-8601 week-based year (2021-01-01 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)
