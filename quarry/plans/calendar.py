"""Date dimension: one row per day of a range, with a stable id and
zero-padded year, month and day texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def date_dimension_between(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive of a one-row ``bounds``
    table. ``date_id`` counts days since ``start``, so it does not depend on
    partitioning."""
    days = bounds.select(F.col(start).alias("_s"),
                         F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day")))
                         .alias("date"))
    return days.select(
        F.datediff("date", "_s").cast("int").alias("date_id"),
        "date",
        F.date_format("date", "yyyy").alias("year"),
        F.date_format("date", "MM").alias("month"),
        F.date_format("date", "dd").alias("day"))


def date_range_of(df: DataFrame, ts: Column) -> DataFrame:
    """One row with the first and last calendar day of ``ts`` in ``df``."""
    return df.agg(F.to_date(F.min(ts)).alias("start"), F.to_date(F.max(ts)).alias("end")) \
             .where(F.col("start").isNotNull())
