"""Unique-viewer analytics over product-analytics events.

A watched row is one whose event is exactly the watched event name. Distinct
counts never add up across days, so range counts are derived from each
viewer's consecutive active days rather than by re-scanning per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_short_date

WATCHED = "Video Watched"


def watched(events: DataFrame, event: str = WATCHED) -> DataFrame:
    """Watched rows with their date parsed from dd-MM-yy."""
    return (events.where(F.col("event") == event)
                  .withColumn("date", parse_short_date(F.col("date"))))


def daily_viewers(events: DataFrame, event: str = WATCHED) -> DataFrame:
    return (watched(events, event).groupBy("date")
            .agg(F.count_distinct("distinct_id").alias("viewers"))
            .orderBy("date"))


def approx_daily_viewers(events: DataFrame, event: str = WATCHED, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate per day; mergeable sketches, no distinct shuffle."""
    return (watched(events, event).groupBy("date")
            .agg(F.approx_count_distinct("distinct_id", rsd).alias("viewers")))


def in_range(events: DataFrame, lo: str, hi: str, event: str = WATCHED) -> DataFrame:
    return watched(events, event).where(F.col("date").between(F.lit(lo).cast("date"),
                                                              F.lit(hi).cast("date")))


def viewers_in_range(events: DataFrame, lo: str, hi: str, event: str = WATCHED) -> DataFrame:
    """One row per viewer in [lo, hi]: first date and watched rows."""
    return (in_range(events, lo, hi, event).where(F.col("distinct_id").isNotNull())
            .groupBy("distinct_id")
            .agg(F.min("date").alias("first_date"), F.count(F.lit(1)).alias("events")))


def viewer_count_in_range(events: DataFrame, lo: str, hi: str, event: str = WATCHED) -> DataFrame:
    return in_range(events, lo, hi, event).agg(F.count_distinct("distinct_id").alias("viewers"))


def watch_activity_by_os(events: DataFrame, event: str = WATCHED) -> DataFrame:
    return (watched(events, event).groupBy("date", "os")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("distinct_id").alias("viewers")))


def viewer_days(events: DataFrame, event: str = WATCHED) -> DataFrame:
    """Distinct (date, viewer) pairs of watched rows; NULL viewers kept so a
    date with only anonymous rows still exists."""
    return watched(events, event).select("date", "distinct_id").distinct()


def viewers_all_ranges(events: DataFrame, event: str = WATCHED) -> DataFrame:
    """Distinct viewers for every pair lo <= hi of observed dates.

    A viewer's active day d, with the active day p before it, is the viewer's first in [lo, hi] exactly
    when p < lo <= d <= hi. So the days up to hi count, less those whose p is lo or later: these begin a
    step (p, d) inside the range. Both numbers are running sums over the counts of such steps, first along hi and
    then along lo, so the work grows with the number of date pairs, whatever the number of viewers.
    """
    pairs = viewer_days(events, event)
    dates = pairs.select("date").distinct()
    w = Window.partitionBy("distinct_id").orderBy("date")
    steps = (pairs.where(F.col("distinct_id").isNotNull()).withColumn("p", F.lag("date").over(w))
                  .groupBy("p", F.col("date").alias("hi")).agg(F.count(F.lit(1)).alias("c")))
    # One row per date pair: viewers whose step begins on lo and ends on hi, or whose first day hi is for lo = hi.
    last = dates.agg(F.max("date")).scalar()
    grid = (dates.select(F.col("date").alias("lo"), F.explode(F.sequence(F.col("date"), last)).alias("hi"))
                 .join(dates.withColumnRenamed("date", "hi"), "hi", "left_semi"))
    active = steps.groupBy("hi").agg(F.sum("c").alias("active"))
    counted = (grid.join(steps.withColumnRenamed("p", "lo"), ["lo", "hi"], "left").join(active, "hi", "left"))
    along_hi = Window.partitionBy("lo").orderBy("hi")
    along_lo = Window.partitionBy("hi").orderBy(F.col("lo").desc())
    return (counted.withColumn("days", F.sum(F.coalesce("active", F.lit(0))).over(along_hi))
                   .withColumn("inner", F.sum(F.coalesce("c", F.lit(0))).over(along_hi))
                   .select("lo", "hi", (F.col("days") - F.sum("inner").over(along_lo)).cast("bigint").alias("viewers")))


def merge_viewer_days(state: DataFrame, increment_pairs: DataFrame) -> DataFrame:
    """Pairs of the increment that the state does not hold yet (NULL-safe)."""
    s = state.select(F.col("date").alias("_d"), F.col("distinct_id").alias("_v"))
    cond = (F.col("date").eqNullSafe(F.col("_d"))) & (F.col("distinct_id").eqNullSafe(F.col("_v")))
    return increment_pairs.join(s, cond, "left_anti")


def count_viewer_days(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("date").agg(F.count("distinct_id").alias("viewers"))


def viewer_retention(events: DataFrame, days: int = 7, event: str = WATCHED) -> DataFrame:
    """Per watch date: distinct viewers, and how many of them watch again on
    a later date within ``days`` days. Each viewer's next active date comes
    from a window over that viewer's distinct dates (bounded by the calendar)."""
    pairs = viewer_days(events, event).where(F.col("distinct_id").isNotNull())
    w = Window.partitionBy("distinct_id").orderBy("date")
    nxt = F.lead("date").over(w)
    return (pairs.withColumn("_next", nxt)
                 .groupBy("date")
                 .agg(F.count(F.lit(1)).alias("viewers"),
                      F.count_if(F.datediff("_next", "date") <= days).alias("returning"))
                 .withColumn("retention", (F.col("returning") / F.col("viewers")).cast("double")))
