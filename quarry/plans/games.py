"""Mobile-game event layers (bronze, silver) and active-user metrics.

Transforms are shared by the streaming layers and their batch equivalents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import iso_week, iso_week_year
from quarry.operators.relational import surrogate_id

# Declared schema of the game event stream.
GAME_EVENT_SCHEMA = (
    "eventName string, eventParams struct<game_keyword string, app_name string, "
    "scoreAdjustment int, platform string, app_version string, device_id string, "
    "client_event_time timestamp, amount double>")
SILVER_COLUMNS = ["device_id", "eventName", "client_event_time", "eventDate", "deviceType"]


def bronze_events(events: DataFrame) -> DataFrame:
    """Events dated by their client time (UTC); rows without a time dropped."""
    t = F.col("eventParams.client_event_time")
    return (events.where(t.isNotNull())
                  .select("eventName", "eventParams", F.to_date(t).alias("eventDate")))


def device_lookup(lookup: DataFrame) -> DataFrame:
    return lookup.select("device_id", "deviceType")


def silver_events(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Bronze events with the device type (inner join: unknown devices drop,
    a device listed n times yields n rows)."""
    b = bronze.select(F.col("eventParams.device_id").alias("device_id"), "eventName",
                      F.col("eventParams.client_event_time").alias("client_event_time"),
                      "eventDate")
    return b.join(device_lookup(lookup), "device_id").select(*SILVER_COLUMNS)


def weekly_active_users(silver: DataFrame, exact: bool = False, by_year: bool = False,
                        rsd: float = 0.01) -> DataFrame:
    """Distinct devices per ISO week; weeks of different years merge unless
    ``by_year``. The estimate keeps one mergeable sketch per week."""
    keys = [iso_week(F.col("client_event_time")).alias("week")]
    if by_year:
        keys = [iso_week_year(F.col("client_event_time")).alias("week_year")] + keys
    wau = (F.count_distinct("device_id") if exact
           else F.approx_count_distinct("device_id", rsd)).alias("WAU")
    return silver.groupBy(*keys).agg(wau)


def weekly_active_users_by_device_type(silver: DataFrame) -> DataFrame:
    return (silver.groupBy(iso_week(F.col("client_event_time")).alias("week"), "deviceType")
            .agg(F.count_distinct("device_id").alias("WAU")))


def daily_event_counts(bronze: DataFrame) -> DataFrame:
    return (bronze.groupBy("eventDate", "eventName")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("eventParams.device_id").alias("devices")))


def unmatched_device_events(bronze: DataFrame, lookup: DataFrame) -> DataFrame:
    """Dated events of devices missing from the lookup, per device."""
    b = bronze.select(F.col("eventParams.device_id").alias("device_id"),
                      F.col("eventParams.client_event_time").alias("t"))
    known = device_lookup(lookup).select("device_id")
    return (b.join(known, "device_id", "left_anti")
             .groupBy("device_id").agg(F.count(F.lit(1)).alias("events"),
                                       F.min("t").alias("first_seen"),
                                       F.max("t").alias("last_seen")))


def weekly_purchase_revenue(bronze: DataFrame, purchase: str = "purchase") -> DataFrame:
    t = F.col("eventParams.client_event_time")
    return (bronze.where(F.col("eventName") == purchase)
            .groupBy(iso_week_year(t).alias("week_year"), iso_week(t).alias("week"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.sum("eventParams.amount").alias("revenue"),
                 F.count_distinct("eventParams.device_id").alias("payers")))


def device_cohort_retention(bronze: DataFrame) -> DataFrame:
    """Of the devices first seen in a week, how many are active again in each later week."""
    active = bronze.select(F.col("eventParams.device_id").alias("device_id"), F.to_date(F.date_trunc("week", "eventDate")).alias("week"))
    weeks = active.where(F.col("device_id").isNotNull()).distinct()
    first = F.min("week").over(Window.partitionBy("device_id"))
    counts = (weeks.withColumn("cohort_week", first)
                   .groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"))
                   .agg(F.count(F.lit(1)).alias("devices")))
    # All devices of a cohort are active in its first week.
    return counts.withColumn("share", F.col("devices") / F.max("devices").over(Window.partitionBy("cohort_week")))


def game_sessions(bronze: DataFrame, pause: str = "30 minutes", purchase: str = "purchase") -> DataFrame:
    """Play sessions per device: a session goes on as long as no pause is longer than ``pause``."""
    time = F.col("eventParams.client_event_time")
    events = bronze.select(F.col("eventParams.device_id").alias("device_id"), time.alias("time"),
                           F.when(F.col("eventName") == purchase, F.col("eventParams.amount")).alias("spent"))
    # Windows that touch are merged, so an event just at the end of the pause still belongs to the session.
    sessions = (events.where(F.col("device_id").isNotNull()).groupBy("device_id", F.session_window("time", pause))
                      .agg(F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("events"), F.sum("spent").alias("revenue")))
    return surrogate_id(sessions, ["device_id", "started"], "session_id").select(
        "session_id", "device_id", "started", "ended", "events", "revenue")
