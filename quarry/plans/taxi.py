"""Taxi trip analytics: revenue, passengers, vendors, payments and time windows.

Every aggregate is a grouped aggregation with map-side partial aggregation,
so a pickup zone that holds a large share of trips is pre-aggregated in each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import rows_at_max, top_k_per_group, trailing_count

# The seven amounts the revenue figure adds up, total_amount included.
REVENUE_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                 "improvement_surcharge", "total_amount")


def fare_ratio(trips: DataFrame) -> F.Column:
    """fare / total; NULL when the total is 0 (never a division error)."""
    return F.try_divide(F.col("fare_amount"), F.nullif(F.col("total_amount"), F.lit(0.0)))


def trip_revenue(trips: DataFrame, parts=REVENUE_PARTS) -> DataFrame:
    rev = F.col(parts[0])
    for p in parts[1:]:
        rev = rev + F.col(p)
    return trips.withColumn("Revenue", rev)


def passengers_by_zone(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("PULocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("total_passengers"))
            .orderBy(F.col("total_passengers").asc_nulls_first(), "PULocationID"))


def fare_ratio_sum(trips: DataFrame, vendor: int = 2) -> DataFrame:
    return (trips.where(F.col("VendorID") == vendor)
            .groupBy("VendorID").agg(F.sum(fare_ratio(trips)).alias("ratio_sum")))


def vendor_averages(trips: DataFrame) -> DataFrame:
    return trips.groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("total_amount").alias("avg_total"),
        F.avg(fare_ratio(trips)).alias("avg_ratio"))


def payments_by_type(trips: DataFrame) -> DataFrame:
    return trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"))


def moving_payment_count(trips: DataFrame, seconds: int = 60) -> DataFrame:
    """Trailing ``seconds`` count of trips per payment type at every second
    with a pickup: count per second first, then a bounded range window."""
    per_second = (trips.select("payment_type",
                               F.date_trunc("second", "tpep_pickup_datetime").alias("pickup_second"))
                  .groupBy("payment_type", "pickup_second").agg(F.count(F.lit(1)).alias("_n")))
    return (trailing_count(per_second, "payment_type", "pickup_second", "_n", seconds)
            .select("payment_type", "pickup_second", F.col("_sum").cast("bigint").alias("trips_60s")))


def highest_total_trips(trips: DataFrame) -> DataFrame:
    return rows_at_max(trips, "total_amount").select(
        "VendorID", "tpep_pickup_datetime", "passenger_count", "trip_distance")


def top_vendors_per_day(trips: DataFrame, k: int = 2) -> DataFrame:
    per_day = (trips.where(F.col("VendorID").isNotNull())
               .groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "VendorID")
               .agg(F.sum("total_amount").alias("revenue"),
                    F.sum("passenger_count").cast("bigint").alias("passengers"),
                    F.sum("trip_distance").alias("distance")))
    ranked = top_k_per_group(per_day, ["pickup_date"],
                             [F.col("revenue").desc_nulls_last(), F.col("VendorID")], k)
    return ranked.select("pickup_date", F.col("rank").cast("int"), "VendorID", "revenue",
                         "passengers", "distance")


def passengers_by_route(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("PULocationID", "DOLocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("total_passengers")))


def busiest_routes(trips: DataFrame, k: int = 1) -> DataFrame:
    return (passengers_by_route(trips).where(F.col("total_passengers").isNotNull())
            .orderBy(F.col("total_passengers").desc(), "PULocationID", "DOLocationID").limit(k))


def pickup_windows(trips: DataFrame, size: str = "5 seconds") -> DataFrame:
    fmt = "yyyy-MM-dd HH:mm:ss"
    return (trips.groupBy(F.window("tpep_pickup_datetime", size).alias("w"), "PULocationID")
            .agg(F.sum("passenger_count").cast("bigint").alias("Total_Passanger"))
            .select(F.date_format("w.start", fmt).alias("Start_time"),
                    F.date_format("w.end", fmt).alias("end_time"),
                    "Total_Passanger", "PULocationID")
            .orderBy(F.col("Start_time").desc(), F.col("end_time").desc(), "PULocationID"))


def recent_top_zones(trips: DataFrame, seconds: int = 10) -> DataFrame:
    """Zones ranked by passengers in (latest - seconds, latest]."""
    latest = trips.agg(F.max("tpep_pickup_datetime")).scalar()
    recent = trips.where((F.col("tpep_pickup_datetime") > latest - F.make_dt_interval(secs=F.lit(seconds)))
                         & (F.col("tpep_pickup_datetime") <= latest))
    per_zone = recent.groupBy("PULocationID").agg(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"))
    # One row per zone after aggregation (bounded by the number of zones), so
    # the global ranking window sorts a small table in one task.
    w = Window.orderBy(F.col("passengers").desc(), F.col("PULocationID"))
    return per_zone.select("PULocationID", "passengers",
                           F.row_number().over(w).cast("int").alias("rank"))


def zone_hourly_demand(trips: DataFrame) -> DataFrame:
    return (trips.groupBy("PULocationID", F.date_trunc("hour", "tpep_pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("passenger_count").cast("bigint").alias("passengers"),
                 F.sum("total_amount").alias("takings"),
                 F.avg("trip_distance").alias("avg_distance")))


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Trips that leave and reach each zone per hour, and the balance since midnight.

    One pass counts both ends of a trip; the running sum then sees at most 24 rows per zone and day."""
    def end(zone: str, time: str, leaves: int) -> F.Column:
        return F.struct(F.col(zone).cast("int").alias("zone"), F.date_trunc("hour", time).alias("hour"), F.lit(leaves).alias("leaves"))

    ends = trips.select(F.inline(F.array(end("PULocationID", "tpep_pickup_datetime", 1), end("DOLocationID", "tpep_dropoff_datetime", 0))))
    hourly = (ends.groupBy("zone", "hour").agg(F.count_if(F.col("leaves") == 1).alias("departures"), F.count_if(F.col("leaves") == 0).alias("arrivals"))
                  .withColumn("balance", F.col("arrivals") - F.col("departures")))
    since_midnight = Window.partitionBy("zone", F.to_date("hour")).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("day_balance", F.sum("balance").over(since_midnight))


def route_fare_guide(trips: DataFrame) -> DataFrame:
    """Low, usual and high total and the usual minutes per route, all of them values of actual trips.

    Refunds, free rides and trips that end before they begin don't count. Trips are first counted per value, so a
    route with very many of them comes down to its distinct amounts and durations before these are ranked."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    paid = trips.where((F.col("total_amount") > 0) & ~F.isnan("total_amount") & (dropoff > pickup))
    minutes = (F.unix_micros(dropoff) - F.unix_micros(pickup)) / 60e6
    route = ["PULocationID", "DOLocationID"]
    values = paid.select(*route, F.explode(F.create_map(F.lit("total"), F.col("total_amount"), F.lit("minutes"), minutes)).alias("kind", "value"))
    by_value = Window.partitionBy(*route, "kind").orderBy("value")
    ranked = (values.groupBy(*route, "kind", "value").agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("up_to", F.sum("n").over(by_value.rowsBetween(Window.unboundedPreceding, 0)))
                    .withColumn("trips", F.sum("n").over(Window.partitionBy(*route, "kind"))))

    def reached(kind: str, percent: int) -> F.Column:
        return F.min(F.when((F.col("kind") == kind) & (100 * F.col("up_to") >= percent * F.col("trips")), F.col("value")))

    return ranked.groupBy(*route).agg(
        F.max("trips").alias("trips"), reached("total", 10).alias("total_low"), reached("total", 50).alias("total_median"),
        reached("total", 90).alias("total_high"), reached("minutes", 50).alias("minutes_median"))


def trip_anomalies(trips: DataFrame, period_start: str = "2021-01-01",
                   period_end: str = "2021-02-01") -> DataFrame:
    """Per vendor (NULL its own group) and pickup date: trips, and how many
    drop off before pickup, carry a negative or a zero total, carry no
    passengers, or were picked up outside [period_start, period_end)."""
    t = F.col("tpep_pickup_datetime")
    outside = (t < F.lit(period_start).cast("timestamp")) | (t >= F.lit(period_end).cast("timestamp"))
    return (trips.groupBy("VendorID", F.to_date(t).alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("tpep_dropoff_datetime") < t).alias("dropoff_before_pickup"),
                 F.count_if(F.col("total_amount") < 0).alias("negative_total"),
                 F.count_if(F.col("total_amount") == 0).alias("zero_total"),
                 F.count_if(F.col("passenger_count") == 0).alias("no_passengers"),
                 F.count_if(outside).alias("outside_period")))
