"""Taxi trip jobs over the ``taxi_trips`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import taxi as plan
from quarry.session import job_folder
from quarry.sources.tables import INPUT_SCHEMAS, read_table, table_path
from quarry.streaming.aggregates import run_vendor_averages


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "taxi_trips")


def trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.trip_revenue(_trips(spark, data_dir))


def passengers_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.passengers_by_zone(_trips(spark, data_dir))


def fare_ratio_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.fare_ratio_sum(_trips(spark, data_dir))


def vendor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.vendor_averages(_trips(spark, data_dir))


def payments_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.payments_by_type(_trips(spark, data_dir))


def moving_payment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.moving_payment_count(_trips(spark, data_dir), 60)


def highest_total_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.highest_total_trips(_trips(spark, data_dir))


def top_vendors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.top_vendors_per_day(_trips(spark, data_dir), 2)


def passengers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.passengers_by_route(_trips(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.busiest_routes(_trips(spark, data_dir), 1)


def pickup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.pickup_windows(_trips(spark, data_dir), "5 seconds")


def recent_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.recent_top_zones(_trips(spark, data_dir), 10)


def zone_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.zone_hourly_demand(_trips(spark, data_dir))


def vendor_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor averages kept current by a stream over the trips table."""
    root = job_folder(spark, "vendor_averages_stream", data_dir)
    run_vendor_averages(spark, table_path(data_dir, "taxi_trips"), f"{root}/result",
                        f"{root}/_checkpoints/vendor_averages", schema=INPUT_SCHEMAS["taxi_trips"])
    return spark.read.parquet(f"{root}/result")


def trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.trip_anomalies(_trips(spark, data_dir))


def zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.zone_hourly_balance(_trips(spark, data_dir))


def route_fare_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.route_fare_guide(_trips(spark, data_dir))
