"""Column-function profiles over the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import functions_tour as plan
from quarry.sources.tables import read_table


def fn_string(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.string_profile(read_table(spark, data_dir, "order_file_lines"))


def fn_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.date_profile(read_table(spark, data_dir, "game_events"))


def fn_math(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.math_profile(read_table(spark, data_dir, "taxi_trips"))


def fn_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.nested_profile(read_table(spark, data_dir, "order_json"))


def fn_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.json_profile(read_table(spark, data_dir, "order_json"))
