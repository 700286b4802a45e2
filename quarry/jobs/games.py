"""Game-event jobs: the bronze/silver/gold streams and batch metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import games as plan
from quarry.session import job_folder
from quarry.sources.tables import read_table, table_path
from quarry.streaming.active_users import ActiveUsersJob


def _bronze(spark, data_dir):
    return plan.bronze_events(read_table(spark, data_dir, "game_events"))


def _lookup(spark, data_dir):
    return read_table(spark, data_dir, "device_lookup")


def _silver(spark, data_dir):
    return plan.silver_events(_bronze(spark, data_dir), _lookup(spark, data_dir))


def _run_layers(spark, data_dir, job: str) -> ActiveUsersJob:
    j = ActiveUsersJob(spark, job_folder(spark, job, data_dir))
    j.run(table_path(data_dir, "game_events"), _lookup(spark, data_dir),
          gold_table="weekly_active_users_gold")
    return j


def bronze_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table written by the event stream."""
    j = ActiveUsersJob(spark, job_folder(spark, "bronze_game_events", data_dir))
    from quarry.streaming.runner import drain
    drain(j.start_bronze(table_path(data_dir, "game_events")))
    return j.bronze()


def silver_game_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table written by the stream that follows bronze."""
    j = ActiveUsersJob(spark, job_folder(spark, "silver_game_events", data_dir))
    from quarry.streaming.runner import drain
    drain(j.start_bronze(table_path(data_dir, "game_events")))
    drain(j.start_silver(_lookup(spark, data_dir)))
    return j.silver()


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: estimated weekly active devices, rewritten by the gold stream."""
    return _run_layers(spark, data_dir, "weekly_active_users").gold()


def active_users_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: three chained streams, then the same job again, which
    resumes from its checkpoints and adds nothing; returns gold."""
    _run_layers(spark, data_dir, "active_users_streaming")
    return _run_layers(spark, data_dir, "active_users_streaming").gold()


def weekly_active_users_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekly_active_users(_silver(spark, data_dir), exact=True)


def weekly_active_users_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekly_active_users(_silver(spark, data_dir), exact=True, by_year=True)


def weekly_active_users_by_device_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekly_active_users_by_device_type(_silver(spark, data_dir))


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.daily_event_counts(_bronze(spark, data_dir))


def unmatched_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.unmatched_device_events(_bronze(spark, data_dir), _lookup(spark, data_dir))


def weekly_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.weekly_purchase_revenue(_bronze(spark, data_dir))


def device_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.device_cohort_retention(_bronze(spark, data_dir))


def game_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.game_sessions(_bronze(spark, data_dir))
