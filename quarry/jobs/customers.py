"""Customer mastering jobs over the ``customer_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import customers as plan
from quarry.session import job_folder
from quarry.sources.storage import overwrite_dataset
from quarry.sources.tables import read_table


def _records(spark, data_dir):
    return read_table(spark, data_dir, "customer_records")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.duplicate_groups(_records(spark, data_dir))


def flag_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.flag_duplicates(_records(spark, data_dir))


def assign_master_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.assign_master_id(_records(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.customer_clusters(_records(spark, data_dir))


def master_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving record per customer, its gaps filled from duplicates.

    Writes the master table and the crosswalk from every record to its master."""
    root = job_folder(spark, "master_customers", data_dir)
    records = _records(spark, data_dir)
    overwrite_dataset(plan.cluster_ids(records).withColumnRenamed("cluster_id", "master_id"), f"{root}/crosswalk")
    overwrite_dataset(plan.master_records(records, spark.read.parquet(f"{root}/crosswalk")), f"{root}/masters")
    return spark.read.parquet(f"{root}/masters")
