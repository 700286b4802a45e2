"""Table evolution: read a stored table, transform a copy, append it back
with schema merging; steps run strictly in sequence."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.storage import append_evolving, overwrite_dataset


def add_category(df: DataFrame, value: str = "Student") -> DataFrame:
    return df.withColumn("Category", F.lit(value))


def add_state(df: DataFrame, age_over: int = 22, above: str = "UP", other: str = "MP") -> DataFrame:
    """State from age; a NULL age counts as not above."""
    return df.withColumn("State", F.when(F.col("Age") > age_over, F.lit(above)).otherwise(F.lit(other)))


def replace_age(df: DataFrame, old: int = 21, new: int = 20) -> DataFrame:
    return df.withColumn("Age", F.when(F.col("Age") == old, F.lit(new)).otherwise(F.col("Age")))


def replace_name(df: DataFrame, old: str = "Kapil", new: str = "Kajal") -> DataFrame:
    """Every occurrence of ``old`` inside Name becomes ``new``."""
    return df.withColumn("Name", F.replace(F.col("Name"), F.lit(old), F.lit(new)))


# The roster's four evolution steps, in order.
ROSTER_STEPS: list[Callable[[DataFrame], DataFrame]] = [add_category, add_state, replace_age, replace_name]


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(path)


def transform_and_append(spark: SparkSession, path: str,
                         fn: Callable[[DataFrame], DataFrame], work: str) -> None:
    """Read the whole table, transform a copy and append it to the table.

    The copy is first materialised under ``work`` (its own folder), so the
    append never writes into the folder its own plan is reading.
    """
    overwrite_dataset(fn(read_evolving(spark, path)), work)
    append_evolving(spark.read.parquet(work), path)


def evolve_table(spark: SparkSession, seed: DataFrame, path: str, steps, work_root: str) -> DataFrame:
    """Seed the table with ``seed`` and run ``steps`` one after another."""
    overwrite_dataset(seed, path)
    for i, step in enumerate(steps):
        transform_and_append(spark, path, step, f"{work_root}/step-{i + 1}")
    return read_evolving(spark, path)
