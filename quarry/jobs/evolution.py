"""Table-evolution jobs over the ``student_roster`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import evolution as plan
from quarry.session import job_folder
from quarry.sources.tables import read_table


def evolve_student_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a stored roster table and run the four evolution steps on it."""
    root = job_folder(spark, "evolve_student_table", data_dir)
    out = plan.evolve_table(spark, read_table(spark, data_dir, "student_roster"),
                            f"{root}/roster", plan.ROSTER_STEPS, f"{root}/work")
    return out.select("Name", "Age", "Course", "Category", "State")


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a stored roster table and append a copy that adds Category."""
    root = job_folder(spark, "append_with_new_column", data_dir)
    out = plan.evolve_table(spark, read_table(spark, data_dir, "student_roster"),
                            f"{root}/roster", [plan.add_category], f"{root}/work")
    return out.select("Name", "Age", "Course", "Category")
