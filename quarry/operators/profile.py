"""Column profiles of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, rows, NULLs and distinct other values, from one aggregation."""
    fields = df.schema.fields
    wanted = [F.count(F.lit(1)).alias("rows")]
    for k, f in enumerate(fields):
        wanted += [F.count(F.col(f"`{f.name}`")).alias(f"filled_{k}"), F.count_distinct(F.col(f"`{f.name}`")).alias(f"distinct_{k}")]
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows",
                        (F.col("rows") - F.col(f"filled_{k}")).alias("nulls"), F.col(f"distinct_{k}").alias("distinct_values"))
               for k, f in enumerate(fields)]
    return df.agg(*wanted).select(F.lit(table_name).alias("table_name"), F.explode(F.array(*columns)).alias("c")).select("table_name", "c.*")
