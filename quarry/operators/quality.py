"""Data-quality checks that run on any table.

Value rules are compiled into ONE aggregation (a single scan, partial
aggregation on every partition) and unpivoted into rows of
``(check, column_name, violations)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import from_epoch
from pyspark.sql.types import StructType


def schema_problems(expected: StructType, actual: StructType) -> list[tuple]:
    """Missing, extra and retyped columns; order and nullability ignored.

    Returns ``(column_name, problem, expected_type, actual_type)`` tuples with
    lower-case Spark SQL type names.
    """
    exp = {f.name: f.dataType.simpleString().lower() for f in expected.fields}
    act = {f.name: f.dataType.simpleString().lower() for f in actual.fields}
    out = []
    for name, t in exp.items():
        if name not in act:
            out.append((name, "missing", t, None))
        elif act[name] != t:
            out.append((name, "type", t, act[name]))
    for name, t in act.items():
        if name not in exp:
            out.append((name, "extra", None, t))
    return out


def check_schema(spark: SparkSession, actual: StructType, expected: StructType) -> DataFrame:
    """One row per schema problem; a matching table gives no rows."""
    return spark.createDataFrame(
        schema_problems(expected, actual),
        "column_name string, problem string, expected_type string, actual_type string")


@dataclass(frozen=True)
class Rule:
    """A value rule: rows where ``violation`` is true are counted."""
    check: str
    column_name: str
    violation: Column


def run_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Evaluate all rules in one aggregation; one output row per rule."""
    aggs = [F.count_if(F.coalesce(r.violation, F.lit(False))).alias(f"v{i}")
            for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    pairs = ", ".join(
        f"'{r.check}', '{r.column_name}', v{i}" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"stack({len(rules)}, {pairs}) as (check, column_name, violations)")


def clean_string_rules(df: DataFrame, columns: list[str]) -> list[Rule]:
    """Padded, empty and 'null'-text values per column (NULL is no violation)."""
    rules = []
    for c in columns:
        rules.append(Rule("padded", c, F.col(c) != F.btrim(F.col(c), F.lit(" "))))
    for c in columns:
        rules.append(Rule("empty", c, F.col(c) == F.lit("")))
    for c in columns:
        rules.append(Rule("null_text", c, F.col(c) == F.lit("null")))
    return rules


def length_rules(lengths: dict[str, tuple[int, ...]]) -> list[Rule]:
    """Non-NULL values whose character length is not allowed."""
    return [Rule("length", c, ~F.length(F.col(c)).isin(*allowed))
            for c, allowed in lengths.items()]


def not_null_rules(df: DataFrame, columns: list[str]) -> list[Rule]:
    """NULL counts; a column the table lacks is an error, not a zero."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns not in table: {missing}")
    return [Rule("null", c, F.col(c).isNull()) for c in columns]


def epoch_year(text: Column) -> Column:
    """UTC year of an epoch-seconds text; NULL unless a whole number."""
    return F.year(from_epoch(text))


def lineage_violation(epoch_text: Column, file_name: Column) -> Column:
    """The row's UTC year differs from the first four characters of its file."""
    return epoch_year(epoch_text).cast("string") != F.substring(file_name, 1, 4)


def freshness_violation(loaded_at: Column, day) -> Column:
    """Loaded on another UTC day than ``day`` (or load time unknown)."""
    return F.coalesce(F.to_date(loaded_at) != F.lit(day).cast("date"), F.lit(True))


def check_lineage(df: DataFrame, epoch_col: str = "submitted_at",
                  file_col: str = "ingest_file_name") -> DataFrame:
    """Per file: rows, and rows whose year differs from the file's year."""
    return (df.groupBy(F.col(file_col).alias("ingest_file_name"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(F.coalesce(lineage_violation(F.col(epoch_col), F.col(file_col)),
                                         F.lit(False))).alias("violations")))


def check_freshness(df: DataFrame, day, col: str = "ingested_at") -> DataFrame:
    """One row: rows not loaded on ``day``."""
    return df.agg(F.count_if(freshness_violation(F.col(col), day)).alias("violations"))


def check_bounds(df: DataFrame, bounds: dict[str, tuple[float, float]]) -> DataFrame:
    """Observed minimum and maximum of each column against expected ones,
    all columns in one aggregation."""
    aggs = []
    for c in bounds:
        aggs += [F.min(F.col(c)).cast("double").alias(f"{c}__min"),
                 F.max(F.col(c)).cast("double").alias(f"{c}__max")]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `{c}__min`, `{c}__max`, cast({lo} as double), cast({hi} as double)"
        for c, (lo, hi) in bounds.items())
    return (wide.selectExpr(
        f"stack({len(bounds)}, {parts}) as (column_name, min_value, max_value, expected_min, expected_max)")
        .withColumn("ok", F.coalesce((F.col("min_value") == F.col("expected_min")) &
                                     (F.col("max_value") == F.col("expected_max")), F.lit(False))))


def check_count(df: DataFrame, expected: int, where: Column | None = None) -> DataFrame:
    """Total (or filtered) row count against an expected number."""
    n = F.count(F.lit(1)) if where is None else F.count_if(where)
    return df.agg(n.alias("rows")).withColumn("expected", F.lit(expected).cast("bigint")) \
             .withColumn("ok", F.col("rows") == F.col("expected"))


def diff_tables(a: DataFrame, b: DataFrame, side_a: str = "a_only",
                side_b: str = "b_only") -> DataFrame:
    """Multiset difference both ways, ignoring row order."""
    return (a.exceptAll(b).withColumn("side", F.lit(side_a))
             .unionByName(b.exceptAll(a).withColumn("side", F.lit(side_b))))


def check_partitions(present: DataFrame, col: str, expected: list[str]) -> DataFrame:
    """Each value in either set, flagged by membership of each set."""
    spark = present.sparkSession
    exp = spark.createDataFrame([(v,) for v in expected], "month string") \
               .withColumn("expected", F.lit(True))
    pres = (present.select(F.col(col).alias("month")).where(F.col("month").isNotNull())
                   .distinct().withColumn("present", F.lit(True)))
    return (exp.join(pres, "month", "full")
               .select("month",
                       F.coalesce("expected", F.lit(False)).alias("expected"),
                       F.coalesce("present", F.lit(False)).alias("present")))
