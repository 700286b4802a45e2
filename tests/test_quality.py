"""Data-quality checks count planted faults exactly; appends are guarded."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from quarry.operators import quality as q
from quarry.sources.storage import SchemaMismatch, append_checked, append_evolving


def test_value_rules_in_one_pass(spark):
    # Made-up cells with planted faults.
    df = spark.createDataFrame([(" a", "", "null"), ("b ", "x", "NULL"), (None, "  ", "ok")],
                               "c1 string, c2 string, c3 string")
    rows = {(r.check, r.column_name): r.violations
            for r in q.run_rules(df, q.clean_string_rules(df, ["c1", "c2", "c3"])).collect()}
    assert rows[("padded", "c1")] == 2 and rows[("padded", "c2")] == 1
    assert rows[("empty", "c2")] == 1 and rows[("empty", "c1")] == 0
    assert rows[("null_text", "c3")] == 1 and rows[("null_text", "c1")] == 0
    lengths = {r.column_name: r.violations
               for r in q.run_rules(df, q.length_rules({"c3": (2,), "c1": (1, 2)})).collect()}
    assert lengths == {"c3": 2, "c1": 0}
    nulls = {r.column_name: r.violations for r in q.run_rules(df, q.not_null_rules(df, ["c1"])).collect()}
    assert nulls == {"c1": 1}
    with pytest.raises(ValueError):
        q.not_null_rules(df, ["missing"])


def test_lineage_and_freshness(spark):
    df = spark.createDataFrame(
        [("1483616530", "2017-a.txt", "2024-05-01 10:00:00"), ("1520592396", "2017-a.txt", "2024-05-02 00:00:00"),
         ("abc", "2017-a.txt", None), (None, "2018-b.csv", "2024-05-01 23:59:59")],
        "submitted_at string, ingest_file_name string, ingested_at string"
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    lineage = {r.ingest_file_name: (r.rows, r.violations) for r in q.check_lineage(df).collect()}
    assert lineage == {"2017-a.txt": (3, 1), "2018-b.csv": (1, 0)}
    assert q.check_freshness(df, "2024-05-01").first().violations == 2


def test_bounds_partitions_and_diff(spark):
    df = spark.createDataFrame([(1.0, 0.9), (1.1, 0.95)], "a double, b double")
    rows = {r.column_name: r.ok for r in q.check_bounds(df, {"a": (1.0, 1.1), "b": (0.9, 1.0)}).collect()}
    assert rows == {"a": True, "b": False}
    months = spark.createDataFrame([("2020-01",), ("2020-03",), (None,)], "m string")
    got = {r.month: (r.expected, r.present) for r in q.check_partitions(months, "m", ["2020-01", "2020-02"]).collect()}
    assert got == {"2020-01": (True, True), "2020-02": (True, False), "2020-03": (False, True)}
    a = spark.createDataFrame([(1,), (1,), (2,)], "x int")
    b = spark.createDataFrame([(1,), (3,)], "x int")
    diff = sorted((r.side, r.x) for r in q.diff_tables(a, b).collect())
    assert diff == [("a_only", 1), ("a_only", 2), ("b_only", 3)]


def test_schema_check_and_guarded_appends(spark, scratch_dir):
    expected = StructType([StructField("a", StringType()), StructField("b", IntegerType())])
    actual = StructType([StructField("b", StringType()), StructField("c", StringType())])
    problems = {(r.column_name, r.problem) for r in q.check_schema(spark, actual, expected).collect()}
    assert problems == {("a", "missing"), ("b", "type"), ("c", "extra")}
    path = f"{scratch_dir}/t"
    base = spark.createDataFrame([("x", 1)], "a string, b int")
    append_checked(base, path)
    append_checked(spark.createDataFrame([(2, "y")], "b int, a string"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [("x", 1), ("y", 2)]
    with pytest.raises(SchemaMismatch):
        append_checked(spark.createDataFrame([("z", 3, "new")], "a string, b int, c string"), path)
    append_evolving(spark.createDataFrame([("z", 3, "new")], "a string, b int, c string"), path)
    assert spark.read.option("mergeSchema", "true").parquet(path).where("c is null").count() == 2
    with pytest.raises(SchemaMismatch):
        append_evolving(spark.createDataFrame([("w", "4")], "a string, b string"), path)


def test_catalog_helpers(spark, scratch_dir):
    from quarry.sources.storage import describe_tables, drop_table, register_external, use_database
    from quarry.sources.tables import read_catalog_table
    df = spark.createDataFrame([("x", 1)], "a string, b int")
    df.write.partitionBy("b").parquet(f"{scratch_dir}/t")
    before = spark.catalog.currentDatabase()
    use_database(spark, "quarry_test_db", location=f"{scratch_dir}/db")
    register_external(spark, "quarry_test_db.t", f"{scratch_dir}/t", partitioned=True)
    assert spark.catalog.currentDatabase() == before
    rows = {(r.table_name, r.column_name): (r.data_type, r.is_partition)
            for r in describe_tables(spark, "quarry_test_db").collect()}
    assert rows == {("t", "a"): ("string", False), ("t", "b"): ("int", True)}
    assert read_catalog_table(spark, "quarry_test_db.t").count() == 1
    drop_table(spark, "quarry_test_db.t")
    assert describe_tables(spark, "quarry_test_db").count() == 0
