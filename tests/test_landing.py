"""Text exports load back row for row. Cells are made up for the test."""

from __future__ import annotations

import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.jobs import landing, orders
from quarry.sources.tables import INPUT_SCHEMAS
from quarry.sources.text import read_csv, read_json, read_records, write_csv
from tests.conftest import data_dir


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.mark.parametrize("sep, header", [(",", True), ("|", False), ("\t", True)])
def test_any_cell_comes_back(spark, scratch_dir, sep, header):
    when = dt.datetime(2021, 1, 1, 2, 3, 4, 56)
    cells = ['a\r\nb "q", c|d\te', "", None, "  x ", '\\N \\" \\', '"', "null", "\n", "#c", "a\rb", "a\\", '""', "é\n\n\n漢", '",\n"', "line\n"]
    rows = [(k if k % 3 else None, c, when if k % 2 else None, k / 7, c) for k, c in enumerate(cells * 2)] + [(None,) * 5]
    schema = "i int, s string, t timestamp, d double, u string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df.repartition(3), f"{scratch_dir}/t", sep, header)
    assert same(read_csv(spark, f"{scratch_dir}/t", sep, schema, header), df)


def test_cells_with_line_breaks_across_blocks(spark, scratch_dir):
    """One file that is read in many blocks, some of which begin or lie within a cell."""
    pick = random.Random(3)
    rows = [(k, "".join(pick.choice(["word ", "\n", '"', ",", "x\n\n"]) for _ in range(pick.choice([0, 3, 20, 2000 if k % 50 == 0 else 5])))) for k in range(600)]
    with open(f"{scratch_dir}/one.csv", "w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\r\n")
        writer.writerow(["id", "text"])
        writer.writerows(rows)
    key, before = "spark.sql.files.maxPartitionBytes", spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set(key, "2000")
    try:
        found = read_csv(spark, f"{scratch_dir}/one.csv", schema="id int, text string")
        assert spark.read.text(f"{scratch_dir}/one.csv").rdd.getNumPartitions() > 10
        assert sorted(map(tuple, found.collect())) == rows
    finally:
        spark.conf.set(key, before)


def test_types_are_inferred_from_all_rows(spark, scratch_dir):
    (open(f"{scratch_dir}/t.csv", "w")).write('n,x,when,flag,text,none\n1,2,2021-01-01 00:00:00,true,1,\n-2,2.5,,false,"",\n')
    df = read_csv(spark, f"{scratch_dir}/t.csv")
    assert [t for _, t in df.dtypes] == ["bigint", "double", "timestamp", "boolean", "string", "string"]
    assert [tuple(r)[-2:] for r in df.orderBy("n").collect()] == [("", None), ("1", None)]
    plain = read_csv(spark, f"{scratch_dir}/t.csv", header=False, quoted=False)
    assert plain.columns[0] == "_c0" and plain.count() == 3 and {t for _, t in plain.dtypes} == {"string"}
    (open(f"{scratch_dir}/e.csv", "w")).close()
    assert read_csv(spark, f"{scratch_dir}/e.csv").columns == []


def test_json_lines_without_a_schema(spark, scratch_dir):
    (open(f"{scratch_dir}/t.json", "w")).write('{"a": {"b": 1}}\n{"a": {"c": "x"}}\n')
    assert sorted(map(str, (r.a.b for r in read_json(spark, f"{scratch_dir}/t.json").collect()))) == ["1", "None"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exported_tables_load_back(spark, scratch_dir, folder):
    d = data_dir(folder)
    landing.export_tables(spark, d, f"{scratch_dir}/out")
    loaded = landing.load_exports(spark, f"{scratch_dir}/out", "2021-01-01")
    for table in [*landing.DELIMITED, "game_events"]:
        assert same(loaded[table], spark.read.schema(INPUT_SCHEMAS[table]).parquet(f"{d}/{table}.parquet")), table
    assert same(loaded["order_file_lines"].drop("ingested_at"), orders.ingest_order_batches(spark, d).drop("ingested_at"))
    assert same(loaded["product_xml"], orders.load_products(spark, d))


def test_profile_counts(spark):
    d = data_dir("odd")
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in landing.load_landed_files(spark, d).collect()}
    records = spark.read.parquet(f"{d}/customer_records.parquet")
    for column, kind in records.dtypes:
        want = records.agg(F.count("*"), F.count_if(F.col(column).isNull()), F.count_distinct(column)).first()
        assert found["customer_records", column] == (kind, *want)
    assert len({t for t, _ in found}) == 8


def test_lines_are_loaded_where_they_are_read(spark, scratch_dir):
    write_csv(spark.range(50).selectExpr("id", "if(id % 9 = 0, 'two\\nlines', 'one') AS t").repartition(3), f"{scratch_dir}/csv")

    def plan(quoted):
        return read_records(spark, f"{scratch_dir}/csv", quoted=quoted)._jdf.queryExecution().executedPlan().toString()

    assert "Exchange" not in plan(False)
    # Cells that span lines are put together by a shuffle; nothing else is.
    assert "SortMergeJoin" not in plan(True)
    rows = read_csv(spark, f"{scratch_dir}/csv", schema="id bigint, t string")
    assert sorted(map(tuple, rows.collect())) == [(k, "two\nlines" if k % 9 == 0 else "one") for k in range(50)]
