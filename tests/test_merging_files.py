"""Merging the warehouse's small files: rows, readers, replays, broken merges and reloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.jobs import orders as jobs
from quarry.plans.order_json import line_items_from_json, orders_from_json
from quarry.sources.warehouse import OrderWarehouse
from quarry.streaming.orders import stream_orders_into
from quarry.streaming.runner import drain
from tests.conftest import data_dir

TABLES = ("orders", "line_items")


def rows(wh, table):
    return sorted(map(str, wh.table(table).collect()))


def catalog_rows(spark, wh, table):
    return spark.table(f"{wh.database}.{table}").count()


@pytest.fixture
def warehouse(spark, scratch_dir):
    """A warehouse whose stream took each order file in a micro-batch of its own."""
    d = data_dir("odd")
    spark.read.parquet(f"{d}/order_json.parquet").repartition(4).write.parquet(f"{scratch_dir}/in")
    wh = OrderWarehouse(spark, f"{scratch_dir}/wh")
    wh.ingest_raw(spark.read.parquet(f"{d}/order_file_lines.parquet"), at="2024-01-01 00:00:00")
    wh.build_dimensions(spark.read.parquet(f"{d}/product_xml.parquet"))
    drain(stream_orders_into(wh, f"{scratch_dir}/in", f"{scratch_dir}/ck", max_files=1))
    return wh


def test_merged_tables_keep_rows_and_take_new_files(spark, scratch_dir, warehouse):
    wh = warehouse
    before = {t: rows(wh, t) for t in TABLES}
    streamed = {t: wh.streamed(t).count() for t in TABLES}
    old_reader = wh.table("orders")
    files = {t: wh.data_files(t).count() for t in TABLES}
    assert all(wh.merge_files(t) for t in TABLES)
    assert old_reader.count() == len(before["orders"])
    wh.register()  # the replaced files are still there
    assert {t: catalog_rows(spark, wh, t) for t in TABLES} == {t: len(before[t]) for t in TABLES}
    for t in TABLES:
        wh.remove_replaced(t)
        assert rows(wh, t) == before[t] and wh.streamed(t).count() == streamed[t]
        assert wh.data_files(t).count() < files[t]
        assert wh.data_files(t).groupBy("month").count().where("count > 1").isEmpty()
        assert not wh.merge_files(t)
    # A replayed micro-batch adds nothing; a new order file still arrives.
    docs = spark.read.parquet(f"{scratch_dir}/in")
    wh.write_stream_batch(orders_from_json(docs), line_items_from_json(docs), "order_stream", 0)
    assert rows(wh, "orders") == before["orders"]
    new = docs.where("file_name IS NOT NULL").limit(1).withColumn("file_name", F.lit("later.json"))
    new.write.mode("append").parquet(f"{scratch_dir}/in")
    drain(stream_orders_into(wh, f"{scratch_dir}/in", f"{scratch_dir}/ck"))
    added = orders_from_json(new).count()
    assert wh.table("orders").count() == len(before["orders"]) + added
    wh.merge_files("orders")
    assert wh.table("orders").count() == len(before["orders"]) + added


def test_a_broken_merge_changes_nothing_and_can_be_repeated(spark, warehouse, monkeypatch):
    wh, before = warehouse, rows(warehouse, "orders")
    with monkeypatch.context() as m:
        m.setattr("quarry.sources.storage.VersionedTable.replace", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.merge_files("orders")
    assert rows(wh, "orders") == before
    assert wh.merge_files("orders") and rows(wh, "orders") == before


def test_a_reload_replaces_merged_batch_rows(spark, warehouse):
    wh = warehouse
    streamed = {t: wh.streamed(t).count() for t in TABLES}
    for t in TABLES:
        wh.merge_files(t)
    few = spark.read.parquet(f"{data_dir('odd')}/order_file_lines.parquet").where("file_name LIKE '2017%'")
    wh.ingest_raw(few, at="2024-01-02 00:00:00")
    wh.build_dimensions(spark.read.parquet(f"{data_dir('odd')}/product_xml.parquet"))
    assert {t: wh.streamed(t).count() for t in TABLES} == streamed
    assert wh.batch("line_items").count() == spark.read.parquet(wh.path("raw")).count()
    assert {r[0][:4] for r in wh.batch("line_items").select("ingest_file_name").distinct().collect()} == {"2017"}


def test_large_files_are_left_alone(warehouse):
    assert not warehouse.merge_files("line_items", small=1)


def test_the_job_reports_files_and_keeps_the_counts(spark):
    d = data_dir("sf0.001")
    loaded = {r.table_name: r.row_count for r in jobs.order_warehouse_load(spark, d).collect()}
    for _ in range(2):
        report = jobs.compact_order_tables(spark, d).collect()
        assert {r.table_name: r.row_count for r in report} == {t: loaded[t] for t in TABLES}
        assert all(r.files_after <= r.files_before for r in report)
    assert all(r.files_after == r.files_before for r in report)
    assert all(r.ok for r in jobs.reconcile_order_counts(spark, d).collect())
