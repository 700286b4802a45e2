"""Streams: several micro-batches equal the batch result, and a restart or a
rerun adds no row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.jobs import games, orders, viewers
from quarry.plans import games as game_plan
from quarry.plans import orders as order_plan
from quarry.plans import taxi as taxi_plan
from quarry.plans.calendar import date_dimension_between, date_range_of
from quarry.sources.storage import cached_view
from quarry.sources.warehouse import OrderWarehouse
from quarry.streaming.active_users import ActiveUsersJob
from quarry.streaming.aggregates import run_daily_viewers, run_vendor_averages
from quarry.streaming.orders import stream_orders_into
from quarry.streaming.runner import drain
from tests.conftest import data_dir


def _land_in_files(spark, table, folder, parts):
    """Split a table into ``parts`` files in a landing folder (test input)."""
    df = spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet")
    df.repartition(parts).write.parquet(folder)
    return df


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _close(a, b):
    """Equal up to floating-point summation order."""
    from tests.compare import _close as close, _key, spark_rows
    ra, rb = sorted(spark_rows(a), key=_key), sorted(spark_rows(b), key=_key)
    return len(ra) == len(rb) and all(close(x, y) for x, y in zip(ra, rb))


def test_active_users_layers_over_many_batches(spark, scratch_dir):
    events = _land_in_files(spark, "game_events", f"{scratch_dir}/in", 4)
    lookup = spark.read.parquet(f"{data_dir('sf0.001')}/device_lookup.parquet")
    job = ActiveUsersJob(spark, f"{scratch_dir}/job")
    from quarry.streaming.runner import stream_table
    from quarry.streaming.runner import start_append
    src = stream_table(spark, f"{scratch_dir}/in", schema=game_plan.GAME_EVENT_SCHEMA, max_files=1)
    q = start_append(game_plan.bronze_events(src), job.path("bronze"), job.checkpoint("bronze"), "bronze_many")
    drain(q)
    assert len(q.recentProgress) >= 4
    job.run(f"{scratch_dir}/in", lookup)
    job.run(f"{scratch_dir}/in", lookup)
    bronze = game_plan.bronze_events(events)
    assert _same(job.bronze(), bronze)
    assert _same(job.silver(), game_plan.silver_events(bronze, lookup))
    exact = {r.week: r.WAU for r in game_plan.weekly_active_users(job.silver(), exact=True).collect()}
    gold = {r.week: r.WAU for r in job.gold().collect()}
    assert gold.keys() == exact.keys()
    assert all(abs(gold[w] - exact[w]) <= 0.03 * exact[w] for w in exact)


def test_order_stream_replay_and_restart(spark, scratch_dir):
    d = data_dir("odd")
    src = f"{scratch_dir}/orders_in"
    _ = spark.read.parquet(f"{d}/order_json.parquet").repartition(3).write.parquet(src)
    wh = OrderWarehouse(spark, f"{scratch_dir}/wh")
    wh.ingest_raw(spark.read.parquet(f"{d}/order_file_lines.parquet"), at="2024-01-01 00:00:00")
    wh.build_dimensions(spark.read.parquet(f"{d}/product_xml.parquet"))
    batch_rows = wh.table("orders").count()
    drain(stream_orders_into(wh, src, f"{scratch_dir}/ckpt", max_files=1))
    once = wh.table("orders").count()
    drain(stream_orders_into(wh, src, f"{scratch_dir}/ckpt", max_files=1))
    assert wh.table("orders").count() == once
    # Replaying a batch id rewrites its own partitions instead of adding rows.
    from quarry.plans.order_json import line_items_from_json, orders_from_json
    docs = spark.read.parquet(src)
    wh.write_stream_batch(orders_from_json(docs), line_items_from_json(docs), "order_stream", 0)
    replayed = wh.streamed("orders").count(), wh.streamed("line_items").count()
    wh.write_stream_batch(orders_from_json(docs), line_items_from_json(docs), "order_stream", 0)
    assert (wh.streamed("orders").count(), wh.streamed("line_items").count()) == replayed
    assert batch_rows + orders_from_json(docs).count() == once


def test_warehouse_counts_reconcile_on_odd_rows(spark):
    rows = orders.reconcile_order_counts(spark, data_dir("odd")).collect()
    assert rows and all(r.ok for r in rows)
    assert orders.diff_stream_batch_orders(spark, data_dir("odd")).count() == 0


def test_restarted_aggregate_streams_continue(spark, scratch_dir):
    d = data_dir("sf0.001")
    spark.read.parquet(f"{d}/taxi_trips.parquet").repartition(3).write.parquet(f"{scratch_dir}/trips")
    run_vendor_averages(spark, f"{scratch_dir}/trips", f"{scratch_dir}/va", f"{scratch_dir}/ck")
    run_vendor_averages(spark, f"{scratch_dir}/trips", f"{scratch_dir}/va", f"{scratch_dir}/ck")
    want = taxi_plan.vendor_averages(spark.read.parquet(f"{d}/taxi_trips.parquet"))
    assert _close(spark.read.parquet(f"{scratch_dir}/va"), want)
    ve = spark.read.parquet(f"{d}/viewer_events.parquet")
    ve.union(ve).repartition(4).write.parquet(f"{scratch_dir}/ve")
    run_daily_viewers(spark, f"{scratch_dir}/ve", f"{scratch_dir}/dv", f"{scratch_dir}/ck2")
    got = {r.date: r.viewers for r in spark.read.parquet(f"{scratch_dir}/dv").collect()}
    want = {r.date: r.viewers for r in viewers.daily_viewers(spark, d).collect()}
    assert got == want


def test_files_are_parsed_again_only_after_a_change(spark, scratch_dir):
    for table in ("order_file_lines", "order_json", "product_xml"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    first = orders.load_warehouse(spark, scratch_dir)
    loaded = first.table("line_items").agg(F.max("ingested_at")).first()[0]
    rows = orders.top_sales_reps(spark, scratch_dir).collect()
    plan = orders.top_sales_reps(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "order_file_lines" not in plan and "order_json" not in plan
    again = orders.load_warehouse(spark, scratch_dir)
    assert again.root == first.root and again.table("line_items").agg(F.max("ingested_at")).first()[0] == loaded
    more = spark.read.parquet(f"{data_dir('odd')}/order_json.parquet").limit(1)
    more.write.mode("append").parquet(f"{scratch_dir}/order_json.parquet")
    changed = orders.load_warehouse(spark, scratch_dir)
    assert changed.root != first.root and changed.table("orders").count() == first.table("orders").count() + 1
    assert len(rows) == 1


def test_nothing_stays_cached(spark):
    table = orders.customer_order_value(spark, data_dir("odd"))
    assert table.count() and not spark.catalog._jcatalog.tableExists("customer_orders")
    with pytest.raises(ZeroDivisionError):
        with cached_view(spark.range(3), "held") as held:
            assert held.count() == 3 and spark.catalog.isCached("held")
            raise ZeroDivisionError
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_a_time_in_the_wrong_unit_adds_no_days(spark):
    """Orders made up for the test: one in each kind of file, and two with a time that can't be theirs."""
    rows = [("a", "2019-12-30 10:00:00", "2019-b001.csv"), ("b", "2020-01-02 10:00:00", "stream/2020-01-02/order-b.json"),
            ("c", "2044-01-01 00:00:00", "2019-b001.csv"), ("b", "1970-01-19 00:00:00", "stream/2020-01-02/order-b.json"), (None, "2019-12-31 00:00:00", "2019-b001.csv")]
    found = spark.createDataFrame(rows, "order_id string, t string, ingest_file_name string").withColumn("submitted_at", F.to_timestamp("t"))
    counted = found.where(order_plan.has_plausible_time(F.col("submitted_at"), F.col("ingest_file_name")))
    days = date_dimension_between(date_range_of(counted, F.col("submitted_at")))
    items = spark.createDataFrame([("a", 2, "1.50"), ("a", None, "9"), ("b", 1, "4"), ("c", 7, "1")], "order_id string, product_quantity int, p string")
    items = items.withColumn("product_sold_price", F.col("p").cast("decimal(10,2)"))
    sales = [(str(r.day), r.orders, r.units, float(r.revenue), round(r.revenue_7d, 6)) for r in order_plan.daily_sales(found, items, days).orderBy("day").collect()]
    assert sales == [("2019-12-30", 1, 2, 3.0, 3.0), ("2019-12-31", 0, 0, 0.0, 1.5), ("2020-01-01", 0, 0, 0.0, 1.0), ("2020-01-02", 1, 1, 4.0, 1.75)]


def test_jobs_leave_the_current_database_alone(spark):
    before = spark.catalog.currentDatabase()
    orders.describe_warehouse(spark, data_dir("sf0.001"))
    games.weekly_active_users(spark, data_dir("sf0.001"))
    assert spark.catalog.currentDatabase() == before


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_gold_estimate_within_three_percent(spark, folder):
    d = data_dir(folder)
    exact = {r.week: r.WAU for r in games.weekly_active_users_exact(spark, d).collect()}
    gold = {r.week: r.WAU for r in games.weekly_active_users(spark, d).collect()}
    assert gold.keys() == exact.keys()
    assert all(abs(gold[w] - n) <= 0.03 * n for w, n in exact.items())


def test_reload_with_fewer_files_replaces_the_batch_rows(spark, scratch_dir):
    d = data_dir("sf0.001")
    lines = spark.read.parquet(f"{d}/order_file_lines.parquet")
    products = spark.read.parquet(f"{d}/product_xml.parquet")
    wh = OrderWarehouse(spark, f"{scratch_dir}/reload")
    wh.ingest_raw(lines, "2021-01-01")
    wh.build_dimensions(products)
    assert wh.table("orders").where("submitted_yyyy_mm NOT LIKE '2017%'").count()
    wh.ingest_raw(lines.where("file_name LIKE '2017%'"), "2021-01-02")
    wh.build_dimensions(products)
    assert wh.table("orders").count()
    assert not wh.table("orders").where("submitted_yyyy_mm NOT LIKE '2017%'").count()
