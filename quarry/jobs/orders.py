"""Order warehouse jobs: raw landing, dimensions, facts, the star and the
business questions, the stream into the stored tables, and quality checks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType, TimestampType

from quarry.operators import quality as q
from quarry.plans import baskets, calendar
from quarry.plans import orders as plan
from quarry.plans.order_json import line_items_from_json, orders_from_json, stream_arrivals
from quarry.session import job_folder, stored_step
from quarry.sources.order_files import RAW_FIELDS, parse_order_lines, split_fields
from quarry.sources.products import load_products as parse_products
from quarry.sources.storage import cached_view, files_tag, is_complete, land_table, overwrite_dataset, temp_view, write_by_date
from quarry.sources.tables import read_table, table_path
from quarry.sources.warehouse import OrderWarehouse
from quarry.streaming.orders import run_order_stream

RAW_SCHEMA = StructType([StructField(n, StringType()) for n in RAW_FIELDS] +
                        [StructField("ingest_file_name", StringType()),
                         StructField("ingested_at", TimestampType())])
# Months the orders table must cover: three batch years and the stream month.
EXPECTED_MONTHS = [f"{y}-{m:02d}" for y in (2017, 2018, 2019) for m in range(1, 13)] + ["2020-01"]


def _now():
    return datetime.now(timezone.utc).replace(microsecond=0)


def _raw(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    return parse_order_lines(read_table(spark, data_dir, "order_file_lines"), at=at)


def _products(spark, data_dir):
    return parse_products(read_table(spark, data_dir, "product_xml"))


def _order_json(spark, data_dir):
    return read_table(spark, data_dir, "order_json")


def load_warehouse(spark: SparkSession, data_dir: str) -> OrderWarehouse:
    """The loaded warehouse: raw landing, dimensions and facts, products, then the order stream to
    completion, and catalog registration.

    All questions share it. The files are parsed once per input folder, and again only when they have changed.
    A load counts once it is complete; one that was cut short is done again."""
    inputs = [table_path(data_dir, t) for t in ("order_file_lines", "order_json", "product_xml")]
    wh = OrderWarehouse(spark, f"{job_folder(spark, 'order_warehouse', data_dir)}/{files_tag(spark, *inputs)}")
    if not is_complete(spark, f"{wh.root}/complete"):
        wh.ingest_raw(read_table(spark, data_dir, "order_file_lines"), at=_now())
        wh.build_dimensions(read_table(spark, data_dir, "product_xml"))
        run_order_stream(wh, table_path(data_dir, "order_json"), f"{wh.root}/_checkpoints/order_stream")
        overwrite_dataset(spark.range(1), f"{wh.root}/complete")
    if not spark.catalog.databaseExists(wh.database):
        wh.register()
    return wh


# ---- landing and dimensions --------------------------------------------------
def ingest_order_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land fixed-width, tab and comma files into the raw table; return it."""
    wh = OrderWarehouse(spark, job_folder(spark, "ingest_order_batches", data_dir))
    wh.ingest_raw(read_table(spark, data_dir, "order_file_lines"), at=_now())
    return spark.read.parquet(wh.path("raw")).select(*RAW_SCHEMA.fieldNames())


def _land(spark: SparkSession, data_dir: str, table: str, df: DataFrame,
          partition_by: list[str] | None = None) -> DataFrame:
    return land_table(spark, data_dir, "order_tables", table, df, partition_by)


def build_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales_reps table, stored and registered."""
    return _land(spark, data_dir, "sales_reps", plan.build_sales_reps(_raw(spark, data_dir)))


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders table, stored with one folder per submission month."""
    return _land(spark, data_dir, "orders", plan.build_orders(_raw(spark, data_dir)),
                 partition_by=["submitted_yyyy_mm"])


def build_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line_items table, stored and registered."""
    return _land(spark, data_dir, "line_items", plan.build_line_items(_raw(spark, data_dir)))


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The products table, stored and registered."""
    return _land(spark, data_dir, "products", _products(spark, data_dir))


def build_product_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product_line_items table, stored and registered."""
    return _land(spark, data_dir, "product_line_items",
                 plan.build_product_line_items(plan.build_line_items(_raw(spark, data_dir)),
                                               _products(spark, data_dir)))


def stream_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-stream transformation applied to a batch read."""
    return orders_from_json(_order_json(spark, data_dir))


# ---- business questions -----------------------------------------------------
def order_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, data_dir).star()


def top_sales_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most profitable rep, also published as the temp view ``top_sales_rep``."""
    return temp_view(plan.top_sales_reps(load_warehouse(spark, data_dir).star()), "top_sales_rep")


def sale_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.sale_price_stats(load_warehouse(spark, data_dir).star())


def rep_monthly_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rep_monthly_profit(load_warehouse(spark, data_dir).star())


def color_model_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_warehouse(spark, data_dir)
    return plan.color_model_revenue(plan.build_product_line_items(wh.table("line_items"), wh.table("products")))


def orders_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.orders_per_month(load_warehouse(spark, data_dir).table("orders"))


def orders_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.orders_per_state(load_warehouse(spark, data_dir).table("orders"))


def customer_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer ordered and spent, and how long they have been silent.

    Orders are used twice, so they are held as a cached view until the result is stored."""
    database = load_warehouse(spark, data_dir).database
    orders = spark.table(f"{database}.orders").select("customer_id", "order_id", "submitted_at")
    with cached_view(orders, "customer_orders") as cached:
        return stored_step(plan.customer_order_value(cached, spark.table(f"{database}.line_items")))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every calendar day, days without orders included."""
    wh = load_warehouse(spark, data_dir)
    return plan.daily_sales(wh.table("orders"), wh.table("line_items"), _calendar(wh))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(load_warehouse(spark, data_dir).table("line_items"))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five offers per customer."""
    wh = load_warehouse(spark, data_dir)
    return baskets.recommend_products(wh.table("orders"), wh.table("line_items"))


# ---- quality checks on the raw rows ----------------------------------------
def check_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored raw table against its expected schema; no rows when it matches."""
    stored = ingest_order_batches(spark, data_dir)
    return q.check_schema(spark, stored.schema, RAW_SCHEMA)


def check_clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padding, empties and 'null' text in the delimited files before cleaning."""
    lines = read_table(spark, data_dir, "order_file_lines").where(F.col("file_name").endswith(".csv"))
    fields = split_fields(lines)
    return q.run_rules(fields, q.clean_string_rules(fields, RAW_FIELDS))


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.run_rules(_raw(spark, data_dir), q.length_rules(plan.ALLOWED_LENGTHS)) \
            .select("column_name", "violations")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return q.run_rules(raw, q.not_null_rules(raw, RAW_FIELDS)).select("column_name", "violations")


def check_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_lineage(_raw(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the stored raw table that were not loaded on the day of the load."""
    day = _now().date().isoformat()
    return q.check_freshness(ingest_order_batches(spark, data_dir), day)


def order_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All value rules over the cleaned raw rows in one aggregation."""
    at = _now()
    raw = _raw(spark, data_dir, at=at)
    rules = (q.clean_string_rules(raw, RAW_FIELDS)
             + q.length_rules(plan.ALLOWED_LENGTHS)
             + q.not_null_rules(raw, RAW_FIELDS)
             + [q.Rule("lineage", "submitted_at",
                       q.lineage_violation(F.col("submitted_at"), F.col("ingest_file_name"))),
                q.Rule("freshness", "ingested_at",
                       q.freshness_violation(F.col("ingested_at"), at.date().isoformat()))])
    return q.run_rules(raw, rules)


def check_product_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.check_bounds(_products(spark, data_dir),
                          {"color_adj": (1.0, 1.1), "size_adj": (0.9, 1.0)})


# ---- the stored warehouse and its stream -----------------------------------------
def order_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_warehouse(spark, data_dir)
    counts = [wh.table(t).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              .groupBy("table_name").agg(F.sum("row_count").cast("bigint").alias("row_count"))
              for t in ("sales_reps", "orders", "line_items", "products")]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def compact_order_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the small files that batch loads and micro-batches left in the orders and line_items tables.

    Per table: rows read back afterwards, and the files that held them before and hold them now. A second run changes nothing."""
    wh = load_warehouse(spark, data_dir)
    report = []
    for table in ("orders", "line_items"):
        before = wh.data_files(table).count()
        merged = wh.merge_files(table)
        report.append((table, wh.table(table).count(), before, wh.data_files(table).count() if merged else before))
        wh.remove_replaced(table)
    wh.register()
    return spark.createDataFrame(report, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def stream_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the order stream appended to the orders table."""
    return load_warehouse(spark, data_dir).streamed("orders")


def stream_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the order stream appended to the line_items table."""
    return load_warehouse(spark, data_dir).streamed("line_items")


def reconcile_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch plus streamed rows against what each stored table holds."""
    wh = load_warehouse(spark, data_dir)
    raw = spark.read.parquet(wh.path("raw"))
    oj = _order_json(spark, data_dir)
    parts = []
    for t, batch, streamed in (
            ("orders", plan.build_orders(raw), orders_from_json(oj)),
            ("line_items", plan.build_line_items(raw), line_items_from_json(oj))):
        parts.append(spark.range(1).select(
            F.lit(t).alias("table_name"),
            _count(batch).alias("batch_rows"),
            _count(streamed).alias("streamed_rows"),
            _count(wh.table(t)).alias("table_rows")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("ok", F.col("table_rows") == F.col("batch_rows") + F.col("streamed_rows"))


def _count(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column."""
    return df.agg(F.count(F.lit(1))).scalar()


def check_month_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = load_warehouse(spark, data_dir)
    return q.check_partitions(wh.table("orders"), "submitted_yyyy_mm", EXPECTED_MONTHS)


def describe_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns and types of the warehouse tables, from the catalog."""
    wh = load_warehouse(spark, data_dir)
    rows = []
    for t in ("sales_reps", "orders", "line_items", "products", "product_line_items"):
        for c in spark.catalog.listColumns(f"{wh.database}.{t}"):
            if c.name in ("load_id", "origin"):
                continue
            rows.append((t, c.name, c.dataType.lower(), bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean")


def diff_stream_batch_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed orders against the same transformation run as a batch."""
    wh = load_warehouse(spark, data_dir)
    cols = ["order_id", "ingest_file_name", "submitted_at"]
    a = wh.streamed("orders").drop("ingested_at")
    b = orders_from_json(_order_json(spark, data_dir)).drop("ingested_at")
    return q.diff_tables(a, b.select(*a.columns), "stream_only", "batch_only") \
            .select("side", *cols)


def _calendar(wh: OrderWarehouse) -> DataFrame:
    """Every day between the first and the last order. Times that don't fit the order's file add no days."""
    counted = wh.table("orders").where(plan.has_plausible_time(F.col("submitted_at"), F.col("ingest_file_name")))
    return calendar.date_dimension_between(calendar.date_range_of(counted, F.col("submitted_at")))


def order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension over the span of order submission days (batch and
    streamed), written once under year / yyyymm / date folders. ``check_lineage`` reports the
    orders whose time is left out."""
    days = _calendar(load_warehouse(spark, data_dir))
    root = job_folder(spark, "order_calendar", data_dir)
    write_by_date(days.withColumnRenamed("date", "day_date"), "day_date", f"{root}/calendar")
    return spark.read.parquet(f"{root}/calendar").select(
        "date_id", F.col("day_date").alias("date"), "year", "month", "day")


def rep_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.rep_conflicts(_raw(spark, data_dir))


def order_stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_arrivals(_order_json(spark, data_dir))
