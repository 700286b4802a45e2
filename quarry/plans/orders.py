"""Order warehouse: dimension and fact tables from raw line items, the star
join and the business questions asked of it.

The raw table has one row per ordered product with all order and sales-rep
columns repeated on every line. Dimensions are deduplicated with grouped
aggregation (partial aggregation on every partition first, so a sales rep
that holds a large share of lines costs one pre-aggregated row per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import from_epoch


REP_COLUMNS = ["sales_rep_id", "sales_rep_ssn", "sales_rep_first_name", "sales_rep_last_name",
               "sales_rep_address", "sales_rep_city", "sales_rep_state", "sales_rep_zip"]
ORDER_COLUMNS = ["submitted_at", "order_id", "customer_id", "sales_rep_id",
                 "shipping_address_attention", "shipping_address_address",
                 "shipping_address_city", "shipping_address_state", "shipping_address_zip"]
ORDER_TABLE_COLUMNS = ["submitted_at", "submitted_yyyy_mm", "order_id", "customer_id",
                       "sales_rep_id", "shipping_address_attention", "shipping_address_address",
                       "shipping_address_city", "shipping_address_state", "shipping_address_zip",
                       "ingest_file_name", "ingested_at"]
LINE_ITEM_COLUMNS = ["order_id", "product_id", "product_quantity", "product_sold_price",
                     "ingest_file_name", "ingested_at"]

# Value widths the raw order fields must have (NULL passes).
ALLOWED_LENGTHS = {
    "submitted_at": (10,),
    "order_id": (36,),
    "customer_id": (36,),
    "sales_rep_id": (36,),
    "product_id": (36,),
    "sales_rep_ssn": (9, 11),
    "sales_rep_state": (2,),
    "sales_rep_zip": (5,),
    "shipping_address_zip": (5,),
}


def month_key(ts) -> F.Column:
    return F.date_format(ts, "yyyy-MM")


def build_sales_reps(raw: DataFrame) -> DataFrame:
    """One row per distinct cleaned rep; SSN flag set if any source row had '-'."""
    cleaned = raw.select(
        F.col("sales_rep_id"),
        F.regexp_replace("sales_rep_ssn", "-", "").try_cast("bigint").alias("sales_rep_ssn"),
        "sales_rep_first_name", "sales_rep_last_name", "sales_rep_address",
        "sales_rep_city", "sales_rep_state",
        F.col("sales_rep_zip").try_cast("int").alias("sales_rep_zip"),
        F.coalesce(F.col("sales_rep_ssn").contains("-"), F.lit(False)).alias("_dash"),
        "ingest_file_name", "ingested_at")
    return (cleaned.groupBy(*REP_COLUMNS)
            .agg(F.bool_or("_dash").alias("_error_ssn_format"),
                 F.min("ingest_file_name").alias("ingest_file_name"),
                 F.max("ingested_at").alias("ingested_at")))


def build_orders(raw: DataFrame) -> DataFrame:
    """One row per distinct converted order record, with its month key."""
    cleaned = raw.select(
        from_epoch(F.col("submitted_at")).alias("submitted_at"),
        "order_id", "customer_id", "sales_rep_id", "shipping_address_attention",
        "shipping_address_address", "shipping_address_city", "shipping_address_state",
        F.col("shipping_address_zip").try_cast("int").alias("shipping_address_zip"),
        "ingest_file_name", "ingested_at")
    return (cleaned.groupBy(*ORDER_COLUMNS)
            .agg(F.min("ingest_file_name").alias("ingest_file_name"),
                 F.max("ingested_at").alias("ingested_at"))
            .withColumn("submitted_yyyy_mm", month_key(F.col("submitted_at")))
            .select(*ORDER_TABLE_COLUMNS))


def build_line_items(raw: DataFrame) -> DataFrame:
    """Typed line items, one per raw row; nothing deduplicated."""
    return raw.select(
        "order_id", "product_id",
        F.col("product_quantity").try_cast("int").alias("product_quantity"),
        F.col("product_sold_price").try_cast("decimal(10,2)").alias("product_sold_price"),
        "ingest_file_name", "ingested_at")


def distinct_products(products: DataFrame) -> DataFrame:
    return products.dropDuplicates()


def build_product_line_items(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Line items with their product's attributes; money as decimals."""
    p = distinct_products(products)
    return (line_items.join(p, "product_id")
            .select("order_id", "product_id", "product_quantity", "product_sold_price",
                    "color", "model_name", "model_number",
                    F.col("base_price").cast("decimal(10,2)").alias("base_price"),
                    F.col("color_adj").cast("decimal(10,1)").alias("color_adj"),
                    F.col("size_adj").cast("decimal(10,2)").alias("size_adj"),
                    F.col("price").cast("decimal(10,2)").alias("price"),
                    "size"))


def order_star(line_items: DataFrame, orders: DataFrame, products: DataFrame,
               reps: DataFrame) -> DataFrame:
    """Line items joined to order, product and rep (inner joins).

    Dimensions are projected to the columns the questions read before the
    joins, so a small side stays under the broadcast threshold that Spark
    checks at run time; the two large sides meet in one shuffle join on
    order_id.
    """
    li = line_items.select("order_id", "product_id", "product_quantity", "product_sold_price")
    o = orders.select("order_id", "sales_rep_id", "submitted_at", "submitted_yyyy_mm",
                      "shipping_address_state")
    p = distinct_products(products).select(
        "product_id", "color", F.col("price").cast("decimal(10,2)").alias("price"))
    r = reps.select("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name",
                    "_error_ssn_format")
    return (li.join(o, "order_id").join(p, "product_id").join(r, "sales_rep_id")
            .select("order_id", "product_id", "sales_rep_id", "submitted_at",
                    "submitted_yyyy_mm", "shipping_address_state", "product_quantity",
                    "product_sold_price", "color", "price", "sales_rep_first_name",
                    "sales_rep_last_name", "_error_ssn_format"))


def row_profit(star: DataFrame) -> F.Column:
    return (F.col("product_sold_price") - F.col("price")) * F.col("product_quantity")


def top_sales_reps(star: DataFrame, k: int = 1,
                   keys=("sales_rep_id", "sales_rep_first_name", "sales_rep_last_name")) -> DataFrame:
    """The k reps with the largest total profit; ties to the smallest keys."""
    keys = list(keys)
    totals = star.groupBy(*keys).agg(
        F.sum(row_profit(star)).cast("decimal(38,2)").alias("total_profit"))
    return totals.orderBy(F.col("total_profit").desc_nulls_last(),
                          *[F.col(k).asc_nulls_last() for k in keys]).limit(k)


def sale_price_stats(star: DataFrame, color: str = "green", state: str = "NC") -> DataFrame:
    """Average, lowest and highest sold price for one colour and state,
    reps with a badly formatted SSN only; not weighted by quantity."""
    f = star.where((F.col("color") == color) & (F.col("shipping_address_state") == state)
                   & F.col("_error_ssn_format"))
    return f.agg(
        (F.sum("product_sold_price").cast("double") / F.count("product_sold_price")).alias("avg_price"),
        F.min("product_sold_price").alias("min_price"),
        F.max("product_sold_price").alias("max_price"))


def rep_monthly_profit(star: DataFrame) -> DataFrame:
    """Units, revenue and profit per rep and month."""
    return star.groupBy("sales_rep_id", "submitted_yyyy_mm").agg(
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(F.col("product_sold_price") * F.col("product_quantity")).cast("decimal(38,2)").alias("revenue"),
        F.sum(row_profit(star)).cast("decimal(38,2)").alias("profit"))


def color_model_revenue(product_line_items: DataFrame) -> DataFrame:
    """Units, revenue and distinct orders per product colour and model."""
    return product_line_items.groupBy("color", "model_name").agg(
        F.sum("product_quantity").cast("bigint").alias("units"),
        F.sum(F.col("product_sold_price") * F.col("product_quantity")).cast("decimal(38,2)").alias("revenue"),
        F.count_distinct("order_id").alias("orders"))


def has_plausible_time(submitted: Column, file_name: Column) -> Column:
    """Whether an order's time fits the file that brought it: a yearly file holds orders of its year, a
    document those of the year before its arrival. A time in the wrong unit fits none."""
    arrival = F.try_to_date(F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
    in_year = F.year(submitted) == F.substring(file_name, 1, 4).try_cast("int")
    return F.coalesce(F.when(arrival.isNotNull(), F.to_date(submitted).between(F.date_sub(arrival, 366), F.date_add(arrival, 1)))
                       .otherwise(in_year), F.lit(False))


def item_totals(line_items: DataFrame) -> DataFrame:
    """Units and revenue per order, so that joins meet one row per order however long it is."""
    return line_items.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("product_quantity").alias("units"), F.sum(F.col("product_sold_price") * F.col("product_quantity")).cast("decimal(38,2)").alias("revenue"))


def customer_order_value(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Orders, first and last order, days of silence, units and spend per customer. An order's
    items count once for a customer, however many records the order has."""
    known = orders.where(F.col("customer_id").isNotNull())
    latest = orders.agg(F.to_date(F.max("submitted_at"))).scalar()
    times = known.groupBy("customer_id").agg(F.min("submitted_at").alias("first_order"), F.max("submitted_at").alias("last_order"))
    bought = (known.select("customer_id", "order_id").distinct().join(item_totals(line_items), "order_id", "left")
                   .groupBy("customer_id").agg(F.count("order_id").alias("orders"), F.sum("units").cast("bigint").alias("units"),
                                               F.sum("revenue").cast("decimal(38,2)").alias("spend")))
    return times.join(bought, "customer_id").select(
        "customer_id", "orders", "first_order", "last_order", F.datediff(latest, F.to_date("last_order")).alias("days_silent"), "units", "spend")


def daily_sales(orders: DataFrame, line_items: DataFrame, days: DataFrame, trailing: int = 7) -> DataFrame:
    """Orders, units and revenue for every day of the calendar, and the mean revenue of it and the days before.

    An order belongs to the day of its first plausible time. Each day hands its revenue on to the days whose
    mean it is part of, so no task sees the whole calendar."""
    counted = orders.where(F.col("order_id").isNotNull() & has_plausible_time(F.col("submitted_at"), F.col("ingest_file_name")))
    dated = counted.groupBy("order_id").agg(F.to_date(F.min("submitted_at")).alias("day"))
    sold = (dated.join(item_totals(line_items), "order_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")))
    shares = (sold.select(F.explode(F.sequence("day", F.date_add("day", trailing - 1))).alias("day"), F.col("revenue").alias("share"))
                  .groupBy("day").agg(F.sum("share").alias("share")))
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return (days.select(F.col("date").alias("day"), "date_id").join(sold, "day", "left").join(shares, "day", "left")
                .select("day", zero("orders", "bigint"), zero("units", "bigint"), zero("revenue", "decimal(38,2)"),
                        (F.coalesce("share", F.lit(0)).cast("double") / F.least(F.col("date_id") + 1, F.lit(trailing))).alias("revenue_7d")))


def orders_per_month(orders: DataFrame) -> DataFrame:
    return orders.groupBy("submitted_yyyy_mm").agg(F.count(F.lit(1)).alias("count"))


def orders_per_state(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("shipping_address_state").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("shipping_address_state").asc_nulls_last()))


def rep_conflicts(raw: DataFrame) -> DataFrame:
    """Per sales rep id: how consistently the landed files describe the rep.

    One aggregation over the raw rows: lines and files, distinct SSN
    spellings, whether both dashed and plain spellings occur, and how many
    distinct cleaned rep records the id yields (more than one means the
    sales_reps dimension holds several rows for it).
    """
    ssn = F.col("sales_rep_ssn")
    record = F.struct(
        F.regexp_replace(ssn, "-", "").try_cast("bigint"), "sales_rep_first_name",
        "sales_rep_last_name", "sales_rep_address", "sales_rep_city", "sales_rep_state",
        F.col("sales_rep_zip").try_cast("int"))
    return raw.groupBy("sales_rep_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ingest_file_name").alias("files"),
        F.count_distinct(ssn).alias("ssn_spellings"),
        F.coalesce(F.bool_or(ssn.contains("-")) & F.bool_or(~ssn.contains("-")),
                   F.lit(False)).alias("dashed_and_plain"),
        F.count_distinct(record).alias("rep_records"))
