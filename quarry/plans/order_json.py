"""Orders that arrive as one JSON document per file.

The same transforms serve the stream and a batch read of the same files, so
the stream's result can be compared with the batch one row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import is_json_object
from quarry.plans.orders import LINE_ITEM_COLUMNS, ORDER_TABLE_COLUMNS, month_key

# Declared shape of an order document. Money and counts are read as their
# JSON text and converted with try_cast, so a bad value nulls one field
# instead of the whole document.
ORDER_JSON_SCHEMA = (
    "customerId string, orderId string, salesRepId string, submittedAt string, "
    "products array<struct<productId string, quantity string, soldPrice string>>, "
    "shippingAddress struct<address string, attention string, city string, state string, zip string>")


def parse_orders(files: DataFrame, body_col: str = "body", file_col: str = "file_name") -> DataFrame:
    """Parsed documents with their file name; bodies that are not a valid
    JSON object are left out."""
    return (files.where(is_json_object(F.col(body_col)))
                 .select(F.col(file_col).alias("ingest_file_name"),
                         F.from_json(F.col(body_col), ORDER_JSON_SCHEMA).alias("o")))


def orders_from_json(files: DataFrame, at=None) -> DataFrame:
    """One order row per valid document, in the orders table's columns."""
    loaded = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    ts = F.try_to_timestamp(F.col("o.submittedAt"))
    return parse_orders(files).select(
        ts.alias("submitted_at"),
        month_key(ts).alias("submitted_yyyy_mm"),
        F.col("o.orderId").alias("order_id"),
        F.col("o.customerId").alias("customer_id"),
        F.col("o.salesRepId").alias("sales_rep_id"),
        F.col("o.shippingAddress.attention").alias("shipping_address_attention"),
        F.col("o.shippingAddress.address").alias("shipping_address_address"),
        F.col("o.shippingAddress.city").alias("shipping_address_city"),
        F.col("o.shippingAddress.state").alias("shipping_address_state"),
        F.col("o.shippingAddress.zip").try_cast("int").alias("shipping_address_zip"),
        F.col("ingest_file_name"),
        loaded.alias("ingested_at")).select(*ORDER_TABLE_COLUMNS)


def line_items_from_json(files: DataFrame, at=None) -> DataFrame:
    """One line-item row per element of each valid document's products."""
    loaded = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return (parse_orders(files)
            .select("ingest_file_name", F.col("o.orderId").alias("order_id"),
                    F.explode("o.products").alias("p"))
            .select("order_id",
                    F.col("p.productId").alias("product_id"),
                    F.col("p.quantity").try_cast("int").alias("product_quantity"),
                    F.col("p.soldPrice").try_cast("decimal(10,2)").alias("product_sold_price"),
                    "ingest_file_name",
                    loaded.alias("ingested_at"))
            .select(*LINE_ITEM_COLUMNS))


def demand_terms(documents: DataFrame, body_col: str = "body") -> DataFrame:
    """What each document adds to its products' demand, in rows that count once each.

    An item adds units and revenue and is known by its document's text and its place there, so a
    document that is sent again adds the same rows. An order adds one to each of its products."""
    doc = documents.where(is_json_object(F.col(body_col))).select(
        F.sha2(F.col(body_col), 256).alias("document"), F.from_json(F.col(body_col), ORDER_JSON_SCHEMA).alias("o"))
    items = doc.select("document", F.col("o.orderId").alias("order_id"), F.posexplode("o.products").alias("place", "p"))
    units = F.col("p.quantity").try_cast("int")
    revenue = (F.col("p.soldPrice").try_cast("decimal(10,2)") * units).cast("decimal(38,2)")
    product, none = F.col("p.productId").alias("product_id"), F.lit(None)
    item = F.struct("document", "place", product, none.cast("string").alias("order_id"), F.lit(0).alias("orders"),
                    units.alias("units"), revenue.alias("revenue"))
    order = F.struct(none.cast("string").alias("document"), none.cast("int").alias("place"), product, "order_id",
                     F.lit(1).alias("orders"), none.cast("int").alias("units"), none.cast("decimal(38,2)").alias("revenue"))
    both = F.when(F.col("order_id").isNull(), F.array(item)).otherwise(F.array(item, order))
    return items.select(F.explode(both).alias("t")).select("t.*")


#: The columns that tell one term from another.
TERM_KEY = ["document", "place", "product_id", "order_id"]


def product_demand(terms: DataFrame) -> DataFrame:
    """Orders, units and revenue per product, from terms that occur any number of times."""
    return terms.dropDuplicates(TERM_KEY).groupBy("product_id").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def stream_arrivals(files: DataFrame) -> DataFrame:
    """Per arrival day of the order stream (the day folder in the file name):
    files, invalid bodies, valid orders, copies of an order already received
    under an earlier file name, and orders submitted in an earlier month than
    they arrived.

    Copies are an order's documents less its first one, so documents without an
    order ID never meet in one task."""
    arrival = F.try_to_date(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
    rows = files.select(arrival.alias("arrival_date"), "file_name", is_json_object(F.col("body")).alias("valid"),
                        F.from_json(F.col("body"), "orderId string, submittedAt string").alias("o"))
    submitted = F.to_date(F.try_to_timestamp(F.col("o.submittedAt")))
    late = F.col("valid") & (F.trunc(submitted, "month") < F.trunc("arrival_date", "month"))
    named = F.col("valid") & F.col("o.orderId").isNotNull()
    days = rows.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(~F.col("valid")).alias("invalid"), F.count_if("valid").alias("orders"),
        F.count_if(named).alias("named"), F.count_if(F.coalesce(late, F.lit(False))).alias("late"))
    firsts = (rows.where(named).groupBy("o.orderId").agg(F.min(F.struct("file_name", "arrival_date")).alias("first"))
                  .groupBy(F.col("first.arrival_date").alias("day")).agg(F.count(F.lit(1)).alias("firsts")))
    return days.join(firsts, F.col("arrival_date").eqNullSafe(F.col("day")), "left").select(
        "arrival_date", "files", "invalid", "orders", (F.col("named") - F.coalesce("firsts", F.lit(0))).alias("resent"), "late")
