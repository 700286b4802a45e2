"""Column-function profiles over the input tables.

Each profile applies one family of Spark functions to a real table and
returns one row per input row or group, so the transformations a pipeline
relies on (cutting text, reading dates, money arithmetic, nested values and
JSON) can be inspected on the data they will meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import iso_week, iso_week_year
from quarry.functions.json import infer_json_schema


def string_profile(lines: DataFrame) -> DataFrame:
    """Per fixed-width order line: its width, the first field cut and
    trimmed, the SSN field without dashes and the file name split into its
    parts."""
    first = F.trim(F.substring("line", 1, 15))
    parts = F.split(F.col("file_name"), r"[-.]")
    return lines.where(F.col("file_name").endswith(".txt")).select(
        "file_name", "line_no",
        F.length("line").alias("line_length"),
        first.alias("first_field"),
        F.regexp_replace(F.trim(F.substring("line", 136, 15)), "-", "").alias("ssn_digits"),
        F.get(parts, 0).alias("file_year"),
        F.get(parts, 1).alias("file_batch"))


def date_profile(events: DataFrame) -> DataFrame:
    """Per game event with a time: date, month key, ISO week and week-year,
    year, month and day, and the time as epoch seconds and back."""
    t = F.col("eventParams.client_event_time")
    return events.where(t.isNotNull()).select(
        F.col("eventParams.device_id").alias("device_id"),
        t.alias("client_event_time"),
        F.to_date(t).alias("event_date"),
        F.date_format(t, "yyyy-MM").alias("month_key"),
        iso_week(t).alias("iso_week"),
        iso_week_year(t).alias("iso_week_year"),
        F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
        F.unix_seconds(t).alias("epoch_seconds"),
        F.timestamp_seconds(F.unix_seconds(t)).alias("second_of_event"))


def math_profile(trips: DataFrame) -> DataFrame:
    """Per trip: amounts net of tax and tip, fare per mile and fare share of
    the total (NULL, never an error, for a zero divisor)."""
    return trips.select(
        "VendorID", "tpep_pickup_datetime",
        (F.col("total_amount") - F.col("mta_tax") - F.col("tip_amount")).alias("net_amount"),
        F.try_divide(F.col("fare_amount"), F.nullif(F.col("trip_distance"), F.lit(0.0))).alias("fare_per_mile"),
        F.try_divide(F.col("fare_amount"), F.nullif(F.col("total_amount"), F.lit(0.0))).alias("fare_share"),
        (F.col("fare_amount") * F.lit(100)).cast("bigint").alias("fare_cents"))


def nested_profile(orders_json: DataFrame) -> DataFrame:
    """Per product of each order document: its position, the first product,
    the days from the order date to the end of its month as an array size,
    and the whole product packed as a struct."""
    o = F.from_json("body", "orderId string, submittedAt string, "
                            "products array<struct<productId string, quantity bigint, soldPrice double>>")
    docs = orders_json.select("file_name", o.alias("o")).where(F.col("o").isNotNull())
    day = F.to_date(F.try_to_timestamp(F.col("o.submittedAt")))
    return docs.select(
        "file_name", F.col("o.orderId").alias("order_id"),
        F.get(F.col("o.products"), 0).getField("productId").alias("first_product"),
        F.size(F.sequence(day, F.last_day(day))).alias("days_left_in_month"),
        F.posexplode("o.products").alias("pos", "product")
    ).select("file_name", "order_id", "first_product", "days_left_in_month", "pos",
             "product.*", F.struct("product.*").alias("packed"))


def json_profile(orders_json: DataFrame) -> DataFrame:
    """Per order document: its schema merged over all documents (inferred
    in one aggregation), the parsed shipping address re-serialised, and one
    value read by path."""
    schema = infer_json_schema(orders_json, "body")
    parsed = F.from_json("body", schema)
    return orders_json.select(
        "file_name",
        F.lit(schema).alias("merged_schema"),
        F.to_json(parsed.getField("shippingAddress")).alias("shipping_address_json"),
        F.get_json_object("body", "$.shippingAddress.state").alias("state"))
