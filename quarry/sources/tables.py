"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import prepare


# Declared column types of the input tables. Reading with a declared schema
# skips Spark's schema-inference pass over the files' footers.
INPUT_SCHEMAS = {
    "order_file_lines": "file_name STRING, line_no BIGINT, line STRING",
    "order_json": "file_name STRING, body STRING",
    "product_xml": "fragment_id BIGINT, xml STRING",
    "game_events": ("eventName STRING, eventParams STRUCT<game_keyword: STRING, app_name: STRING, "
                    "scoreAdjustment: INT, platform: STRING, app_version: STRING, device_id: STRING, "
                    "client_event_time: TIMESTAMP, amount: DOUBLE>"),
    "device_lookup": "device_id STRING, deviceType STRING",
    "taxi_trips": ("VendorID INT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
                   "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
                   "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
                   "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
                   "total_amount DOUBLE, congestion_surcharge DOUBLE"),
    "flight_bookings": "booking_id BIGINT, pnr STRING, booked_on STRING, travellerdetails STRING, bookjson STRING",
    "viewer_events": "source_file STRING, distinct_id STRING, event STRING, date STRING, time BIGINT, os STRING",
    "customer_records": "record_id BIGINT, name STRING, address STRING, email STRING",
    "bus_messages": "offset BIGINT, partition_id INT, enqueued_time TIMESTAMP, body BINARY",
    "student_roster": "Name STRING, Age INT, Course STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` (with its declared
    schema when it is one of the known input tables)."""
    prepare(spark)
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_dataset(spark: SparkSession, path: str, fmt: str = "parquet",
                 merge_schema: bool = False) -> DataFrame:
    """Read a stored table by path (any installed format)."""
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table or view by name (``spark.table``; SQL sees the same)."""
    return spark.table(name)


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A small literal table, e.g. a parameter list joined against data."""
    return spark.createDataFrame(rows, schema)
