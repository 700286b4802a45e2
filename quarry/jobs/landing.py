"""Landing the source exports: text files in, typed tables out, and a profile of every column."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.profile import profile_columns
from quarry.session import job_folder
from quarry.sources.order_files import FIXED_WIDTH_LAYOUT, RAW_FIELDS, clean_fields, file_kind
from quarry.sources.products import PRODUCT_XML_SCHEMA, flatten_products
from quarry.sources.storage import folder_names, land_table
from quarry.sources.tables import INPUT_SCHEMAS, read_table
from quarry.sources.text import cut_fixed_width, read_csv, read_json, read_lines, read_records, read_xml, write_csv, write_json

#: Separator and header of the exports in delimited text.
DELIMITED = {
    "taxi_trips": (",", True),
    "viewer_events": (",", True),
    "customer_records": (",", True),
    "device_lookup": (",", False),
    "flight_bookings": ("|", True),
}


def export_tables(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write the eight source tables as text files, each in the layout that its system exports."""
    for table, (sep, header) in DELIMITED.items():
        write_csv(read_table(spark, data_dir, table), f"{out}/{table}", sep, header)
    write_json(read_table(spark, data_dir, "game_events"), f"{out}/game_events")
    (read_table(spark, data_dir, "order_file_lines").repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "line").write.partitionBy("file_name").text(f"{out}/order_file_lines"))
    read_table(spark, data_dir, "product_xml").select("xml").write.text(f"{out}/product_xml")


def load_order_files(spark: SparkSession, path: str, at) -> DataFrame:
    """The raw order table from landed files, one folder ``file_name=...`` per file, each kind read in its own layout."""
    names = spark.createDataFrame([(n.partition("=")[2],) for n in folder_names(spark, path) if "=" in n], "file_name string")
    kinds = {r.file_name: r.kind for r in names.select("file_name", file_kind(F.col("file_name")).alias("kind")).collect()}
    parts = []
    for kind, sep in (("fixed", None), ("tab", "\t"), ("comma", ",")):
        files = [f"{path}/file_name={name}" for name, own in kinds.items() if own == kind]
        if not files:
            continue
        if sep is None:
            lines = read_lines(spark, files).select("value", F.col("_metadata.file_path").alias("file"))
            fields = lines.select(*cut_fixed_width(F.col("value"), FIXED_WIDTH_LAYOUT), "file")
        else:
            records = read_records(spark, files, sep, quoted=kind == "comma")
            fields = records.select(*[F.get("cells", F.lit(k)).alias(name) for k, name in enumerate(RAW_FIELDS)], "file")
        name = F.url_decode(F.regexp_extract("file", "/file_name=([^/]*)/", 1))
        parts.append(clean_fields(fields.withColumn("file_name", name), at))
    return reduce(DataFrame.unionByName, parts)


def load_exports(spark: SparkSession, path: str, at) -> dict[str, DataFrame]:
    """Every table from its text files alone."""
    tables = {table: read_csv(spark, f"{path}/{table}", sep, INPUT_SCHEMAS[table], header) for table, (sep, header) in DELIMITED.items()}
    return tables | {
        "game_events": read_json(spark, f"{path}/game_events", INPUT_SCHEMAS["game_events"]),
        "order_file_lines": load_order_files(spark, f"{path}/order_file_lines", at),
        "product_xml": flatten_products(read_xml(spark, f"{path}/product_xml", "product", PRODUCT_XML_SCHEMA)),
    }


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables, load them back from the files, store them under their names and profile every column."""
    exports = f"{job_folder(spark, 'load_landed_files', data_dir)}/exports-{uuid.uuid4().hex}"
    export_tables(spark, data_dir, exports)
    at = datetime.now(timezone.utc).replace(microsecond=0)
    stored = {name: land_table(spark, data_dir, "landed_tables", name, df) for name, df in load_exports(spark, exports, at).items()}
    return reduce(DataFrame.unionByName, [profile_columns(df, name) for name, df in stored.items()])
