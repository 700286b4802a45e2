"""Parsing the landed order files, held as one row per text line.

Three file kinds share one 19-field line-item layout:

* ``*.txt`` — fixed width, no header, fields cut by 1-based start/width;
* ``*.csv`` of 2018 — tab-separated with a header line;
* other ``*.csv`` — comma-separated with a header line, double-quote quoting.

All kinds go through one projection over the line table, so the table is
scanned once and the parse is a narrow map with no shuffle; each file kind is
chosen per row. The field array is built in a projection of its own (the
quoted split evaluates a lambda per field), which keeps the generated code of
the cleaning and of the aggregations that follow small: fusing all nineteen
per-kind field expressions into one aggregate exceeds the JVM's 64 KB method
limit and makes Spark fall back after a failed compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import null_if_token, split_delimited, split_quoted, strip_spaces

# Published layout of the fixed-width files: field name -> (1-based start, width).
FIXED_WIDTH_LAYOUT = {
    "submitted_at": (1, 15),
    "order_id": (16, 40),
    "customer_id": (56, 40),
    "sales_rep_id": (96, 40),
    "sales_rep_ssn": (136, 15),
    "sales_rep_first_name": (151, 15),
    "sales_rep_last_name": (166, 15),
    "sales_rep_address": (181, 40),
    "sales_rep_city": (221, 20),
    "sales_rep_state": (241, 2),
    "sales_rep_zip": (243, 5),
    "shipping_address_attention": (248, 30),
    "shipping_address_address": (278, 40),
    "shipping_address_city": (318, 20),
    "shipping_address_state": (338, 2),
    "shipping_address_zip": (340, 5),
    "product_id": (345, 40),
    "product_quantity": (385, 5),
    "product_sold_price": (390, 20),
}
RAW_FIELDS = list(FIXED_WIDTH_LAYOUT)
LINEAGE = ["ingest_file_name", "ingested_at"]

# Years whose .csv files are tab-separated; other .csv years use commas.
TAB_SEPARATED_YEARS = ("2018",)


def file_kind(file_name: Column, tab_years=TAB_SEPARATED_YEARS) -> Column:
    """'fixed', 'tab' or 'comma' from the file name."""
    return (F.when(file_name.endswith(".txt"), F.lit("fixed"))
             .when(file_name.endswith(".csv") & F.substring(file_name, 1, 4).isin(*tab_years),
                   F.lit("tab"))
             .when(file_name.endswith(".csv"), F.lit("comma")))


def split_line(line: Column, kind: Column) -> Column:
    """The line's 19 raw field texts as an array, per its file kind."""
    fixed = F.array(*[F.substring(line, s, w) for s, w in FIXED_WIDTH_LAYOUT.values()])
    return (F.when(kind == "fixed", fixed)
             .when(kind == "tab", split_delimited(line, "\t"))
             .when(kind == "comma", split_quoted(line, ",")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop each delimited file's header (its line 1) and unknown kinds."""
    kind = file_kind(F.col("file_name"))
    return (lines.withColumn("_kind", kind)
                 .where(F.col("_kind").isNotNull() &
                        ~((F.col("_kind") != "fixed") & (F.col("line_no") == 1))))


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines split into the 19 named raw fields, untrimmed, plus file name."""
    arr = split_line(F.col("line"), F.col("_kind"))
    return (data_lines(lines)
            .select(F.col("file_name"), arr.alias("_f"))
            .select(*[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(RAW_FIELDS)],
                    F.col("file_name")))


def parse_order_lines(lines: DataFrame, at=None) -> DataFrame:
    """The raw line-item table: 19 clean strings plus lineage.

    Every field is stripped of spaces (tabs stay) and '' or 'null' become NULL
    ('NULL' in capitals is kept as a value). ``ingest_file_name`` is the file
    name, ``ingested_at`` the load time (``at`` or the current time), the same
    for every row of one load.
    """
    return clean_fields(split_fields(lines), at)


def clean_fields(fields: DataFrame, at=None) -> DataFrame:
    """The raw table from the 19 fields as they stand in the files, and ``file_name``."""
    loaded = F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
    return fields.select(
        *[null_if_token(strip_spaces(F.col(n))).alias(n) for n in RAW_FIELDS],
        F.col("file_name").alias("ingest_file_name"),
        loaded.alias("ingested_at"))
