"""Flight bookings exported with JSON in cells, flattened into child tables
keyed by booking and position.

Schemas are declared. Nested lists are first kept as JSON text and parsed on
their own, so one malformed nested value nulls only that value, and a value
given as a single object where a list belongs counts as a one-element list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import is_json_array, parse_list
from quarry.functions.text import hyphens_to_spaces

TRAVELLER_FIELDS = ("title string, first_name string, last_name string, pax_type string, "
                    "dob string, frequent_flyer_no string")
SEGMENT_FIELDS = ("flight_no string, origin string, destination string, dep_date string, "
                  "cabin string, ssrcode_baggage string, ssrcode_meal string, fare string, "
                  "fare_tax_1 string")
BAGGAGE_FIELDS = "code string, fare double, originalfare double"
MEAL_FIELDS = "code string, desc string, fare double"
FARE_FIELDS = "currency string, base double, total double"
TAX_FIELDS = "code string, amount double"


def _explode(df: DataFrame, keep: list[str], arr, pos: str) -> DataFrame:
    return df.select(*keep, F.posexplode(arr).alias(pos, "_e")) \
             .withColumn(pos, F.col(pos).cast("int"))


def travellers(bookings: DataFrame) -> DataFrame:
    t = _explode(bookings, ["booking_id"], parse_list(F.col("travellerdetails"), TRAVELLER_FIELDS),
                 "pax_pos")
    return t.select("booking_id", "pax_pos", "_e.title", "_e.first_name", "_e.last_name",
                    "_e.pax_type", "_e.dob", "_e.frequent_flyer_no")


def segment_records(bookings: DataFrame) -> DataFrame:
    """One row per segment: its flat fields plus the nested lists as JSON text.

    This is the one parse of the booking JSON; the child tables read it.
    """
    valid = bookings.where(is_json_array(F.col("bookjson")))
    seg = _explode(valid, ["booking_id"],
                   F.from_json(F.col("bookjson"), f"array<struct<{SEGMENT_FIELDS}>>"), "seg_pos")
    return seg.select("booking_id", "seg_pos", "_e.*")


def _segment_records(source: DataFrame) -> DataFrame:
    """Accept bookings or already extracted segment records."""
    return source if "seg_pos" in source.columns else segment_records(source)


def segments(bookings: DataFrame) -> DataFrame:
    return _segment_records(bookings).select(
        "booking_id", "seg_pos", "flight_no", "origin", "destination", "dep_date", "cabin")


def _child(source: DataFrame, field: str, fields: str, pos: str) -> DataFrame:
    seg = _segment_records(source).select("booking_id", "seg_pos", F.col(field).alias("_j"))
    return _explode(seg, ["booking_id", "seg_pos"], parse_list(F.col("_j"), fields), pos)


def baggage_options(bookings: DataFrame) -> DataFrame:
    """One row per baggage option; takes bookings or segment records."""
    return _child(bookings, "ssrcode_baggage", BAGGAGE_FIELDS, "bag_pos").select(
        "booking_id", "seg_pos", "bag_pos", F.col("_e.code").alias("Code"),
        F.col("_e.fare").alias("Fare"), F.col("_e.originalfare").alias("OriginalFare"))


def meal_options(bookings: DataFrame) -> DataFrame:
    """One row per meal option; takes bookings or segment records."""
    return _child(bookings, "ssrcode_meal", MEAL_FIELDS, "meal_pos").select(
        "booking_id", "seg_pos", "meal_pos", "_e.code", "_e.desc", "_e.fare")


def segment_fares(bookings: DataFrame) -> DataFrame:
    """One row per fare record; takes bookings or segment records."""
    return _child(bookings, "fare", FARE_FIELDS, "fare_pos").select(
        "booking_id", "seg_pos", "fare_pos", "_e.currency", "_e.base", "_e.total")


def fare_taxes(bookings: DataFrame) -> DataFrame:
    """One row per tax record; takes bookings or segment records."""
    return _child(bookings, "fare_tax_1", TAX_FIELDS, "tax_pos").select(
        "booking_id", "seg_pos", "tax_pos", "_e.code", "_e.amount")


def traveller_names_without_hyphens(bookings: DataFrame) -> DataFrame:
    return travellers(bookings).select(
        "booking_id", "pax_pos", hyphens_to_spaces(F.col("first_name")).alias("first_name"),
        hyphens_to_spaces(F.col("last_name")).alias("last_name"))


def bad_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings whose bookjson is not a valid JSON array."""
    return bookings.where(~is_json_array(F.col("bookjson")) | F.col("bookjson").isNull())


def route_demand(bookings: DataFrame) -> DataFrame:
    """Segments, bookings and travellers per origin-destination pair.

    Travellers are counted per booking first, then joined to segments on the
    booking key, so no segment-by-traveller rows are produced.
    """
    seg = segments(bookings)
    pax = travellers(bookings).groupBy("booking_id").agg(F.count(F.lit(1)).alias("_pax"))
    return (seg.join(pax, "booking_id", "left")
               .groupBy("origin", "destination")
               .agg(F.count(F.lit(1)).alias("segments"),
                    F.count_distinct("booking_id").alias("bookings"),
                    F.coalesce(F.sum("_pax"), F.lit(0)).cast("bigint").alias("travellers")))


# Child tables built from the segment records, by table name.
SEGMENT_CHILDREN = {
    "segments": segments,
    "baggage": baggage_options,
    "meals": meal_options,
    "fares": segment_fares,
    "taxes": fare_taxes,
}
