"""JSON helpers: schema inference inside the JVM and tolerant parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merged_schema(df: DataFrame, value: Column) -> str:
    """Schema merged over every row of a variant column, as a DDL string.

    One aggregation runs on the executors; only the merged schema text reaches the driver. Objects
    become structs, fractions doubles, and fields that are always NULL strings."""
    text = df.select(F.schema_of_variant_agg(value).alias("s")).first()["s"]
    if text is None:
        return "string"
    # A type follows a field's colon or opens an array; field names stay as they are.
    text = re.sub(r"(?<=: )OBJECT<|(?<=ARRAY<)OBJECT<|^OBJECT<", "STRUCT<", text)
    text = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", text)
    return re.sub(r"(?<=: )VOID\b|(?<=ARRAY<)VOID\b|^VOID$", "STRING", text)


def infer_json_schema(df: DataFrame, col: str) -> str:
    """Schema merged over every row of a JSON text column, as a DDL string."""
    return merged_schema(df, F.try_parse_json(F.col(col)))


def _is_whole(c: Column, kind: str) -> Column:
    """True for a text that is one valid JSON value of this kind and nothing more.

    Text after a value goes unnoticed by the parser. So the text is parsed as the only element of a list
    and as the only field of an object: what could close or lengthen one of them breaks the other."""
    listed = F.concat(F.lit("["), c, F.lit("]"))
    field = F.try_parse_json(F.concat(F.lit('{"x":'), c, F.lit("}")))
    whole = (F.schema_of_variant(F.try_parse_json(listed)).startswith(f"ARRAY<{kind}<") & (F.json_array_length(listed) == 1)
             & F.schema_of_variant(field).startswith(f"OBJECT<x: {kind}<"))
    return F.coalesce(whole, F.lit(False))


def is_json_array(c: Column) -> Column:
    """True for a text that is one valid JSON array and nothing more."""
    return _is_whole(c, "ARRAY")


def is_json_object(c: Column) -> Column:
    """True for a text that is one valid JSON object and nothing more. An object that repeats a
    key, at any depth, is not valid."""
    return _is_whole(c, "OBJECT")


def parse_list(c: Column, element_schema: str) -> Column:
    """Parse a JSON array of objects; a single object counts as a
    one-element array; invalid text gives NULL."""
    return F.when(is_json_array(c) | is_json_object(c), F.from_json(c, f"array<struct<{element_schema}>>"))
