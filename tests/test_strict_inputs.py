"""Damaged or unusual inputs: one bad value must neither stop a job nor be taken for a good one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.dates import from_epoch
from quarry.functions.json import infer_json_schema, is_json_array, is_json_object
from quarry.functions.text import split_quoted


# Bodies damaged on purpose.
@pytest.mark.parametrize("text, is_object, is_array", [
    ('{"a": 90}', True, False), (' {"a": [1]} ', True, False), ("{}", True, False), ("[]", False, True), ('[{"a": 1}]', False, True),
    ('{"a": 90} x', False, False), ("{'a': 90}", False, False), ('{"a": 1}, {"a": 2}', False, False), ('{"a": 1', False, False),
    ('{"a": 90}] x', False, False), ('{"a": 90}} x', False, False), ('{"a": 90}, "k": 2', False, False), ('{"a": {"b": 1}}', True, False),
    ('[{"a": 1}]] x', False, False), ('[{"a": 1}]} x', False, False), ('[1], "k": 2', False, False), ('{"a": 1, "a": 2}', False, False),
    ("[1], [2]", False, False), ("90", False, False), ("", False, False), (None, False, False)])
def test_json_text_is_one_whole_value(spark, text, is_object, is_array):
    df = spark.createDataFrame([(text,)], "t string")
    assert tuple(df.select(is_json_object(F.col("t")), is_json_array(F.col("t"))).first()) == (is_object, is_array)


def test_inferred_schema_keeps_field_names(spark):
    df = spark.createDataFrame([('{"AVOIDED": 1, "x": null, "VOID": "y"}',)], "t string")
    schema = infer_json_schema(df, "t")
    assert df.select(F.from_json("t", schema).alias("r")).select("r.AVOIDED", "r.VOID", "r.x").first() == (1, "y", None)


def test_long_quoted_field(spark):
    long = "a,b " * 5000
    df = spark.createDataFrame([(f'x,"{long}","say ""hi""",',)], "t string")
    assert df.select(split_quoted(F.col("t"))).first()[0] == ["x", long, 'say "hi"', ""]


def test_epoch_that_is_no_second(spark):
    df = spark.createDataFrame([("1500000000000000",), ("1500000000",), ("x",)], "t string")
    assert [r[0] for r in df.select(F.year(from_epoch(F.col("t")))).collect()] == [None, 2017, None]
