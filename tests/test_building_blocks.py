"""Small building blocks and the column-function profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.jobs import profiles
from quarry.plans.calendar import date_dimension_between
from quarry.sources.storage import write_by_date
from tests.conftest import data_dir


def test_calendar_layout(spark, scratch_dir):
    bounds = spark.createDataFrame([(dt.date(2020, 2, 27), dt.date(2020, 3, 1))], "start date, end date")
    days = date_dimension_between(bounds)
    rows = [(x.date_id, x.year, x.month, x.day) for x in days.orderBy("date").collect()]
    assert rows == [(0, "2020", "02", "27"), (1, "2020", "02", "28"), (2, "2020", "02", "29"), (3, "2020", "03", "01")]
    write_by_date(days, "date", f"{scratch_dir}/cal")
    back = spark.read.parquet(f"{scratch_dir}/cal")
    assert back.count() == 4
    assert back.select("_date").distinct().count() == 4


def test_profiles(spark):
    d = data_dir("odd")
    dates = profiles.fn_date(spark, d).where(F.col("event_date") == F.lit("2021-01-01").cast("date")).first()
    if dates is not None:
        assert (dates.iso_week, dates.iso_week_year) == (53, 2020)
    js = profiles.fn_json(spark, d).first()
    assert "shippingAddress" in js.merged_schema
    assert profiles.fn_math(spark, d).where("fare_share is null").count() == \
        spark.read.parquet(f"{d}/taxi_trips.parquet").where("total_amount = 0").count()
    cut_short = "file_name LIKE '%.txt' AND length(line) <> 409"
    assert profiles.fn_string(spark, d).where("line_length <> 409").count() == \
        spark.read.parquet(f"{d}/order_file_lines.parquet").where(cut_short).count()
    assert profiles.fn_nested(spark, d).count() > 0
