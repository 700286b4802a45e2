"""Plan properties that matter at scale: no cartesian or nested-loop joins,
no row-at-a-time Python, and scans that read only the columns a query uses."""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    from quarry.jobs import taxi
    plan = _plan(taxi.payments_by_type(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<payment_type:int>" in plan
    plan = _plan(taxi.fare_ratio_sum(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(VendorID), EqualTo(VendorID,2)]" in plan
