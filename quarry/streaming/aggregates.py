"""Live aggregates rewritten after every micro-batch: vendor averages over
trips, and daily distinct viewers over viewer events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.taxi import vendor_averages
from quarry.plans.viewers import WATCHED, watched
from quarry.sources.storage import overwrite_dataset
from quarry.streaming.runner import drain, start_batches, stream_table, use_rocksdb_state


def _rewrite_to(path: str):
    def rewrite(batch: DataFrame, batch_id: int) -> None:
        overwrite_dataset(batch, path)
    return rewrite


def run_vendor_averages(spark: SparkSession, trips_path: str, out: str, checkpoint: str,
                        trigger: str | None = None, schema=None) -> None:
    """Streaming averages per vendor; the state holds sums and counts per
    vendor, so a restart continues the same aggregates."""
    trips = stream_table(spark, trips_path, schema=schema)
    drain(start_batches(vendor_averages(trips), _rewrite_to(out), checkpoint,
                        "vendor_averages", trigger=trigger, output_mode="complete"))


def run_daily_viewers(spark: SparkSession, events_path: str, out: str, checkpoint: str,
                      event: str = WATCHED, trigger: str | None = None, schema=None) -> None:
    """Distinct viewers per day: streaming de-duplication of (date, viewer)
    pairs, then a count per day; replayed rows never count twice."""
    use_rocksdb_state(spark)
    events = stream_table(spark, events_path, schema=schema)
    pairs = watched(events, event).select("date", "distinct_id").dropDuplicates(["date", "distinct_id"])
    daily = pairs.groupBy("date").agg(F.count("distinct_id").alias("viewers"))
    drain(start_batches(daily, _rewrite_to(out), checkpoint, "daily_viewers",
                        trigger=trigger, output_mode="complete"))
