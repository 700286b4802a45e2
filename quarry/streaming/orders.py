"""Streaming new order documents into the warehouse next to the batch rows.

One stream reads the order files once per micro-batch and writes both the
orders and the line_items rows from it, each batch into partitions it owns.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.order_json import line_items_from_json, orders_from_json
from quarry.sources.warehouse import OrderWarehouse
from quarry.streaming.runner import drain, start_batches, stream_table

STREAM_NAME = "order_stream"


def stream_orders_into(warehouse: OrderWarehouse, source_path: str, checkpoint: str,
                       trigger: str | None = None, max_files: int | None = None):
    """Start the order stream; returns the running query."""
    spark = warehouse.spark
    files = stream_table(spark, source_path, max_files=max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("file_name", "body").persist()
        at = datetime.now(timezone.utc)
        warehouse.write_stream_batch(orders_from_json(batch, at=at),
                                     line_items_from_json(batch, at=at),
                                     STREAM_NAME, batch_id)
        batch.unpersist()

    return start_batches(files, write_batch, checkpoint, STREAM_NAME, trigger=trigger)


def run_order_stream(warehouse: OrderWarehouse, source_path: str, checkpoint: str) -> None:
    """Process every available order file, then stop."""
    drain(stream_orders_into(warehouse, source_path, checkpoint))


def stream_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    """Follow another stream's output folder."""
    return spark.readStream.schema(schema).parquet(path)
