"""Active-users job: event files -> bronze -> silver -> gold, three named
streams chained through storage, each with its own checkpoint.

Bronze and silver are append sinks (exactly once through the sink log),
partitioned by event date so readers prune by day. Gold
is a stateful aggregate without a watermark — an event updates its week
however late it arrives — rewritten in full after every micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.games import (GAME_EVENT_SCHEMA, SILVER_COLUMNS, bronze_events, silver_events,
                                weekly_active_users)
from quarry.sources.storage import overwrite_dataset, register_external
from quarry.streaming.runner import drain, start_append, start_batches, stream_table

BRONZE_SCHEMA = GAME_EVENT_SCHEMA + ", eventDate date"
SILVER_SCHEMA = ("device_id string, eventName string, client_event_time timestamp, "
                 "eventDate date, deviceType string")


@dataclass
class ActiveUsersJob:
    spark: SparkSession
    root: str
    trigger: str | None = None  # None: process what is available, then stop

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def start_bronze(self, events_path: str, fmt: str = "parquet", max_files: int | None = None):
        """Follow event files of any format, ``max_files`` of them per micro-batch."""
        src = stream_table(self.spark, events_path, schema=GAME_EVENT_SCHEMA, fmt=fmt, max_files=max_files)
        return start_append(bronze_events(src), self.path("bronze"), self.checkpoint("bronze"),
                            "bronze_game_events", trigger=self.trigger, partition_by=["eventDate"])

    def start_silver(self, lookup: DataFrame):
        src = self.spark.readStream.schema(BRONZE_SCHEMA).parquet(self.path("bronze"))
        return start_append(silver_events(src, lookup), self.path("silver"),
                            self.checkpoint("silver"), "silver_game_events", trigger=self.trigger,
                            partition_by=["eventDate"])

    def start_gold(self):
        src = self.spark.readStream.schema(SILVER_SCHEMA).parquet(self.path("silver"))
        gold_path = self.path("gold")

        def rewrite(batch: DataFrame, batch_id: int) -> None:
            overwrite_dataset(batch, gold_path)

        return start_batches(weekly_active_users(src), rewrite, self.checkpoint("gold"),
                             "weekly_active_users", trigger=self.trigger, output_mode="complete")

    def run(self, events_path: str, lookup: DataFrame, gold_table: str | None = None) -> None:
        """Run the three layers in order until all input is processed."""
        drain(self.start_bronze(events_path))
        drain(self.start_silver(lookup))
        drain(self.start_gold())
        if gold_table:
            register_external(self.spark, gold_table, self.path("gold"))

    def bronze(self) -> DataFrame:
        return self.spark.read.parquet(self.path("bronze")).select("eventName", "eventParams", "eventDate")

    def silver(self) -> DataFrame:
        return self.spark.read.parquet(self.path("silver")).select(*SILVER_COLUMNS)

    def gold(self) -> DataFrame:
        return self.spark.read.parquet(self.path("gold"))
