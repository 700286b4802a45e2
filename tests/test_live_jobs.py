"""Jobs on running streams: what arrives while they run, restarts, replays and re-sent files.
Messages and orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest

from quarry.plans.games import bronze_events
from quarry.sources.storage import VersionedTable, folder_names
from quarry.streaming.active_users import ActiveUsersJob
from quarry.streaming.runner import drain
from tests.conftest import data_dir

BUS = "offset bigint, partition_id int, enqueued_time timestamp, body binary"
NOON = dt.datetime(2021, 1, 1, 12)


def send(spark, folder, *numbers, partition=0):
    """Put messages on the bus; their number is offset, minute and content."""
    rows = [(n, partition, NOON + dt.timedelta(minutes=n), bytearray(json.dumps({"Random_Number": n}).encode())) for n in numbers]
    spark.createDataFrame(rows, BUS).coalesce(1).write.mode("append").parquet(folder)


def published(spark, folder):
    return sorted(json.loads(r.value).get("random") for r in spark.read.text(folder).collect())


def test_events_that_land_as_json_files(spark, scratch_dir):
    events = spark.read.parquet(f"{data_dir('sf0.001')}/game_events.parquet")
    events.repartition(3).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{scratch_dir}/in")
    job = ActiveUsersJob(spark, f"{scratch_dir}/job", trigger="1 second")
    running = job.start_bronze(f"{scratch_dir}/in", fmt="json", max_files=1)
    drain(running)
    assert sum(p.numInputRows > 0 for p in running.recentProgress) == 3
    want = bronze_events(events)
    assert job.bronze().exceptAll(want).count() == 0 == want.exceptAll(job.bronze()).count()


def order(order_id, *products):
    return json.dumps({"orderId": order_id, "products": [{"productId": p, "quantity": q, "soldPrice": s} for p, q, s in products]})


def test_readers_never_see_an_unfinished_version(spark, scratch_dir):
    table = VersionedTable(spark, f"{scratch_dir}/t")
    for version in range(4):
        table.replace(spark.range(version + 1), version)
    assert len(folder_names(spark, f"{scratch_dir}/t")) == 2
    newest = Path(scratch_dir) / "t" / folder_names(spark, f"{scratch_dir}/t")[-1]
    (newest / "_SUCCESS").unlink()
    assert table.read().count() == 3
