"""Unique-viewer jobs over the ``viewer_events`` table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import viewers as plan
from quarry.session import job_folder
from quarry.sources.storage import export_single_csv, overwrite_dataset
from quarry.sources.tables import INPUT_SCHEMAS, read_table, table_path
from quarry.streaming.aggregates import run_daily_viewers


def _events(spark, data_dir):
    return read_table(spark, data_dir, "viewer_events")


def daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.daily_viewers(_events(spark, data_dir))


def approx_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.approx_daily_viewers(_events(spark, data_dir))


def viewers_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.viewers_in_range(_events(spark, data_dir), "2020-10-01", "2020-10-02")


def viewer_count_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.viewer_count_in_range(_events(spark, data_dir), "2020-10-02", "2020-10-09")


def viewers_all_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.viewers_all_ranges(_events(spark, data_dir))


def watch_activity_by_os(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.watch_activity_by_os(_events(spark, data_dir))


class DailyViewerStore:
    """Stored state of the incremental daily-viewer job.

    ``pairs/v=K`` holds the distinct (date, viewer) pairs that update K added;
    ``daily/vK-F`` the daily result over the pairs of versions F to K, where F
    began the current history. Version K is committed once its daily result is
    complete. An update reads only committed pairs, writes its new pairs as
    version K+1 and then the daily result K+1, so an update that dies half way
    is simply redone: nothing it wrote is counted until its daily result is
    complete, and no write replaces a folder its own plan reads. A new history
    takes the next version too, so it hides the old one once it is complete.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.version, self.first = self._latest_version()

    def _fs(self):
        jvm = self.spark._jvm
        return jvm, jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(
            self.spark._jsc.hadoopConfiguration())

    def _latest_version(self) -> tuple[int, int]:
        """Highest committed version and the one that began its history (0, 0 for none)."""
        jvm, fs = self._fs()
        daily = jvm.org.apache.hadoop.fs.Path(f"{self.root}/daily")
        if not fs.exists(daily):
            return 0, 0
        names = [st.getPath().getName() for st in fs.listStatus(daily)]
        done = [tuple(map(int, m.groups())) for m in map(re.compile(r"v(\d+)-(\d+)").fullmatch, names)
                if m and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/daily/{m[0]}/_SUCCESS"))]
        return max(done, default=(0, 0))

    def daily_path(self) -> str:
        return self._daily_path(self.version, self.first)

    def _daily_path(self, version: int, first: int) -> str:
        return f"{self.root}/daily/v{version:06d}-{first:06d}"

    def _commit(self, pairs: DataFrame, first: int) -> None:
        """Store new pairs and the daily result with them. The pairs are all new to
        their history, so their counts add to those of the version before."""
        nxt = self.version + 1
        path = f"{self.root}/pairs/v={nxt}"
        overwrite_dataset(pairs, path)
        daily = plan.count_viewer_days(self.spark.read.schema(pairs.schema).parquet(path))
        if first < nxt:
            daily = self.daily().unionByName(daily).groupBy("date").agg(F.sum("viewers").alias("viewers"))
        overwrite_dataset(daily, self._daily_path(nxt, first))
        self.version, self.first = nxt, first

    def start(self, base: DataFrame) -> DataFrame:
        """Begin a new history from a base load."""
        self._commit(plan.viewer_days(base), self.version + 1)
        return self.daily()

    def update(self, increment: DataFrame) -> DataFrame:
        """Fold an increment in; pairs already stored are not counted again. Only
        stored pairs within the increment's span of dates are read."""
        pairs = plan.viewer_days(increment)
        low, high = pairs.agg(F.min("date"), F.max("date")).first()
        stored = (self.spark.read.parquet(f"{self.root}/pairs").where(F.col("v").between(self.first, self.version))
                            .where(F.col("date").between(F.lit(low), F.lit(high)) | F.col("date").isNull()))
        self._commit(plan.merge_viewer_days(stored, pairs), self.first)
        return self.daily()

    def daily(self) -> DataFrame:
        return self.spark.read.parquet(self.daily_path())


def update_daily_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily result from the base load, fold in the increment (twice,
    the second time changing nothing) and export it as one CSV file."""
    events = _events(spark, data_dir)
    root = job_folder(spark, "update_daily_viewers", data_dir)
    store = DailyViewerStore(spark, root)
    store.start(events.where(F.col("source_file").startswith("viewer_base")))
    increment = events.where(F.col("source_file").startswith("viewer_incremental"))
    store.update(increment)
    daily = store.update(increment)
    export_single_csv(daily.orderBy("date"), f"{root}/export")
    return daily.select("date", F.col("viewers").cast("bigint").alias("viewers"))


def daily_viewers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "daily_viewers_stream", data_dir)
    run_daily_viewers(spark, table_path(data_dir, "viewer_events"), f"{root}/result",
                      f"{root}/_checkpoints/daily_viewers", schema=INPUT_SCHEMAS["viewer_events"])
    return spark.read.parquet(f"{root}/result")


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.viewer_retention(_events(spark, data_dir), 7)
