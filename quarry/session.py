"""Session construction and the shared work folder for job outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC times, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting) and a broadcast
# threshold that Spark checks against measured sizes before broadcasting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results depend on (UTC times)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables, stream checkpoints and lineage cuts below it.
    Only when the session names none (a local run) is a private folder made
    and set as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Folders of the steps stored by this process, by the table read back from them.
_steps: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored_step(df: DataFrame) -> DataFrame:
    """Write an intermediate table below the checkpoint folder and read it back.

    Later steps start from files that every executor can read, so a lost
    executor costs no more than its own tasks."""
    path = f"{checkpoint_root(df.sparkSession)}/steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    _steps[stored] = path
    return stored


def drop_step(stored: DataFrame) -> None:
    """Remove the files of a stored step that nothing will read any more."""
    path = _steps.pop(stored)
    spark = stored.sparkSession
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


# Bumped whenever a job's stored layout changes, so a new layout never
# resumes from checkpoints written for an older one.
LAYOUT_VERSION = 5


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder.

    Re-running the same job over the same input reuses the folder, so streams
    resume from their checkpoints and batch tables are replaced in place.
    """
    prepare(spark)
    tag = hashlib.sha1((data_dir if "://" in data_dir else os.path.abspath(data_dir)).encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/quarry/v{LAYOUT_VERSION}/{tag}/{job}"
