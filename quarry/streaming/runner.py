"""Starting, draining and stopping named, checkpointed stream queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.session import prepare


def stream_table(spark: SparkSession, path: str | None, schema=None, fmt: str = "parquet",
                 max_files: int | None = None, options: dict | None = None) -> DataFrame:
    """Follow a folder of files (or any installed stream source) as a stream.

    For file formats the schema is declared up front (taken from a batch read
    of the same path when not given), as file streams require. Other sources
    (a message bus, say) take their connection ``options`` and no path.
    """
    prepare(spark)
    file_source = fmt in ("parquet", "json", "csv", "text", "orc", "xml")
    if schema is None and file_source:
        schema = spark.read.format(fmt).load(path).schema
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path is None:
        return reader.load()
    return reader.load(_source_pattern(spark, path) if file_source else path)


def _source_pattern(spark: SparkSession, path: str) -> str:
    """A file stream follows a folder; a single file is named by a glob
    that matches exactly that file."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (de-duplication keys, aggregates) in
    RocksDB on local disk with checkpointed changes, instead of on the JVM
    heap. Applies to queries started afterwards that have no state yet."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) in (None, "",
                                     "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    # Without this every micro-batch stores a snapshot of each partition's whole state.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@contextmanager
def state_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Split the state of streams that are first started inside into at most this many parts.

    Every micro-batch opens and commits all parts, however few rows it brings, so the number
    that suits large batch jobs slows down a stream of small files."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, min(int(before), most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_append(df: DataFrame, path: str, checkpoint: str, name: str,
                 fmt: str = "parquet", trigger: str | None = None,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append sink into a folder of its own (exactly once via its log)."""
    writer = (df.writeStream.format(fmt).outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def start_batches(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str, trigger: str | None = None,
                  output_mode: str = "append") -> StreamingQuery:
    """Hand every micro-batch to ``fn(batch, batch_id)``; ``fn`` must be
    idempotent per batch id (a batch may be replayed after a failure)."""
    writer = (df.writeStream.outputMode(output_mode).queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(fn))
    return _trigger(writer, trigger).start()


def drain(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until each query has processed all input, then stop it.

    With the default available-now trigger a query ends by itself; a query
    on a processing-time trigger is drained and stopped.
    """
    for q in queries:
        q.processAllAvailable()
    for q in queries:
        q.stop()
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
