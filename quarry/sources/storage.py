"""Writers for stored tables: overwrite, checked and evolving appends,
partitioned layouts, single-file exports and catalog registration.

Stored tables are Parquet folders by default; ``fmt`` accepts any installed
table format. A path that a plan reads is never overwritten by that plan.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import schema_problems
from quarry.session import job_folder


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the stored table."""


def _file_system(spark: SparkSession, path: str):
    """(file system, path) as Hadoop knows them, so that any shared storage works."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _file_system(spark, path)
    return fs.exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this folder to its end."""
    return _exists(spark, f"{path}/_SUCCESS")


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly below a folder; none if it doesn't exist."""
    fs, hpath = _file_system(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """An empty file whose name says that something is done."""
    fs, hpath = _file_system(spark, path)
    fs.create(hpath, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself."""
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)


def overwrite_dataset(df: DataFrame, path: str, fmt: str = "parquet",
                      partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_checked(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append by column name; any missing, extra or retyped column fails."""
    spark = df.sparkSession
    if _exists(spark, path):
        stored = spark.read.format(fmt).load(path).schema
        problems = schema_problems(stored, df.schema)
        if problems:
            raise SchemaMismatch(f"append to {path} rejected: {problems}")
        df = df.select(*[F.col(f.name) for f in stored.fields])
    df.write.mode("append").format(fmt).save(path)


def append_evolving(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append; new columns are allowed (NULL in older rows) but a shared
    column whose type changed is rejected. Read back with ``mergeSchema``."""
    spark = df.sparkSession
    if _exists(spark, path):
        stored = spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
        problems = [p for p in schema_problems(stored, df.schema) if p[1] == "type"]
        if problems:
            raise SchemaMismatch(f"append to {path} changes column types: {problems}")
    df.write.mode("append").format(fmt).save(path)


class VersionedTable:
    """A table that is replaced as a whole again and again, each time in a folder of its own.

    Readers take the newest complete version, so they never see half of a write. A writer
    removes the versions that it wrote itself, except for the last two."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._written: list[str] = []

    def replace(self, df: DataFrame, version: int) -> None:
        """Write a version. Writing the same one again replaces it."""
        folder = f"{self.path}/v{version:012d}"
        overwrite_dataset(df, folder)
        self._written = [f for f in self._written if f != folder] + [folder]
        while len(self._written) > 2:
            remove_folder(self.spark, self._written.pop(0))

    def newest(self) -> int | None:
        """The number of the newest complete version; None before the first."""
        for name in reversed(folder_names(self.spark, self.path)):
            if is_complete(self.spark, f"{self.path}/{name}"):
                return int(name[1:])
        return None

    def read(self) -> DataFrame:
        """The newest complete version."""
        version = self.newest()
        if version is None:
            raise FileNotFoundError(f"no complete version below {self.path}")
        return self.spark.read.parquet(f"{self.path}/v{version:012d}")


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Re-writing the same partitions is idempotent, which is what makes a
    replayed micro-batch harmless.
    """
    (df.write.mode("overwrite").format(fmt)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


def export_single_csv(df: DataFrame, path: str) -> None:
    """One headerless CSV part file. Only for small results: the last stage
    runs in one task, after ``repartition(1)`` so upstream work stays parallel."""
    df.repartition(1).write.mode("overwrite").csv(path, header=False)


def write_by_date(df: DataFrame, date_col: str, path: str, partitions: int | None = None) -> None:
    """Parquet under year=/yyyymm=/date= folders, every row once, in one write.

    The folder keys are added as ``_year``, ``_yyyymm`` and ``_date`` so they
    never replace a column of ``df``. Rows are range-partitioned on the date
    and a row hash first, so each task writes a few neighbouring dates (few
    files per folder) and a date holding many rows is split across tasks.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (df.withColumn("_year", F.date_format(date_col, "yyyy"))
               .withColumn("_yyyymm", F.date_format(date_col, "yyyyMM"))
               .withColumn("_date", F.date_format(date_col, "yyyy-MM-dd")))
    (keyed.repartitionByRange(n, F.col("_date"), F.xxhash64(*df.columns))
          .write.mode("overwrite").partitionBy("_year", "_yyyymm", "_date").parquet(path))


def use_database(spark: SparkSession, name: str, location: str | None = None,
                 reset: bool = False, select: bool = False) -> None:
    """Create (optionally drop first) a namespace; select it only when asked,
    so a job does not change the caller's current database."""
    if reset:
        spark.sql(f"DROP DATABASE IF EXISTS `{name}` CASCADE")
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")
    if select:
        spark.sql(f"USE `{name}`")


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
               fmt: str = "parquet") -> None:
    """Overwrite a managed catalog table, optionally partitioned."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def land_table(spark: SparkSession, data_dir: str, group: str, table: str, df: DataFrame,
               partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a managed catalog table (replacing it) and return the stored rows.

    Each input folder has a database of its own for every group of tables."""
    root = job_folder(spark, group, data_dir)
    database = f"{group}_{hashlib.sha1(root.encode()).hexdigest()[:12]}"
    if not spark.catalog.databaseExists(database):
        # A new folder: a catalog that forgets its tables must not meet the files of an earlier session.
        use_database(spark, database, location=f"{root}/{uuid.uuid4().hex}")
    save_table(df, f"{database}.{table}", partition_by=partition_by)
    return spark.table(f"{database}.{table}").select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields])


def register_external(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                      partitioned: bool = False) -> None:
    """Name existing files as a catalog table (re-pointing an older entry)."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    if partitioned:
        spark.catalog.recoverPartitions(name)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a batch or streaming result to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


@contextmanager
def cached_view(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Publish a result under ``name`` and keep it in memory (and on disk beyond that) for several
    uses. View and cache are released at the end, also after an error; results have to be stored before."""
    spark = df.sparkSession
    temp_view(df, name)
    try:
        spark.sql(f"CACHE TABLE {name}")
        yield spark.table(name)
    finally:
        spark.sql(f"UNCACHE TABLE IF EXISTS {name}")
        spark.catalog.dropTempView(name)


def files_tag(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when files below the paths are added, removed or rewritten. Only
    their names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    state = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr(tuple(state)).encode()).hexdigest()[:12]


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """Every column of every table in ``database`` with its type."""
    rows = []
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        for c in spark.catalog.listColumns(f"{database}.{t.name}"):
            rows.append((t.name, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, is_partition boolean")
