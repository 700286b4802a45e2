"""The stored order warehouse: raw, sales_reps, orders, line_items and
products tables under one folder, registered in a catalog database.

Tables that a stream also appends to (orders, line_items) carry a hidden
``load_id`` partition: the batch load owns ``load_id=batch`` and each
micro-batch owns ``load_id=<stream>-<batch id>``. Every write replaces only
its own partitions (dynamic overwrite), so re-running the batch load replaces
the batch rows, and a replayed micro-batch rewrites the same rows instead of
adding them. Readers drop ``load_id``.

``merge_files`` joins the small files of many loads. Merged rows lie in loads of
their own, ``load_id=merged-<version>``; a small versioned list says which loads were
merged. Readers leave these out and take the merged ones from the moment that the
list is complete. ``origin`` tells batch rows from streamed ones in merged files.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import orders as plan
from quarry.sources.order_files import file_kind, parse_order_lines
from quarry.sources.products import load_products
from quarry.sources.storage import (VersionedTable, append_checked, create_marker, folder_names, overwrite_dataset,
                                    register_external, remove_folder, use_database, write_partitions)

BATCH_LOAD = "batch"
MERGED = "merged-"
TABLES = ("raw", "sales_reps", "orders", "line_items", "products", "product_line_items")
#: Tables that the batch load and the stream share, with the column that names their folders.
SHARED = {"orders": "submitted_yyyy_mm", "line_items": None}
#: Files below this size are merged.
SMALL_FILE = 64 * 1024 * 1024

# Load folders written by this process; only these are ever removed.
_written: set[str] = set()


def _stream_of(load: str) -> str:
    return load.rsplit("-", 1)[0]


def _is_merged(load: str, listed: set[str]) -> bool:
    """Whether merged files hold a load: micro-batches are merged in their order, so the last one stands for all."""
    return load in listed or any(_stream_of(n) == _stream_of(load) and n > load for n in listed if n != BATCH_LOAD)


def _files(rows: DataFrame, month: str | None) -> DataFrame:
    return rows.select("load_id", (F.col(month) if month else F.lit(None).cast("string")).alias("month"),
                       F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()


@dataclass
class OrderWarehouse:
    spark: SparkSession
    root: str

    @property
    def database(self) -> str:
        """Each warehouse folder has a catalog database of its own."""
        return f"order_warehouse_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- reading ---------------------------------------------------------
    def read(self, table: str) -> DataFrame:
        if table not in SHARED:
            return self.spark.read.parquet(self.path(table))
        return self._read_loads(table, self._split_loads(table)[0])

    def _read_loads(self, table: str, loads: list[str]) -> DataFrame:
        df = (self.spark.read.option("basePath", self.path(table))
                  .parquet(*[f"{self.path(table)}/load_id={load}" for load in loads]))
        return df.select(*plan.ORDER_TABLE_COLUMNS, "origin", "load_id") if table == "orders" else df

    def table(self, table: str) -> DataFrame:
        """Rows of a stored table, without the hidden columns."""
        return self.read(table).drop("load_id", "origin")

    def streamed(self, table: str) -> DataFrame:
        return self.read(table).where(F.col("origin") != BATCH_LOAD).drop("load_id", "origin")

    def batch(self, table: str) -> DataFrame:
        return self.read(table).where(F.col("origin") == BATCH_LOAD).drop("load_id", "origin")

    def star(self) -> DataFrame:
        """The star of the stored tables: the business questions read it
        from columnar tables, so each question scans only the columns it
        needs instead of re-parsing the landed files."""
        return plan.order_star(self.table("line_items"), self.table("orders"),
                               self.table("products"), self.table("sales_reps"))

    # -- batch load ------------------------------------------------------
    def ingest_raw(self, lines: DataFrame, at) -> None:
        """Land each file kind with its own layout: the first kind overwrites
        the raw table, later kinds are appended by column name with a schema
        check."""
        first = True
        for kind in ("fixed", "tab", "comma"):
            part = parse_order_lines(lines.where(file_kind(F.col("file_name")) == kind), at=at)
            if first:
                overwrite_dataset(part, self.path("raw"))
                first = False
            else:
                append_checked(part, self.path("raw"))

    def build_dimensions(self, products_xml: DataFrame) -> None:
        raw = self.spark.read.parquet(self.path("raw"))
        overwrite_dataset(plan.build_sales_reps(raw), self.path("sales_reps"))
        for table, rows in (("orders", plan.build_orders(raw)), ("line_items", plan.build_line_items(raw))):
            # The batch load's whole folder is replaced, so months that it no longer has don't stay.
            folder = f"{self.path(table)}/load_id={BATCH_LOAD}"
            overwrite_dataset(rows.withColumn("origin", F.lit(BATCH_LOAD)), folder,
                              partition_by=[SHARED[table]] if SHARED[table] else None)
            _written.add(folder)
            if BATCH_LOAD in self._merge_list(table):
                self._merge(table, SMALL_FILE, new_batch=True)
        overwrite_dataset(load_products(products_xml), self.path("products"))
        products = self.spark.read.parquet(self.path("products"))
        overwrite_dataset(plan.build_product_line_items(self.batch("line_items"), products),
                          self.path("product_line_items"))

    # -- stream appends --------------------------------------------------
    def write_stream_batch(self, orders: DataFrame, line_items: DataFrame,
                           stream: str, batch_id: int) -> None:
        """Store the rows of a micro-batch. A replayed one replaces them, unless they have been merged since."""
        load = f"{stream}-{batch_id:010d}"
        for table, rows in (("orders", orders), ("line_items", line_items)):
            if _is_merged(load, self._merge_list(table)):
                continue
            month = SHARED[table]
            write_partitions(rows.withColumn("origin", F.lit(stream)).withColumn("load_id", F.lit(load)),
                             self.path(table), ["load_id"] + ([month] if month else []))
            _written.add(f"{self.path(table)}/load_id={load}")
        create_marker(self.spark, f"{self.root}/_loads/{load}")

    # -- merging small files ----------------------------------------------
    def _merges(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/_merged/{table}")

    def _merge_list(self, table: str) -> set[str]:
        """What the newest complete list of merges names: the merged loads that count, the batch load once it
        has been merged, and the last merged micro-batch of each stream."""
        merges = self._merges(table)
        return set() if merges.newest() is None else {r.load for r in merges.read().collect()}

    def _split_loads(self, table: str) -> tuple[list[str], list[str]]:
        """The stored loads whose rows count, and the rest: merged since, or left by a merge that broke off."""
        # The list comes first: what it names is stored by then.
        listed = self._merge_list(table)
        stored = [n.removeprefix("load_id=") for n in folder_names(self.spark, self.path(table)) if n.startswith("load_id=")]
        counted = [n for n in stored if (n in listed if n.startswith(MERGED) else not _is_merged(n, listed))]
        return counted, sorted(set(stored) - set(counted))

    def data_files(self, table: str) -> DataFrame:
        """(load_id, month, file, bytes) of every file that holds rows of the table."""
        return _files(self.read(table), SHARED[table])

    def merge_files(self, table: str, small: int = SMALL_FILE) -> bool:
        """Merge small files until each month of orders, or the line items as a whole, has at most one.

        Every row keeps its values. Readers see the files from before or those from after, and a merge that
        breaks off leaves the table as it was. The stream may go on meanwhile; its unfinished micro-batch is left
        for the next merge. Run one merge at a time. Returns whether there was anything to merge."""
        several = self.data_files(table).where(F.col("bytes") < small).groupBy("month").count().where("count > 1")
        if several.isEmpty():
            return False
        self._merge(table, small)
        return True

    def _merge(self, table: str, small: int, new_batch: bool = False) -> None:
        """Every load is merged once, and what was merged before only while it is small. With ``new_batch`` the
        batch load replaces the batch rows of earlier merges."""
        month = SHARED[table]
        finished = folder_names(self.spark, f"{self.root}/_loads")
        counted, _ = self._split_loads(table)
        tails = {r.load_id for r in self.data_files(table).where(F.col("load_id").startswith(MERGED) & (F.col("bytes") < small))
                                        .select("load_id").distinct().collect()}
        sources = [n for n in counted if n == BATCH_LOAD or n in finished or n in tails or (new_batch and n.startswith(MERGED))]
        rows = self._read_loads(table, sources + ([BATCH_LOAD] if new_batch else []))
        if new_batch:
            rows = rows.where((F.col("load_id") == BATCH_LOAD) | (F.col("origin") != BATCH_LOAD))

        # Every month gets as many files as keep each of them well above the limit, written by as many tasks.
        sizes = _files(rows, month).groupBy(F.col("month").alias("_month")).agg(
            F.greatest(F.lit(1), F.floor(F.sum("bytes") / (2 * small))).cast("int").alias("_files")).persist()
        tasks = sizes.agg(F.sum("_files")).first()[0] or 1
        run = f"{MERGED}{uuid.uuid4().hex[:12]}"
        this_month = F.col(month) if month else F.lit(None).cast("string")
        name = F.concat_ws("-", F.lit(run), this_month)
        values = [c for c in rows.columns if c != "load_id"]
        (rows.join(F.broadcast(sizes), this_month.eqNullSafe(F.col("_month")))
             .select(*values, name.alias("load_id"), F.pmod(F.xxhash64(*values), F.col("_files")).alias("_file"))
             .repartition(tasks, "load_id", "_file").drop("_file")
             .write.mode("append").partitionBy("load_id", *([month] if month else [])).parquet(self.path(table)))
        sizes.unpersist()

        merged = [n.removeprefix("load_id=") for n in folder_names(self.spark, self.path(table)) if n.startswith(f"load_id={run}")]
        _written.update(f"{self.path(table)}/load_id={n}" for n in merged)
        last = {_stream_of(n): n for n in sorted(finished)}
        listed = merged + [n for n in counted if n.startswith(MERGED) and n not in sources] + [BATCH_LOAD, *last.values()]
        self._merges(table).replace(self.spark.createDataFrame([(n,) for n in listed], "load string").coalesce(1),
                                    (self._merges(table).newest() or 0) + 1)

    def remove_replaced(self, table: str) -> None:
        """Remove the files that merged ones have replaced, as far as this process wrote them. Call it once the
        queries that began before the merge have ended."""
        for load in self._split_loads(table)[1]:
            folder = f"{self.path(table)}/load_id={load}"
            if folder in _written:
                remove_folder(self.spark, folder)
                _written.discard(folder)


    # -- catalog ---------------------------------------------------------
    def register(self) -> None:
        for t in ("sales_reps", "orders", "line_items", "products", "product_line_items"):
            self.register_table(t, partitioned=t in ("orders", "line_items"))

    def register_table(self, table: str, partitioned: bool = False) -> None:
        """Name a stored table in the catalog (``<database>.<table>``)."""
        use_database(self.spark, self.database, location=f"{self.root}/_catalog")
        name = f"{self.database}.{table}"
        register_external(self.spark, name, self.path(table), partitioned=partitioned)
        if table not in SHARED:
            return
        for load in self._split_loads(table)[1]:
            # Files that were merged, but not removed yet, don't count.
            for row in self.spark.sql(f"SHOW PARTITIONS {name} PARTITION (load_id = '{load}')").collect():
                spec = ", ".join("{} = '{}'".format(*part.split("=", 1)) for part in row.partition.split("/"))
                self.spark.sql(f"ALTER TABLE {name} DROP PARTITION ({spec})")
