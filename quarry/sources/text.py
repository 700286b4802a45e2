"""File readers and writers for delimited, fixed-width, JSON and XML text.

Each reader returns a DataFrame; nothing is read on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.functions.text import split_delimited, split_quoted_cells
from quarry.session import stored_step

#: Timestamps in text files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
#: Types that a column of text is tried for, narrowest first.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")


def _counted(lines: DataFrame) -> DataFrame:
    """Number the lines of each block of a file in the order in which they are read, and count quotes on the way.

    ``odd`` tells whether a line has an odd number of quotes, ``before`` whether the lines before it in its block have.
    ``begun_0`` and ``begun_1`` count the lines so far whose ``before`` is 0 and 1. Lines stay in the task that reads them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, np.zeros(4, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            file, block, value = batch.columns
            new = np.ones(batch.num_rows, bool)
            new[1:] = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(block[1:], block[:-1])).to_numpy(zero_copy_only=False)
            new[0] = (file[0].as_py(), block[0].as_py()) != last
            begins = np.maximum.accumulate(np.where(new, np.arange(batch.num_rows), 0))
            continued = np.cumsum(new) == 0

            def running(counts: np.ndarray, k: int) -> np.ndarray:
                sums = np.cumsum(counts)
                found = sums - (sums - counts)[begins] + continued * carried[k]
                carried[k] = found[-1]
                return found

            odd = pc.count_substring(value, '"').to_numpy(zero_copy_only=False).astype(np.int64) % 2
            place = running(np.ones(batch.num_rows, np.int64), 0) - 1
            before = (running(odd, 1) - odd) % 2
            first = (place == 0) & (block.to_numpy(zero_copy_only=False) == 0)
            last = file[-1].as_py(), block[-1].as_py()
            found = [place, first, odd, before, running(1 - before, 2), running(before, 3)]
            yield pa.RecordBatch.from_arrays([file, block, value, *map(pa.array, found)],
                                             names=["file", "block", "value", "id", "first", "odd", "before", "begun_0", "begun_1"])

    return lines.mapInArrow(count, "file string, block bigint, value string, id bigint, first boolean, odd bigint, before bigint, "
                                   "begun_0 bigint, begun_1 bigint")


def _whole_records(counted: DataFrame) -> DataFrame:
    """Join lines that a quoted cell with line breaks has cut apart, from the rows of ``_counted``.

    Whether a line begins inside a cell follows from the number of quotes before it in its file.
    Quotes are counted within each block of a file, as the reader cut it, and the blocks' sums are added up, so
    one file is read by as many tasks as it has blocks. Only cells that span lines are shuffled."""
    # Lines that begin a record if the block begins outside a cell, and if it begins inside one.
    blocks = counted.groupBy("file", "block").agg(F.sum("odd").alias("quotes"), F.count_if(F.col("before") == 0).alias("starts_0"),
                                                  F.count_if(F.col("before") == 1).alias("starts_1"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    blocks = blocks.withColumn("starts", F.when(F.col("inside") == 0, F.col("starts_0")).otherwise(F.col("starts_1")))
    blocks = blocks.select("file", "block", "inside", "starts", F.last(F.when(F.col("starts") > 0, F.col("block")), True).over(earlier).alias("owner"))
    placed = counted.join(F.broadcast(blocks), ["file", "block"]).withColumn("begins", F.col("before") == F.col("inside"))
    single = placed.where(F.col("begins") & (F.col("odd") == 0)).select("file", "first", "value")
    # A record is known by its block and the records that begin after it there; a block's first lines may belong to an earlier block's last.
    after = F.col("starts") - F.when(F.col("inside") == 0, F.col("begun_0")).otherwise(F.col("begun_1"))
    pieces = (placed.withColumn("after", after).where(~(F.col("begins") & (F.col("odd") == 0)))
                    .withColumn("carried", F.col("after") == F.col("starts"))
                    .withColumn("home", F.when(F.col("carried"), F.col("owner")).otherwise(F.col("block")))
                    .withColumn("after", F.when(F.col("carried"), 0).otherwise(F.col("after"))))
    joined = pieces.groupBy("file", "home", "after").agg(
        F.bool_or("first").alias("first"), F.array_sort(F.collect_list(F.struct("block", "id", "value"))).alias("lines"))
    return single.unionByName(joined.select("file", "first", F.array_join(F.col("lines")["value"], "\n").alias("value")))


def read_records(spark: SparkSession, path: str, sep: str = ",", header: bool = True, quoted: bool = True) -> DataFrame:
    """``file`` (its path) and ``cells`` of every record of delimited text files, without the header.

    A cell in double quotes may hold separators, line breaks and doubled quotes, and is never NULL; an empty cell
    without quotes is. Without ``quoted``, quotes are ordinary characters and every line is a record."""
    lines = _counted(spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"))
    records = _whole_records(lines) if quoted else lines
    record = F.regexp_replace("value", "\r$", "")
    cells = split_quoted_cells(record, sep) if quoted else F.transform(split_delimited(record, sep), lambda c: F.when(c != "", c))
    return records.where(~(F.lit(header) & F.col("first")) & (record != "")).select("file", cells.alias("cells"))


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None, header: bool = True,
             quoted: bool = True) -> DataFrame:
    """Delimited text files as typed columns.

    With a schema, columns are named and typed by position. Without one they take their names from the header
    (or are called _c0, _c1, ...) and the narrowest type that all values fit. A cell that does not fit its
    column's type is NULL, as are cells that a record lacks."""
    records = read_records(spark, path, sep, header, quoted)
    if schema is not None:
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return records.select(*[F.get("cells", F.lit(k)).try_cast(f.dataType).alias(f.name) for k, f in enumerate(fields)])
    first = read_records(spark, path, sep, False, quoted).select("cells").first()
    if first is None:
        return spark.createDataFrame([], StructType())
    names = [name or f"_c{k}" for k, name in enumerate(first.cells)] if header else [f"_c{k}" for k in range(len(first.cells))]
    texts = stored_step(records.select(*[F.get("cells", F.lit(k)).alias(name) for k, name in enumerate(names)]))
    fits = texts.select(*[F.coalesce(F.bool_and(F.col(f"`{n}`").try_cast(t).isNotNull() | F.col(f"`{n}`").isNull()), F.lit(False)).alias(f"{k} {t}")
                          for k, n in enumerate(names) for t in INFERRED_TYPES]).first()
    filled = texts.select(*[F.count(F.col(f"`{n}`")).alias(str(k)) for k, n in enumerate(names)]).first()
    kinds = [next((t for t in INFERRED_TYPES if filled[k] and fits[f"{k} {t}"]), "string") for k in range(len(names))]
    return texts.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in zip(names, kinds)])


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Delimited text files that ``read_csv`` reads back unchanged: outer spaces, NULL apart from
    empty text, line breaks and microseconds are kept."""
    df.write.csv(path, sep=sep, header=header, quote='"', escape='"', emptyValue='""', ignoreLeadingWhiteSpace=False,
                 ignoreTrailingWhiteSpace=False, timestampFormat=TIMESTAMP_FORMAT)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per text line."""
    return spark.read.text(path)


def cut_fixed_width(line: Column, layout: dict[str, tuple[int, int]]) -> list[Column]:
    """Cut a line into named fields by ``{name: (start, width)}``, 1-based.

    Positions count characters; a field past the end of a short line is ''.
    """
    return [F.substring(line, start, width).alias(name)
            for name, (start, width) in layout.items()]


def read_fixed_width(spark: SparkSession, path: str,
                     layout: dict[str, tuple[int, int]]) -> DataFrame:
    """Read fixed-width text files into string columns."""
    return read_lines(spark, path).select(*cut_fixed_width(F.col("value"), layout))


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; nested types are inferred unless a schema is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path, timestampFormat=TIMESTAMP_FORMAT)


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per line, timestamps with their microseconds. NULL fields are left out."""
    df.write.json(path, timestampFormat=TIMESTAMP_FORMAT)


def read_xml(spark: SparkSession, path: str, row_tag: str,
             schema: StructType | str | None = None) -> DataFrame:
    """One row per ``row_tag`` element; attributes get a ``_`` prefix.

    Elements are found by their tag, so files need no root element and are read in parallel."""
    reader = spark.read.option("rowTag", row_tag).option("useLegacyXMLParser", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)
