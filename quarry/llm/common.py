"""What the document operators share: reading, Arrow batches, stored steps, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import drop_step
from quarry.session import stored_step as stored
from quarry.sources.tables import read_table


#: Size of the bitmaps that tell which documents a step has to look at.
FILTER_BITS = 24


def drop(*tables: DataFrame) -> None:
    """Remove stored steps once nothing will read them."""
    for table in tables:
        drop_step(table)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return read_table(spark, data_dir, "documents")


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a schema given as DDL; needs the session, so call it on the driver."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """mapInArrow with batches of some megabytes of text, whatever the length of a usual document."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return df.mapInArrow(function, schema)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply a function from one Arrow batch to a dict of columns, batch by batch."""
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) and c.type == f.type else pa.array(c).cast(f.type)
                     for c, f in ((columns[f.name], f) for f in target)], schema=target)

    return map_arrow(df, run, schema)


def keyed(docs: DataFrame, rest: Column | None = None) -> DataFrame:
    """doc_id and text, with the key (id, content) that tells texts apart even where ids repeat.
    A null text is empty. ``rest`` is kept beside them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(text).alias("content"), text.alias("text"),
                       *([] if rest is None else [rest.alias("rest")]))


def marked(rows: DataFrame, keys: DataFrame, on: tuple[str, ...] = ("id", "content"), bits: int = FILTER_BITS) -> DataFrame:
    """The rows, with ``maybe``: false only if their key is not among the keys. A bitmap of
    2 ** ``bits`` decides, so that the texts of all others need not be shuffled."""
    bit = F.pmod(F.xxhash64(*on), F.lit(1 << bits))
    words = (keys.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")))
    return (rows.withColumn("bit", bit).withColumn("word", F.floor(F.col("bit") / 64))
                .join(F.broadcast(words), "word", "left")
                .withColumn("maybe", F.coalesce(F.expr("shiftright(bits, cast(bit % 64 as int)) & 1L = 1L"), F.lit(False)))
                .drop("bit", "word", "bits"))


def bitmap(bits: DataFrame) -> np.ndarray:
    """The numbers in column ``bit``, below 2 ** FILTER_BITS, as a bitmap of fixed size in 32-bit words."""
    rows = (bits.groupBy(F.floor(F.col("bit") / 32).cast("int").alias("word"))
                .agg(F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toArrow())
    out = np.zeros(1 << FILTER_BITS - 5, "<u4")
    out[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return out


def held_out(divisor: int, remainder: int) -> Column:
    """True for documents kept out of training: crc32 of the id's digits, modulo divisor."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their id.

    The bound keeps training on one machine possible at any corpus size; which
    documents are taken depends on their ids alone. A document that is labelled
    more than once counts once, with its smallest label; one without text is left out."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & usable)
                    .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
                .join(F.broadcast(chosen), "doc_id").select("text", "label"))
