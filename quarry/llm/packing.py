"""Packing tokenised documents into fixed-length training sequences.

How many pieces there are of each length decides the packing, so the plan is made
from that short table: for every long piece, one, two or three others whose lengths
add up to exactly the room that is left are taken while there are enough of them;
what remains goes where it leaves the least room. The plan says which ranks among
the pieces of a length go to which sequences; all pieces look up their place in it.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import common, rolling
from quarry.llm.bytepair import encoder

END_ID = 2
SEQUENCE_TOKENS = 1024


def cut(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``size`` tokens, stored: doc_id, piece, start, length, ids_crc32,
    and the task that cut the piece with its rank there among pieces of its length.

    Every document ends with the end token; a null text is that token alone. Only longer
    documents are cut, so that all pieces but the first are full."""
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint" + (
        ", ids array<int>" if keep_ids else "")
    target = common.arrow_schema(schema)

    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get().partitionId()
        ranks: Counter = Counter()
        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            rows = []
            for row, _, data, offsets in rolling.pieces(batch.column("text")):
                ids, first = encoder(tokenizer).encode(data, offsets)
                for k in range(len(offsets) - 1):
                    own = np.append(ids[first[k]:first[k + 1]], np.uint32(END_ID)).astype("<u4")
                    ends = range(len(own) % size or min(size, len(own)), len(own) + 1, size)
                    start = 0
                    for piece, end in enumerate(ends):
                        part = own[start:end]
                        rows.append((doc_ids[row + k], piece, start, end - start, zlib.crc32(part.tobytes()),
                                     task, ranks[end - start], *([part.astype(np.int32)] if keep_ids else [])))
                        ranks[end - start] += 1
                        start = end
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)

    return common.stored(common.map_arrow(docs.select("doc_id", "text"), run, schema))


def plan(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, how many such sequences) that use up the given pieces."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> bool:
        times = min(left[x] // k for x, k in Counter(lengths).items())
        if times:
            for x in lengths:
                left[x] -= times
            out.append((lengths, int(times)))
        return bool(times)

    def pair(total: int) -> list[tuple[int, int]]:
        """Two available lengths with this sum, the most even pair last."""
        a = np.arange(1, total // 2 + 1)
        return [(int(total - x), int(x)) for x in a[(left[a] > 0) & (left[total - a] > 0)]]

    for length in range(size, 0, -1):
        gap = size - length
        if left[length] and not gap:
            take((length,))
        if left[length] and gap:
            take((length, gap))
        for two in pair(gap) if left[length] else ():
            take((length, *two))
        for x in range(gap - 2, 0, -1):
            if not left[length]:
                break
            for two in pair(gap - x) if left[x] else ():
                take((length, x, *two))
    # Best fit, longest first: sequences with the same contents are one entry.
    room: dict[int, list] = defaultdict(list)
    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            fit = min((r for r, groups in room.items() if r >= length and groups), default=None)
            lengths, times = room[fit].pop() if fit is not None else ((), n)
            used = min(n, times)
            if times > used:
                room[fit].append((lengths, times - used))
            room[(size if fit is None else fit) - length].append(((*lengths, length), used))
            n -= used
    return out + [group for groups in room.values() for group in groups]


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Columns doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with
    ``keep_ids`` the token ids. Sequences have no gaps before their end."""
    pieces = cut(docs, tokenizer, size, keep_ids)
    spark = pieces.sparkSession
    per_task = common.stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, used, sequence = [], Counter(), 0
    for lengths, times in plan(counts, size):
        for k, length in enumerate(lengths):
            places.append((length, used[length], used[length] + times, sequence - used[length], sum(lengths[:k])))
            used[length] += times
        sequence += times
    places = spark.createDataFrame(places, "length bigint, low bigint, high bigint, shift bigint, offset bigint")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranked = (pieces.join(per_task.select("length", "task", F.coalesce(earlier, F.lit(0)).alias("earlier")), ["length", "task"])
                    .withColumn("rank", F.col("rank") + F.col("earlier")))
    # The plan has some thousand rows at any input size.
    return (ranked.join(F.broadcast(places), "length").where("rank >= low AND rank < high")
                  .select("doc_id", "piece", "start", "length", "ids_crc32",
                          (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset", *(["ids"] if keep_ids else [])))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(common.documents(spark, data_dir), default_tokenizer())
