"""Long passages that occur more than once, byte for byte, removed wherever they stand.

Every string of the given length is a suffix cut off at that depth. Equal ones are found
by sorting from the most significant digit down, and after each digit only strings that
are still in company go on:

1. the smallest hash among the half-length substrings. Neighbouring strings mostly
   share it, so that a whole run of them is one row;
2. the run's content: copies of a run are settled without looking at its strings;
3. the string itself, where runs share a digit but not their whole content, as at the
   ends of a repeated passage.

Each digit is counted per task before it is shuffled, so a passage that a third of all
documents share costs no more than any other text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling

LENGTH = 400


def _runs(data: np.ndarray, offsets: np.ndarray, length: int):
    """Runs of neighbouring strings of one text with the same smallest substring, the first
    one where several are equal: (its hash, hash of the run's bytes, first string, number of strings)."""
    part = length // 2
    strings = len(data) - length + 1
    if strings < 1:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = rolling.prefix_sums(data)
    at = np.arange(len(data) - part + 1)
    hashes = rolling.span_hashes(sums, at, at + part)
    width = length - part + 1
    # The upper half of a hash decides, then the position, which the lower half gives way to.
    placed = hashes & ~np.uint64(0xFFFFFFFF) | at.astype(np.uint64)
    padded = np.append(placed, np.full(-len(placed) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:strings], ahead[width - 1:width - 1 + strings])
    within = np.zeros(strings, bool)
    new = np.ones(strings, bool)
    new[1:] = least[1:] != least[:-1]
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - begin >= length:
            within[begin:end - length + 1] = True
            new[begin] = True
            if end - length + 1 < strings:
                new[end - length + 1] = True
    start = np.flatnonzero(new)
    end = np.append(start[1:], strings)
    inside = within[start]
    start, end = start[inside], end[inside]
    digit = hashes[(least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
    return digit, rolling.span_hashes(sums, start, end - 1 + length), start, end - start


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The values of a key that more than one row has."""
    return common.stored(rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").drop("n"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, content, spans): per text the byte ranges, possibly overlapping, that are covered
    by strings of ``length`` bytes which also start somewhere else."""
    def runs(batch: pa.RecordBatch) -> dict:
        parts, rows = [], []
        for row, _, data, offsets in rolling.pieces(batch.column("text")):
            found = _runs(data, offsets, length)
            owner = np.searchsorted(offsets, found[2], "right") - 1
            parts.append((*found[:2], found[2] - offsets[owner], found[3]))
            rows.append(row + owner)
        digit, run, start, strings = map(np.concatenate, zip(*parts))
        rows = pa.array(np.concatenate(rows))
        return {"id": batch.column("id").take(rows), "content": batch.column("content").take(rows), "digit": digit.view(np.int64),
                "run": run.view(np.int64), "start": start, "strings": strings}

    rows = common.stored(common.map_batches(docs.select("id", "content", "text"), runs,
                                            "id bigint, content bigint, digit bigint, run bigint, start int, strings int"))
    rows = common.stored(rows.join(_repeated(rows, "digit"), "digit"))
    whole = _repeated(rows, "run").withColumn("whole", F.lit(True))
    rows = common.stored(rows.join(whole, "run", "left"))
    single = rows.where("whole IS NULL")
    # A string of a single run can also stand in a run that has copies: one of those stands for all.
    settled = (rows.where("whole").join(single.select("digit").distinct(), "digit", "left_semi")
                   .groupBy("run").agg(F.min(F.struct("id", "content", "start", "strings")).alias("one")).select("one.*"))
    edges = common.stored(single.select("id", "content", "start", "strings").unionByName(settled).groupBy("id", "content")
                                .agg(F.collect_list(F.struct("start", "strings")).alias("runs")))

    def strings(batch: pa.RecordBatch) -> dict:
        parts, rows = [], []
        runs = batch.column("runs")
        flat, bounds = runs.flatten(), np.concatenate([[0], np.cumsum(runs.value_lengths().to_numpy())])
        first, count = (flat.field(k).to_numpy().astype(np.int64) for k in (0, 1))
        for row, end, data, offsets in rolling.pieces(batch.column("text")):
            sums = rolling.prefix_sums(data)
            mine = slice(bounds[row], bounds[end])
            owner = np.repeat(np.arange(row, end), np.diff(bounds[row:end + 1]))
            begin = np.concatenate([[0], np.cumsum(count[mine])])
            at = np.repeat(first[mine] - begin[:-1], count[mine]) + np.arange(begin[-1])
            owner = np.repeat(owner, count[mine])
            parts.append((rolling.span_hashes(sums, at + offsets[owner - row], at + offsets[owner - row] + length), at))
            rows.append(owner)
        string, start = map(np.concatenate, zip(*parts))
        rows = pa.array(np.concatenate(rows))
        return {"id": batch.column("id").take(rows), "content": batch.column("content").take(rows),
                "string": string.view(np.int64), "start": start}

    # One text for each key: repeated rows have settled each other in full runs.
    texts = common.marked(docs, edges).where("maybe").select("id", "content", "text").join(edges, ["id", "content"])
    rest = common.map_batches(texts, strings, "id bigint, content bigint, string bigint, start int")
    rest = rest.join(_repeated(rest, "string"), "string")
    spans = (rows.where("whole").select("id", "content", "start", (F.col("start") + F.col("strings") - 1 + length).alias("end"))
                 .unionByName(rest.select("id", "content", "start", (F.col("start") + length).alias("end"))))
    return common.stored(spans.groupBy("id", "content").agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_text: bool = True) -> DataFrame:
    """Each row's text without the bytes that repeated strings cover: doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256, and with ``keep_text`` the kept bytes.

    Texts are compared as UTF-8; a cut can fall inside a character, so what is kept is binary.
    A null text is empty. A repeated row is a document of its own, hence a repeat."""
    keyed = common.keyed(docs)
    spans = repeated_spans(keyed, length)
    parted = common.marked(keyed, spans)
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + (", kept binary" if keep_text else "")

    def cut(batch: pa.RecordBatch) -> dict:
        out = {name: [] for name in ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")}
        ranges = batch.column("spans")
        for text, own in zip(batch.column("text").cast(pa.binary()), ranges):
            text = text.as_py()
            kept, free, removed, n = [], 0, 0, 0
            if own.is_valid:
                start, end = (own.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(start, kind="stable")
                start, reach = start[order], np.maximum.accumulate(end[order])
                new = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                for a, b in zip(start[new].tolist(), reach[np.append(new[1:], len(start)) - 1].tolist()):
                    kept.append(text[free:a])
                    removed, n, free = removed + b - a, n + 1, b
            kept = b"".join([*kept, text[free:]])
            for name, value in zip(out, (len(text), removed, n, hashlib.sha256(kept).hexdigest(), kept if keep_text else None)):
                out[name].append(value)
        return {"doc_id": batch.column("doc_id"), **out}

    none = F.lit(None).cast(spans.schema["spans"].dataType)
    touched = parted.where("maybe").join(spans, ["id", "content"], "left").select("doc_id", "text", "spans")
    others = parted.where("NOT maybe").select("doc_id", "text", none.alias("spans"))
    return common.map_batches(touched, cut, schema).unionByName(common.map_batches(others, cut, schema))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    return remove_repeats(common.documents(spark, data_dir), keep_text=False)
