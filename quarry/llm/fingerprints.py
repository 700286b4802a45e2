"""Document fingerprints from the terms in a band of document frequency (I-Match).

Very common terms say nothing about a text and very rare ones change with a typo, so
a fingerprint keeps the terms between. Each of many random subsets of that lexicon
gives one hash, of the text's distinct terms in the subset in sorted order. A small
edit leaves the hashes of the subsets that it doesn't touch. Subsets come in densities
halving from all terms down, so that texts of any length have subsets holding a
few of their terms.

Document frequencies are counted over all documents, per bucket of hashed terms,
which bounds what goes to the executors.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling

BUCKETS = 1 << 20
CHUNK = 1 << 12
DENSITIES = 14
SUBSETS = 16
SALTS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, SUBSETS, dtype=np.uint64)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text in sorted order, and where each text's begin."""
    words, first = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    return words[new], np.searchsorted(owner[new], np.arange(len(offsets)))


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """How many documents hold a term of each bucket, and how many documents there are."""
    def count(batches):
        totals, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for _, _, data, offsets in rolling.pieces(batch.column("text")):
                totals += np.bincount((_terms(data, offsets)[0] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        chunks = totals.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *range(len(chunks))], pa.int32()),
             pa.array([np.array([rows]).tobytes(), *(c.astype("<u4").tobytes() for c in chunks)], pa.binary())],
            names=["chunk", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
                new = np.frombuffer(counts.as_buffer(), np.int64 if chunk < 0 else "<u4").astype(np.int64)
                totals[chunk] = totals.get(chunk, 0) + new
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()),
                                          pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                         names=["chunk", "counts"])

    schema = "chunk int, counts binary"
    rows = common.map_arrow(common.map_arrow(docs.select("text"), count, schema).repartition("chunk"), add, schema).toArrow()
    out, total = np.zeros((BUCKETS // CHUNK, CHUNK), np.int64), 0
    for chunk, counts in zip(rows.column("chunk").to_pylist(), rows.column("counts")):
        values = np.frombuffer(counts.as_buffer(), np.int64)
        if chunk < 0:
            total += int(values[0])
        else:
            out[chunk] += values
    return out.reshape(-1), total


def lexicon(frequencies: np.ndarray, total: int, least: int = 2, most: float = 0.1) -> np.ndarray:
    """Buckets whose terms are in at least ``least`` documents and at most the share ``most`` of them."""
    return (frequencies >= least) & (frequencies <= max(least, most * total))


class Fingerprinter:
    """Fingerprints of many texts by one lexicon."""

    def __init__(self, band: np.ndarray):
        self.band = band

    def hashes(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One row per text: 16-bit hashes of its terms in each subset, 0 for none."""
        terms, first = _terms(data, offsets)
        kept = self.band[(terms % np.uint64(BUCKETS)).astype(np.int64)]
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        kept |= np.bincount(owner[kept], minlength=len(offsets) - 1)[owner] == 0  # nothing in the band: all terms
        owner = owner[kept]
        terms = terms[kept]
        out = np.zeros((len(offsets) - 1, DENSITIES, SUBSETS), np.uint64)
        for subset in range(SUBSETS):
            drawn = rolling.mix(terms + SALTS[subset])
            # A term is in the subsets of all densities up to its number of leading zero bits.
            depth = np.minimum(53 - np.frexp((drawn >> np.uint64(11)).astype(np.float64))[1], DENSITIES - 1)
            # Sums of 32-bit hashes of a few million terms are exact in doubles.
            sums = np.bincount(owner * DENSITIES + depth, (rolling.mix(drawn ^ terms) >> np.uint64(32)).astype(np.float64),
                               len(out) * DENSITIES).reshape(-1, DENSITIES)
            out[:, :, subset] = np.cumsum(sums[:, ::-1], axis=1)[:, ::-1].astype(np.uint64)
        return np.where(out == 0, 0, rolling.mix(out) % np.uint64(65535) + np.uint64(1)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Likeness of fingerprints, row by row, from 0 to 1.

    Of the subsets where either text has terms, the share with equal hashes, in the two
    sparsest densities where at least half of the subsets have terms. Two texts without
    any word are alike, a text with words and one without are not."""
    filled = (a > 0) | (b > 0)
    n = filled.sum(2)
    dense = np.maximum((n >= SUBSETS / 2).sum(1) - 1, 0)
    rows = np.arange(len(a))
    above = np.maximum(dense - 1, 0)
    equal = ((a == b) & filled).sum(2)
    used = n[rows, dense] + n[rows, above]
    return np.where(used, (equal[rows, dense] + equal[rows, above]) / np.maximum(used, 1), 1.0)


def _text(hashes: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in hashes]


def fingerprint(docs: DataFrame, band: np.ndarray) -> DataFrame:
    """(doc_id, fingerprint) of every row; equal texts have equal fingerprints."""
    shared = docs.sparkSession.sparkContext.broadcast(band)

    def run(batch: pa.RecordBatch) -> dict:
        maker, out = Fingerprinter(shared.value), []
        for _, _, data, offsets in rolling.pieces(batch.column("text")):
            out += _text(maker.hashes(data, offsets))
        return {"doc_id": batch.column("doc_id"), "fingerprint": out}

    return common.map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, fingerprint string")


def in_order(docs: DataFrame) -> DataFrame:
    """(bucket, extra, doc_id, text): the rows by descending doc_id, dealt to contiguous
    buckets. The first row of the following bucket comes once more at the end of each,
    marked extra, and the very first one after the very last. A null id is the smallest."""
    from pyspark.ml.feature import Bucketizer

    spark = docs.sparkSession
    keyed = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"),
                        F.coalesce("doc_id", F.lit(-(1 << 63))).cast("double").alias("place"))
    n = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = sorted(set(keyed.approxQuantile("place", [k / n for k in range(1, n)], 0.2 / n))) or [0.0]
    dealt = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="place", outputCol="bucket").transform(keyed)
    firsts = {r.bucket: r.key for r in dealt.groupBy("bucket").agg(F.max("key").alias("key")).collect()}
    order = sorted(firsts, reverse=True)
    follows = [(firsts[b], before) for before, b in zip(order, order[1:] + order[:1])]
    # One row for each bucket.
    follows = F.broadcast(spark.createDataFrame(follows, "key bigint, follows double"))
    copies = F.array(F.struct("bucket", F.lit(False).alias("extra")),
                     F.struct(F.col("follows").alias("bucket"), F.lit(True).alias("extra")))
    return (dealt.join(follows, "key", "left").withColumn("copy", F.explode(copies)).where("copy.bucket IS NOT NULL")
                 .select("copy.bucket", "copy.extra", "key", "doc_id", "text")
                 .repartitionByRange(n, "bucket")
                 .sortWithinPartitions("bucket", "extra", F.desc("key"), F.xxhash64("text")).drop("key"))


def compare_edited(docs: DataFrame, band: np.ndarray) -> DataFrame:
    """Fingerprint of every text and of an edited text, whose last third is replaced by the
    beginning of the next document, with the likeness of both and of the next document."""
    shared = docs.sparkSession.sparkContext.broadcast(band)
    target = common.arrow_schema("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                 "edited_fingerprint string, near_edited double, near_next double")

    def run(batches):
        maker = Fingerprinter(shared.value)

        def hashes(texts: list[str]) -> np.ndarray:
            parts = [maker.hashes(data, offsets) for _, _, data, offsets in rolling.pieces(pa.array(texts, pa.large_string()))]
            return np.concatenate(parts)

        held: tuple | None = None
        for batch in batches:
            for row, end, _, _ in rolling.pieces(batch.column("text")):
                part = batch.slice(row, end - row)
                buckets, extra, ids = (part.column(c).to_pylist() for c in ("bucket", "extra", "doc_id"))
                texts = [t or "" for t in part.column("text").to_pylist()]
                own = hashes(texts)
                if held:
                    buckets, extra, ids, texts = ([h, *c] for h, c in zip(held, (buckets, extra, ids, texts)))
                    own = np.concatenate([held[4], own])
                held = buckets[-1], extra[-1], ids[-1], texts[-1], own[-1:]
                used = [k for k in range(len(ids) - 1) if not extra[k]]
                if not used:
                    continue
                edited = [texts[k][:len(texts[k]) - len(texts[k]) // 3] + texts[k + 1][:len(texts[k]) // 3] for k in used]
                changed, following = hashes(edited), own[np.array(used) + 1]
                mine = own[used]
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[k] for k in used], pa.int64()), pa.array([len(texts[k]) for k in used], pa.int64()),
                    pa.array([hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited]),
                    pa.array(_text(mine)), pa.array(_text(changed)),
                    pa.array(likeness(mine, changed)), pa.array(likeness(mine, following))], schema=target)

    return common.map_arrow(in_order(docs), run, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                          "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    docs = common.documents(spark, data_dir)
    return compare_edited(docs, lexicon(*document_frequencies(docs)))
