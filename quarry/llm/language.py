"""Language of a text, word by word.

A word that the training texts hold is scored by its log frequency in each
language. Any other word backs off to its character n-grams, the longest size of
which at least one is known, down to single characters. The text's language has
the largest sum over its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling

GRAM_SIZES = (5, 4, 3, 2, 1)
GRAM_BUCKETS = 1 << 17
WORDS_PER_LANGUAGE = 20_000
SAMPLE_PER_LANGUAGE = 1_500


def training_sample(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """(text, lang): about ``per_language`` texts of each language outside the held-out
    quarter, picked by a hash of their id; all of a language that has fewer."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~common.held_out(4, 2))
    sizes = usable.groupBy("lang").count()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.lit(1_000_000.0) * per_language / F.col("count")
    return usable.join(F.broadcast(sizes), "lang").where(share).select("text", "lang")


def _gram_buckets(data, sums, starts, ends, size):
    """Bucket of every n-gram inside the given words, and each n-gram's word."""
    n = np.maximum(ends - starts - size + 1, 0)
    begin = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(starts - begin[:-1], n) + np.arange(begin[-1])
    grams = rolling.span_hashes(sums, at, at + size) + np.uint64(size)
    return (grams % np.uint64(GRAM_BUCKETS)).astype(np.int64), np.repeat(np.arange(len(starts)), n)


def _counts(batch: pa.RecordBatch) -> dict:
    """Counts of words (size 0) and n-grams of one batch, by language."""
    langs = np.array(batch.column("lang").to_pylist(), object)
    out = {"lang": [], "size": [], "feature": [], "n": []}

    def add(lang, size, features):
        ids, n = np.unique(features, return_counts=True)
        out["lang"].append(np.full(len(ids), lang, object))
        out["size"].append(np.full(len(ids), size, np.int32))
        out["feature"].append(ids.astype(np.uint64).view(np.int64))
        out["n"].append(n)

    for row, end, data, offsets in rolling.pieces(batch.column("text")):
        data = rolling.LOWER[data]
        sums = rolling.prefix_sums(data)
        starts, ends, first = rolling.word_spans(data, offsets, LETTERS)
        own = np.repeat(langs[row:end], np.diff(first))
        words = rolling.span_hashes(sums, starts, ends)
        for lang in set(langs[row:end]):
            mine = own == lang
            add(lang, 0, words[mine])
            for size in GRAM_SIZES:
                add(lang, size, _gram_buckets(data, sums, starts[mine], ends[mine], size)[0])
    return {k: np.concatenate(v) if v else [] for k, v in out.items()}


LETTERS = rolling.ALPHANUMERIC.copy()
LETTERS[0x30:0x3A] = False


class Model:
    """Log frequencies per language: of the kept words, by sorted hash, and of n-gram buckets by size."""

    def __init__(self, langs: list[str], words: np.ndarray, word_logs: np.ndarray, gram_logs: dict[int, np.ndarray]):
        self.langs, self.words, self.word_logs, self.gram_logs = langs, words, word_logs, gram_logs

    def word_scores(self, data, sums, starts, ends) -> np.ndarray:
        """Log frequency in each language of each given word, by backing off where it is unknown."""
        hashes = rolling.span_hashes(sums, starts, ends)
        at = np.minimum(np.searchsorted(self.words, hashes), max(0, len(self.words) - 1))
        known = self.words[at] == hashes if len(self.words) else np.zeros(len(hashes), bool)
        out = np.zeros((len(hashes), len(self.langs)), np.float32)
        out[known] = self.word_logs[at[known]]
        left = np.flatnonzero(~known)
        for size in GRAM_SIZES:
            if not len(left):
                break
            ids, owner = _gram_buckets(data, sums, starts[left], ends[left], size)
            logs = self.gram_logs[size]
            seen = ~np.isnan(logs[ids, 0])
            n = np.bincount(owner[seen], minlength=len(left))
            for k in range(len(self.langs)):
                out[left, k] = np.bincount(owner[seen], logs[ids[seen], k], len(left)) / np.maximum(n, 1)
            left = left[n == 0]
        return out


def train(sample: DataFrame) -> Model:
    """Count the words and n-grams of (text, lang) rows; keeps the commonest words of each language."""
    from pyspark.sql import Window

    counts = common.stored(common.map_batches(sample, _counts, "lang string, size int, feature bigint, n bigint")
                           .groupBy("lang", "size", "feature").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "feature"))
    words = counts.where("size = 0 and n > 1").withColumn("rank", rank).where(F.col("rank") <= WORDS_PER_LANGUAGE)
    rows = words.drop("rank").unionByName(counts.where("size > 0")).toArrow()
    langs = sorted(set(rows.column("lang").to_pylist()))
    lang = np.searchsorted(np.array(langs, str), np.array(rows.column("lang").to_pylist(), str)) if langs else np.zeros(0, int)
    size, feature, n = (rows.column(c).to_numpy() for c in ("size", "feature", "n"))

    def logs(rows_of: np.ndarray, index: np.ndarray, width: int) -> np.ndarray:
        table = np.zeros((width, len(langs)))
        np.add.at(table, (index, lang[rows_of]), n[rows_of])
        out = np.log((table + 0.1) / (table.sum(0) + 0.1 * max(1, width))).astype(np.float32)
        out[table.sum(1) == 0] = np.nan
        return out

    w = np.flatnonzero(size == 0)
    known, index = np.unique(feature[w].view(np.uint64), return_inverse=True)
    grams = {s: logs(np.flatnonzero(size == s), feature[size == s], GRAM_BUCKETS) for s in GRAM_SIZES}
    return Model(langs, known, logs(w, index, len(known)), grams)


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, lang_pred, score). ``und`` with score 0 for a text that is null or has no
    letter, and for every text if the model knows no language. The score is the winner's
    share of the likelihood per word."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def languages(batch: pa.RecordBatch) -> dict:
        model = shared.value
        names, scores = [], []
        for row, end, data, offsets in rolling.pieces(batch.column("text")):
            data = rolling.LOWER[data]
            sums = rolling.prefix_sums(data)
            starts, ends, first = rolling.word_spans(data, offsets, LETTERS)
            _, one, inverse = np.unique(rolling.span_hashes(sums, starts, ends), return_index=True, return_inverse=True)
            logs = np.zeros((len(starts) + 1, len(model.langs)))
            if model.langs:
                np.cumsum(model.word_scores(data, sums, starts[one], ends[one])[inverse], axis=0, out=logs[1:])
            total = np.diff(logs[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
            plain = np.add.reduceat(np.append((data >= 0x61) & (data <= 0x7A), False), offsets[:-1]) * (np.diff(offsets) > 0)
            for k in range(end - row):
                letters = plain[k] or (first[k + 1] > first[k] and any(
                    c.isalpha() for c in data[offsets[k]:offsets[k + 1]].tobytes().decode("utf-8", "replace")))
                if not letters or not model.langs:
                    names.append("und"), scores.append(0.0)
                    continue
                best = int(total[k].argmax())
                names.append(model.langs[best])
                scores.append(float(1 / np.exp(total[k] - total[k, best]).sum()))
        return {"doc_id": batch.column("doc_id"), "lang_pred": names, "score": scores}

    return common.map_batches(docs.select("doc_id", "text"), languages, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score."""
    docs = common.documents(spark, data_dir)
    return predict(docs, train(training_sample(docs))).select(
        "doc_id", common.held_out(4, 2).alias("held_out"), "lang_pred", "score")
