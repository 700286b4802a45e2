"""Toxic documents by sparse logistic regression.

Features are the words of a text, neighbouring pairs and pairs with one word
between, each hashed to a bucket and counted once per text. Training is
follow-the-regularised-leader with a learning rate per coordinate; its L1 term
leaves most weights at exactly zero, so the model that goes to the executors is
a short list of buckets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling
from quarry.sources.tables import read_table

BUCKETS = 1 << 20
SAMPLE_ROWS = 12000


def _features(data: np.ndarray, offsets: np.ndarray):
    """(bucket, text number) of every word, pair and skip pair."""
    words, first = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    yield (words % np.uint64(BUCKETS)).astype(np.int64), owner
    for gap in (1, 2):
        same = owner[gap:] == owner[:-gap]
        pairs = rolling.mix(words[:-gap][same] * np.uint64(2 * gap + 1) + words[gap:][same])
        yield (pairs % np.uint64(BUCKETS)).astype(np.int64), owner[gap:][same]


def _distinct(batch: pa.RecordBatch) -> dict:
    packed = []
    for _, _, data, offsets in rolling.pieces(batch.column("text")):
        ids, owners = map(np.concatenate, zip(*_features(data, offsets)))
        keys = np.unique(owners * BUCKETS + ids)
        ends = np.searchsorted(keys, np.arange(len(offsets)) * BUCKETS)
        keys = (keys % BUCKETS).astype("<u4")
        packed += [keys[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
    return {"features": packed, "label": batch.column("label")}


def train(sample: DataFrame, epochs: int = 8, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0,
          l2: float = 0.1, least_texts: int = 5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit on (text, label) rows; returns the weight of each bucket and the bias.

    A feature of fewer than ``least_texts`` texts of the sample gets no weight: it
    could only memorise them."""
    rows = common.map_batches(sample, _distinct, "features binary, label int").toArrow()
    labels = rows.column("label").to_numpy()
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    texts = [np.frombuffer(v.as_buffer(), "<u4") for v in rows.column("features")]
    seen = np.zeros(BUCKETS, np.int64)
    for ids in texts:
        seen[ids] += 1
    texts = [ids[seen[ids] >= least_texts] for ids in texts]
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)
    random = np.random.Generator(np.random.PCG64(seed))

    def weights(z, n):
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    for _ in range(epochs if 0 < labels.sum() < len(labels) else 0):
        for i in random.permutation(len(texts)):
            ids = texts[i]
            zi, ni = z[ids], n[ids]
            w = weights(zi, ni)
            g = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -50, 50))) - labels[i]
            z[ids] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / alpha * w
            n[ids] = ni + g * g
            bias -= 0.01 * g
    return weights(z, n).astype(np.float32), bias


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """(doc_id, score): the probability that each text is toxic. A null or wordless
    text has the score of the bias alone."""
    shared = docs.sparkSession.sparkContext.broadcast((np.flatnonzero(weights), weights[weights != 0]))

    def probabilities(batch: pa.RecordBatch) -> dict:
        table = np.zeros(BUCKETS, np.float32)
        table[shared.value[0]] = shared.value[1]
        used = table != 0
        logits = np.zeros(batch.num_rows)
        for row, end, data, offsets in rolling.pieces(batch.column("text")):
            keys = np.unique(np.concatenate([owner[used[ids]] * BUCKETS + ids[used[ids]]
                                             for ids, owner in _features(data, offsets)]))
            logits[row:end] = np.bincount(keys // BUCKETS, table[keys % BUCKETS], end - row)
        return {"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(logits + bias, -50, 50)))}

    return common.map_batches(docs.select("doc_id", "text"), probabilities, "doc_id bigint, score double")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 if score >= 0.7)."""
    docs = common.documents(spark, data_dir)
    sample = common.labelled_sample(docs, read_table(spark, data_dir, "labels"), "toxic",
                                    ~common.held_out(3, 1), SAMPLE_ROWS)
    return score(docs, *train(sample)).select(
        "doc_id", common.held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
