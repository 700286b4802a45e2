"""Document quality from subword embeddings.

A text is the average of learned vectors of its words, neighbouring word pairs
and character n-grams, each hashed to a row of one table; a softmax over the
average gives the class. The vectors and the output layer are trained together by
stochastic gradient descent on a bounded sample. Because the output layer is
linear in the average, scoring needs one number per table row, so what the
executors get is a fixed-size array whatever the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling
from quarry.sources.tables import read_table

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4)
SAMPLE_ROWS = 4000


def _features(data: np.ndarray, offsets: np.ndarray):
    """Pairs of (bucket of each feature, where each text's features begin).

    A pair of equal neighbouring words has the same bucket whatever the word,
    so that stuttering texts look alike."""
    sums = rolling.prefix_sums(data)
    starts, ends, first = rolling.word_spans(data, offsets, rolling.NOT_SPACE)
    words = rolling.span_hashes(sums, starts, ends)
    yield (words % np.uint64(BUCKETS)).astype(np.int64), first
    pairs = rolling.mix((words[1:] ^ words[:-1]) + np.uint64(7))
    inside = np.ones(len(pairs), bool)
    cuts = first[(first > 0) & (first < len(words))] - 1
    inside[cuts] = False
    begin = np.concatenate([[0], np.cumsum(inside)])
    yield (pairs[inside] % np.uint64(BUCKETS)).astype(np.int64), begin[np.minimum(first, len(pairs))]
    space = np.concatenate([[0], np.cumsum(~rolling.NOT_SPACE[data])])
    for size in GRAM_SIZES:
        at = np.arange(max(0, len(data) - size + 1))
        owner_end = np.repeat(offsets[1:], np.diff(offsets))[:len(at)]
        at = at[(at + size <= owner_end) & (space[at + size - 1] == space[at + 1])]
        grams = rolling.span_hashes(sums, at, at + size) + np.uint64(size)
        yield (grams % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, offsets)


def _counted(batch: pa.RecordBatch) -> dict:
    """Each text's distinct buckets with their counts, packed as bytes."""
    packed = []
    for _, _, data, offsets in rolling.pieces(batch.column("text")):
        parts = list(_features(data, offsets))
        for k in range(len(offsets) - 1):
            ids = np.concatenate([ids[first[k]:first[k + 1]] for ids, first in parts])
            ids, counts = np.unique(ids, return_counts=True)
            packed.append(ids.astype("<u4").tobytes() + counts.astype("<u4").tobytes())
    return {"features": packed, "label": batch.column("label")}


def train(sample: DataFrame, dimensions: int = 8, epochs: int = 4, rate: float = 0.5, seed: int = 1) -> tuple[np.ndarray, float]:
    """Fit on (text, label) rows; returns the weight of each bucket and the bias.

    Without any row of either class the weights are zero and the bias is the
    (smoothed) log-odds of the labels seen."""
    rows = common.map_batches(sample, _counted, "features binary, label int").toArrow()
    labels = rows.column("label").to_numpy()
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not 0 < labels.sum() < len(labels):
        return np.zeros(BUCKETS, np.float32), bias
    texts = []
    for value in rows.column("features"):
        pair = np.frombuffer(value.as_buffer(), "<u4").reshape(2, -1)
        texts.append((pair[0], pair[1]))   # views, so that the sample is held once
    random = np.random.Generator(np.random.PCG64(seed))
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    offset = np.array([0, bias], np.float32)
    steps, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            ids, counts = texts[i]
            share = (counts / max(1, counts.sum())).astype(np.float32)
            now = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[ids]
            z = mean @ output + offset
            error = np.exp(z - z.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= now * np.outer(mean, error)
            offset -= now * 0.1 * error
            vectors[ids] -= now * len(ids) ** 0.5 * np.outer(share, back)
    return vectors @ (output[:, 1] - output[:, 0]), float(offset[1] - offset[0])


def score(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Add ``score``, the probability of class 1, to every row. A null text is scored
    as an empty one, which has the score of the bias alone. A ``score`` column that
    the rows already have is replaced."""
    from pyspark.sql.types import DoubleType, StructField, StructType

    docs = docs.drop("score")
    names = docs.columns
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches):
        table = shared.value
        for batch in batches:
            logits = np.zeros(batch.num_rows)
            for row, end, data, offsets in rolling.pieces(batch.column(names.index("text"))):
                total, count = np.zeros(end - row), np.zeros(end - row)
                for ids, first in _features(data, offsets):
                    sums = np.concatenate([[0], np.cumsum(table[ids], dtype=np.float64)])
                    total += np.diff(sums[first])
                    count += np.diff(first)
                logits[row:end] = total / np.maximum(count, 1)
            p = 1 / (1 + np.exp(-np.clip(logits + bias, -50, 50)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=[*names, "score"])

    return common.map_arrow(docs, run, schema)


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float]:
    """Train on at most ``sample_rows`` labelled documents outside the held-out quarter."""
    return train(common.labelled_sample(docs, labels, "quality", ~common.held_out(4, 2), sample_rows))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 if score >= 0.7)."""
    docs = common.documents(spark, data_dir)
    model = fit(docs, read_table(spark, data_dir, "labels"))
    scored = score(docs.select("doc_id", "text"), *model)
    return scored.select("doc_id", common.held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
