"""Benchmark passages in training documents.

All items of a block of the benchmark make one suffix automaton over words. A
document streams through it once, keeping the longest match that ends at each word;
wherever that match reaches the window length, the window's words are hit. Only
stretches whose neighbouring word pairs all occur in some item enter the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm import common, rolling
from quarry.sources.tables import read_table

WINDOW_WORDS = 13
BLOCK_BYTES = 8 << 20
COLUMNS = "row bigint, doc_id bigint, n_words bigint, spans array<struct<start: bigint, end: bigint>>, items array<string>"


class Automaton:
    """Suffix automaton of several word sequences, with the items each window belongs to."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words.tolist():
                last = self._extend(last, word)
        self.owners: dict[int, set] = {}   # state of a full window -> items
        self.short: dict[int, set] = {}    # state of a whole shorter item -> items
        self.least = min((min(window, len(words)) for _, words in items if len(words)), default=0)
        for item, words in items:
            state = matched = 0
            for word in words.tolist():
                state, matched = self.step(state, matched, word)
                if matched == window:
                    self.owners.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                self.short.setdefault(state, set()).add(item)
        # Nearest state towards the root, itself included, that is a whole short item.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__) if self.short else ():
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]
        every = [words for _, words in items]
        self.words = np.unique(np.concatenate(every)) if every else np.zeros(0, np.uint64)
        pairs = [_pairs(words) for words in every]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.uint64)

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the string of state ``last``; returns the state of the longer string."""
        if (old := self.next[last].get(word)) is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        return new

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter strings of state ``old`` a state of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = copy
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """Longest match, up to the window length, after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        if word not in self.next[state]:
            return 0, 0
        state, matched = self.next[state][word], min(matched + 1, self.window)
        while self.length[self.link[state]] >= matched:
            state = self.link[state]
        return state, matched

    def scan(self, words: np.ndarray) -> tuple[list[tuple[int, int]], set]:
        """Maximal runs of hit words, and the items with windows there."""
        spans: list[list[int]] = []
        items: set = set()
        for start, end in self._stretches(words):
            state = matched = 0
            for at, word in enumerate(words[start:end].tolist(), start + 1):
                state, matched = self.step(state, matched, word)
                hit = 0
                if matched == self.window:
                    items |= self.owners[state]
                    hit = self.window
                whole = self.nearest[state]
                while whole > 0:
                    if self.length[whole] <= matched:
                        items |= self.short[whole]
                        hit = max(hit, self.length[whole])
                    whole = self.nearest[self.link[whole]]
                if hit:
                    begin = at - hit
                    while spans and spans[-1][1] >= begin:
                        begin = min(begin, spans.pop()[0])
                    spans.append([begin, at])
        return [tuple(s) for s in spans], items

    def _stretches(self, words: np.ndarray) -> list[tuple[int, int]]:
        """Runs of known words joined by known pairs, as long as the shortest window at least."""
        if not len(words) or not self.least:
            return []
        known = _among(words, self.words)
        joined = known[1:] & known[:-1]
        at = np.flatnonzero(joined)
        joined[at] = _among(rolling.mix(words[at] * np.uint64(3) + words[at + 1]), self.pairs)
        begins = np.flatnonzero(known & ~np.append(False, joined))
        ends = np.flatnonzero(known & ~np.append(joined, False)) + 1
        enough = ends - begins >= self.least
        return list(zip(begins[enough].tolist(), ends[enough].tolist()))


def _pairs(words: np.ndarray) -> np.ndarray:
    return rolling.mix(words[:-1] * np.uint64(3) + words[1:])


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _words(column: pa.Array):
    """(row, hashes of its words) for every text."""
    for row, _, data, offsets in rolling.pieces(column):
        hashes, first = rolling.words(rolling.LOWER[data], offsets, rolling.ALPHANUMERIC)
        for k in range(len(offsets) - 1):
            yield row + k, hashes[first[k]:first[k + 1]]


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Benchmark windows in each document: doc_id, n_words, spans (runs of hit words, end
    exclusive) and items (sorted ids of the items found).

    The benchmark goes to the executors in blocks of about ``block_bytes`` of text, one
    pass over the documents for each, so no broadcast grows with it. Null and wordless
    texts have no words and no hits; an item without an id hits words but isn't listed."""
    spark = docs.sparkSession
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), "text")
    sized = items.withColumn("bucket", F.pmod(F.xxhash64("item_id", "text"), F.lit(4096)))
    blocks = (sized.groupBy("bucket").agg(F.sum(F.octet_length("text")).alias("bytes"))
                   .withColumn("block", F.floor(F.sum("bytes").over(Window.orderBy("bucket")) / block_bytes))
                   .collect())
    # Rows keep their number from scan to scan, which tells repeated rows apart.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")

    def scan(buckets: list[int]) -> DataFrame:
        table = sized.where(F.col("bucket").isin(buckets)).select("item_id", "text").toArrow()
        ids = table.column("item_id").to_pylist()
        shared = spark.sparkContext.broadcast([(ids[k], words) for k, words in _words(table.column("text"))])
        built: list[Automaton] = []

        def hits(batch: pa.RecordBatch) -> dict:
            if not built:
                built.append(Automaton(shared.value, window))
            found = [(len(words), *built[0].scan(words)) for _, words in _words(batch.column("text"))]
            return {"row": batch.column("row"), "doc_id": batch.column("doc_id"), "n_words": [f[0] for f in found],
                    "spans": pa.array([[{"start": a, "end": b} for a, b in f[1]] for f in found],
                                      pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    "items": pa.array([sorted(f[2] - {None}) for f in found], pa.list_(pa.string()))}

        return common.map_batches(rows, hits, COLUMNS)

    by_block: dict[int, list[int]] = {}
    for r in blocks:
        by_block.setdefault(r.block, []).append(r.bucket)
    scans = [scan(buckets) for buckets in by_block.values()] or [scan([])]
    found = scans[0]
    if len(scans) > 1:
        for more in scans[1:]:
            found = found.unionByName(more)
        found = found.groupBy("row", "doc_id", "n_words").agg(
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        merged = F.aggregate("spans", F.filter("spans", lambda s: F.lit(False)), lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))))).otherwise(F.concat(done, F.array(s))))
        found = found.withColumn("spans", merged)
    return found.drop("row")


def judge(found: DataFrame) -> DataFrame:
    """Add n_hit, and contaminated: at least a twentieth of the words are hit."""
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return (found.withColumn("n_hit", n_hit)
                 .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark hits of every document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated, spans."""
    found = find_passages(common.documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return judge(found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
