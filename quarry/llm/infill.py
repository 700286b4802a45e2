"""Fill-in-the-middle samples: texts cut in three, with the middle moved to the end.

A model that reads the prefix and the suffix first learns to fill the gap. Where a text is cut,
and which form it takes, follows from a hash of its id. ``psm`` is <P>prefix<S>suffix<M>middle,
``spm`` is <S>suffix<P>prefix<M>middle, ``plain`` the text itself; a text that is empty or
holds a marker stays plain, so that every sample can be turned back.

Texts are moved a batch at a time. The cuts go into a difference array, whose running sum
tells for every byte how far it moves; one scatter then writes all samples, and the
same sum over a sample's parts gathers the text back. Bytes pass through in windows, so the
arrays stay small for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common, rolling

MARKERS = ("<P>", "<S>", "<M>")
PLAIN_PERCENT, SPM_PERCENT = 10, 20
WINDOW = 1 << 20
#: Which part of a text stands first, second and third in each form. Parts: 0 prefix, 1 middle, 2 suffix.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
PART_MARKERS = np.array([list(m.encode()) for m in ("<P>", "<M>", "<S>")], np.uint8)
SAMPLE = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def _draw(k: int) -> Column:
    """The k-th 32-bit number drawn for a document, from 1."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("bigint")


def plan_cuts(docs: DataFrame) -> DataFrame:
    """doc_id, text, n (code points), form, prefix_chars and middle_chars of every document. A null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), F.length(text).cast("bigint").alias("n"), *[_draw(k).alias(f"h{k}") for k in (1, 2, 3, 4)])
    marked = F.contains("text", F.lit(MARKERS[0])) | F.contains("text", F.lit(MARKERS[1])) | F.contains("text", F.lit(MARKERS[2]))
    form = (F.when((F.col("n") == 0) | marked | (F.col("h3") % 100 >= 100 - PLAIN_PERCENT), "plain")
             .when(F.col("h4") % 100 < SPM_PERCENT, "spm").otherwise("psm"))
    one, other = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    return drawn.withColumn("form", form).select(
        "doc_id", "text", "n", "form", F.when(F.col("form") != "plain", F.least(one, other)).alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.abs(one - other)).alias("middle_chars"))


def _byte_positions(data: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Where code points begin, given by their ascending numbers; the number after the last gives the end."""
    out = np.full(len(chars), len(data))
    done = row = 0
    for start in range(0, len(data), WINDOW):
        begins = np.flatnonzero((data[start:start + WINDOW] & 0xC0) != 0x80)
        end = int(np.searchsorted(chars, done + len(begins)))
        out[row:end] = begins[chars[row:end] - done] + start
        done, row = done + len(begins), end
    return out


def _moves(starts: np.ndarray, shifts: np.ndarray, total: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each window of byte positions, where they move: every position from a start on, up to the next
    start, moves by that start's shift."""
    steps = np.diff(shifts, prepend=0)
    carried = 0
    for at in range(0, total, WINDOW):
        size = min(WINDOW, total - at)
        begin, end = np.searchsorted(starts, [at, at + size])
        change = np.zeros(size, np.int64)
        np.add.at(change, starts[begin:end] - at, steps[begin:end])
        change[0] += carried
        moved = np.cumsum(change)
        carried = moved[-1]
        moved += np.arange(at, at + size)
        yield slice(at, at + size), moved


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def arrange(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray, chars: np.ndarray, prefix: np.ndarray,
            middle: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the samples of texts that lie end to end. Of a plain text, prefix is all."""
    first = _offsets(chars)[:-1]
    cuts = _byte_positions(data, np.stack([first + prefix, first + prefix + middle], 1).ravel()).reshape(-1, 2)
    parts = np.column_stack([offsets[:-1], cuts])
    sizes = np.diff(np.column_stack([parts, offsets[1:]]), axis=1)
    cut = forms != "plain"
    out = _offsets(sizes.sum(1) + 9 * cut)
    places = np.repeat(out[:-1, None], 3, 1)
    places[~cut] += _offsets_within(sizes[~cut], (0, 1, 2), 0)
    for form, order in FORMS.items():
        places[forms == form] += _offsets_within(sizes[forms == form], order, 3)
    result = np.empty(out[-1], np.uint8)
    for window, moved in _moves(parts.ravel(), (places - parts).ravel(), len(data)):
        result[moved] = data[window]
    for part in range(3):
        result[(places[cut, part] - 3)[:, None] + np.arange(3)] = PART_MARKERS[part]
    return result, out


def _offsets_within(sizes: np.ndarray, order: tuple[int, ...], marker: int) -> np.ndarray:
    """Where each part begins in its sample, when parts stand in this order behind their markers."""
    ends = np.cumsum(sizes[:, order] + marker, 1)
    begins = np.empty_like(sizes)
    begins[:, order] = ends - sizes[:, order]
    return begins


def gather(data: np.ndarray, offsets: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts that samples were made from."""
    cut = forms != "plain"
    opens = np.concatenate([np.flatnonzero(data[at:at + WINDOW] == ord("<")) + at for at in range(0, len(data), WINDOW)] or [np.zeros(0, np.int64)])
    opens = opens[opens + 2 < len(data)]
    opens = opens[(data[opens + 2] == ord(">")) & np.isin(data[opens + 1], PART_MARKERS[:, 1])]
    # Plain texts may hold markers of their own, and no marker spans two texts.
    owner = np.searchsorted(offsets, opens, "right") - 1
    opens = opens[cut[owner] & (opens + 2 < offsets[owner + 1])].reshape(-1, 3)
    begins = np.repeat(offsets[:-1, None], 3, 1)
    ends = np.column_stack([offsets[:-1], offsets[:-1], offsets[1:]])
    begins[cut], ends[cut] = opens + 3, np.column_stack([opens[:, 1:], offsets[1:][cut]])
    for form, order in FORMS.items():
        rows = np.flatnonzero(forms == form)
        back = np.argsort(order)
        begins[rows], ends[rows] = begins[rows][:, back], ends[rows][:, back]
    sizes = ends - begins
    out = _offsets(sizes.sum(1))
    starts = out[:-1, None] + np.cumsum(sizes, 1) - sizes
    result = np.empty(out[-1], np.uint8)
    for window, source in _moves(starts.ravel(), (begins - starts).ravel(), len(result)):
        result[window] = data[source]
    return result, out


def _texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _map_texts(rows: DataFrame, text: str, function, schema: str) -> DataFrame:
    """Replace a column of texts, some megabytes at a time; the other columns stay."""
    names = [f.name for f in common.arrow_schema(schema)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in rolling.pieces(batch.column(text)):
                part = batch.slice(row, end - row)
                new = _texts(*function(data, offsets, part))
                yield pa.RecordBatch.from_arrays([new if n == names[-1] else part.column(n) for n in names], names=names)

    return common.map_arrow(rows, run, schema)


def _forms(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("form").to_numpy(zero_copy_only=False).astype(str)


def make_samples(docs: DataFrame) -> DataFrame:
    """doc_id, n (code points), form, prefix_chars, middle_chars (null if plain) and output for every
    document. Other columns are left out."""
    def run(data, offsets, batch):
        number = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
        prefix = batch.column("prefix_chars").is_valid().to_numpy(zero_copy_only=False)
        cuts = [np.where(prefix, np.nan_to_num(number(c)), other).astype(np.int64)
                for c, other in (("prefix_chars", number("n")), ("middle_chars", 0))]
        return arrange(data, offsets, _forms(batch), number("n"), *cuts)

    return _map_texts(plan_cuts(docs), "text", run, SAMPLE)


def restore_texts(samples: DataFrame) -> DataFrame:
    """doc_id and text of every sample, from its form and output alone."""
    return _map_texts(samples.select("doc_id", "form", "output"), "output", lambda data, offsets, batch: gather(data, offsets, _forms(batch)),
                      "doc_id bigint, text string")


def infill_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's sample and of the text restored from it."""
    samples = make_samples(common.documents(spark, data_dir))
    restored = _map_texts(samples.withColumn("output_sha256", F.sha2("output", 256)), "output",
                          lambda data, offsets, batch: gather(data, offsets, _forms(batch)),
                          SAMPLE.replace("output string", "output_sha256 string, text string"))
    return restored.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
