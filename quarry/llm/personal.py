"""Personal data in documents: known forms, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers are found by their form. These seeds
induce lexical patterns, the words that stand before them. Patterns and the values
that they precede make a graph on which confidence spreads: a pattern is as good as
the share of its values that are known, a value as good as its best pattern. What a
good pattern precedes is then personal data too, whatever its form.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import common

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token that could be an identifier: it holds a digit or an at sign, between quotes, brackets and commas.
TOKEN = re.compile(r"[^\s\"'()<>\[\]{},;|]*[0-9@][^\s\"'()<>\[\]{},;|]*")
WORDS_BEFORE = 2


def emails(text: str) -> list[tuple[int, int]]:
    """Leftmost matches of ``local@domain``, in time linear in the text."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        local = LOCAL.match(text[free:at][::-1])
        domain = DOMAIN.match(text, at + 1) if local else None
        free = at + 1
        if domain:
            found.append((at - local.end(), domain.end()))
            free = domain.end()
        at = text.find("@", free)
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every address and number of a known form, in code points.

    The kinds are found independently and may overlap; a match that fails its check is
    dropped and nothing inside it is tried again."""
    found = [("email", *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 16 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


def mentions(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    """Known spans and other identifier-like tokens, each with the words before it."""
    taken = sorted((start, end) for _, start, end in known)
    rows = list(known)
    k = 0
    for m in TOKEN.finditer(text):
        token = m[0].strip(".:!?=-#*%$&")
        start = m.start() + m[0].find(token)
        while k < len(taken) and taken[k][1] <= m.start():
            k += 1
        free = k == len(taken) or taken[k][0] >= m.end()
        if free and len(token) >= 5 and (sum(map(str.isdigit, token)) >= 4 or "@" in token[1:-1]):
            rows.append((None, start, start + len(token)))
    out = []
    for kind, start, end in rows:
        before = text[max(0, start - 60):start].lower().split()[-WORDS_BEFORE:]
        if len(before) == WORDS_BEFORE and not any(c.isdigit() for w in before for c in w):
            out.append({"kind": kind, "start": start, "end": end, "pattern": " ".join(before), "value": text[start:end]})
    return out


def scan(docs: DataFrame) -> DataFrame:
    """Known spans and mentions of every row, stored; ``row`` numbers the rows. A null text is empty."""
    mention = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                         ("pattern", pa.string()), ("value", pa.string())])
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batch: pa.RecordBatch) -> dict:
        spans, near = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            known = known_forms(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in known])
            near.append(mentions(text, known))
        return {"doc_id": batch.column("doc_id"), "known": pa.array(spans, pa.list_(span)),
                "mentions": pa.array(near, pa.list_(mention))}

    found = common.map_batches(docs.select("doc_id", "text"), run,
                               "doc_id bigint, known array<struct<kind: string, start: bigint, end: bigint>>, mentions array<"
                               "struct<kind: string, start: bigint, end: bigint, pattern: string, value: string>>")
    return common.stored(found.withColumn("row", F.monotonically_increasing_id()))


def confident_patterns(seen: DataFrame, rounds: int = 3, least_values: int = 3, confidence: float = 0.7) -> DataFrame:
    """(pattern, kind) of the patterns to trust, from (pattern, value, kind) mentions.

    In each round a pattern's score for a kind is the mean score of its distinct values,
    counted with one unknown value more than there are; a value that isn't known has the
    score of its best pattern. A pattern needs ``least_values`` known values of a kind."""
    edges = common.stored(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    known = edges.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count("*").alias("known"))
    # Only patterns with enough known values can ever be trusted.
    seeds = common.stored(known.where(F.col("known") >= least_values).join(sizes, "pattern"))
    unknown = edges.where("kind IS NULL").select("pattern", "value")
    scores = seeds.select("pattern", "kind", (F.col("known") / (F.col("n") + 1)).alias("score"))
    for _ in range(rounds - 1):
        values = unknown.join(scores, "pattern").groupBy("value", "kind").agg(F.max("score").alias("value_score"))
        gained = unknown.join(values, "value").groupBy("pattern", "kind").agg(F.sum("value_score").alias("gained"))
        scores = common.stored(seeds.join(gained, ["pattern", "kind"], "left").select(
            "pattern", "kind", ((F.col("known") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)).alias("score")))
    best = scores.groupBy("pattern").agg(F.max(F.struct("score", "kind")).alias("best"))
    return best.where(F.col("best.score") >= confidence).select("pattern", F.col("best.kind").alias("kind"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, added) for every row: the spans of known forms, and those that trusted
    patterns precede, as arrays of (kind, start, end)."""
    found = scan(docs)
    seen = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = confident_patterns(seen.select("pattern", "value", "kind"))
    added = (seen.where("kind IS NULL").drop("kind").join(patterns, "pattern")
                 .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added")))
    return (found.select("row", "doc_id", "known").join(added, "row", "left")
                 .select("doc_id", "known", F.coalesce("added", F.filter("known", lambda s: F.lit(False))).alias("added")))


def _written(spans) -> Column:
    """kind:start:end of each span, by kind in the listed order, then by start."""
    ranked = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
                                                   s["start"], s["end"], s["kind"]))
    return F.array_join(F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the known forms, and all spans."""
    found = find_personal_data(common.documents(spark, data_dir))
    counts = [F.size(F.expr(f"filter(known, s -> s.kind = '{kind}')")).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known")), 256).alias("base_sha256"),
                        _written(F.concat("known", "added")).alias("spans"))
