"""Operators with exact results, against brute-force versions over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import common, decontamination, packing, personal, repeats

DOCS = "doc_id bigint, text string"


def ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, x) for x in r))


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_texts(seed, rows=150):
    """Texts put together from shared and own parts; made up for the test."""
    pick = random.Random(seed)
    parts = ["".join(pick.choice("abcé ") for _ in range(pick.choice([15, 20, 21, 25, 60]))) for _ in range(8)]
    own = lambda: "".join(pick.choice("abcdefghij") for _ in range(pick.randint(0, 30)))
    docs = [(i, "".join(pick.choice([pick.choice(parts), own()]) for _ in range(pick.randint(0, 6)))) for i in range(rows)]
    return docs + [(500, None), (501, ""), (502, "a" * 300), (503, "ab" * 40), (None, "x" * 19), (7, "".join(parts)), (7, "".join(parts))]


def test_repeated_passages_equal_brute_force(spark):
    docs, length = made_texts(5), 20
    data = [(i, (t or "").encode()) for i, t in docs]
    seen = Counter(t[k:k + length] for _, t in data for k in range(len(t) - length + 1))
    expected = []
    for i, t in data:
        gone = {k + j for k in range(len(t) - length + 1) if seen[t[k:k + length]] > 1 for j in range(length)}
        kept = bytes(b for k, b in enumerate(t) if k not in gone)
        expected.append((i, len(t), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(spark.createDataFrame(docs, DOCS), length, keep_text=False)
    assert ordered(found.collect()) == ordered(expected)


@pytest.mark.parametrize("block_bytes", [8 << 20, 100])
@pytest.mark.parametrize("least", [0, 5])
def test_benchmark_windows_equal_brute_force(spark, block_bytes, least):
    pick = random.Random(3)
    text = lambda n, letters: " ".join(pick.choice("abcdefgh"[:letters]) for _ in range(n))
    docs = [(i, text(pick.randint(0, 80), 3)) for i in range(150)] + [(None, None), (5, text(30, 2)), (5, text(30, 2))]
    items = [(i, text(pick.choice([0, 1, 4, 6, 12, 13, 14, 25]), 3)) for i in range(30)] + [(None, "a b C a b c"), (3, None)]
    items = [x for x in items if len((x[1] or "").split()) >= least]
    windows: dict = {}
    for i, t in items:
        words = lower(t).split()
        for k in range(max(1, len(words) - 12)) if words else ():
            windows.setdefault(tuple(words[k:k + 13]), set()).add(i)
    expected = []
    for i, t in docs:
        words, hit, ids = lower(t).split(), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    ids |= own
        ids = sorted(str(x) for x in ids if x is not None)
        expected.append((i, len(words), len(hit), ",".join(ids), bool(hit) and 20 * len(hit) >= len(words)))
    found = decontamination.judge(decontamination.find_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string"), block_bytes=block_bytes))
    assert ordered(found.select("doc_id", "n_words", "n_hit", F.array_join("items", ","), "contaminated").collect()) == ordered(expected)


def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer

    pick = random.Random(2)
    alphabet = [" ", "  ", "\n", "'s", "'", "t", "a", "Z", "é", "1", "²", "!", "漢", "😀", "ll", "<|endoftext|>"]
    docs = [(i, "".join(pick.choice(alphabet) for _ in range(pick.randint(0, 90)))) for i in range(200)] + [(900, None), (None, "x")]
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack(spark.createDataFrame(docs, DOCS), packing.default_tokenizer(), size=32, keep_ids=True).collect()
    texts: dict = {}
    for p in sorted(pieces, key=lambda p: p.piece):
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.length == len(p.ids) <= 32
        texts[p.doc_id] += p.ids
    assert texts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in docs}
    places: dict = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= 32
    assert len(places) <= 1.05 * sum(p.length for p in pieces) / 32 + 1


def test_known_forms_equal_plain_patterns():
    # Addresses and numbers are random strings made up for the test.
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    good = {"email": lambda m: True, "ip": lambda m: all(int(p) < 256 for p in m.split(".")),
            "phone": lambda m: 8 <= sum(map(str.isdigit, m)) <= 15}
    pick = random.Random(1)
    for _ in range(5000):
        text = "".join(pick.choice(["a", "b@", "@", ".", "_", "1", "22", "300", " ", "-", "+", "(", "0", ".c", "é"]) for _ in range(25))
        expected = [(kind, *m.span()) for kind, p in plain.items() for m in re.finditer(p, text) if good[kind](m[0])]
        assert [s for s in personal.known_forms(text) if s[0] != "card"] == expected
    assert personal.known_forms("pay 4111 1111 1111 1111 now")[0] == ("card", 4, 23)


def test_context_finds_unseen_identifiers(spark):
    # Phone numbers and the extension are made up for the test.
    docs = [(i, f"text {'abcdefgh'[i]} please call desk +1 (200) 555-01{i}0 soon") for i in range(8)]
    docs += [(20, "please call desk ext-55012 soon"), (21, "the year 20250 was long"), (22, None)]
    found = {r.doc_id: r for r in personal.find_personal_data(spark.createDataFrame(docs, DOCS)).collect()}
    assert len(found) == len(docs) and all(len(found[i].known) == 1 for i in range(8))
    assert [tuple(s) for s in found[20].added] == [("phone", 17, 26)]
    assert not found[21].added and not found[22].known


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_larger_bitmaps_mark_fewer_foreign_keys(spark):
    rows, keys = spark.range(40000), spark.range(20000)
    maybe = [common.marked(rows, keys, ("id",), bits).where("maybe") for bits in (16, 26)]
    assert [m.where("id < 20000").count() for m in maybe] == [20000, 20000]
    assert maybe[1].count() < 20100 < maybe[0].count()
