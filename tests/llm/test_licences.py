"""The licence join against a plain scan of every block. Texts are made up for the test."""

from __future__ import annotations

import math
import random
import re

from quarry.llm import licences
from quarry.llm.licences import Template

DOCS = "doc_id bigint, text string, places string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shares(words, template):
    """Share of the template's distinct words in the block that begins at each word."""
    wanted = words_of(template.text)
    return [len(set(wanted) & set(words[k:k + len(wanted)])) / len(set(wanted)) for k in range(len(words))]


def expected(text, templates):
    words, places = words_of(text), []
    for t in templates:
        wanted = words_of(t.text)
        if t.phrase:
            places += [(t.label, True, k, 1.0) for k in range(len(words)) if words[k:k + len(wanted)] == wanted]
            continue
        distinct = len(set(wanted))
        least = math.ceil(0.9 * distinct)
        run = []
        for k, share in enumerate([*shares(words, t), 0]):
            if round(share * distinct) >= least:
                run.append((-share, k))
            elif run:
                best = min(run)
                places.append((t.label, False, best[1], -best[0]))
                run = []
    return len(words), sorted(places, key=lambda p: (p[2], p[0]))


def check(spark, docs, templates):
    table = spark.createDataFrame([(*d, "a clashing name") for d in docs], DOCS)
    found = licences.find_licences(table, templates).collect()
    assert len(found) == len(docs)
    got = sorted(((r.doc_id or -1, r.n_words, sorted(((p.label, p.phrase, p.start, round(p.share, 9)) for p in r.places), key=lambda p: (p[2], p[0])))
                  for r in found), key=repr)
    want = sorted(((i or -1, *((n, [(*p[:3], round(p[3], 9)) for p in places]) for n, places in [expected(t, templates)])) for i, t in docs), key=repr)
    assert got == [(i, *rest) for i, rest in want]


def test_matches_equal_a_scan_of_every_block(spark):
    pick = random.Random(9)
    letters = "abcdefghijkl"
    templates = (Template("p", "a b", True), Template("q", "b a b", True), Template("x", "a b c"),
                 Template("long", " ".join(letters)), Template("twice", "c c d e"))
    docs = []
    for i in range(400):
        text = [pick.choice(letters[:pick.choice([3, 5, 12])] + "z") for _ in range(pick.randint(0, 40))]
        if i % 3 == 0:
            text += pick.sample(letters, 12)[:pick.randint(9, 12)]
        docs.append((i, pick.choice([" ", ", "]).join(text).upper() if i % 2 else " ".join(text)))
    check(spark, docs + [(500, None), (501, ""), (None, "a b"), (7, "a b c"), (7, "a b c")], templates)


def test_real_notices(spark):
    apache = licences.NOTICES[4].text
    docs = [(1, "Some text.\nReleased under the MIT License."), (2, "Released under the Apache licence"), (3, "(c) CC BY-NC 4.0. All rights\nreserved!"),
            (4, apache.replace("agreed", "consented")), (5, " ".join(apache.split()[:15])), (6, "word " * 300000 + "all rights reserved")]
    check(spark, docs, licences.PHRASES + licences.NOTICES)
    found = {r.doc_id: {p.label for p in r.places} for r in licences.find_licences(spark.createDataFrame([(*d, "") for d in docs], DOCS)).collect()}
    assert found == {1: {"mit"}, 2: set(), 3: {"cc-by", "cc-by-nc", "reserved"}, 4: {"apache"}, 5: set(), 6: {"reserved"}}


def test_no_documents_no_rows(spark):
    assert licences.find_licences(spark.createDataFrame([], DOCS)).count() == 0
