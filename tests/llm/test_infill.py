"""Fill-in-the-middle samples against plain string slicing. Texts are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from quarry.llm import infill

DOCS = "doc_id bigint, text string, form string"


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("window", [1 << 20, 7])
def test_samples_equal_slicing_and_turn_back(spark, monkeypatch, window):
    pick = random.Random(6)
    letters = ["a", "b ", "é", "漢", "😀", "<", ">", "P", "<S", "M>", "\n"]
    docs = [(i, "".join(pick.choice(letters) for _ in range(pick.randint(0, 40)))) for i in range(1500)]
    docs += [(5000, None), (5001, ""), (5002, "a <P> b"), (None, "no id"), (3, "again"), (3, "again"), (5003, "é" * 50)]
    if window == 7:
        # Windows are a setting of the module, so small ones are tried without Spark's workers.
        monkeypatch.setattr(infill, "WINDOW", window)
        import numpy as np
        import pyarrow as pa
        from quarry.llm import rolling
        wanted = [expected(*d) for d in docs]
        (_, _, data, offsets), = rolling.pieces(pa.array([t for _, t in docs]))
        forms = np.array([w[1] for w in wanted])
        n = np.array([w[0] for w in wanted])
        cuts = [np.array([w[0] if w[2] is None else w[2] for w in wanted]), np.array([w[3] or 0 for w in wanted])]
        out = infill.arrange(data, offsets, forms, n, *cuts)
        assert infill._texts(*out).to_pylist() == [w[4] for w in wanted]
        assert infill._texts(*infill.gather(*out, forms)).to_pylist() == [t or "" for _, t in docs]
        return
    table = spark.createDataFrame([(*d, "a clashing name") for d in docs], DOCS)
    samples = infill.make_samples(table)
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(map(tuple, samples.collect()), key=key) == sorted(((i, *expected(i, t)) for i, t in docs), key=key)
    assert sorted(map(tuple, infill.restore_texts(samples).collect()), key=key) == sorted(((i, t or "") for i, t in docs), key=key)


def test_a_very_long_text_and_an_empty_table(spark):
    text = "wörd " * 2_000_000
    made = infill.make_samples(spark.createDataFrame([(1, text, "")], DOCS))
    assert tuple(made.first())[1:] == expected(1, text) and infill.restore_texts(made).first().text == text
    assert infill.make_samples(spark.createDataFrame([], DOCS)).count() == 0
