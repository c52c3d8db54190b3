"""Removed passages against a table of every window."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablegraph.llm import repeated_text


def slow_kept(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    kept = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept.append((bytes(c for i, c in enumerate(d) if i not in gone),
                     sum(i in gone and i - 1 not in gone for i in range(len(d)))))
    return kept


@pytest.mark.parametrize("crowd", [2, 256])
def test_kept_bytes_equal_window_table(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    monkeypatch.setattr(repeated_text, "SHARE", crowd)
    rng = random.Random(8)  # invented letters with shared passages put in
    def letters(n):
        return "".join(rng.choices("abcdé \n", k=n))
    shared = [letters(n) for n in (30, 45, 80, 200)]
    texts = [letters(rng.randrange(60)) + rng.choice(shared)[rng.randrange(9):] + letters(rng.randrange(60))
             for _ in range(60)]
    texts += [None, "", "a" * 500, "ab" * 90, texts[0], texts[1] + "x", letters(29), letters(31)]
    rows = list(enumerate(texts)) + [(5, texts[5]), (None, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as key", "2 as size", "3 as start")
    for length in (30, 41):
        want = slow_kept([t for _, t in rows], length)
        got = repeated_text.remove_repeated_text(docs, length).collect()
        assert sorted(((str(r.doc_id), bytes(r.kept), len(r.spans)) for r in got)) \
            == sorted((str(i), k, n) for (i, _), (k, n) in zip(rows, want))


def test_long_texts_are_hashed_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    base = "".join(rng.choices("abcdefgh", k=5000))
    texts = [base, "x" + base[1200:4000], base[:10]]
    monkeypatch.setattr(repeated_text, "_BLOCK", 1000)
    find = repeated_text._find_runs(50)
    batch = pa.record_batch([pa.array(np.arange(3)), pa.array(texts)],
                            ["key", "text"])
    windows = Counter()
    for out in find(iter([batch])):
        for r in out.to_pylist():
            for k in range(r["windows"]):
                windows[r["key"], r["start"] + k] += 1
    assert windows == Counter({(i, k): 1 for i, t in enumerate(texts) for k in range(len(t) - 49)})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_text.remove_repeated_text(docs).count() == 0
