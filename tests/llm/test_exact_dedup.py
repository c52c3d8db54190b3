"""Exact duplicate groups against a dictionary of normalised texts."""

import hashlib
from collections import defaultdict

from tablegraph.llm import exact_dedup


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_equal_dictionary(spark):
    long = "Word Ä " * 3000
    texts = ["Same", "same", "SAME", None, "", "É", "é", "x" * 64 + "a", "x" * 64 + "b",
             "x" * 64 + "A", long, long.replace("W", "w"), long + "!", "alone", " same"]
    rows = list(enumerate(texts)) + [(0, "Same"), (None, "alone"), (None, "none"), (None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as size", "2 as head", "3 as _id")
    groups = defaultdict(list)
    for i, t in rows:
        groups[fold(t)].append(i)
    want = {(i, hashlib.sha256(t.encode()).hexdigest(), max((x for x in ids if x is not None),
                                                            default=None), len(ids))
            for t, ids in groups.items() if len(ids) > 1 for i in ids}
    got = exact_dedup.duplicate_groups(docs).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want

    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    want_kept = [(max((x for x in ids if x is not None), default=None), t) for t, ids in groups.items()]
    assert sorted(map(str, ((r.doc_id, fold(r.text)) for r in kept.collect()))) \
        == sorted(map(str, want_kept))


def test_row_delivered_twice_stays_once(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, "c"), (None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, map(tuple, exact_dedup.drop_exact_duplicates(docs).collect()))) \
        == ["(1, 'a')", "(1, 'b')", "(None, 'c')"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert exact_dedup.drop_exact_duplicates(docs).count() == 0
