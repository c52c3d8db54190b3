"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np

from tablegraph.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def slow_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_search(docs, items, top=10):
    counts = [(i, Counter(slow_terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in slow_terms(text) if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranks_equal_scoring_one_by_one(spark, monkeypatch):
    rng = random.Random(8)
    words = ["Tree", "été", "x1", "ÉTÉ", "don't", "a_b", *[f"w{i}" for i in range(80)]]
    docs = [(i, rng.choice([" ", "-", "\n", " "]).join(rng.choices(words, k=rng.choice([1, 20, 90]))))
            for i in range(700)]
    docs += [(800 + i, docs[i][1]) for i in range(30)] + [(900, None), (901, ""), (902, "--"), (None, "tree")]
    shared = " ".join(rng.choices(words, k=12))
    items = [(i, shared + " " + " ".join(rng.choices(words, k=8))) for i in range(9)]
    items += [(20, None), (21, "nowhere"), (22, "tree tree TREE"), (23, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as n", "2 as terms")
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = slow_search(docs, items)
    assert sorted(map(tuple, ranked_search.search(table, asked).collect())) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 300)  # several blocks
    assert sorted(map(tuple, ranked_search.search(table, asked.union(asked)).collect())) == want


def test_shared_sums_keep_every_term():
    rng = random.Random(2)
    common = [[rng.randrange(40) for _ in range(10)] for _ in range(3)]
    items = [rng.choice(common) + [rng.randrange(40) for _ in range(5)] for _ in range(20)]
    sums = ranked_search.share_sums(items, 40)
    assert sums.levels and sum(map(len, sums.items)) < sum(map(len, items)) / 2
    values = np.array([[rng.randrange(100)] for _ in range(40)])
    assert sums.add_up(values)[:, 0].tolist() == [sum(values[t, 0] for t in i) for i in items]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs, items).count() == 0
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
