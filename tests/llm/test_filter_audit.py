"""The filter audit against applying every order of the filters to every document."""

import random
import re
from itertools import permutations

import numpy as np

from tablegraph.llm import filter_audit


def slow_audit(docs, labels):
    fails, rows = [], []
    for i, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": any((t or "") == text and i is not None and j is not None and j < i
                           for j, t, _ in docs)}
        fails.append((i, lang or "", {f for f, x in failed.items() if x}))
    for part in {p for _, p, _ in fails}:
        inside = [(i, f) for i, p, f in fails if p == part]
        part_rows, total = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = inside
            for step, name in enumerate(order, 1):
                gone = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] for i, _ in gone) for k in (0, 1)]
                part_rows.append((part, "".join(order), step, len(left), len(gone),
                                  sum(name in f for _, f in inside) - len(gone),
                                  sum(f == {name} for _, f in inside), *lost, name))
        rows += [(*r[:-1], total[r[-1]]) for r in part_rows]
    return sorted(rows)


def test_audit_equals_applying_every_order(spark):
    rng = random.Random(3)
    words = ["tree", "Été", "HOUSE", "a#b", "x y", *[f"w{i}" for i in range(300)]]
    docs = [(i, rng.choice(" \n\t").join(rng.choices(words[rng.choice([0, 5]):], k=rng.choice([3, 110, 160]))),
             rng.choice(["en", "de", None, ""])) for i in range(60)]
    docs += [(100 + i, t, lang) for i, (_, t, lang) in enumerate(docs[:15])]
    docs += [(7, None, "en"), (200, "", "en"), (200, "", "en"), (None, "", "de"), (-5, docs[3][1], "fr")]
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120, 2)}
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string") \
        .selectExpr("*", "1 as part", "2 as fails", "3 as digest", "4 as good")
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(table, marks)
    assert sorted(map(tuple, got.collect())) == slow_audit(docs, labels)


def test_bits_are_counted_like_one_by_one():
    words = np.random.default_rng(1).integers(0, 2**32, 1001, np.uint32)
    for n in (0, 1, 2, 3, 4, 9, 1001):
        want = [(words[:n] >> np.uint32(b) & 1).sum() for b in range(32)]
        assert filter_audit.bit_counts(words[:n]).tolist() == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
