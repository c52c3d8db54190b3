"""Text statistics against plain Python; the verdict on made-up corpora."""

import random
import re
from collections import Counter

from tablegraph.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_statistics(text):
    text = text or ""
    words = WORD.findall(text)
    grams = list(zip(words, words[1:], words[2:]))
    often = Counter(grams)
    inside = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
    lines = [s for s in text.split("\n") if WORD.search(s)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside),
            len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_statistics_equal_plain_python(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a ", "bé\n", "c\t", "#| ", " x ", "\n", "d\x0b"], k=n))
             for n in (0, 1, 2, 3, 7, 40, 90, 200, 3000)] + [None, "same " * 60, "one two three"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string") \
        .selectExpr("*", "1 as words", "2 as seen")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
                      r.base_failed) for r in quality.text_statistics(docs).collect()}
    assert got == {i: slow_statistics(t) for i, t in enumerate(texts)}


def test_verdict_follows_the_trusted_texts(spark):
    rng = random.Random(4)
    good, bad = [f"g{i}" for i in range(300)], [f"b{i}" for i in range(300)]
    rows = [(i, " ".join(rng.choices(bad if i % 5 == 0 else good, k=120))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 300, 3)] + [(None, 1)],
                                   "doc_id long, quality int")
    judged = quality.judge_quality(docs, quality.trusted_texts(docs, labels))
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i, _ in rows if i % 5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert quality.judge_quality(docs, docs.select("text")).count() == 0
