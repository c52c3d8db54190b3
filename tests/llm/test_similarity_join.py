"""Similarity groups against comparing all pairs of shingle sets."""

import random
import re

import pytest

from tablegraph.llm import similarity_join


def slow_set(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def slow_groups(rows):
    sets = [slow_set(t) for _, t in rows]
    label = [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return sorted((i, len(s), x) for (i, _), s, x in zip(rows, sets, label))


def made_up_texts(seed):
    """Invented texts: chains of near copies, some just around the limit, a
    passage that many share, exact copies and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(500)]
    passage = rng.choices(words, k=30)
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([6, 9, 14, 60, 200]))
        if rng.random() < 0.5:
            base += passage
        for _ in range(rng.choice([1, 3, 8])):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.choice([1, 1, len(base) // 40 + 1])):
                where = rng.choice([0, len(base) - 1, rng.randrange(len(base))])
                base[where:where + 1] = rng.choices(words, k=rng.choice([0, 1, 2]))
    return [*texts, texts[0].upper(), texts[0], None, None, "", " \n", "one", "ONE", "a b c d", "a b c d e",
            "a a a a a a a", "a a a a a"]


@pytest.mark.parametrize("cell", [2_000_000, 900])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(similarity_join, "CELL_SHINGLES", cell)
    rows = [(1000 - i, t) for i, t in enumerate(made_up_texts(cell))]
    rows.append(rows[5])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as name", "2 as n")
    assert sorted(map(tuple, similarity_join.similar_documents(docs).collect())) == slow_groups(rows)


def test_cells_find_all_components():
    for seed in range(40):
        texts = [t for t in dict.fromkeys(made_up_texts(seed)) if t and t.split()]
        label = similarity_join.connect([similarity_join.shingle_set(t.encode()) for t in texts])
        want = slow_groups(list(enumerate(texts)))
        assert len({*zip(label.tolist(), (x for _, _, x in want))}) == len({x for _, _, x in want}) \
            == len(set(label.tolist()))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_join.similar_documents(docs).count() == 0
