"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from tablegraph.llm import simhash


def slow_print(text):
    """The definition, bit by bit."""
    import re
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(rows, radius):
    """doc_id -> (fingerprint, least id reachable), by repeated relabelling."""
    prints = [(i, slow_print(t)) for i, t in rows]
    label = {k: i for k, (i, _) in enumerate(prints)}
    changed = True
    while changed:
        changed = False
        for a, (_, p) in enumerate(prints):
            for b, (_, q) in enumerate(prints):
                if (p ^ q).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return sorted((i, f"{p:016x}", label[k]) for k, (i, p) in enumerate(prints))


def made_up_texts():
    """Invented word salad with exact copies, near copies and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    base = [rng.choices(words, k=rng.choice([5, 60, 300])) for _ in range(40)]
    texts = [" ".join(b) for b in base]
    for b in base[:25]:
        for _ in range(3):
            c = list(b)
            c[rng.randrange(len(c))] = rng.choice(words)
            texts.append("\t".join(c).upper() if rng.random() < 0.2 else " ".join(c))
    return [*texts, texts[0], texts[0], None, "", " \n ", "one", "two words", "ONE", "É é É"]


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_POINTS", 3)  # so that tiles are cut into grids
    rows = [(1000 - i, t) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for radius in (2, 3):
        got = simhash.near_duplicates(docs, radius=radius).collect()
        assert sorted(map(tuple, got)) == slow_groups(rows, radius)


def test_dropping_keeps_one_row_of_each_group(spark):
    rows = [(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (7, "x y z q r"), (None, "a b c d"),
            (None, "k l m n o p"), (None, "k l m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as fp", "2 as comp", "3 as _x")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 7]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
