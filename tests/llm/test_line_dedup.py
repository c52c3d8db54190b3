"""Removed line runs against a direct search for earlier copies."""

import random

from tablegraph.llm.line_dedup import remove_repeated_lines


def slow_removal(rows, depth):
    """(id, text) -> kept text, looking up every run of ``depth`` lines."""
    first, out = {}, []
    places = {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        lines = (text or "").split("\n")
        worded = [k for k, s in enumerate(lines) if s.strip(" \t\n\v\f\r")]
        gone = set()
        for k in range(len(worded) - depth + 1):
            run = tuple(lines[x] for x in worded[k:k + depth])
            if first.setdefault(run, (i, text, k)) != (i, text, k):
                gone.update(worded[k:k + depth])
        places[i, text] = "\n".join(s for k, s in enumerate(lines) if k not in gone), len(gone)
    for r in rows:
        out.append((r[0], *places[r]))
    return sorted(out, key=str)


def test_removal_equals_direct_search(spark):
    rng = random.Random(2)  # invented lines, few enough that runs repeat
    rows = [(i, "\n".join(rng.choice(["a", "b", "ccc", "", " ", "É é"]) for _ in range(rng.randrange(14))))
            for i in range(60)]
    rows += [(100, "x\ny\nz\nw"), (101, "0\nx\n\ny\nz\nw\n1"), (102, "y\nz\nw"), (100, "x\ny\nz\nw"),
             (103, "\n".join("pqr" * 3)), (104, None), (None, "alone\nin\nthis")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as key", "2 as at", "3 as name")
    for depth in (2, 3, 5):
        got = remove_repeated_lines(docs, depth).collect()
        assert sorted(((r.doc_id, r.text, r.n_removed) for r in got), key=str) \
            == slow_removal([(i, t) for i, t in rows], depth)


def slow_long_runs(rows, min_lines, min_words):
    """id -> numbers of the lines in runs of any length that occur earlier and
    have enough lines or words. All lines have a word."""
    seen, gone = set(), {i: set() for i, _ in rows}
    for i, text in rows:
        lines = text.split("\n")
        for end in range(1, len(lines) + 1):
            for at in range(end):
                run = tuple(lines[at:end])
                if run in seen and (len(run) >= min_lines or len(" ".join(run).split()) >= min_words):
                    gone[i].update(range(at, end))
                seen.add(run)
    return gone


def test_few_lines_with_many_words_are_a_run(spark):
    rng = random.Random(3)  # invented lines of one to seven words
    pool = ["a", "b", "c c", "d d d", "e e e e", "f f f f f f f"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randrange(1, 8)))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for min_lines, min_words in ((3, 5), (4, 6), (5, 8), (1, 9)):
        want = slow_long_runs(rows, min_lines, min_words)
        for r in remove_repeated_lines(docs, min_lines, min_words).collect():
            lines = rows[r.doc_id][1].split("\n")
            kept = [s for k, s in enumerate(lines) if k not in want[r.doc_id]]
            assert (r.text, r.n_removed) == ("\n".join(kept), len(want[r.doc_id]))


def test_copied_paragraph_goes(spark):
    long, unbroken = " ".join(map(str, range(60))), "長い段落" * 60
    rows = [(1, long), (2, long), (3, f"title\n{long}"), (4, "title"), (5, unbroken), (6, unbroken)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: long, 2: "", 3: "title", 4: "title", 5: unbroken, 6: ""}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
