"""Reply trees against a recursive walk, and the template's round trip. All
turns are made up for the test."""

import random

from pyspark.sql import functions as F

from tablegraph.llm import chat

TRICKS = ["", "\\", "</turn>", "<turn:user>", "\\<", "a\nb", "\\### Assistant: </turn> ok", "é>", "\r\n"]


def test_template_round_trip():
    rng = random.Random(0)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "a>b", ""]), "".join(rng.choices(TRICKS, k=3)))
                 for _ in range(rng.randrange(5))]
        text, loss = chat.format_turns(turns)
        assert chat.parse_turns(text) == turns
        assert [chat.unescape(text[a:z]) for a, z in loss] == [t for r, t in turns if r == "assistant"]


def test_paths_and_best_branch_equal_a_walk(spark):
    rng = random.Random(3)
    rows = []
    for tree in range(12):
        for node in range(rng.choice([1, 2, 9, 30])):
            parent = None if node == 0 else (node - 1 if tree % 2 else rng.randrange(node))
            rows.append((tree, node, parent, rng.choice(["user", "assistant", None]),
                         rng.choice([*TRICKS, None]), rng.choice([None, 0.5, 1.0, -1.0])))
    rows += [(50, 1, 99, "user", "lost parent", 1.0), (51, 1, 2, "user", "circle", 1.0),
             (51, 2, 1, "user", "circle", 1.0)]
    nodes = spark.createDataFrame(
        rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")

    known = {(r[0], r[1]): r for r in rows}
    parents = {(r[0], r[2]) for r in rows}
    want, best = {}, {}
    for tree, leaf in known:
        if (tree, leaf) in parents:
            continue
        path, at = [], (tree, leaf)
        while at in known:
            path.append(known[at])
            at = (tree, known[at][2])
        score = sum(r[5] or 0 for r in path)
        want[tree, leaf] = (score, [(r[3] or "", r[4] or "") for r in reversed(path)])
        best[tree] = min(best.get(tree, (9e9,)), (-score, -len(path), leaf))
    every = chat.format_trees(nodes, best_only=False).collect()
    assert {(r.tree_id, r.leaf_id): (r.score, chat.parse_turns(r.text)) for r in every} == want
    chosen = chat.format_trees(nodes).collect()
    assert {r.tree_id: r.leaf_id for r in chosen} == {t: b[2] for t, b in best.items()}


def test_threads_with_odd_rows(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, 1, "assistant", "b"), (None, 0, None, "x"),
            (2, None, "user", "")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = chat.thread_nodes(talks.withColumn("node_id", F.lit(1)))
    got = {r.tree_id: chat.parse_turns(r.text) for r in chat.format_trees(nodes).collect()}
    assert got[1] == [("user", ""), ("assistant", "b"), ("assistant", "b")] and got[2] == [("user", "")]
    assert chat.format_trees(chat.thread_nodes(talks.limit(0))).count() == 0
