"""Format reply trees as training conversations.

A message may have several replies, so a discussion is a tree and each path
from its root to a leaf is a conversation. Paths are enumerated by self-joins
that double the distance looked back each time, so even very long threads
take few steps. The branches of a tree are ranked by the summed score of
their messages.

A path becomes one text in which every turn is ``<turn:ROLE>TEXT</turn>`` and
a line break. Backslashes and angle brackets inside roles and texts are
preceded by a backslash, so no text can imitate a mark and every text can be
read back. ``loss`` lists where the assistant's texts stand, the parts a model
is trained to write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.session import discard, materialize

_ESCAPED = re.compile(r"[\\<>]")
_TURN = re.compile(r"<turn:((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>\n", re.S)


def escape(text: str) -> str:
    return _ESCAPED.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_turns(turns: list[tuple[str, str]],
                 learned: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the code point ranges of the learned role's
    texts in it."""
    out, loss, size = [], [], 0
    for role, text in turns:
        head, body = f"<turn:{escape(role)}>", escape(text)
        if role == learned:
            loss.append((size + len(head), size + len(head) + len(body)))
        out.append(f"{head}{body}</turn>\n")
        size += len(out[-1])
    return "".join(out), loss


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(body)) for role, body in _TURN.findall(text)]


def tree_paths(nodes: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, node_id, above_leaf)`` for every node on every path
    from a root to a leaf; ``above_leaf`` counts up from 0 at the leaf.

    ``nodes`` has ``tree_id``, ``node_id`` (unique in its tree) and
    ``parent_id``. A node whose parent is missing is a root. Nodes that only
    lead round in a circle have no leaf and give no path, nor do nodes without
    a ``tree_id``.
    """
    ids = nodes.select("tree_id", "node_id")
    parents = nodes.where("parent_id is not null").select("tree_id", "node_id", "parent_id")
    known = ids.select("tree_id", F.col("node_id").alias("parent_id"))
    # up: each node with its ancestor `step` levels above.
    up, met = materialize(parents.join(known, ["tree_id", "parent_id"])
                          .select("tree_id", "node_id", F.col("parent_id").alias("above")),
                          "tree_steps", [F.count(F.lit(1)).alias("n")])
    leaves = ids.join(up.select("tree_id", F.col("above").alias("node_id")),
                      ["tree_id", "node_id"], "left_anti")
    paths = materialize(leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id",
                                      F.lit(0).cast("long").alias("above_leaf")), "tree_paths")[0]
    step, left = 1, met["n"]
    # A node that still has an ancestor after as many levels as there are
    # nodes stands on a circle; no leaf hangs below it.
    while met["n"] and step <= left:
        further = (paths.join(up, ["tree_id", "node_id"])
                   .select("tree_id", "leaf_id", F.col("above").alias("node_id"),
                           (F.col("above_leaf") + step).alias("above_leaf")))
        higher = up.select("tree_id", F.col("node_id").alias("above"), F.col("above").alias("top"))
        longer = materialize(paths.unionByName(further), "tree_paths")[0]
        doubled, met = materialize(up.join(higher, ["tree_id", "above"])
                                   .select("tree_id", "node_id", F.col("top").alias("above")),
                                   "tree_steps", [F.count(F.lit(1)).alias("n")])
        discard(paths)
        discard(up)
        paths, up, step = longer, doubled, 2 * step
    return paths


def format_trees(nodes: DataFrame, best_only: bool = True,
                 learned: str = "assistant") -> DataFrame:
    """One conversation per path: ``tree_id``, ``leaf_id``, ``score``, ``text``
    and ``loss`` (array of ``start`` and ``end``, in code points).

    ``nodes`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``. Null roles and texts count as empty, null scores as 0.
    With ``best_only`` the path of the highest score is taken from each tree;
    of equal ones the longest, then the one with the least leaf.
    """
    nodes, _ = materialize(nodes.select(
        "tree_id", "node_id", "parent_id", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")), "tree_nodes")
    paths = tree_paths(nodes)
    scored = (paths.join(nodes.select("tree_id", "node_id", "score"), ["tree_id", "node_id"])
              .groupBy("tree_id", "leaf_id").agg(F.sum("score").alias("score"),
                                                 F.count(F.lit(1)).alias("turns")))
    if best_only:
        rank = F.struct(-F.col("score"), -F.col("turns"), "leaf_id")
        scored = (scored.groupBy("tree_id").agg(F.min_by(F.struct("leaf_id", "score"), rank).alias("b"))
                  .select("tree_id", "b.leaf_id", "b.score"))
    turns = (paths.join(scored, ["tree_id", "leaf_id"])
             .join(nodes.select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
             .groupBy("tree_id", "leaf_id")
             .agg(F.first("score").alias("score"),
                  F.sort_array(F.collect_list(F.struct((-F.col("above_leaf")).alias("at"),
                                                       "role", "text"))).alias("turns")))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            made = [format_turns([(t["role"], t["text"]) for t in own.as_py()], learned)
                    for own in b.column("turns")]
            loss = [[{"start": a, "end": z} for a, z in spans] for _, spans in made]
            yield pa.record_batch(
                [b.column("tree_id"), b.column("leaf_id"), b.column("score"),
                 pa.array([t for t, _ in made], pa.string()), pa.array(loss, pa.list_(span))],
                ["tree_id", "leaf_id", "score", "text", "loss"])

    kinds = dict(turns.dtypes)
    return turns.mapInArrow(run, f"tree_id {kinds['tree_id']}, leaf_id {kinds['leaf_id']}, "
                                 "score double, text string, loss array<struct<start:long,end:long>>")


def thread_nodes(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees
    without branches: each turn replies to the one before. Turns that share a
    number follow each other by role and text."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return (conversations.select("conv_id", "turn", "role", "text")
            .withColumn("node_id", F.row_number().over(order).cast("long"))
            .select(F.col("conv_id").alias("tree_id"), "node_id",
                    F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))
