"""Graphs whose edges are computed: parts bought together, and event paths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegraph.operators.model import edge_table, node_table
from tablegraph.operators.ordering import with_next
from tablegraph.session import discard, fresh_dir, materialize
from tablegraph.sinks.bundle import write_tables
from tablegraph.sources.tables import read_table
from tablegraph.spec import EdgeSpec, NodeSpec

PART = NodeSpec("Part", "p_partkey", ("p_name", "p_brand", "p_type"))
BOUGHT_WITH = EdgeSpec("Part", "part_a", "BOUGHT_WITH", "Part", "part_b", ("orders",))
PAIRS = 1_000_000  # pairs of parts that one task makes, about
GROUP = 1_000  # parts of one order that are paired in one piece, about

USER = NodeSpec("User", "user_id")
EVENT = NodeSpec("Event", "event_id", ("ts", "event_type", "value"))
DID = EdgeSpec("User", "user_id", "DID", "Event", "event_id")
NEXT = EdgeSpec("Event", "event_id", "NEXT", "Event", "next_event_id", ("user_id",))


def co_purchases(lines: DataFrame) -> DataFrame:
    """Pairs of parts with the number of orders that hold both: ``part_a`` (the
    smaller key), ``part_b``, ``orders``; written once.

    Pairs are counted before they are made, so that they can be dealt into tasks
    of about ``PAIRS`` each. The parts of an order that holds very many are
    split into groups, and each two groups are paired on their own.
    """
    held, _ = materialize(lines.where(F.col("l_partkey").isNotNull())
                          .select("l_orderkey", F.col("l_partkey").alias("part")).distinct(),
                          "order_parts")
    n = F.col("n").cast("double")
    seen = Observation()
    sizes = (held.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("n"))
             .observe(seen, F.sum(n * (n + 1) / 2).alias("pairs")))
    large, _ = materialize(
        sizes.where(F.col("n") > GROUP)
        .select("l_orderkey", F.ceil(F.col("n") / GROUP).cast("int").alias("groups")),
        "large_orders")
    tasks = 1 + int((seen.get["pairs"] or 0) // PAIRS)

    grouped = (held.join(large, "l_orderkey", "left")
               .withColumn("groups", F.coalesce("groups", F.lit(1))))
    own = F.pmod(F.xxhash64("part"), F.col("groups")).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.col("groups") - 1))
    cell = ["l_orderkey", "group_a", "group_b"]
    a = grouped.select("l_orderkey", F.col("part").alias("part_a"), own.alias("group_a"),
                       each.alias("group_b")).repartition(tasks, *cell)
    b = grouped.select("l_orderkey", F.col("part").alias("part_b"), own.alias("group_b"),
                       each.alias("group_a")).repartition(tasks, *cell)
    pairs, _ = materialize(a.join(b.hint("merge"), cell).where(F.col("part_a") < F.col("part_b"))
                           .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders")),
                           "part_pairs")
    discard(held)
    discard(large)
    return pairs


def co_purchase_graph_export(spark: SparkSession, tables_dir: str,
                             root: str | None = None) -> DataFrame:
    """Export parts and how often two are bought together; returns the edges."""
    root = root or fresh_dir(spark, "co_purchases")
    pairs = co_purchases(read_table(spark, tables_dir, "lineitem"))
    write_tables([(node_table(read_table(spark, tables_dir, "part"), PART), PART),
                  (edge_table(pairs, BOUGHT_WITH), BOUGHT_WITH)], root)
    return pairs


def event_steps(events: DataFrame) -> DataFrame:
    """Each event of a user with that user's next one, by time, then by id.

    An event that repeats for a user counts once, at its earliest time. The
    last event of a user has no row.
    """
    seen = (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
            .groupBy("user_id", "event_id").agg(F.min("ts").alias("ts")))
    return (with_next(seen, "user_id", ["ts", "event_id"], "next_event_id")
            .where(F.col("next_event_id").isNotNull())
            .select("user_id", "event_id", "next_event_id"))


def event_path_graph_export(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Export users, their events and each user's path; returns the NEXT edges."""
    root = root or fresh_dir(spark, "event_paths")
    events = read_table(spark, tables_dir, "events")
    steps, _ = materialize(event_steps(events), "event_steps")
    write_tables([(node_table(events, USER), USER), (node_table(events, EVENT), EVENT),
                  (edge_table(events, DID), DID), (edge_table(steps, NEXT), NEXT)], root)
    return steps


# Reference SQL (DuckDB) for the computed edges, over the tables as views.
CO_PURCHASES_SQL = """
SELECT a.l_partkey AS part_a, b.l_partkey AS part_b, count(DISTINCT l_orderkey) AS orders
FROM lineitem a JOIN lineitem b USING (l_orderkey)
WHERE a.l_partkey < b.l_partkey GROUP BY ALL
"""

EVENT_STEPS_SQL = """
WITH seen AS (
  SELECT user_id, event_id, min(ts) AS ts FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL),
steps AS (
  SELECT user_id, event_id,
         lead(event_id) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS next_event_id
  FROM seen)
SELECT * FROM steps WHERE next_event_id IS NOT NULL
"""
