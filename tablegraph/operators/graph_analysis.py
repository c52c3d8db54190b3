"""Graph analysis over loaded bundles: weakly connected components, PageRank.

Both work per bundle root on the node ids and edge records of the bundle
(edges whose ends are not both nodes are ignored). Vertices get dense
``long`` ids once, after a distributed sort by ``(root, label, id)``, and
the table is written so the ids stay fixed; the iterations then join and
aggregate plain longs. Every iteration writes its result as a table in the
session's shared checkpoint folder, which cuts the growing lineage, lets a
lost executor's work be recomputed from the last table, and measures
convergence in the same job (an observed metric), so one job runs per
iteration; the table it replaces is then deleted. Tables that grow with the
graph are joined by sorting: a broadcast would collect them on the driver, in
every iteration anew. Adaptive execution can split the edges of a vertex that
has very many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.session import discard, materialize


def _vertices(nodes: DataFrame) -> DataFrame:
    """Distinct vertices with ids in (root, label, id) order, written once."""
    v = (nodes.select("root", "label", "id").distinct()
         .orderBy("root", "label", "id")
         .withColumn("vid", F.monotonically_increasing_id()))
    return materialize(v, "vertices")[0]


def _edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edge records as (root, src, dst) vertex ids; ends must be vertices."""
    s = vertices.select("root", F.col("label").alias("source_label"),
                        F.col("id").alias("start_id"), F.col("vid").alias("src"))
    t = vertices.select("root", F.col("label").alias("target_label"),
                        F.col("id").alias("end_id"), F.col("vid").alias("dst"))
    return (edges.join(s.hint("merge"), ["root", "source_label", "start_id"])
            .join(t.hint("merge"), ["root", "target_label", "end_id"])
            .select("root", "src", "dst"))


def component_labels(links: DataFrame) -> DataFrame:
    """``(vid, comp)`` for every end of ``links(src, dst)``: the least vertex
    id reachable from it. Links are undirected; repeats and loops are fine.

    Alternating star contraction: the large-star step hangs every larger
    neighbour of a vertex on the vertex's least neighbour, the small-star
    step does the same for the smaller ones. The number of steps grows with
    the logarithm of the vertex count, also on long chains, and the link
    table never grows. Least neighbours come from an aggregation with a
    map-side partial step and are joined back, so a hub's links are spread
    over tasks by adaptive execution.
    """
    ends = links.where("src <> dst").select(F.greatest("src", "dst").alias("hi"),
                                            F.least("src", "dst").alias("lo"))
    state = [F.count(F.lit(1)).alias("n"),
             F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("digest")]
    links, seen = materialize(ends.distinct(), "component_links", state)
    while seen["n"]:
        both = (links.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
                .unionByName(links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct())
        root = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(root, "hi").where("lo > m")
                 .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(root.select("hi", F.col("m").alias("lo"))).distinct())
        before = links
        links, now = materialize(small, "component_links", state)
        discard(before)
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("lo").alias("vid"), F.col("lo").alias("comp")).distinct()
    return links.select(F.col("hi").alias("vid"), F.col("lo").alias("comp")).unionByName(roots)


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Weakly connected components: each vertex with the least (label, id)
    of its component. Isolated vertices are their own component."""
    v = _vertices(nodes)
    labels = component_labels(_edges(edges, v).select("src", "dst"))
    heads = v.select(F.col("vid").alias("comp"), F.col("label").alias("component_label"),
                     F.col("id").alias("component_id"))
    return (v.join(labels, "vid", "left")
            .withColumn("comp", F.coalesce("comp", "vid")).join(heads, "comp")
            .select("root", "label", "id", "component_label", "component_id"))


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85,
             tol: float = 5e-5, max_iter: int = 1000) -> DataFrame:
    """Stationary PageRank per root over directed edges.

    Parallel edges weigh by their multiplicity and self-loops count. The
    mass of vertices without out-edges is spread evenly over the root, so
    each root's scores sum to 1.

    All vertices of a root get the same share of that mass and of the random
    jumps, so its scores are in proportion to the solution of
    ``r = 1 + damping * (what r sends along the edges)``. Power iteration
    solves that, and the scores are scaled to their root's sum once at the
    end. On graphs without cycles it is exact after as many steps as the
    longest path has edges. Otherwise it stops once no value moves by more
    than ``tol`` relative to itself; the remaining error is then at most
    about ``tol * damping / (1 - damping)`` relative.
    """
    v = _vertices(nodes)
    counts, _ = materialize(
        _edges(edges, v).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m")), "edge_counts")
    outdeg = counts.groupBy("src").agg(F.sum("m").alias("deg"))
    weights, _ = materialize(
        counts.join(outdeg.hint("merge"), "src")
        .select("src", "dst", (damping * F.col("m") / F.col("deg")).alias("w")), "rank_weights")
    discard(counts)
    written, ranks = None, v.select("vid", F.lit(1.0).alias("r"))
    for _ in range(max_iter):
        sent = (weights.join(ranks.withColumnRenamed("vid", "src").hint("merge"), "src")
                .select(F.col("dst").alias("vid"), (F.col("w") * F.col("r")).alias("c"),
                        F.lit(None).cast("double").alias("old")))
        own = ranks.select("vid", F.lit(1.0).alias("c"), F.col("r").alias("old"))
        step = own.unionByName(sent).groupBy("vid").agg(F.sum("c").alias("r"),
                                                        F.max("old").alias("old"))
        moved = F.max(F.abs(F.col("r") - F.col("old")) / F.col("r")).alias("moved")
        new, m = materialize(step, "ranks", [moved])
        discard(written)
        written, ranks = new, new.select("vid", "r")
        if m["moved"] is None or m["moved"] <= tol:
            break
    else:
        raise RuntimeError(f"PageRank moved by {m['moved']:.2g} after {max_iter} steps; "
                           "allow more steps or a larger tolerance")
    discard(weights)
    scored = v.join(ranks.hint("merge"), "vid")
    total = scored.groupBy("root").agg(F.sum("r").alias("total"))
    return (scored.join(total, "root")
            .select("root", "label", "id", (F.col("r") / F.col("total")).alias("score")))
