"""Graphs described by rows of a spec table, validated before export.

Each ``graph_specs`` row is one node or edge dataset of a named graph, cut
from a named source table. Validation runs as a DataFrame job over the
specs and the sources' column lists; export then turns one graph's rows
(a handful of configuration rows) into a :class:`GraphSpec` per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.headers import unwritable_columns as nested_columns
from tablegraph.plans.incident_graph import incidents
from tablegraph.plans.staff_graph import staff_roles
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import refuse_stale, write_graph, written_table
from tablegraph.sources.tables import read_table
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec, SpecError, StaleRootError

SPEC_COLUMNS = ["spec_id", "graph_name", "kind", "source_table", "label", "key_column",
                "key_parts", "property_columns", "rel_type", "source_label", "source_key",
                "target_label", "target_key", "created_at"]


def graph_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "graph_specs")


def sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The source tables specs may name."""
    return {"incidents": incidents(spark, tables_dir), "staff_roles": staff_roles(spark, tables_dir)}


def source_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(source_table, column) in lower case, from the source schemas."""
    rows = [(t, c.lower()) for t, df in tables.items() for c in df.columns]
    return spark.createDataFrame(rows, "source_table string, column string")


def dataset_name() -> F.Column:
    return F.when(F.col("kind") == "node", F.concat(F.lit("node_"), F.col("label"))).otherwise(
        F.concat_ws("_", F.lit("rel"), F.col("source_label"), F.col("rel_type"),
                    F.col("target_label")))


def validate_specs(specs: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per (spec_id, graph_name, problem) found in the spec rows.

    * ``unknown column``: a named column missing from the source (names
      compare case-insensitively); an edge key may also be the hashed key
      of a node spec of the same graph;
    * ``undeclared label``: an edge end whose label has no node spec;
    * ``directory collision``: differing rows of one graph with the same
      directory name (each gets the problem);
    * ``duplicate row``: a row pasted twice, identical in every column.
    """
    s = specs.select(*SPEC_COLUMNS)
    is_node = F.col("kind") == "node"
    none = F.array().cast("array<string>")
    edge_keys = F.when(is_node, none).otherwise(F.array("source_key", "target_key"))
    others = F.concat(
        F.when(is_node, F.coalesce("key_parts", F.array("key_column"))).otherwise(none),
        F.coalesce("property_columns", none))

    def in_role(names: F.Column, edge_key: bool) -> F.Column:
        return F.transform(names, lambda c: F.struct(c.alias("column"),
                                                     F.lit(edge_key).alias("edge_key")))

    # Each name keeps its role: only an edge's own keys may be hashed ones.
    used = (s.select("spec_id", "graph_name", "source_table",
                     F.inline(F.concat(in_role(edge_keys, True), in_role(others, False))))
            .where(F.col("column").isNotNull())
            .withColumn("column", F.lower("column")))
    hashed = (s.where(is_node & F.col("key_parts").isNotNull())
              .select("graph_name", F.lower("key_column").alias("column"),
                      F.lit(True).alias("hashed")).distinct())
    unknown = (used.join(F.broadcast(columns), ["source_table", "column"], "left_anti")
               .join(F.broadcast(hashed), ["graph_name", "column"], "left")
               .where(~(F.coalesce("hashed", F.lit(False)) & F.col("edge_key")))
               .select("spec_id", "graph_name", F.lit("unknown column").alias("problem")))
    labels = s.where(is_node).select("graph_name", "label").distinct()
    ends = (s.where(~is_node)
            .select("spec_id", "graph_name",
                    F.explode(F.array("source_label", "target_label")).alias("label")))
    undeclared = (ends.join(F.broadcast(labels), ["graph_name", "label"], "left_anti")
                  .select("spec_id", "graph_name", F.lit("undeclared label").alias("problem")))
    distinct_rows = s.distinct().withColumn("dataset", dataset_name())
    colliding = (distinct_rows.groupBy("graph_name", "dataset")
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1))
    collision = (distinct_rows.join(colliding, ["graph_name", "dataset"], "left_semi")
                 .select("spec_id", "graph_name", F.lit("directory collision").alias("problem")))
    duplicate = (s.groupBy(*SPEC_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                 .where(F.col("n") > 1)
                 .select("spec_id", "graph_name", F.lit("duplicate row").alias("problem")))
    return unknown.unionByName(undeclared).unionByName(collision).unionByName(duplicate).distinct()


def spec_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of every graph's specs against its source tables."""
    return validate_specs(graph_specs(spark, tables_dir),
                          source_columns(spark, sources(spark, tables_dir)))


def edge_spec_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header line of every edge spec row."""
    s = graph_specs(spark, tables_dir).where(F.col("kind") == "edge")
    return s.select("spec_id", F.concat_ws(
        ",", F.concat(F.lit(":START_ID("), F.col("source_label"), F.lit(")")),
        F.concat(F.lit(":END_ID("), F.col("target_label"), F.lit(")")),
        F.coalesce(F.col("property_columns"), F.array().cast("array<string>"))).alias("header"))


def unwritable_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the project's tables that CSV cannot hold."""
    names = ["incidents", "incident_feed", "staff_roles", "graph_specs", "bundle_files"]
    rows = [(t, c, ty) for t in names
            for c, ty in nested_columns(read_table(spark, tables_dir, t).schema)]
    return spark.createDataFrame(rows, "table string, column string, type string")


def graph_from_rows(rows) -> dict[str, GraphSpec]:
    """One GraphSpec per source table from a graph's spec rows."""
    by_source: dict[str, tuple[list, list]] = {}
    for r in rows:
        nodes, edges = by_source.setdefault(r["source_table"], ([], []))
        if r["kind"] == "node":
            parts = tuple(r["key_parts"]) if r["key_parts"] is not None else None
            nodes.append(NodeSpec(r["label"], r["key_column"], tuple(r["property_columns"] or ()),
                                  key_parts=parts))
        else:
            edges.append(EdgeSpec(r["source_label"], r["source_key"], r["rel_type"],
                                  r["target_label"], r["target_key"],
                                  tuple(r["property_columns"] or ())))
    return {t: GraphSpec(n, e) for t, (n, e) in by_source.items()}


def export_spec_graph(spark: SparkSession, specs: DataFrame, tables: dict[str, DataFrame],
                      graph_name: str, root: str):
    """Validate one graph's specs, then write all its datasets under ``root``.

    Fails naming every problem before any file is touched, and refuses a
    root that already holds datasets the graph does not define.
    """
    mine = specs.where(F.col("graph_name") == graph_name)
    problems = validate_specs(mine, source_columns(spark, tables)).collect()
    if problems:
        listed = "; ".join(f"spec {p.spec_id}: {p.problem}" for p in problems)
        raise SpecError(f"graph {graph_name}: {listed}")
    rows = mine.select(*SPEC_COLUMNS).orderBy("spec_id").collect()
    if not rows:
        raise SpecError(f"graph {graph_name} has no specs")
    graphs = graph_from_rows(rows)
    wanted = [d for g in graphs.values() for d in g.datasets]
    refuse_stale(spark, root, wanted)
    labels = tuple(n.label for g in graphs.values() for n in g.nodes)
    written = []
    for table, g in graphs.items():
        written += write_graph(tables[table], g, root, existing=[], other_labels=labels)
    return written


BATCH_SCHEMA = "graph_name string, status string, datasets bigint, nodes bigint, edges bigint"


def export_graphs(spark: SparkSession, specs: DataFrame, tables: dict[str, DataFrame],
                  roots: dict[str, str]) -> DataFrame:
    """Export every graph named in ``specs`` into its own root of ``roots``.

    One row per graph. A graph with faulty specs (``invalid specs``) or a root
    with datasets it does not define (``stale root``) is left out, its root
    untouched, and the others go on; they are ``exported``, with the number of
    datasets and of node and edge rows written.
    """
    faulty = {r.graph_name for r in validate_specs(specs, source_columns(spark, tables))
              .select("graph_name").distinct().collect()}
    names = sorted(r.graph_name for r in specs.select("graph_name").distinct().collect())
    report = []
    for name in names:
        if name in faulty:
            report.append((name, "invalid specs", None, None, None))
            continue
        try:
            written = export_spec_graph(spark, specs, tables, name, roots[name])
        except StaleRootError:
            report.append((name, "stale root", None, None, None))
            continue
        nodes = sum(w.rows for w in written if w.dataset.startswith("node_"))
        report.append((name, "exported", len(written), nodes,
                       sum(w.rows for w in written) - nodes))
    return spark.createDataFrame(report, BATCH_SCHEMA)


def spec_graph_export(spark: SparkSession, tables_dir: str, graph_name: str = "incident_graph",
                      root: str | None = None) -> DataFrame:
    """Export one named graph from its spec rows; one report row per dataset."""
    root = root or fresh_dir(spark, graph_name)
    written = export_spec_graph(spark, graph_specs(spark, tables_dir), sources(spark, tables_dir),
                                graph_name, root)
    return written_table(spark, written)


# Reference SQL (DuckDB) for the header job, over the tables as views.
EDGE_SPEC_HEADERS_SQL = """
SELECT spec_id,
       ':START_ID(' || source_label || '),:END_ID(' || target_label || ')'
       || CASE WHEN len(coalesce(property_columns, [])) = 0 THEN ''
               ELSE ',' || array_to_string(property_columns, ',') END AS header
FROM graph_specs WHERE kind = 'edge'
"""


def district_graph_export(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Export the district graph (beats, districts, wards and cases) from its
    spec rows; one report row per dataset."""
    return spec_graph_export(spark, tables_dir, "district_graph", root)
