"""Reports over bundles already written, from the table of their files.

``bundle_files`` lists every file under the bundle roots with its bytes
(the shape :func:`tablegraph.sources.bundle_files.list_bundle_files` gives
for a folder). Those bundles were written with Spark's default CSV options,
so they are parsed in the backslash dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import BACKSLASH
from tablegraph.operators import bundle_checks as bc
from tablegraph.operators.bundle_mending import merge_bundles, repair_bundles
from tablegraph.operators.graph_analysis import connected_components as components
from tablegraph.operators.graph_analysis import pagerank as rank
from tablegraph.session import fresh_dir
from tablegraph.sources.bundle_files import dataset_records, manifest, typed_rows
from tablegraph.sources.tables import read_table

DIALECT = BACKSLASH


def bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bundle_files")


def import_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dataset with its header file, data parts and status."""
    return manifest(bundle_files(spark, tables_dir), with_data_files=True).select(
        "root", "dataset", "kind", "name", "header_path", "data_files", "status")


def bundle_case_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Case node record of every root, typed by its header."""
    recs = dataset_records(bundle_files(spark, tables_dir), DIALECT, dataset="node_Case")
    cols = [("unique_key", "bigint"), ("case_number", "string"), ("date", "string"),
            ("description", "string"), ("year", "bigint")]
    return typed_rows(recs, cols, keep=("root",))


def bundle_at_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every Case-AT->Location edge record, with the type from the directory name."""
    recs = dataset_records(bundle_files(spark, tables_dir), DIALECT,
                           dataset="rel_Case_AT_Location").where(F.col("well_formed"))
    return recs.select("root", "rel_type",
                       F.try_element_at("fields", F.col("start_pos")).alias("start_id"),
                       F.try_element_at("fields", F.col("end_pos")).alias("end_id"))


def bundle_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All node records of all roots as (root, label, id)."""
    return bc.bundle_nodes(bundle_files(spark, tables_dir), DIALECT)


def bundle_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edge records of all roots with type, labels and ends."""
    return bc.bundle_edges(bundle_files(spark, tables_dir), DIALECT)


def _graph(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return bc.staged_graph(bundle_files(spark, tables_dir), DIALECT)


def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node ids repeated within a label of a root."""
    return bc.duplicate_ids(bundle_nodes(spark, tables_dir))


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge ends that match no node of their label in the same root."""
    return bc.dangling_edges(*_graph(spark, tables_dir))


def bundle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per dataset: kind, header line and record count."""
    return bc.bundle_summary(bundle_files(spark, tables_dir), DIALECT)


def bundle_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header problems, roots without nodes and files the loader skips."""
    return bc.bundle_errors(bundle_files(spark, tables_dir))


def bundle_bad_rows(spark: SparkSession, tables_dir: str,
                    quarantine: str | None = None) -> DataFrame:
    """Records the importer would reject, written to a quarantine table."""
    quarantine = quarantine or fresh_dir(spark, "quarantine")
    bc.bad_records(bundle_files(spark, tables_dir), DIALECT).write.mode("overwrite").parquet(
        quarantine)
    return spark.read.parquet(quarantine)


def bundle_repair(spark: SparkSession, tables_dir: str, out: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """A copy of every bundle root that the importer accepts, and per dataset
    what was set aside."""
    return repair_bundles(bundle_files(spark, tables_dir), out or fresh_dir(spark, "repaired"),
                          quarantine or fresh_dir(spark, "quarantine"), DIALECT)


def bundle_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """All bundle roots as one import set, since an import replaces the whole
    database."""
    return merge_bundles(bundle_files(spark, tables_dir), out or fresh_dir(spark, "merged"), DIALECT)


def graph_dataset_names(specs: DataFrame, graph_name: str) -> DataFrame:
    """The directory names a graph's specs produce."""
    name = F.when(F.col("kind") == "node", F.concat(F.lit("node_"), F.col("label"))).otherwise(
        F.concat_ws("_", F.lit("rel"), F.col("source_label"), F.col("rel_type"),
                    F.col("target_label")))
    return specs.where(F.col("graph_name") == graph_name).select(name.alias("dataset")).distinct()


def stale_datasets(spark: SparkSession, tables_dir: str,
                   graph_name: str = "incident_graph") -> DataFrame:
    """Datasets in any root that the graph's current specs no longer produce."""
    specs = read_table(spark, tables_dir, "graph_specs")
    return bc.stale_datasets(bundle_files(spark, tables_dir), graph_dataset_names(specs, graph_name))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weakly connected components of each root's graph."""
    return components(*_graph(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of every node of each root's graph."""
    return rank(*_graph(spark, tables_dir))


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and estimated distinct ids per label and root."""
    return bc.approx_distinct_ids(bundle_nodes(spark, tables_dir))


def bundle_load_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per root: can it be imported, and its counts."""
    return bc.load_check(bundle_files(spark, tables_dir), DIALECT)


def bundle_import_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes per label and relationships per type an import of each ok root creates."""
    return bc.import_counts(bundle_files(spark, tables_dir), DIALECT)


def parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges repeated between the same two nodes."""
    return bc.parallel_edges(bundle_edges(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges from a node to itself."""
    return bc.self_loops(bundle_edges(spark, tables_dir))


def isolated_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nodes no edge touches in their root."""
    return bc.isolated_nodes(*_graph(spark, tables_dir))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out- and in-degree of every node."""
    return bc.node_degrees(*_graph(spark, tables_dir))


# Reference SQL (DuckDB) for the path-only reports, over the tables as views.
_LAYOUT_SQL = r"""
  SELECT path,
         regexp_extract(path, '^(.*?)/((?:node_|rel_)[^/]*)/(.+)$', 1) AS root,
         regexp_extract(path, '^(.*?)/((?:node_|rel_)[^/]*)/(.+)$', 2) AS dataset,
         regexp_extract(path, '^(.*?)/((?:node_|rel_)[^/]*)/(.+)$', 3) AS rest
  FROM bundle_files WHERE regexp_matches(path, '^(.*?)/((?:node_|rel_)[^/]*)/(.+)$')
"""

IMPORT_MANIFEST_SQL = f"""
WITH l AS ({_LAYOUT_SQL}),
d AS (
  SELECT root, dataset,
         sum(CASE WHEN regexp_matches(rest, '^headers/[^/]*\\.csv$') THEN 1 ELSE 0 END) AS h,
         max(CASE WHEN regexp_matches(rest, '^headers/[^/]*\\.csv$') THEN path END) AS hp,
         list_sort(list(path) FILTER (WHERE NOT contains(rest, '/') AND suffix(rest, '.csv')))
           AS data_files
  FROM l GROUP BY root, dataset)
SELECT root, dataset, CASE WHEN starts_with(dataset, 'node_') THEN 'node' ELSE 'rel' END AS kind,
       regexp_replace(dataset, '^(node_|rel_)', '') AS name,
       CASE WHEN h = 1 THEN hp END AS header_path, coalesce(data_files, []) AS data_files,
       CASE WHEN h = 0 THEN 'missing header' WHEN h > 1 THEN 'too many headers' ELSE 'ok' END
         AS status
FROM d
"""

BUNDLE_ERRORS_SQL = f"""
WITH l AS ({_LAYOUT_SQL}),
d AS (
  SELECT root, dataset, max(starts_with(dataset, 'node_')) AS is_node,
         sum(CASE WHEN regexp_matches(rest, '^headers/[^/]*\\.csv$') THEN 1 ELSE 0 END) AS h
  FROM l GROUP BY root, dataset)
SELECT root, dataset, CAST(NULL AS VARCHAR) AS path,
       CASE WHEN h = 0 THEN 'missing header' ELSE 'too many headers' END AS problem
FROM d WHERE h <> 1
UNION ALL
SELECT root, NULL, NULL, 'no node datasets' FROM d GROUP BY root HAVING NOT bool_or(is_node)
UNION ALL
SELECT root, dataset, path, 'skipped file' FROM l
WHERE NOT contains(rest, '/') AND NOT suffix(rest, '.csv')
  AND NOT starts_with(rest, '_') AND NOT starts_with(rest, '.')
"""

STALE_DATASETS_SQL = f"""
WITH l AS ({_LAYOUT_SQL}),
g AS (
  SELECT CASE WHEN kind = 'node' THEN 'node_' || label
              ELSE 'rel_' || source_label || '_' || rel_type || '_' || target_label END AS dataset
  FROM graph_specs WHERE graph_name = 'incident_graph')
SELECT DISTINCT root, dataset FROM l WHERE dataset NOT IN (SELECT dataset FROM g)
"""
