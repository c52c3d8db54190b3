"""The incident graph: Case, Location and CaseType nodes with AT and TYPE edges.

The incident extract is one wide row per case version. Cases are keyed by
``unique_key``; a location is keyed by a hash of its block and
coordinates; a category value is its own key. Every case row gives one
AT edge and one TYPE edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import RFC4180
from tablegraph.functions.headers import column_annotations, node_header_fields
from tablegraph.functions.keys import hash_key
from tablegraph.operators.model import (decompose, distinct_nodes, drop_null_endpoints,
                                        drop_null_keys, edge_table, node_table, project_edges,
                                        project_nodes, tables_as_strings)
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import write_edges, write_graph, write_tables, written_table
from tablegraph.sources.bundle_files import (dataset_headers, list_bundle_files, manifest,
                                             read_dataset, typed_rows)
from tablegraph.sources.tables import INCIDENT_SCHEMA, read_table, scan_query
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec

CASE = NodeSpec("Case", "unique_key", ("case_number", "date", "description", "year"))
LOCATION = NodeSpec("Location", "location_id",
                    ("block", "latitude", "longitude", "beat", "district", "ward"),
                    key_parts=("block", "latitude", "longitude"))
CASE_TYPE = NodeSpec("CaseType", "primary_type")
AT = EdgeSpec("Case", "unique_key", "AT", "Location", "location_id")
TYPE = EdgeSpec("Case", "unique_key", "TYPE", "CaseType", "primary_type")
INCIDENT_GRAPH = GraphSpec((CASE, LOCATION, CASE_TYPE), (AT, TYPE))

LOCATION_PARTS = ["block", "latitude", "longitude"]


def incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents", INCIDENT_SCHEMA)


def with_location_id(df: DataFrame) -> DataFrame:
    return df.withColumn("location_id", hash_key(*LOCATION_PARTS))


def scan_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole extract with its declared schema, every row as stored."""
    return incidents(spark, tables_dir)


# A year range of the extract, chosen in SQL before modelling.
YEAR_SLICE_SQL = """
SELECT unique_key, case_number, date, primary_type, block, latitude, longitude
FROM {incidents}
WHERE year BETWEEN :year_from AND :year_to
"""


def sql_extract_incidents(spark: SparkSession, tables_dir: str, year_from: int = 2019,
                          year_to: int = 2021) -> DataFrame:
    """Incidents of the years ``year_from`` to ``year_to`` (inclusive), by SQL."""
    return scan_query(spark, YEAR_SLICE_SQL, args={"year_from": year_from, "year_to": year_to},
                      incidents=incidents(spark, tables_dir))


def location_hash_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row with its location id (hash of block and coordinates)."""
    df = incidents(spark, tables_dir)
    return with_location_id(df.select("unique_key", *LOCATION_PARTS))


def case_nodes_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case key and properties, before cleaning."""
    return project_nodes(incidents(spark, tables_dir), CASE.key, CASE.properties)


def case_location_edges_projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Case-AT->Location edge per row, before cleaning."""
    return project_edges(with_location_id(incidents(spark, tables_dir)), AT.source_key,
                         AT.target_key)


def case_nodes_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows without null keys; repeats stay."""
    return drop_null_keys(case_nodes_projected(spark, tables_dir), CASE.key)


def case_type_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-TYPE->CaseType edges with both ends non-null; repeats stay."""
    return drop_null_endpoints(project_edges(incidents(spark, tables_dir), TYPE.source_key,
                                             TYPE.target_key))


def case_type_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct non-null category, compared exactly."""
    return drop_null_keys(distinct_nodes(incidents(spark, tables_dir), CASE_TYPE.key),
                          CASE_TYPE.key)


def location_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Location node per location id, properties from one row."""
    return node_table(incidents(spark, tables_dir), LOCATION)


def case_nodes_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Case node per non-null key, properties from one row."""
    return node_table(incidents(spark, tables_dir), CASE)


def decompose_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five cleaned tables from one shared read, as text rows.

    The narrowed source is read once and staged as Parquet in the shared
    folder; the five tables read the staged copy.
    """
    tables, _ = decompose(incidents(spark, tables_dir), INCIDENT_GRAPH, share="stage")
    return tables_as_strings(tables)


def export_incident_graph(spark: SparkSession, source: DataFrame, root: str):
    """Write the incident graph of ``source`` under ``root``."""
    return write_graph(source, INCIDENT_GRAPH, root)


def incident_graph_export(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Export the incident graph as a bundle; one report row per dataset."""
    root = root or fresh_dir(spark, "incident_graph")
    return written_table(spark, export_incident_graph(spark, incidents(spark, tables_dir), root))


def case_node_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-line header of node_Case, from the table's own schema."""
    nodes = project_nodes(read_table(spark, tables_dir, "incidents"), CASE.key, CASE.properties)
    line = ",".join(node_header_fields(nodes.schema, CASE.key, CASE.label))
    return spark.createDataFrame([(line,)], "header string")


def incident_column_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importer header name and type of every incident column."""
    return column_annotations(read_table(spark, tables_dir, "incidents"), CASE.key, CASE.label)


def header_files(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """After an export, each dataset's header files and header line."""
    root = root or fresh_dir(spark, "incident_graph")
    export_incident_graph(spark, incidents(spark, tables_dir), root)
    files = list_bundle_files(spark, root)
    heads = dataset_headers(files, RFC4180).select("root", "dataset", "header")
    return (manifest(files).join(heads, ["root", "dataset"], "left")
            .select("dataset", F.col("header_files").cast("int").alias("header_files"),
                    "header"))


def read_back(spark: SparkSession, root: str, dataset: str,
              columns: list[tuple[str, str]]) -> DataFrame:
    """Typed rows of one dataset written under ``root`` in this library's
    dialect, read from its part files as streams."""
    _, recs = read_dataset(spark, f"{root}/{dataset}", RFC4180)
    return typed_rows(recs, columns, keep=())


CASE_TYPES = [("unique_key", "bigint"), ("case_number", "string"), ("date", "timestamp"),
              ("description", "string"), ("year", "bigint")]


def case_node_parts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write cleaned Case nodes as CSV parts and return what the files hold."""
    root = root or fresh_dir(spark, "case_nodes")
    write_tables([(node_table(incidents(spark, tables_dir), CASE), CASE)], root)
    return read_back(spark, root, CASE.dataset, CASE_TYPES)


def case_type_edge_parts(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Write Case-TYPE->CaseType edges and read their ends back as text."""
    root = root or fresh_dir(spark, "case_type_edges")
    write_edges(edge_table(incidents(spark, tables_dir), TYPE), TYPE, root)
    head, recs = read_dataset(spark, f"{root}/{TYPE.dataset}", RFC4180)
    return recs.where(F.col("well_formed")).select(
        F.try_element_at("fields", F.lit(head.start_pos)).alias("start_id"),
        F.try_element_at("fields", F.lit(head.end_pos)).alias("end_id"))


LOCATION_TYPES = [("location_id", "string"), ("block", "string"), ("latitude", "double"),
                  ("longitude", "double"), ("beat", "bigint"), ("district", "bigint"),
                  ("ward", "bigint")]


def incident_roundtrip(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write Location nodes and read them back through their header."""
    root = root or fresh_dir(spark, "locations")
    write_tables([(node_table(incidents(spark, tables_dir), LOCATION), LOCATION)], root)
    return read_back(spark, root, LOCATION.dataset, LOCATION_TYPES)



# Reference SQL (DuckDB) for the jobs above, over the tables as views.
# LOCATION_ID_SQL is the location key: SHA-256 of the non-null block and
# coordinates joined by ',', with NaN written as 'NaN'.
LOCATION_ID_SQL = ("sha256(concat_ws(',', block, "
                   "CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END, "
                   "CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END))")

SCAN_INCIDENTS_SQL = "SELECT * FROM incidents"

YEAR_SLICE_REFERENCE_SQL = """
SELECT unique_key, case_number, date, primary_type, block, latitude, longitude
FROM incidents WHERE year BETWEEN 2019 AND 2021
"""

LOCATION_HASH_KEY_SQL = f"""
SELECT unique_key, block, latitude, longitude, {LOCATION_ID_SQL} AS location_id FROM incidents
"""

CASE_NODES_PROJECTED_SQL = "SELECT unique_key, case_number, date, description, year FROM incidents"

CASE_LOCATION_EDGES_SQL = f"SELECT unique_key, {LOCATION_ID_SQL} AS location_id FROM incidents"

CASE_NODES_KEYED_SQL = """
SELECT unique_key, case_number, date, description, year FROM incidents
WHERE unique_key IS NOT NULL
"""

CASE_TYPE_EDGES_SQL = """
SELECT unique_key, primary_type FROM incidents
WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
"""

CASE_TYPE_NODES_SQL = "SELECT DISTINCT primary_type FROM incidents WHERE primary_type IS NOT NULL"

# Node deduplication keeps, per key, the row least in its properties
# (column order, nulls first), as the jobs do.
CASE_NODES_DEDUP_SQL = """
SELECT DISTINCT ON (unique_key) unique_key, case_number, date, description, year
FROM incidents WHERE unique_key IS NOT NULL
ORDER BY unique_key, case_number NULLS FIRST, date NULLS FIRST, description NULLS FIRST,
         year NULLS FIRST
"""

LOCATION_NODES_SQL = f"""
SELECT DISTINCT ON (location_id) location_id, block, latitude, longitude, beat, district, ward
FROM (SELECT {LOCATION_ID_SQL} AS location_id, * FROM incidents)
ORDER BY location_id, block NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
         beat NULLS FIRST, district NULLS FIRST, ward NULLS FIRST
"""

DECOMPOSE_INCIDENTS_SQL = f"""
SELECT DISTINCT 'node_Case' AS dataset, CAST(unique_key AS VARCHAR) AS id,
       CAST(NULL AS VARCHAR) AS other_id
FROM incidents WHERE unique_key IS NOT NULL
UNION ALL
SELECT DISTINCT 'node_Location', {LOCATION_ID_SQL}, NULL FROM incidents
UNION ALL
SELECT DISTINCT 'node_CaseType', primary_type, NULL FROM incidents WHERE primary_type IS NOT NULL
UNION ALL
SELECT 'rel_Case_AT_Location', CAST(unique_key AS VARCHAR), {LOCATION_ID_SQL}
FROM incidents WHERE unique_key IS NOT NULL
UNION ALL
SELECT 'rel_Case_TYPE_CaseType', CAST(unique_key AS VARCHAR), primary_type
FROM incidents WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
"""

INCIDENT_GRAPH_COUNTS_SQL = f"""
SELECT 'node_Case' AS dataset,
       'unique_key:ID(Case),case_number:String,date:string,description:String,year:Long' AS header,
       count(DISTINCT unique_key) AS rows FROM incidents
UNION ALL
SELECT 'node_Location',
       'location_id:ID(Location),block:String,latitude:Double,longitude:Double,beat:Long,'
       || 'district:Long,ward:Long',
       count(DISTINCT {LOCATION_ID_SQL}) FROM incidents
UNION ALL
SELECT 'node_CaseType', 'primary_type:ID(CaseType)', count(DISTINCT primary_type) FROM incidents
UNION ALL
SELECT 'rel_Case_AT_Location', ':START_ID(Case),:END_ID(Location)', count(unique_key)
FROM incidents
UNION ALL
SELECT 'rel_Case_TYPE_CaseType', ':START_ID(Case),:END_ID(CaseType)', count(*)
FROM incidents WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
"""

CASE_NODE_HEADER_SQL = """
SELECT 'unique_key:ID(Case),case_number:String,date:string,description:String,year:Long' AS header
"""

CASE_TYPE_EDGE_TEXT_SQL = """
SELECT CAST(unique_key AS VARCHAR) AS start_id, primary_type AS end_id FROM incidents
WHERE unique_key IS NOT NULL AND primary_type IS NOT NULL
"""


def incident_export_check(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Export the incident graph, read every dataset back and count rows
    that were lost or changed on the way (both zero for a sound export)."""
    from tablegraph.sinks.bundle import verify_written

    root = root or fresh_dir(spark, "incident_graph")
    src = incidents(spark, tables_dir)
    tables, _ = decompose(src, INCIDENT_GRAPH)
    export_incident_graph(spark, src, root)
    return verify_written(tables, root)


def annotated_case_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned Case nodes under their header names (``unique_key:ID(Case)``, ...)."""
    from tablegraph.functions.headers import annotate_properties

    return annotate_properties(node_table(incidents(spark, tables_dir), CASE), CASE.key,
                               CASE.label)[0]


def annotated_location_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned Case-AT->Location edges under ``:START_ID(Case)``, ``:END_ID(Location)``."""
    from tablegraph.functions.headers import annotate_endpoints

    edges = edge_table(with_location_id(incidents(spark, tables_dir)), AT)
    return annotate_endpoints(edges, AT.source_label, AT.target_label)


def read_case_nodes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the incident graph and load node_Case back by its header."""
    from tablegraph.sources.bundle_files import read_nodes

    root = root or fresh_dir(spark, "incident_graph")
    export_incident_graph(spark, incidents(spark, tables_dir), root)
    return read_nodes(spark, f"{root}/{CASE.dataset}", types={"unique_key": "bigint"})


def read_location_edges(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the incident graph and load rel_Case_AT_Location back."""
    from tablegraph.sources.bundle_files import read_edges

    root = root or fresh_dir(spark, "incident_graph")
    export_incident_graph(spark, incidents(spark, tables_dir), root)
    return read_edges(spark, f"{root}/{AT.dataset}")


def read_incident_graph(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the incident graph and load the whole bundle back as one graph;
    returns its edges with both ends labelled."""
    from tablegraph.sources.bundle_files import read_graph

    root = root or fresh_dir(spark, "incident_graph")
    export_incident_graph(spark, incidents(spark, tables_dir), root)
    return read_graph(spark, root)[1]
