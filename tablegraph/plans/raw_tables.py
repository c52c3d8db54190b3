"""Raw tables written as datasets in one call each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.plans.incident_graph import incidents
from tablegraph.plans.staff_graph import staff_roles
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import write_edges, write_nodes
from tablegraph.spec import EdgeSpec, NodeSpec


def raw_table_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write whole source tables as Case and Person nodes and HELD_BY edges.

    The writes themselves drop rows without a key or an end and repeated
    nodes; each report row says how many.
    """
    root = root or fresh_dir(spark, "raw_tables")
    roster = staff_roles(spark, tables_dir)
    written = [
        write_nodes(incidents(spark, tables_dir), NodeSpec("Case", "UNIQUE_KEY"), root),
        write_nodes(roster, NodeSpec("Person", "person_id"), root),
        write_edges(roster, EdgeSpec("Job", "job_id", "HELD_BY", "Person", "person_id"), root)]
    return spark.createDataFrame(
        [(w.dataset, w.header, w.input_rows, w.null_keys, w.repeats, w.rows) for w in written],
        "dataset string, header string, input_rows bigint, null_keys bigint, repeats bigint, "
        "rows bigint")
