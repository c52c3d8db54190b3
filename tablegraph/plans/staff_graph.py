"""The staff graph: Person and Job nodes with Person-WORKS_AS->Job edges.

The roster has one row per person and job held, so a person repeats on
several rows and a job on many; edges carry the pay and hours of the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.headers import column_annotations
from tablegraph.operators.model import edge_table, node_table
from tablegraph.operators.quality import spelling_conflicts
from tablegraph.plans.incident_graph import read_back
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import write_graph, written_table
from tablegraph.sources.tables import read_table
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec

PERSON = NodeSpec("Person", "person_id", ("name", "hired_on", "active", "badge_class"))
JOB = NodeSpec("Job", "job_id", ("job_name",))
WORKS_AS = EdgeSpec("Person", "person_id", "WORKS_AS", "Job", "job_id",
                    ("hourly_rate", "weekly_hours"))
STAFF_GRAPH = GraphSpec((PERSON, JOB), (WORKS_AS,))


def staff_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staff_roles")


def person_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Person node per person id, properties from one roster row."""
    return node_table(staff_roles(spark, tables_dir), PERSON)


def job_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Job node per job id, with one of its spellings."""
    return node_table(staff_roles(spark, tables_dir), JOB)


def person_job_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person-WORKS_AS->Job edges with pay and hours; repeats stay."""
    return edge_table(staff_roles(spark, tables_dir), WORKS_AS)


def person_job_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One WORKS_AS edge per person and job with its hire date, both dates taken
    from the roster row with the newest review; a missing review is the oldest."""
    roster = staff_roles(spark, tables_dir).where(
        F.col("person_id").isNotNull() & F.col("job_id").isNotNull())
    newest = roster.groupBy("person_id", "job_id").agg(
        F.max(F.struct("last_review", "hired_on")).alias("row"))
    return newest.select("person_id", "job_id", "row.hired_on", "row.last_review")


def staff_graph_export(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export the staff graph as a bundle; one report row per dataset."""
    root = root or fresh_dir(spark, "staff_graph")
    return written_table(spark, write_graph(staff_roles(spark, tables_dir), STAFF_GRAPH, root))


def staff_graph_roundtrip(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Export the staff graph, then read node_Person back by its header.

    The id and the unmapped types (date, boolean, smallint) come back as
    text.
    """
    root = root or fresh_dir(spark, "staff_graph")
    write_graph(staff_roles(spark, tables_dir), STAFF_GRAPH, root)
    cols = [(c, "string") for c in ("person_id", "name", "hired_on", "active", "badge_class")]
    return read_back(spark, root, PERSON.dataset, cols)


def staff_column_annotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importer header name and type of every roster column, for Person."""
    return column_annotations(staff_roles(spark, tables_dir), PERSON.key, PERSON.label)


def job_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job ids whose title is spelled differently across roster rows."""
    return spelling_conflicts(staff_roles(spark, tables_dir), "job_id", "job_name")


# Reference SQL (DuckDB) for the jobs above, over the tables as views. Node
# deduplication keeps the row least in its properties (nulls first).
PERSON_NODES_SQL = """
SELECT DISTINCT ON (person_id) person_id, name, hired_on, active, badge_class
FROM staff_roles WHERE person_id IS NOT NULL
ORDER BY person_id, name NULLS FIRST, hired_on NULLS FIRST, active NULLS FIRST,
         badge_class NULLS FIRST
"""

JOB_NODES_SQL = """
SELECT DISTINCT ON (job_id) job_id, job_name FROM staff_roles WHERE job_id IS NOT NULL
ORDER BY job_id, job_name NULLS FIRST
"""

PERSON_JOB_EDGES_SQL = """
SELECT person_id, job_id, hourly_rate, weekly_hours FROM staff_roles
WHERE person_id IS NOT NULL AND job_id IS NOT NULL
"""

JOB_NAME_CONFLICTS_SQL = """
SELECT job_id, count(DISTINCT job_name) + max(CASE WHEN job_name IS NULL THEN 1 ELSE 0 END)
       AS spellings, count(*) AS rows
FROM staff_roles WHERE job_id IS NOT NULL GROUP BY job_id
HAVING count(DISTINCT job_name) + max(CASE WHEN job_name IS NULL THEN 1 ELSE 0 END) >= 2
"""

STAFF_GRAPH_COUNTS_SQL = """
SELECT 'node_Person' AS dataset,
       'person_id:ID(Person),name:String,hired_on:string,active:string,badge_class:string'
       AS header, count(DISTINCT person_id) AS rows FROM staff_roles
UNION ALL
SELECT 'node_Job', 'job_id:ID(Job),job_name:String', count(DISTINCT job_id) FROM staff_roles
UNION ALL
SELECT 'rel_Person_WORKS_AS_Job', ':START_ID(Person),:END_ID(Job),hourly_rate,weekly_hours',
       count(*) FROM staff_roles WHERE person_id IS NOT NULL AND job_id IS NOT NULL
"""
