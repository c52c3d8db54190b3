"""Checks and version handling on the incident extract and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.operators.quality import (blank_variants, hash_collisions, heavy_hitters,
                                          key_conflicts, property_conflicts, repeated_rows)
from tablegraph.operators.versions import (behind_watermark, changed_nodes, latest_versions,
                                           reclassified, upsert_feed)
from tablegraph.plans.incident_graph import LOCATION_PARTS, incidents, with_location_id
from tablegraph.session import fresh_dir
from tablegraph.sources.tables import FEED_SCHEMA, INCIDENT_SCHEMA, read_table


def incident_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_feed", FEED_SCHEMA)


def heavy_hitter_blocks(spark: SparkSession, tables_dir: str,
                        threshold: float = 0.01) -> DataFrame:
    """Blocks holding at least ``threshold`` of all incident rows."""
    return heavy_hitters(incidents(spark, tables_dir).select("block"), "block", threshold)


def surrogate_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids shared by different (block, latitude, longitude) triples."""
    return hash_collisions(incidents(spark, tables_dir), "location_id", LOCATION_PARTS)


def location_property_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area codes that disagree among rows of one location id."""
    df = with_location_id(incidents(spark, tables_dir))
    return property_conflicts(df, "location_id", ["beat", "district", "ward"])


def blank_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category and block values that differ only by surrounding blanks."""
    return blank_variants(incidents(spark, tables_dir), ["primary_type", "block"])


def case_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records numbers attached to more than one case key."""
    return key_conflicts(incidents(spark, tables_dir), "case_number", "unique_key")


def latest_incident_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each case in the extract."""
    return latest_versions(incidents(spark, tables_dir))


def repeated_incident_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows stored more than once; (unique_key, updated_on) identifies a row."""
    return repeated_rows(incidents(spark, tables_dir), ["unique_key", "updated_on"])


def merge_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = incidents(spark, tables_dir)
    return upsert_feed(base, incident_feed(spark, tables_dir))


def incident_feed_upsert(spark: SparkSession, tables_dir: str,
                         state_dir: str | None = None) -> DataFrame:
    """Merge the feed into the extract and write the result as the new state.

    The state is written to ``state_dir`` (replacing it) and read back, so
    the returned table is the stored one; the same inputs give the same
    table.
    """
    state_dir = state_dir or fresh_dir(spark, "incident_state")
    merge_feed(spark, tables_dir).write.mode("overwrite").parquet(state_dir)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(state_dir)


CASE_PROPERTIES = ["case_number", "date", "description", "year"]


def changed_case_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case nodes the feed adds or alters."""
    return changed_nodes(incidents(spark, tables_dir).where(F.col("unique_key").isNotNull()),
                         incident_feed(spark, tables_dir), CASE_PROPERTIES)


def type_edge_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-TYPE edges to remove and add after the feed reclassifies cases."""
    return reclassified(incidents(spark, tables_dir).where(F.col("unique_key").isNotNull()),
                        incident_feed(spark, tables_dir), "primary_type")


def late_feed_rows(spark: SparkSession, tables_dir: str, delay: str = "1 day",
                   out_dir: str | None = None) -> DataFrame:
    """Feed rows behind the event-time watermark, written to a side table.

    In-time rows go to ``<out_dir>/in_time`` for the refresh; late rows to
    ``<out_dir>/late``, which is returned.
    """
    out_dir = out_dir or fresh_dir(spark, "feed_split")
    flagged = behind_watermark(incident_feed(spark, tables_dir), delay=delay)
    flagged = flagged.withColumn("arrival", F.when(F.col("late"), "late").otherwise("in_time"))
    (flagged.drop("late", "watermark").write.mode("overwrite").partitionBy("arrival")
     .parquet(out_dir))
    # Read by the partition column: without late rows there is no such folder.
    split = spark.read.schema(T.StructType([*FEED_SCHEMA.fields, T.StructField("arrival", T.StringType())]))
    late = split.parquet(out_dir).where(F.col("arrival") == "late")
    return late.select("unique_key", "updated_on", "ingested_at")


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
HEAVY_HITTER_BLOCKS_SQL = """
SELECT block, count(*) / (SELECT count(*) FROM incidents) AS share
FROM incidents WHERE block IS NOT NULL GROUP BY block
HAVING count(*) / (SELECT count(*) FROM incidents) >= 0.01
"""

SURROGATE_KEY_COLLISIONS_SQL = """
SELECT location_id, count(*) AS variants FROM (
  SELECT DISTINCT sha256(concat_ws(',', block,
           CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END,
           CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END))
           AS location_id, block, latitude, longitude
  FROM incidents)
GROUP BY location_id HAVING count(*) > 1
"""

LOCATION_PROPERTY_CONFLICTS_SQL = """
WITH t AS (
  SELECT sha256(concat_ws(',', block,
           CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END,
           CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END))
           AS location_id, beat, district, ward
  FROM incidents),
v AS (
  SELECT location_id, 'beat' AS property, CAST(beat AS VARCHAR) AS value FROM t
  UNION ALL SELECT location_id, 'district', CAST(district AS VARCHAR) FROM t
  UNION ALL SELECT location_id, 'ward', CAST(ward AS VARCHAR) FROM t)
SELECT location_id, property, count(DISTINCT coalesce(value, '<null>')) AS values,
       count(*) AS rows
FROM v GROUP BY location_id, property
HAVING count(DISTINCT coalesce(value, '<null>')) > 1
"""

BLANK_KEY_VARIANTS_SQL = """
SELECT 'primary_type' AS column, regexp_replace(primary_type, '^\\s+|\\s+$', '', 'g') AS trimmed,
       count(DISTINCT primary_type) AS variants, count(*) AS rows
FROM incidents WHERE primary_type IS NOT NULL GROUP BY 2
HAVING count(DISTINCT primary_type) >= 2
UNION ALL
SELECT 'block', regexp_replace(block, '^\\s+|\\s+$', '', 'g'), count(DISTINCT block), count(*)
FROM incidents WHERE block IS NOT NULL GROUP BY 2
HAVING count(DISTINCT block) >= 2
"""

CASE_NUMBER_CONFLICTS_SQL = """
SELECT case_number, count(DISTINCT unique_key) AS keys, count(*) AS rows
FROM incidents WHERE case_number IS NOT NULL GROUP BY case_number
HAVING count(DISTINCT unique_key) >= 2
"""

LATEST_INCIDENT_VERSIONS_SQL = """
SELECT DISTINCT ON (unique_key) * FROM incidents WHERE unique_key IS NOT NULL
ORDER BY unique_key, updated_on DESC
"""

REPEATED_INCIDENT_ROWS_SQL = """
SELECT unique_key, updated_on, count(*) AS copies FROM incidents
GROUP BY unique_key, updated_on HAVING count(*) > 1
"""

# The feed merged into the extract: newest updated_on, feed before extract
# on ties, then latest arrival.
INCIDENT_FEED_UPSERT_SQL = """
SELECT * EXCLUDE (src, arrived) FROM (
  SELECT DISTINCT ON (unique_key) * FROM (
    SELECT *, 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS arrived FROM incidents
    WHERE unique_key IS NOT NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (ingested_at), 1 AS src, ingested_at AS arrived FROM incident_feed
    WHERE unique_key IS NOT NULL)
  ORDER BY unique_key, updated_on DESC, src DESC, arrived DESC NULLS LAST)
"""

CHANGED_CASE_NODES_SQL = f"""
WITH b AS ({LATEST_INCIDENT_VERSIONS_SQL}), a AS ({INCIDENT_FEED_UPSERT_SQL})
SELECT a.unique_key, a.case_number, a.date, a.description, a.year,
       CASE WHEN b.unique_key IS NULL THEN 'new' ELSE 'updated' END AS change
FROM a LEFT JOIN b ON a.unique_key = b.unique_key
WHERE b.unique_key IS NULL
   OR a.case_number IS DISTINCT FROM b.case_number OR a.date IS DISTINCT FROM b.date
   OR a.description IS DISTINCT FROM b.description OR a.year IS DISTINCT FROM b.year
"""

TYPE_EDGE_CHANGES_SQL = f"""
WITH b AS ({LATEST_INCIDENT_VERSIONS_SQL}), a AS ({INCIDENT_FEED_UPSERT_SQL})
SELECT a.unique_key, b.primary_type AS old_type, a.primary_type AS new_type
FROM a LEFT JOIN b ON a.unique_key = b.unique_key
WHERE a.primary_type IS DISTINCT FROM b.primary_type
"""

LATE_FEED_ROWS_SQL = """
WITH arrivals AS (
  SELECT ingested_at, max(updated_on) AS mx FROM incident_feed GROUP BY ingested_at),
marks AS (
  SELECT ingested_at, max(mx) OVER (ORDER BY ingested_at
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 DAY AS watermark
  FROM arrivals)
SELECT f.unique_key, f.updated_on, f.ingested_at
FROM incident_feed f JOIN marks m USING (ingested_at)
WHERE f.updated_on < m.watermark
"""
