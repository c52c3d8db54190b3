"""The incident graph as it stands now, with location ids that cannot collide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablegraph.functions.keys import hash_key
from tablegraph.plans.incident_checks import merge_feed
from tablegraph.plans.incident_graph import INCIDENT_GRAPH, LOCATION_PARTS, incidents
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import write_graph, written_table


def strict_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct place with an id of its own, its plain hashed id, and how
    many places share that one (``places``; 1 means no collision)."""
    place = F.struct(*LOCATION_PARTS)
    places = (incidents(spark, tables_dir)
              .groupBy(hash_key(*LOCATION_PARTS, strict=True).alias("strict_id"))
              .agg(F.min(place).alias("place"))
              .select("strict_id", "place.*"))
    return (places.withColumn("location_id", hash_key(*LOCATION_PARTS))
            .withColumn("places", F.count(F.lit(1)).over(Window.partitionBy("location_id"))))


def current_graph_export(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Export one version per case, with the change feed merged in; one report
    row per dataset.

    The merged table is staged once and all datasets are cut from it, so
    superseded versions leave neither nodes nor edges.
    """
    root = root or fresh_dir(spark, "current_graph")
    return written_table(spark, write_graph(merge_feed(spark, tables_dir), INCIDENT_GRAPH, root,
                                            share="stage", strict=True))


# Reference SQL (DuckDB) for the place ids, over the tables as views.
STRICT_LOCATION_KEYS_SQL = """
WITH texts AS (
  SELECT DISTINCT block, latitude, longitude,
         CASE WHEN isnan(latitude) THEN 'NaN' ELSE CAST(latitude AS VARCHAR) END AS lat,
         CASE WHEN isnan(longitude) THEN 'NaN' ELSE CAST(longitude AS VARCHAR) END AS lon
  FROM incidents),
ids AS (
  SELECT sha256(coalesce(length(block) || ':' || block, '-') || ','
                || coalesce(length(lat) || ':' || lat, '-') || ','
                || coalesce(length(lon) || ':' || lon, '-')) AS strict_id,
         block, latitude, longitude, sha256(concat_ws(',', block, lat, lon)) AS location_id
  FROM texts)
SELECT *, count(*) OVER (PARTITION BY location_id) AS places FROM ids
"""
