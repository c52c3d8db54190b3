"""Streaming refresh jobs over the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablegraph.session import fresh_dir
from tablegraph.sources.tables import FEED_SCHEMA, table_path
from tablegraph.streaming.feed import (case_node_updates, case_type_updates, current_case_nodes,
                                       current_case_types, new_case_types, read_feed_stream,
                                       run_to_end)


def stream_case_type_nodes(spark: SparkSession, tables_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """CaseType nodes maintained from the feed stream, with first arrival.

    ``work_dir`` holds the checkpoint and the update log; rerunning with
    the same folder resumes after the last committed micro-batch.
    """
    work_dir = work_dir or fresh_dir(spark, "case_type_stream")
    feed = read_feed_stream(spark, table_path(tables_dir, "incident_feed"), FEED_SCHEMA)
    run_to_end(case_type_updates(feed), f"{work_dir}/log", f"{work_dir}/checkpoint",
               "case_type_nodes", new_case_types)
    return current_case_types(spark, f"{work_dir}/log")


def incident_feed_stream_export(spark: SparkSession, tables_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Case nodes kept current from the feed stream (newest version per key)."""
    work_dir = work_dir or fresh_dir(spark, "case_stream")
    feed = read_feed_stream(spark, table_path(tables_dir, "incident_feed"), FEED_SCHEMA)
    run_to_end(case_node_updates(feed), f"{work_dir}/log", f"{work_dir}/checkpoint",
               "case_nodes")
    return current_case_nodes(spark, f"{work_dir}/log")
