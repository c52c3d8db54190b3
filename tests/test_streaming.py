"""Streaming refresh: a restart resumes after the last committed batch and
ends with the same node set as a batch run over everything."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tablegraph.operators.versions import newest_per_key
from tablegraph.plans.feed_streams import incident_feed_stream_export, stream_case_type_nodes
from tablegraph.sources.tables import FEED_SCHEMA


def split_feed(spark, odd_dir):
    """A tables folder whose feed arrives in two parts; returns (folder, part2)."""
    feed = spark.read.schema(FEED_SCHEMA).parquet(os.path.join(odd_dir, "incident_feed.parquet"))
    cut = feed.approxQuantile("unique_key", [0.5], 0.0)[0]
    folder = tempfile.mkdtemp(prefix="feed-")
    first = feed.where(F.col("unique_key") <= cut)
    second = feed.where(F.col("unique_key") > cut)
    first.repartition(2).write.parquet(f"{folder}/incident_feed.parquet")
    return folder, second, feed


def test_case_nodes_resume(spark, odd_dir):
    folder, second, feed = split_feed(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="work-")
    part1 = incident_feed_stream_export(spark, folder, work_dir=work).count()
    second.repartition(2).write.mode("append").parquet(f"{folder}/incident_feed.parquet")
    got = incident_feed_stream_export(spark, folder, work_dir=work)
    again = incident_feed_stream_export(spark, folder, work_dir=work)
    cols = ["unique_key", "case_number", "date", "description", "year", "updated_on"]
    want = (newest_per_key(feed.select(*cols, "ingested_at"), "unique_key",
                           ["updated_on", "ingested_at"]).select(*cols))
    assert 0 < part1 < want.count()
    assert sorted(got.collect()) == sorted(want.collect())
    assert sorted(again.collect()) == sorted(want.collect())


def test_case_types_resume(spark, odd_dir):
    folder, second, feed = split_feed(spark, odd_dir)
    work = tempfile.mkdtemp(prefix="work-")
    stream_case_type_nodes(spark, folder, work_dir=work).collect()
    second.repartition(2).write.mode("append").parquet(f"{folder}/incident_feed.parquet")
    got = stream_case_type_nodes(spark, folder, work_dir=work)
    want = (feed.where(F.col("primary_type").isNotNull()).groupBy("primary_type")
            .agg(F.min("ingested_at").alias("first_seen")))
    assert sorted(got.collect()) == sorted(want.collect())
