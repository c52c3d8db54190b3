"""A hand-built incident table through the whole incident export.

The eight rows are made up for the test: a repeated row, a null key, null
and half-null coordinates, a null category and a category with no other
case.
"""

from __future__ import annotations

import datetime
import tempfile

from pyspark.sql import functions as F

from tablegraph import NodeSpec
from tablegraph.functions.keys import hash_key
from tablegraph.operators.model import node_table
from tablegraph.plans.incident_graph import LOCATION, export_incident_graph

COLS = ("unique_key bigint, case_number string, date timestamp, description string, year bigint, "
        "block string, latitude double, longitude double, beat bigint, district bigint, "
        "ward bigint, primary_type string")


def ts(day, hour):
    return datetime.datetime(2020, 1, day, hour)


ROWS = [
    (1, "C1", ts(1, 10), "SIMPLE", 2020, "A ST", 41.5, -87.5, 111, 1, 42, "BATTERY"),
    (2, "C2", ts(2, 11), "RETAIL", 2020, "A ST", 41.5, -87.5, 112, 1, 42, "THEFT"),
    (2, "C2", ts(2, 11), "RETAIL", 2020, "A ST", 41.5, -87.5, 112, 1, 42, "THEFT"),
    (3, "C3", ts(3, 12), "RETAIL", 2020, "B ST", None, None, 211, 2, 3, "THEFT"),
    (4, "C4", ts(4, 13), "OTHER", 2020, "C ST", 41.5, None, 311, 3, 5, None),
    (5, "C5", ts(5, 14), "RETAIL", 2020, "C ST", None, 41.5, 311, 3, 5, "THEFT"),
    (6, "C6", ts(6, 15), "SIMPLE", 2020, None, None, None, None, None, None, "BATTERY"),
    (None, "C7", ts(7, 16), "BY FIRE", 2020, "A ST", 41.5, -87.5, 111, 1, 42, "ARSON"),
]


def test_location_hashes(spark):
    df = spark.createDataFrame([("A ST", 41.5, -87.5), ("B ST", None, None), ("C ST", 41.5, None),
                                (None, None, None)], "block string, latitude double, longitude double")
    got = [r.h for r in df.select(hash_key("block", "latitude", "longitude").alias("h")).collect()]
    assert got == ["8d82d3296d426c8bc1f24d7d2d3fc465cbc49a54e13361311c8f66f9418d8908",
                   "27d14565c4c49b9d1de6892a33244ddd844cd61e4add3cee31331cb8ec0bf3d1",
                   "918f75f67d64e5b5c109b4576124185eccb22212a813272ae4dc539362f3dcd1",
                   "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"]


def test_strict_keys_separate_collisions(spark):
    df = spark.createDataFrame([("a", None, "1"), ("a", "1", None), ("a,b", "c", None),
                                ("a", "b,c", None)], "x string, y string, z string")
    plain = [r.h for r in df.select(hash_key("x", "y", "z").alias("h")).collect()]
    strict = [r.h for r in df.select(hash_key("x", "y", "z", strict=True).alias("h")).collect()]
    assert plain[0] == plain[1] and plain[2] == plain[3]
    assert len(set(strict)) == 4


def test_incident_export_counts(spark):
    df = spark.createDataFrame(ROWS, COLS)
    written = export_incident_graph(spark, df, tempfile.mkdtemp(prefix="incidents-"))
    assert [(w.dataset, w.rows) for w in written] == [
        ("node_Case", 6), ("node_Location", 4), ("node_CaseType", 3),
        ("rel_Case_AT_Location", 7), ("rel_Case_TYPE_CaseType", 6)]
    assert written[1].header == ("location_id:ID(Location),block:String,latitude:Double,"
                                 "longitude:Double,beat:Long,district:Long,ward:Long")
    a_st = (node_table(df, LOCATION).where(F.col("block") == "A ST").collect())
    assert [r.beat for r in a_st] == [111]
    strict = node_table(df, NodeSpec("Location", "location_id", LOCATION.properties,
                                     key_parts=LOCATION.key_parts), strict=True)
    assert strict.count() == 5
