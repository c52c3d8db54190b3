"""Jobs without reference SQL, checked against brute force or round trips."""

from __future__ import annotations

import collections

import duckdb
import pytest
from pyspark.sql import functions as F

from tablegraph.functions.headers import TYPE_NAMES
from tablegraph.plans import bundle_reports as br
from tablegraph.plans import incident_graph as ig
from tablegraph.plans import spec_graphs as sg
from tablegraph.plans import staff_graph as st
from tests.helpers import rows_of
from tests.test_bundle_reports import graph


def expected_annotations(df, key, label):
    out = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType.simpleString()
        name = f"{f.name}:ID({label})" if f.name == key else f"{f.name}:{TYPE_NAMES.get(t, 'string')}"
        out.append((f.name, i + 1, t, name, t in TYPE_NAMES))
    return sorted(out)


def test_column_annotations(spark, small_dir):
    inc = ig.incidents(spark, small_dir)
    got = sorted(map(tuple, ig.incident_column_annotations(spark, small_dir).collect()))
    assert got == expected_annotations(inc, "unique_key", "Case")
    names = {r[0]: r[3] for r in got}
    assert names["date"] == "date:string" and names["arrest"] == "arrest:string"
    assert names["latitude"] == "latitude:Double"
    got = {r.column: r.header_name for r in st.staff_column_annotations(spark, small_dir).collect()}
    assert got == {"person_id": "person_id:ID(Person)", "name": "name:String",
                   "job_id": "job_id:Int", "job_name": "job_name:String",
                   "hired_on": "hired_on:string", "hourly_rate": "hourly_rate:string",
                   "weekly_hours": "weekly_hours:Float", "active": "active:string",
                   "badge_class": "badge_class:string", "last_review": "last_review:string"}


def test_header_files(spark, small_dir):
    got = {r.dataset: (r.header_files, r.header) for r in ig.header_files(spark, small_dir).collect()}
    assert got == {
        "node_Case": (1, "unique_key:ID(Case),case_number:String,date:string,description:String,"
                         "year:Long"),
        "node_Location": (1, "location_id:ID(Location),block:String,latitude:Double,"
                             "longitude:Double,beat:Long,district:Long,ward:Long"),
        "node_CaseType": (1, "primary_type:ID(CaseType)"),
        "rel_Case_AT_Location": (1, ":START_ID(Case),:END_ID(Location)"),
        "rel_Case_TYPE_CaseType": (1, ":START_ID(Case),:END_ID(CaseType)"),
    }


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_round_trips_equal_written_rows(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    assert rows_of(ig.incident_roundtrip(spark, tables_dir)) == \
        rows_of(ig.location_nodes(spark, tables_dir))
    people = st.person_nodes(spark, tables_dir).select(
        *[F.col(c).cast("string").alias(c) for c in ("person_id", "name", "hired_on", "active",
                                                      "badge_class")])
    assert rows_of(st.staff_graph_roundtrip(spark, tables_dir)) == rows_of(people)


def test_at_edges(spark, mid_dir):
    _, edges = graph(mid_dir)
    want = sorted(((r, rel, a, b) for r, rel, s, a, t, b in edges
                   if (s, rel, t) == ("Case", "AT", "Location")), key=repr)
    got = sorted(map(tuple, br.bundle_at_edges(spark, mid_dir).collect()), key=repr)
    assert got == want


def spec_problems(rows, columns):
    """The spec checks written out row by row."""
    out = set()
    by_graph = collections.defaultdict(list)
    for r in rows:
        by_graph[r["graph_name"]].append(r)
    for g, rs in by_graph.items():
        hashed = {r["key_column"].lower() for r in rs
                  if r["kind"] == "node" and r["key_parts"] is not None}
        labels = {r["label"] for r in rs if r["kind"] == "node"}
        for r in rs:
            cols = columns[r["source_table"]]
            if r["kind"] == "node":
                names = ([] if r["key_parts"] is not None else [r["key_column"]])
                names += list(r["key_parts"] or []) + list(r["property_columns"] or [])
                edge_keys = set()
            else:
                names = [r["source_key"], r["target_key"]] + list(r["property_columns"] or [])
                edge_keys = {r["source_key"].lower(), r["target_key"].lower()}
                for lab in (r["source_label"], r["target_label"]):
                    if lab not in labels:
                        out.add((r["spec_id"], g, "undeclared label"))
            for c in names:
                c = c.lower()
                if c not in cols and not (c in hashed and c in edge_keys):
                    out.add((r["spec_id"], g, "unknown column"))
        distinct = {tuple(sorted((k, repr(v)) for k, v in r.items())): r for r in rs}
        dirs = collections.defaultdict(list)
        for r in distinct.values():
            d = (f"node_{r['label']}" if r["kind"] == "node" else
                 f"rel_{r['source_label']}_{r['rel_type']}_{r['target_label']}")
            dirs[d].append(r)
        for d, group in dirs.items():
            if len(group) > 1:
                out.update((r["spec_id"], g, "directory collision") for r in group)
        seen = collections.Counter(tuple(sorted((k, repr(v)) for k, v in r.items())) for r in rs)
        for r in rs:
            if seen[tuple(sorted((k, repr(v)) for k, v in r.items()))] > 1:
                out.add((r["spec_id"], g, "duplicate row"))
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_spec_validation(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    specs = [r.asDict() for r in sg.graph_specs(spark, tables_dir).collect()]
    columns = {t: {c.lower() for c in df.columns}
               for t, df in sg.sources(spark, tables_dir).items()}
    got = sorted(map(tuple, sg.spec_validation(spark, tables_dir).collect()))
    assert got == spec_problems(specs, columns)
    assert {g for _, g, _ in got} >= {"legacy_graph"}
    assert not {g for _, g, _ in got} & {"incident_graph", "district_graph"}


def test_unwritable_columns(spark, small_dir):
    got = sorted(map(tuple, sg.unwritable_columns(spark, small_dir).collect()))
    assert got == [("graph_specs", "key_parts", "array<string>"),
                   ("graph_specs", "property_columns", "array<string>")]


def test_district_graph_counts(spark, small_dir):
    q = f"""
      SELECT 'node_Beat', count(DISTINCT beat) FROM read_parquet('{small_dir}/incidents.parquet')
      UNION ALL SELECT 'node_District', count(DISTINCT district)
        FROM read_parquet('{small_dir}/incidents.parquet')
      UNION ALL SELECT 'node_Ward', count(DISTINCT ward)
        FROM read_parquet('{small_dir}/incidents.parquet')
      UNION ALL SELECT 'node_Case', count(DISTINCT unique_key)
        FROM read_parquet('{small_dir}/incidents.parquet')
      UNION ALL SELECT 'rel_Beat_IN_District', count(*)
        FROM read_parquet('{small_dir}/incidents.parquet')
        WHERE beat IS NOT NULL AND district IS NOT NULL
      UNION ALL SELECT 'rel_Case_IN_WARD_Ward', count(*)
        FROM read_parquet('{small_dir}/incidents.parquet')
        WHERE unique_key IS NOT NULL AND ward IS NOT NULL"""
    want = dict(duckdb.sql(q).fetchall())
    got = {r.dataset: r.rows for r in sg.district_graph_export(spark, small_dir).collect()}
    assert got == want


def test_read_jobs_and_annotated_tables(spark, small_dir):
    nodes = ig.case_nodes_dedup(spark, small_dir).withColumn(
        "date", F.date_format(F.to_utc_timestamp("date", spark.conf.get(
            "spark.sql.session.timeZone")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
    assert rows_of(ig.read_case_nodes(spark, small_dir)) == rows_of(nodes)
    edges = ig.read_location_edges(spark, small_dir)
    assert edges.count() == ig.case_location_edges_projected(spark, small_dir).where(
        F.col("unique_key").isNotNull()).count()
    whole = ig.read_incident_graph(spark, small_dir)
    assert sorted(r.rel_type for r in whole.select("rel_type").distinct().collect()) == ["AT", "TYPE"]
    annotated = ig.annotated_case_nodes(spark, small_dir)
    assert annotated.columns == ["unique_key:ID(Case)", "case_number:String", "date:string",
                                 "description:String", "year:Long"]
    assert ig.annotated_location_edges(spark, small_dir).columns == [
        ":START_ID(Case)", ":END_ID(Location)"]


def test_late_rows_go_to_a_side_table(spark, odd_dir):
    import tempfile

    from tablegraph.plans import incident_checks as ic

    out = tempfile.mkdtemp(prefix="split-")
    late = ic.late_feed_rows(spark, odd_dir, out_dir=out)
    in_time = spark.read.parquet(f"{out}/arrival=in_time")
    feed = ic.incident_feed(spark, odd_dir)
    assert late.count() + in_time.count() == feed.count()
    assert late.count() > 0


def test_upsert_rerun_gives_the_same_state(spark, odd_dir):
    import tempfile

    from tablegraph.plans import incident_checks as ic

    state = tempfile.mkdtemp(prefix="state-")
    first = rows_of(ic.incident_feed_upsert(spark, odd_dir, state_dir=state))
    again = rows_of(ic.incident_feed_upsert(spark, odd_dir, state_dir=state))
    assert first == again
    assert len({r[0] for r in first}) == len(first)
