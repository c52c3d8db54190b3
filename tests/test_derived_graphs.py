"""Jobs whose edges or keys are computed. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tablegraph.functions.csv_text import BACKSLASH, RFC4180
from tablegraph.operators.ordering import with_next
from tablegraph.operators.versions import behind_watermark
from tablegraph.plans import derived_graphs
from tablegraph.plans.current_graph import current_graph_export
from tablegraph.plans.incident_checks import merge_feed
from tablegraph.plans.raw_tables import raw_table_export
from tablegraph.plans.spec_graphs import (SPEC_COLUMNS, export_graphs, graph_specs, source_columns,
                                          sources, validate_specs)
from tablegraph.plans.staff_graph import person_job_history
from tablegraph.session import child_names, fresh_dir
from tablegraph.sinks.bundle import write_nodes
from tablegraph.sources.bundle_files import read_edges, read_nodes
from tablegraph.spec import NodeSpec
from tablegraph.streaming.feed import new_case_types


def test_next_row_of_a_key_that_fills_many_blocks(spark):
    rows = [(1 if i % 10 else 2 + i % 3, i // 2, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, id int").repartition(5)
    got = {(r.k, r.id): r.after for r in with_next(df, "k", ["t", "id"], "after").collect()}
    want = {}
    for key in {r[0] for r in rows}:
        ids = [i for k, _, i in sorted(rows, key=lambda r: (r[1], r[2])) if k == key]
        want |= {(key, a): b for a, b in zip(ids, ids[1:] + [None])}
    assert got == want


def test_watermark_over_arrivals_within_one_hour(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(days=(i * 37) % 9), start + dt.timedelta(seconds=i // 3))
            for i in range(900)]
    feed = spark.createDataFrame(rows, "unique_key long, updated_on timestamp, ingested_at timestamp")
    late = {r.unique_key for r in behind_watermark(feed).where("late").collect()}
    want = set()
    for key, updated, arrived in rows:
        before = [u for _, u, a in rows if a < arrived]
        if before and updated < max(before) - dt.timedelta(days=1):
            want.add(key)
    assert late == want and want


def test_current_graph_has_one_version_per_case(spark, odd_dir):
    root = fresh_dir(spark, "current")
    rows = {r.dataset: r.rows for r in current_graph_export(spark, odd_dir, root).collect()}
    cases = merge_feed(spark, odd_dir)
    n = cases.count()
    assert rows["node_Case"] == rows["rel_Case_AT_Location"] == n
    assert rows["rel_Case_TYPE_CaseType"] == cases.where("primary_type is not null").count()
    places = read_nodes(spark, f"{root}/node_Location")
    ends = read_edges(spark, f"{root}/rel_Case_AT_Location")
    assert ends.join(places, ends.dst == places.location_id, "left_anti").count() == 0


def test_raw_writes_account_for_every_row(spark, odd_dir):
    root = fresh_dir(spark, "raw")
    report = {r.dataset: r for r in raw_table_export(spark, odd_dir, root).collect()}
    assert list(report) == ["node_Case", "node_Person", "rel_Job_HELD_BY_Person"]
    roster = sources(spark, odd_dir)["staff_roles"]
    person, edge = report["node_Person"], report["rel_Job_HELD_BY_Person"]
    assert person.input_rows == edge.input_rows == roster.count()
    assert person.null_keys == roster.where("person_id is null").count()
    assert person.rows == roster.select("person_id").where("person_id is not null").distinct().count()
    assert edge.rows == roster.where("person_id is not null and job_id is not null").count()
    assert edge.header.startswith(":END_ID(Person),name,:START_ID(Job),job_name")
    for r in report.values():
        assert r.input_rows == r.null_keys + r.repeats + r.rows
    assert read_nodes(spark, f"{root}/node_Person").count() == person.rows


def test_raw_write_of_an_empty_table(spark):
    w = write_nodes(spark.createDataFrame([], "k int, v string"), NodeSpec("E", "k"), fresh_dir(spark, "e"))
    assert (w.input_rows, w.null_keys, w.repeats, w.rows) == (0, 0, 0, 0)


def test_job_history_keeps_the_newest_review(spark, odd_dir):
    roster = sources(spark, odd_dir)["staff_roles"].collect()
    best = {}
    for r in roster:
        if r.person_id is not None and r.job_id is not None:
            best.setdefault((r.person_id, r.job_id), []).append((r.last_review, r.hired_on))
    got = person_job_history(spark, odd_dir).collect()
    assert len(got) == len(best)
    for r in got:
        held = best[r.person_id, r.job_id]
        newest = max((review for review, _ in held if review), default=None)
        assert r.last_review == newest and (newest, r.hired_on) in held


def test_refused_graphs_leave_the_others_alone(spark, odd_dir):
    specs, tables = graph_specs(spark, odd_dir), sources(spark, odd_dir)
    good = specs.where("graph_name = 'incident_graph'").select(*SPEC_COLUMNS).distinct()
    used = good.withColumn("graph_name", F.lit("used"))
    faulty = good.withColumn("graph_name", F.lit("faulty")).withColumn(
        "property_columns", F.array(F.lit("no_such_column")))
    roots = {n: fresh_dir(spark, n) for n in ("incident_graph", "used", "faulty")}
    write_nodes(spark.createDataFrame([(1,)], "k int"), NodeSpec("Old", "k"), roots["used"])
    report = {r.graph_name: r for r in
              export_graphs(spark, good.union(used).union(faulty), tables, roots).collect()}
    assert {n: r.status for n, r in report.items()} == {
        "incident_graph": "exported", "used": "stale root", "faulty": "invalid specs"}
    assert report["incident_graph"].datasets == len(child_names(spark, roots["incident_graph"])) == 5
    assert child_names(spark, roots["used"]) == ["node_Old"]
    assert child_names(spark, roots["faulty"]) == []


def test_hashed_key_excuses_edge_keys_only(spark, odd_dir):
    specs = graph_specs(spark, odd_dir).where("graph_name = 'incident_graph'").select(*SPEC_COLUMNS).distinct()
    at = specs.where("rel_type = 'AT'").withColumn("graph_name", F.lit("g"))
    places = specs.where("label = 'Location' or label = 'Case'").withColumn("graph_name", F.lit("g"))
    columns = source_columns(spark, sources(spark, odd_dir))
    assert validate_specs(places.union(at), columns).count() == 0
    wrong = at.withColumn("property_columns", F.array("target_key"))
    assert [r.problem for r in validate_specs(places.union(wrong), columns).collect()] == ["unknown column"]


def test_text_cut_off_inside_quotes_is_one_bad_record(spark):
    for d in (RFC4180, BACKSLASH):
        df = spark.createDataFrame([('1,"a, b"\n2,"cut, of',), ('1,"a, b"\n2,x\n',)], "text string")
        cut, whole = df.select(d.records(F.col("text")).alias("r")).select(
            "r", F.transform("r", d.fields).alias("f")).collect()
        assert cut.r == ['1,"a, b"\n2,"cut, of'] and cut.f == [[]]
        assert whole.f == [["1", "a, b"], ["2", "x"]]


def test_known_categories_are_not_logged_again(spark):
    log = spark.createDataFrame([("A", 5), ("B", 5)], "primary_type string, first_seen int")
    batch = spark.createDataFrame([("A", 5), ("B", 3), ("C", 9)], log.schema)
    assert sorted(map(tuple, new_case_types(batch, log).collect())) == [("B", 3), ("C", 9)]


def test_parts_of_a_very_large_order_are_paired_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(derived_graphs, "GROUP", 7)
    monkeypatch.setattr(derived_graphs, "PAIRS", 100)
    orders = {1: range(60), 2: [3, 5, 59], 3: [4], 4: [5, 3]}
    rows = [(o, p) for o, parts in orders.items() for p in parts] + [(1, 3), (4, None)]
    lines = spark.createDataFrame(rows, "l_orderkey long, l_partkey long")
    pairs = [tuple(r) for r in derived_graphs.co_purchases(lines).collect()]
    want = Counter(p for parts in orders.values() for p in combinations(sorted(parts), 2))
    assert sorted(pairs) == sorted((a, b, n) for (a, b), n in want.items())
