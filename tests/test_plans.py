"""Plan shape: edges never shuffle, node tables shuffle once, no Python UDFs,
filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io

from tablegraph.operators.graph_analysis import pagerank
from tablegraph.plans import bundle_reports as br
from tablegraph.plans import incident_checks as ic
from tablegraph.plans import incident_graph as ig
from tablegraph.plans import order_graphs as og


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def exchanges(text: str) -> int:
    return sum(1 for line in text.splitlines()
               if line.lstrip(" :+-").startswith("Exchange") and "(" in line)


def test_edges_do_not_shuffle(spark, mid_dir):
    p = plan(ig.case_type_edges(spark, mid_dir))
    assert exchanges(p) == 0
    assert "PushedFilters: [IsNotNull(unique_key), IsNotNull(primary_type)]" in p
    assert "ReadSchema: struct<unique_key:bigint,primary_type:string>" in p


def test_node_tables_shuffle_once(spark, mid_dir):
    for df in (ig.case_nodes_dedup(spark, mid_dir), ig.location_nodes(spark, mid_dir),
               ic.latest_incident_versions(spark, mid_dir)):
        p = plan(df)
        assert exchanges(p) == 1, p
        assert "Partial" in p or p.count("Aggregate") >= 2


def test_no_python_in_plans(spark, mid_dir):
    jobs = [ig.location_hash_key, ig.case_nodes_dedup, ic.changed_case_nodes,
            og.lineitem_dedup_by_order, br.bundle_nodes, br.bundle_edges, br.dangling_edges]
    for job in jobs:
        p = plan(job(spark, mid_dir))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
            assert marker not in p, (job.__name__, marker)


def test_before_after_is_one_aggregation(spark, mid_dir):
    p = plan(ic.changed_case_nodes(spark, mid_dir))
    assert exchanges(p) == 1


def test_bundle_reports_never_shuffle_file_contents(spark, mid_dir):
    import re

    for job in (br.dangling_edges, br.bundle_load_check, br.bundle_summary, br.bundle_case_nodes,
                br.node_degrees, br.bundle_import_counts):
        sections = re.split(r"\n\(\d+\) ", plan(job(spark, mid_dir)))
        assert not [s for s in sections if s.startswith("Exchange") and "content" in s], \
            job.__name__


def test_no_cartesian_products(spark, mid_dir):
    jobs = [ig.decompose_incidents, ic.location_property_conflicts, ic.blank_key_variants,
            ic.heavy_hitter_blocks, br.isolated_nodes, br.bundle_load_check]
    for job in jobs:
        p = plan(job(spark, mid_dir))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__


def test_ranks_without_cycles_need_few_steps_and_no_broadcast(spark):
    # Made up: 1 and 2 point to 3, which points to 4; 5 stands alone.
    nodes = spark.createDataFrame([("r", "N", str(i)) for i in range(1, 6)],
                                  "root string, label string, id string")
    edges = spark.createDataFrame([("r", "N", a, "N", b) for a, b in ("13", "23", "34")],
                                  "root string, source_label string, start_id string, "
                                  "target_label string, end_id string")
    ranks = pagerank(edges, nodes, max_iter=4)
    share = {"1": 1.0, "2": 1.0, "3": 2.7, "4": 1 + 0.85 * 2.7, "5": 1.0}
    got = {r.id: r.score for r in ranks.collect()}
    assert set(got) == set(share)
    for i, s in share.items():
        assert abs(got[i] - s / sum(share.values())) < 1e-12
    assert "SortMergeJoin" in plan(ranks)  # vertices and their values
