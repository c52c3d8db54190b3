"""Each job with reference SQL returns exactly what DuckDB computes from it."""

from __future__ import annotations

import pytest

from tablegraph.plans import bundle_reports as br
from tablegraph.plans import current_graph as cg
from tablegraph.plans import derived_graphs as dg
from tablegraph.plans import incident_checks as ic
from tablegraph.plans import incident_graph as ig
from tablegraph.plans import order_graphs as og
from tablegraph.plans import spec_graphs as sg
from tablegraph.plans import staff_graph as st
from tests.helpers import duck, rows_of, sql_rows

CASES = [
    (ig.scan_incidents, ig.SCAN_INCIDENTS_SQL),
    (ig.sql_extract_incidents, ig.YEAR_SLICE_REFERENCE_SQL),
    (ig.location_hash_key, ig.LOCATION_HASH_KEY_SQL),
    (ig.case_nodes_projected, ig.CASE_NODES_PROJECTED_SQL),
    (ig.case_location_edges_projected, ig.CASE_LOCATION_EDGES_SQL),
    (ig.case_nodes_keyed, ig.CASE_NODES_KEYED_SQL),
    (ig.case_type_edges, ig.CASE_TYPE_EDGES_SQL),
    (ig.case_type_nodes, ig.CASE_TYPE_NODES_SQL),
    (ig.location_nodes, ig.LOCATION_NODES_SQL),
    (ig.case_nodes_dedup, ig.CASE_NODES_DEDUP_SQL),
    (ig.decompose_incidents, ig.DECOMPOSE_INCIDENTS_SQL),
    (ig.incident_graph_export, ig.INCIDENT_GRAPH_COUNTS_SQL),
    (ig.case_node_header, ig.CASE_NODE_HEADER_SQL),
    (ig.case_node_parts, ig.CASE_NODES_DEDUP_SQL),
    (ig.case_type_edge_parts, ig.CASE_TYPE_EDGE_TEXT_SQL),
    (ic.heavy_hitter_blocks, ic.HEAVY_HITTER_BLOCKS_SQL),
    (ic.surrogate_key_collisions, ic.SURROGATE_KEY_COLLISIONS_SQL),
    (ic.location_property_conflicts, ic.LOCATION_PROPERTY_CONFLICTS_SQL),
    (ic.blank_key_variants, ic.BLANK_KEY_VARIANTS_SQL),
    (ic.case_number_conflicts, ic.CASE_NUMBER_CONFLICTS_SQL),
    (ic.latest_incident_versions, ic.LATEST_INCIDENT_VERSIONS_SQL),
    (ic.repeated_incident_rows, ic.REPEATED_INCIDENT_ROWS_SQL),
    (ic.incident_feed_upsert, ic.INCIDENT_FEED_UPSERT_SQL),
    (ic.changed_case_nodes, ic.CHANGED_CASE_NODES_SQL),
    (ic.type_edge_changes, ic.TYPE_EDGE_CHANGES_SQL),
    (ic.late_feed_rows, ic.LATE_FEED_ROWS_SQL),
    (st.person_nodes, st.PERSON_NODES_SQL),
    (st.job_nodes, st.JOB_NODES_SQL),
    (st.person_job_edges, st.PERSON_JOB_EDGES_SQL),
    (st.staff_graph_export, st.STAFF_GRAPH_COUNTS_SQL),
    (st.job_name_conflicts, st.JOB_NAME_CONFLICTS_SQL),
    (og.order_market_graph_export, og.ORDER_MARKET_COUNTS_SQL),
    (og.lineitem_graph_export, og.LINEITEM_GRAPH_COUNTS_SQL),
    (og.supplier_part_edges, og.SUPPLIER_PART_EDGES_SQL),
    (og.lineitem_dedup_by_order, og.LINEITEM_DEDUP_BY_ORDER_SQL),
    (og.documents_csv_roundtrip, og.DOCUMENTS_ROUNDTRIP_SQL),
    (og.events_csv_roundtrip, og.EVENTS_ROUNDTRIP_SQL),
    (br.import_manifest, br.IMPORT_MANIFEST_SQL),
    (br.bundle_errors, br.BUNDLE_ERRORS_SQL),
    (br.stale_datasets, br.STALE_DATASETS_SQL),
    (sg.edge_spec_headers, sg.EDGE_SPEC_HEADERS_SQL),
    (cg.strict_location_keys, cg.STRICT_LOCATION_KEYS_SQL),
    (dg.co_purchase_graph_export, dg.CO_PURCHASES_SQL),
    (dg.event_path_graph_export, dg.EVENT_STEPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = rows_of(job(spark, tables_dir))
    want = sql_rows(duck(tables_dir), sql)
    assert len(got) == len(want)
    assert got == want
