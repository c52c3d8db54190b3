"""Exports driven by spec rows refuse bad specs and foreign roots before writing."""

from __future__ import annotations

import os
import tempfile

import pytest

from tablegraph.plans import incident_graph as ig
from tablegraph.plans import spec_graphs as sg
from tablegraph.spec import SpecError


def test_invalid_graph_writes_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="specs-")
    with pytest.raises(SpecError) as err:
        sg.spec_graph_export(spark, small_dir, "legacy_graph", root)
    for problem in ("directory collision", "undeclared label", "unknown column", "duplicate row"):
        assert problem in str(err.value)
    assert os.listdir(root) == []


def test_foreign_dataset_in_root_is_refused(spark, small_dir):
    root = tempfile.mkdtemp(prefix="specs-")
    sg.spec_graph_export(spark, small_dir, "staff_graph", root)
    with pytest.raises(SpecError, match="node_Person"):
        sg.spec_graph_export(spark, small_dir, "incident_graph", root)


def test_spec_export_equals_named_export(spark, small_dir):
    by_spec = {r.dataset: (r.header, r.rows)
               for r in sg.spec_graph_export(spark, small_dir).collect()}
    named = {r.dataset: (r.header, r.rows)
             for r in ig.incident_graph_export(spark, small_dir).collect()}
    assert by_spec == named
