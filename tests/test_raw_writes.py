"""Writing raw tables, and reading bundles wherever they lie. All rows are
made up for the test."""

from __future__ import annotations

import pytest

from tablegraph.operators.graph_analysis import component_labels
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import write_edges, write_graph, write_nodes
from tablegraph.sources.bundle_files import read_edges, read_nodes
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec, SpecError


def test_raw_nodes_are_cleaned_and_key_found_in_other_case(spark):
    raw = spark.createDataFrame([("b", 2), ("a", 2), ("x", None), ("c", 3)], "name string, plant_id int")
    root = fresh_dir(spark, "node_pool") + "/node_export"
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "60")
    try:
        written = write_nodes(raw.union(raw), NodeSpec("Plant", "PLANT_ID", ("name",)), root)
        assert (written.header, written.rows) == ("name:String,plant_id:ID(Plant)", 2)
        back = read_nodes(spark, f"{root}/node_Plant")
        assert sorted(map(tuple, back.collect())) == [("a", "2"), ("c", "3")]
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def test_raw_edges_are_found_by_name(spark):
    raw = spark.createDataFrame([(9, 1, 0.5), (None, 2, 0.5), (8, 1, 1.5)],
                                "bed_id int, plant_id int, depth double")
    root = fresh_dir(spark, "edges")
    write_edges(raw, EdgeSpec("Plant", "plant_id", "IN", "Bed", "bed_id"), root)
    back = read_edges(spark, f"{root}/rel_Plant_IN_Bed")
    assert sorted((r.src, r.dst, r.depth) for r in back.collect()) == [("1", "8", "1.5"), ("1", "9", "0.5")]


def test_stale_dataset_in_the_root_is_refused(spark):
    raw = spark.createDataFrame([(1,)], "k int")
    root = fresh_dir(spark, "stale")
    write_graph(raw, GraphSpec(nodes=(NodeSpec("P", "k"),), edges=()), root)
    with pytest.raises(SpecError, match="node_P"):
        write_graph(raw, GraphSpec(nodes=(NodeSpec("Q", "k"),), edges=()), root)


def test_components_of_a_path_and_a_hub(spark):
    path = [(i * 7 % 101, (i + 1) * 7 % 101) for i in range(100)]
    hub = [(500, 501 + i) for i in range(300)]
    links = spark.createDataFrame(path + hub + [(900, 900)], "src long, dst long")
    sizes = {r.comp: r["count"] for r in component_labels(links).groupBy("comp").count().collect()}
    assert sizes == {0: 101, 500: 301}
