"""Reading bundles back: part files of any size, odd values, malformed records."""

import os

from pyspark.sql import functions as F

from tablegraph.sinks.bundle import write_graph, write_nodes
from tablegraph.sources.bundle_files import malformed_records, read_graph, read_nodes
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec

from tests.test_bundle_format import new_root


def test_graph_loads_parts_above_the_file_length_limit(spark):
    rows = spark.range(5_000).select(F.col("id").alias("tree"), (F.col("id") % 9).alias("row"))
    graph = GraphSpec((NodeSpec("Tree", "tree"), NodeSpec("Row", "row")),
                      (EdgeSpec("Tree", "tree", "STANDS_IN", "Row", "row"),))
    root = new_root()
    write_graph(rows.coalesce(1), graph, root)
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "200")
    try:
        nodes, edges = read_graph(spark, root)
        assert {r.label: r["count"] for r in nodes.groupBy("label").count().collect()} \
            == {"Tree": 5_000, "Row": 9}
        assert edges.where("rel_type = 'STANDS_IN' and src % 9 = dst").count() == 5_000
    finally:
        spark.conf.unset(limit)


def test_control_characters_survive(spark):
    rows = [(1, "\u0001"), (2, ""), (3, None), (4, "\u0000"), (5, "a\u0001")]
    root = new_root()
    write_nodes(spark.createDataFrame(rows, "k int, v string"), NodeSpec("S", "k", ("v",)), root)
    back = read_nodes(spark, f"{root}/node_S", types={"k": "int"})
    assert sorted(map(tuple, back.collect())) == rows


def _dataset(name: str, header: str, records: str) -> str:
    """A hand-written dataset, with errors made up for the test."""
    folder = f"{new_root()}/{name}"
    os.makedirs(f"{folder}/headers")
    open(f"{folder}/headers/h.csv", "w").write(header + "\n")
    open(f"{folder}/part-0.csv", "w").write(records)
    return folder


def test_malformed_records_are_reported(spark):
    nodes = _dataset("node_Tree", "id:ID(Tree),height:Int", "1,20\n2,tall\n3\n4,\n")
    assert sorted((r.reason, r.record or r.fields[0]) for r in malformed_records(spark, nodes).collect()) \
        == [("field count", "3"), ("value of height", "2")]
    assert sorted(r.id for r in read_nodes(spark, nodes).collect()) == ["1", "4"]

    edges = _dataset("rel_A_R_B", ":START_ID(A),:END_ID(B),since", "1,2,2001\n1,3,soon\n1,2,3,4\n")
    found = malformed_records(spark, edges, types={"since": "int"})
    assert sorted(r.reason for r in found.collect()) == ["field count", "value of since"]
    assert malformed_records(spark, edges).count() == 1
