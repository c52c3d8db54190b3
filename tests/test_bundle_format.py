"""Exact bundle format: directory names, header text, CSV bytes and round trips.

Inputs are small tables built here, including awkward values; people, jobs
and cases below are made up for the tests.
"""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablegraph import EdgeSpec, GraphSpec, NodeSpec
from tablegraph.functions.csv_text import BACKSLASH, RFC4180
from tablegraph.functions.headers import node_header_fields
from tablegraph.operators import bundle_checks as bc
from tablegraph.operators.model import edge_table, node_table
from tablegraph.sinks.bundle import write_edges, write_graph, write_nodes
from tablegraph.sources.bundle_files import dataset_records, list_bundle_files, manifest, typed_rows
from tablegraph.spec import SpecError

PEOPLE = [(1, "David", 5, "Programmer"), (2, "Sarah", 6, "Programmer")]
PERSON = NodeSpec("Person", "person_id", ("name",))
JOB = NodeSpec("Job", "job_id", ("job_name",))
HAS = EdgeSpec("Person", "person_id", "HAS", "Job", "job_id")
PEOPLE_GRAPH = GraphSpec((PERSON, JOB), (HAS,))


def new_root() -> str:
    return tempfile.mkdtemp(prefix="bundle-")


def read_text(pattern: str) -> str:
    return "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(pattern)))


@pytest.fixture
def people(spark):
    return spark.createDataFrame(PEOPLE, "person_id int, name string, job_id int, job_name string")


def test_people_graph_layout(spark, people):
    root = new_root()
    written = write_graph(people, PEOPLE_GRAPH, root)
    assert [(w.dataset, w.header, w.rows) for w in written] == [
        ("node_Person", "person_id:ID(Person),name:String", 2),
        ("node_Job", "job_id:ID(Job),job_name:String", 2),
        ("rel_Person_HAS_Job", ":START_ID(Person),:END_ID(Job)", 2)]
    assert sorted(os.listdir(root)) == ["node_Job", "node_Person", "rel_Person_HAS_Job"]
    for ds, header, rows in [("node_Person", "person_id:ID(Person),name:String\n",
                              ["1,David", "2,Sarah"]),
                             ("node_Job", "job_id:ID(Job),job_name:String\n",
                              ["5,Programmer", "6,Programmer"]),
                             ("rel_Person_HAS_Job", ":START_ID(Person),:END_ID(Job)\n",
                              ["1,5", "2,6"])]:
        heads = glob.glob(f"{root}/{ds}/headers/*.csv")
        assert len(heads) == 1
        assert open(heads[0]).read() == header
        assert sorted(read_text(f"{root}/{ds}/part-*.csv").splitlines()) == rows


def test_type_matrix_header(spark):
    df = spark.createDataFrame(
        [("x", 1, 2, 3, 1.5, 2.5, True, 7, "1.50", datetime.date(2024, 1, 2),
          datetime.datetime(2024, 1, 2, 3, 4, 5, 123456))],
        "s string, id bigint, i int, l bigint, f float, d double, b boolean, sm smallint, "
        "dec string, dt date, ts timestamp").withColumn("dec", F.col("dec").cast("decimal(10,2)"))
    with pytest.warns(UserWarning):
        fields = node_header_fields(df.schema, "id", "T")
    assert ",".join(fields) == ("s:String,id:ID(T),i:Int,l:Long,f:Float,d:Double,b:string,"
                                "sm:string,dec:string,dt:string,ts:string")
    edge = EdgeSpec("T", "id", "R", "T", "l", ("d",))
    w = write_edges(edge_table(df, edge), edge, new_root())
    assert w.header == ":START_ID(T),:END_ID(T),d"


def test_nested_columns_are_refused_before_writing(spark):
    df = spark.createDataFrame([(1, [1, 2])], "id bigint, xs array<int>")
    root = new_root()
    with pytest.raises(TypeError, match="xs"):
        write_graph(df, GraphSpec((NodeSpec("T", "id", ("xs",)),), ()), root)
    assert os.listdir(root) == []


AWKWARD = ["a,b", 'say "hi"', "l1\nl2", "  pad  ", "", None, "c:\\x", "end,\\", "#c", '"', " ",
           "a\r\nb", "a\rb", "naïve 東京", "\\", '\\"', "x\\", ",", '""', "\r", "x\r", "\r\n",
           "\t", "\n"]


@pytest.mark.parametrize("dialect", [RFC4180, BACKSLASH], ids=lambda d: d.name)
def test_awkward_strings_round_trip(spark, dialect):
    rows = [(i, v, datetime.datetime(2020, 1, 1, 1, 2, 3, 456789)) for i, v in enumerate(AWKWARD)]
    rows += [(100 + i, v, None) for i, v in enumerate(AWKWARD) if v is not None]
    df = spark.createDataFrame(rows, "k int, v string, t timestamp")
    spec = NodeSpec("S", "k", ("v", "t"))
    root = new_root()
    write_nodes(df, spec, root, dialect)
    files = list_bundle_files(spark, f"{root}/node_S")
    back = typed_rows(dataset_records(files, dialect, dataset="node_S"),
                      [("k", "int"), ("v", "string"), ("t", "timestamp")], keep=())
    assert sorted(back.collect()) == sorted(df.collect())
    keys = spark.createDataFrame([(v, i) for i, v in enumerate(AWKWARD) if v is not None],
                                 "v string, i int")
    kspec = NodeSpec("K", "v", ("i",))
    write_nodes(keys, kspec, root, dialect)
    kb = typed_rows(dataset_records(list_bundle_files(spark, f"{root}/node_K"), dialect,
                                    dataset="node_K"), [("v", "string"), ("i", "int")], keep=())
    assert sorted(kb.collect()) == sorted(keys.collect())


def test_rfc4180_quotes_are_doubled(spark):
    df = spark.createDataFrame([(1, 'say "hi"'), (2, "end,\\"), (3, None), (4, "")],
                               "k int, v string")
    root = new_root()
    write_nodes(df, NodeSpec("Q", "k", ("v",)), root)
    lines = sorted(read_text(f"{root}/node_Q/part-*.csv").splitlines())
    assert lines == ['1,"say ""hi"""', '2,"end,\\"', "3,", '4,""']


def test_empty_table_writes_header(spark):
    df = spark.createDataFrame([], "k int, v string")
    root = new_root()
    w = write_nodes(df, NodeSpec("E", "k", ("v",)), root)
    assert w.rows == 0
    files = list_bundle_files(spark, root)
    assert [r.status for r in manifest(files).collect()] == ["ok"]
    assert dataset_records(files, RFC4180).count() == 0


def test_rewrite_replaces_dataset(spark, people):
    root = new_root()
    write_graph(people, PEOPLE_GRAPH, root)
    write_graph(people.limit(1), PEOPLE_GRAPH, root)
    assert read_text(f"{root}/node_Person/part-*.csv").count("\n") == 1
    assert len(glob.glob(f"{root}/node_Person/headers/*.csv")) == 1


def test_stale_datasets_refused(spark, people):
    root = new_root()
    write_graph(people, PEOPLE_GRAPH, root)
    with pytest.raises(SpecError, match="node_Job"):
        write_graph(people, GraphSpec((PERSON,), ()), root, existing=["node_Person", "node_Job"])


def test_spec_checks(spark, people):
    collide = GraphSpec((NodeSpec("A", "person_id"), NodeSpec("D", "job_id"),
                         NodeSpec("A_B", "person_id"), NodeSpec("B", "job_id")),
                        (EdgeSpec("A_B", "person_id", "C", "D", "job_id"),
                         EdgeSpec("A", "person_id", "B_C", "D", "job_id")))
    with pytest.raises(SpecError, match="directory collision"):
        collide.validate(people.columns)
    with pytest.raises(SpecError, match="unknown column"):
        GraphSpec((NodeSpec("P", "nope"),), ()).validate(people.columns)
    with pytest.raises(SpecError, match="undeclared label"):
        GraphSpec((PERSON,), (HAS,)).validate(people.columns)


def test_key_case_and_self_loop(spark, people):
    root = new_root()
    w = write_nodes(node_table(people, NodeSpec("Person", "PERSON_ID", ("name",))),
                    NodeSpec("Person", "PERSON_ID", ("name",)), root)
    assert w.header == "person_id:ID(Person),name:String"
    loop = EdgeSpec("Person", "person_id", "SAME", "Person", "person_id")
    e = edge_table(people, loop)
    assert [tuple(r) for r in e.orderBy("person_id").collect()] == [(1, 1), (2, 2)]
    dotted = people.withColumnRenamed("name", "a.b")
    n = node_table(dotted, NodeSpec("P", "person_id", ("a.b",)))
    assert n.columns == ["person_id", "a.b"]


def test_null_keys_and_duplicates(spark):
    # made-up cases with a null key, a repeated row and null ends
    rows = [(1, "C1", "A ST", "BATTERY"), (2, "C2", "A ST", "THEFT"), (2, "C2", "A ST", "THEFT"),
            (3, "C3", None, None), (None, "C7", "A ST", "ARSON")]
    df = spark.createDataFrame(rows, "unique_key bigint, case_number string, block string, "
                                     "primary_type string")
    case = node_table(df, NodeSpec("Case", "unique_key", ("case_number",)))
    assert sorted(r.unique_key for r in case.collect()) == [1, 2, 3]
    types = node_table(df, NodeSpec("CaseType", "primary_type"))
    assert sorted(r.primary_type for r in types.collect()) == ["ARSON", "BATTERY", "THEFT"]
    edges = edge_table(df, EdgeSpec("Case", "unique_key", "TYPE", "CaseType", "primary_type"))
    assert edges.count() == 3


def test_repeated_id_and_wrong_end_are_reported(spark):
    # a bundle built by hand: person 1 appears in two parts, and edge 1->2
    # points at a job id that does not exist
    root = new_root()
    os.makedirs(f"{root}/node_Person/headers")
    os.makedirs(f"{root}/node_Job/headers")
    os.makedirs(f"{root}/rel_Person_WORKS_AT_Job/headers")
    open(f"{root}/node_Person/headers/h.csv", "w").write("person_id:ID(Person),name:String\n")
    open(f"{root}/node_Person/part-0.csv", "w").write("1,David\n2,Sarah\n")
    open(f"{root}/node_Person/part-1.csv", "w").write("1,David\n")
    open(f"{root}/node_inode_x.csv", "w").write("ignored\n")
    open(f"{root}/node_Job/headers/h.csv", "w").write("job_id:ID(Job),job_name:String\n")
    open(f"{root}/node_Job/part-0.csv", "w").write("5,Programmer\n")
    open(f"{root}/rel_Person_WORKS_AT_Job/headers/h.csv", "w").write(
        ":START_ID(Person),:END_ID(Job)\n")
    open(f"{root}/rel_Person_WORKS_AT_Job/part-0.csv", "w").write("1,5\n1,2\n")
    files = list_bundle_files(spark, root)
    nodes, edges = bc.bundle_nodes(files, RFC4180), bc.bundle_edges(files, RFC4180)
    dups = [tuple(r)[1:] for r in bc.duplicate_ids(nodes).collect()]
    assert dups == [("Person", "1", 2)]
    dang = [tuple(r)[1:] for r in bc.dangling_edges(edges, nodes).collect()]
    assert dang == [("WORKS_AT", "1", "2", "end")]


def test_header_problems(spark):
    root = new_root()
    os.makedirs(f"{root}/node_A/headers")
    open(f"{root}/node_A/part-0.csv", "w").write("1\n")
    os.makedirs(f"{root}/node_B/headers")
    open(f"{root}/node_B/headers/h1.csv", "w").write("b:ID(B)\n")
    open(f"{root}/node_B/headers/h2.csv", "w").write("b:ID(B)\n")
    open(f"{root}/node_B/part-0.csv.gz", "wb").write(b"\x1f\x8b")
    files = list_bundle_files(spark, root)
    got = sorted((r.dataset, r.problem) for r in bc.bundle_errors(files).collect())
    assert got == [("node_A", "missing header"), ("node_B", "skipped file"),
                   ("node_B", "too many headers")]


def test_read_back_by_header(spark, people):
    from tablegraph.sources.bundle_files import BundleError, read_edges, read_graph, read_nodes

    root = new_root()
    write_graph(people, PEOPLE_GRAPH, root)
    persons = read_nodes(spark, f"{root}/node_Person")
    assert persons.dtypes == [("person_id", "string"), ("name", "string")]
    assert sorted(map(tuple, persons.collect())) == [("1", "David"), ("2", "Sarah")]
    typed = read_nodes(spark, f"{root}/node_Person", types={"person_id": "int"})
    assert sorted(map(tuple, typed.collect())) == [(1, "David"), (2, "Sarah")]
    works = read_edges(spark, f"{root}/rel_Person_HAS_Job")
    assert sorted(map(tuple, works.collect())) == [("HAS", "1", "5"), ("HAS", "2", "6")]
    nodes, edges = read_graph(spark, root)
    assert sorted(map(tuple, nodes.collect())) == [("Job", "5"), ("Job", "6"),
                                                   ("Person", "1"), ("Person", "2")]
    assert sorted(map(tuple, edges.collect())) == [("HAS", "Person", "1", "Job", "5"),
                                                   ("HAS", "Person", "2", "Job", "6")]
    os.makedirs(f"{root}/node_Broken")
    open(f"{root}/node_Broken/part-0.csv", "w").write("1\n")
    with pytest.raises(BundleError, match="node_Broken"):
        read_graph(spark, root)
    with pytest.raises(BundleError, match="missing header"):
        read_nodes(spark, f"{root}/node_Broken")


def test_annotated_names(spark, people):
    from tablegraph.functions.headers import annotate_endpoints, annotate_properties

    nodes, mapping = annotate_properties(people.select("person_id", "name"), "person_id", "Person")
    assert nodes.columns == ["person_id:ID(Person)", "name:String"]
    assert mapping == {"person_id": "person_id:ID(Person)", "name": "name:String"}
    edges = annotate_endpoints(people.select("person_id", "job_id", "name"), "Person", "Job")
    assert edges.columns == [":START_ID(Person)", ":END_ID(Job)", "name"]


def test_spec_rows_across_two_sources(spark):
    from tablegraph.plans.spec_graphs import export_spec_graph

    # made-up spec rows: Person nodes from one table, edges to them from another
    people = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "person_id bigint, name string")
    cases = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "case_id bigint, officer bigint")
    cols = ("spec_id bigint, graph_name string, kind string, source_table string, label string, "
            "key_column string, key_parts array<string>, property_columns array<string>, "
            "rel_type string, source_label string, source_key string, target_label string, "
            "target_key string, created_at timestamp")
    specs = spark.createDataFrame([
        (1, "g", "node", "people", "Person", "person_id", None, ["name"], None, None, None, None,
         None, None),
        (2, "g", "node", "cases", "Case", "case_id", None, [], None, None, None, None, None, None),
        (3, "g", "edge", "cases", None, None, None, [], "BY", "Case", "case_id", "Person",
         "officer", None)], cols)
    written = export_spec_graph(spark, specs, {"people": people, "cases": cases}, "g", new_root())
    assert sorted((w.dataset, w.rows) for w in written) == [
        ("node_Case", 3), ("node_Person", 2), ("rel_Case_BY_Person", 3)]


@pytest.mark.parametrize("dialect", [RFC4180, BACKSLASH], ids=lambda d: d.name)
def test_streamed_reader_round_trip(spark, dialect):
    from tablegraph.sources.bundle_files import read_nodes

    rows = [(i, v) for i, v in enumerate(AWKWARD)]
    df = spark.createDataFrame(rows, "k int, v string")
    root = new_root()
    write_nodes(df, NodeSpec("S", "k", ("v",)), root, dialect)
    back = read_nodes(spark, f"{root}/node_S", dialect, types={"k": "int"})
    assert sorted(back.collect()) == sorted(df.collect())


def test_streamed_reader_sets_aside_wrong_field_counts(spark):
    from tablegraph.sources.bundle_files import read_dataset, read_edges

    # a hand-written edge set with one short and one long record
    root = new_root()
    os.makedirs(f"{root}/rel_A_R_B/headers")
    open(f"{root}/rel_A_R_B/headers/h.csv", "w").write(":START_ID(A),:END_ID(B),w\n")
    open(f"{root}/rel_A_R_B/part-0.csv", "w").write('1,2,x\n3\n4,5,"y,z"\n6,7,8,9\n')
    _, recs = read_dataset(spark, f"{root}/rel_A_R_B")
    assert sorted((r.well_formed, r.record) for r in recs.collect()) == [
        (False, "3"), (False, "6,7,8,9"), (True, None), (True, None)]
    edges = read_edges(spark, f"{root}/rel_A_R_B")
    assert edges.count() == 2
    assert sorted(map(tuple, edges.select("src", "dst").collect())) == [("1", "2"), ("4", "5")]
