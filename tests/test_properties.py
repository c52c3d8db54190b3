"""Properties of cleaning and export over generated small tables."""

from __future__ import annotations

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablegraph import NodeSpec
from tablegraph.functions.csv_text import RFC4180
from tablegraph.operators.model import dedup_by_key, node_table
from tablegraph.sinks.bundle import write_nodes
from tablegraph.sources.bundle_files import dataset_records, list_bundle_files, typed_rows

keys = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
texts = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\\é')), max_size=6))
tables = st.lists(st.tuples(keys, texts, st.one_of(st.none(), st.floats(allow_nan=True,
                                                                         allow_infinity=False,
                                                                         width=32))),
                  min_size=0, max_size=25)

SCHEMA = "k int, v string, f float"
SPEC = NodeSpec("N", "k", ("v", "f"))
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows(df):
    """Rows as sorted text, so that NaN compares equal to NaN."""
    return sorted(repr(tuple(r)) for r in df.collect())


@SETTINGS
@given(data=tables)
def test_cleaned_keys_unique_and_idempotent(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    nodes = node_table(df, SPEC)
    got = nodes.collect()
    ks = [r.k for r in got]
    assert None not in ks
    assert len(ks) == len(set(ks)) == len({r[0] for r in data if r[0] is not None})
    assert {repr(tuple(r)) for r in got} <= {repr(tuple(r)) for r in df.collect()}
    assert rows(dedup_by_key(nodes, "k")) == rows(nodes)
    assert rows(node_table(df.repartition(3), SPEC)) == rows(nodes)


@SETTINGS
@given(data=tables)
def test_write_then_read(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    nodes = node_table(df, SPEC)
    root = tempfile.mkdtemp(prefix="prop-")
    write_nodes(nodes, SPEC, root)
    back = typed_rows(dataset_records(list_bundle_files(spark, root), RFC4180, dataset="node_N"),
                      [("k", "int"), ("v", "string"), ("f", "float")], keep=())
    assert rows(back) == rows(nodes)


awkward_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(
    list('a ,"\\\n\r\t#é東') + [" "]), max_size=12))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(awkward_text, min_size=1, max_size=15))
def test_both_readers_return_written_text(spark, values):
    from tablegraph.functions.csv_text import BACKSLASH
    from tablegraph.sources.bundle_files import read_nodes

    df = spark.createDataFrame(list(enumerate(values)), "k int, v string")
    spec = NodeSpec("T", "k", ("v",))
    for dialect in (RFC4180, BACKSLASH):
        root = tempfile.mkdtemp(prefix="prop-")
        write_nodes(df, spec, root, dialect)
        streamed = read_nodes(spark, f"{root}/node_T", dialect, types={"k": "int"})
        parsed = typed_rows(dataset_records(list_bundle_files(spark, root), dialect,
                                            dataset="node_T"), [("k", "int"), ("v", "string")],
                            keep=())
        assert rows(streamed) == rows(df)
        assert rows(parsed) == rows(df)
