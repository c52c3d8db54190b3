"""Repaired and merged bundles against a plain Python reading of the same files."""

from __future__ import annotations

import collections
import re

import pytest

from tablegraph.operators import bundle_checks as bc
from tablegraph.operators.bundle_mending import merge_bundles
from tablegraph.plans import bundle_reports as br
from tablegraph.sources.bundle_files import BundleError, dataset_records, list_bundle_files
from tests.test_bundle_reports import load

NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity"
FORMS = {"Int": r"[+-]?\d+", "Long": r"[+-]?\d+", "Float": NUMBER, "Double": NUMBER}


def graphs(tables_dir):
    """(root, dataset) -> (label ends, records with reason so far) of readable datasets."""
    out = {}
    for (root, name), found in load(tables_dir).items():
        if found["header"] is None:
            continue
        parts = [re.fullmatch(r"(.*?)(?::([A-Za-z_]+)(?:\((.*)\))?)?", h or "").groups()
                 for h in found["header"]]
        role = {t: i for i, (_, t, _) in enumerate(parts) if t in ("ID", "START_ID", "END_ID")}
        keys = [role["ID"]] if name.startswith("node_") else [role["START_ID"], role["END_ID"]]
        labels = [name[5:]] if name.startswith("node_") else [parts[k][2] for k in keys]
        rows = []
        for _, _, values in found["records"]:
            fits = len(values) == len(parts) and all(
                v is None or t not in FORMS or re.fullmatch(FORMS[t], v, re.A)
                for v, (_, t, _) in zip(values, parts))
            ids = [(label, values[k]) for label, k in zip(labels, keys)] if fits else None
            why = "bad" if not fits else "null_keys" if None in [i for _, i in ids] else None
            rows.append((why, ids, values))
        out[root, name] = rows
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_repaired_copy_is_accepted_and_accounts_for_every_record(spark, folder, request, tmp_path):
    tables = request.getfixturevalue(folder)
    out, removed = str(tmp_path / "copy"), str(tmp_path / "removed")
    got = {(r.root, r.dataset): tuple(r)[2:]
           for r in br.bundle_repair(spark, tables, out, removed).collect()}
    read = graphs(tables)
    roots = {root for root, name in read if name.startswith("node_")}
    nodes = {(root, *ids[0]) for (root, name), rows in read.items() if name.startswith("node_")
             for why, ids, _ in rows if why is None}
    want, seen = {}, set()
    for (root, name), rows in read.items():
        if root not in roots:
            continue
        n = collections.Counter()
        for why, ids, _ in rows:
            if why is None and name.startswith("node_"):
                why = "repeated" if (root, *ids[0]) in seen else None
                seen.add((root, *ids[0]))
            elif why is None:
                why = None if all((root, *i) in nodes for i in ids) else "dangling"
            n[why] += 1
        want[root, name] = (len(rows), *(n[w] for w in ("bad", "null_keys", "repeated", "dangling", None)))
    assert got == want

    files = list_bundle_files(spark, out)
    checks = bc.load_check(files, "rfc4180").collect()
    assert len(checks) == len(roots)
    assert {(r.status, r.duplicate_ids, r.dangling_edges) for r in checks} == {("ok", 0, 0)}
    assert bc.bad_records(files, "rfc4180").count() == 0
    quarantined = spark.read.parquet(removed).groupBy("reason").count().collect()
    assert dict(map(tuple, quarantined)) == {
        why: n for i, why in enumerate(("bad", "null_keys", "repeated", "dangling"), 1)
        if (n := sum(w[i] for w in want.values()))}
    # Values are unchanged: every copied record is one of the original records.
    originals = {(name, tuple(values)) for (_, name), rows in read.items() for _, _, values in rows}
    copied = [(r.dataset, tuple(r.fields)) for r in dataset_records(files, "rfc4180").collect()]
    assert len(copied) == sum(w[-1] for w in want.values()) and set(copied) <= originals


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_merged_set_joins_all_roots_and_is_stable(spark, folder, request, tmp_path):
    tables = request.getfixturevalue(folder)
    out = str(tmp_path / "merged")
    got = {r.dataset: tuple(r)[1:] for r in br.bundle_merge(spark, tables, out).collect()}
    read = graphs(tables)
    sound = {k: [ids for why, ids, _ in rows if why is None] for k, rows in read.items()}
    nodes = {ids[0] for (_, name), rows in sound.items() if name.startswith("node_") for ids in rows}
    want = {}
    for name in {n for _, n in read}:
        rows = [ids for (_, n), found in sound.items() if n == name for ids in found]
        kept = {ids[0] for ids in rows} if name.startswith("node_") else [
            ids for ids in rows if nodes.issuperset(ids)]
        want[name] = (sum(n == name for _, n in read), len(rows), len(kept))
    assert got == want

    files = list_bundle_files(spark, out)
    again = merge_bundles(files, str(tmp_path / "again"), "rfc4180").collect()
    assert {r.dataset: tuple(r)[1:] for r in again} == {d: (1, w, w) for d, (_, _, w) in want.items()}

    def contents(folder):
        records = dataset_records(list_bundle_files(spark, folder), "rfc4180")
        return sorted((r.dataset, r.header, repr(r.fields)) for r in records.collect())
    assert contents(out) == contents(str(tmp_path / "again"))


def bundle_table(spark, files):
    return spark.createDataFrame([(p, bytearray(t.encode())) for p, t in files.items()],
                                 "path string, content binary")


def test_properties_match_by_name_and_types_widen(spark, tmp_path):
    files = bundle_table(spark, {  # made up for the test
        "/x/a/node_City/headers/h.csv": "city:ID(City),people:Int,mayor:String\n",
        "/x/a/node_City/part-0.csv": '1,5,"A ""b"", c"\n2,6,\n',
        "/x/b/node_City/headers/h.csv": "code:ID(City),area:Double,people:Double\n",
        "/x/b/node_City/part-0.csv": "3,1.5,7.25\n2,0.5,6\n",
        "/x/b/rel_City_NEAR_City/headers/h.csv": ":START_ID(City),:END_ID(City)\n",
        "/x/b/rel_City_NEAR_City/part-0.csv": "3,1\n3,1\n3,9\n"})
    report = merge_bundles(files, str(tmp_path / "out"), "rfc4180")
    assert sorted(map(tuple, report.collect())) == [("node_City", 2, 4, 3), ("rel_City_NEAR_City", 1, 3, 2)]
    rows = dataset_records(list_bundle_files(spark, str(tmp_path / "out")), "rfc4180", "node").collect()
    assert {r.header for r in rows} == {"city:ID(City),area:Double,people:Double,mayor:String"}
    by_id = {r.fields[0]: r.fields[1:] for r in rows}
    assert by_id["1"] == [None, "5", 'A "b", c'] and by_id["3"] == ["1.5", "7.25", None]
    assert by_id["2"] in ([None, "6", None], ["0.5", "6", None])


def test_edge_datasets_with_other_end_labels_do_not_merge(spark, tmp_path):
    files = bundle_table(spark, {  # made up for the test
        "/x/a/rel_A_B_C_D/headers/h.csv": ":START_ID(A_B),:END_ID(D)\n",
        "/x/b/rel_A_B_C_D/headers/h.csv": ":START_ID(A),:END_ID(C_D)\n"})
    with pytest.raises(BundleError, match="rel_A_B_C_D"):
        merge_bundles(files, str(tmp_path / "out"), "rfc4180")
