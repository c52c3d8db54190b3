"""Bundle reports against a brute-force reading of the same files in Python.

The reader here walks each file character by character, so it
shares no code (and no regular expression) with the Spark jobs.
"""

from __future__ import annotations

import collections
import re

import duckdb
import numpy as np
import pytest

from tablegraph.plans import bundle_reports as br


def parse_records(text: str, escape: str = "\\"):
    """Records of a CSV text as (raw record, [values]); None for empty unquoted."""
    out = []
    i, n = 0, len(text)
    while i < n:
        if text[i] == "\n":
            i += 1
            continue
        start = i
        fields, cur, quoted, in_q = [], [], False, False
        while i < n:
            ch = text[i]
            if in_q:
                if escape == "\\" and ch == "\\" and i + 1 < n:
                    cur.append(text[i + 1])
                    i += 2
                    continue
                if ch == '"':
                    if escape == '"' and i + 1 < n and text[i + 1] == '"':
                        cur.append('"')
                        i += 2
                        continue
                    in_q = False
                    i += 1
                    continue
                cur.append(ch)
                i += 1
                continue
            if ch == '"' and not cur:
                in_q, quoted = True, True
                i += 1
                continue
            if ch == ",":
                fields.append("".join(cur) if (cur or quoted) else None)
                cur, quoted = [], False
                i += 1
                continue
            if ch == "\n":
                break
            cur.append(ch)
            i += 1
        fields.append("".join(cur) if (cur or quoted) else None)
        out.append((text[start:i], fields))
    return out


LAYOUT = re.compile(r"^(.*?)/((?:node_|rel_)[^/]*)/(.+)$")


def load(tables_dir: str):
    """Datasets, headers and records of bundle_files, the slow way."""
    rows = duckdb.sql(f"SELECT path, content FROM read_parquet('{tables_dir}/bundle_files.parquet')"
                      ).fetchall()
    datasets = collections.defaultdict(lambda: {"headers": [], "data": []})
    for path, content in rows:
        m = LAYOUT.match(path)
        if not m:
            continue
        root, ds, rest = m.groups()
        d = datasets[(root, ds)]
        if "/" not in rest and rest.endswith(".csv"):
            d["data"].append((path, bytes(content).decode("utf-8")))
        elif re.fullmatch(r"headers/[^/]*\.csv", rest):
            d["headers"].append(bytes(content).decode("utf-8"))
    out = {}
    for (root, ds), d in datasets.items():
        header = None
        if len(d["headers"]) == 1:
            recs = parse_records(d["headers"][0])
            header = recs[0][1] if recs else []
        records = [(p, raw, f) for p, text in d["data"] for raw, f in parse_records(text)]
        out[(root, ds)] = {"header": header, "records": records,
                           "header_files": len(d["headers"])}
    return out


def field_info(header):
    names, types, groups = [], [], []
    for h in header:
        m = re.fullmatch(r"(.*?)(?::([A-Za-z_]+)(?:\((.*)\))?)?", h)
        names.append(m.group(1))
        types.append(m.group(2) or "")
        groups.append(m.group(3) or "")
    return names, types, groups


def graph(tables_dir: str):
    nodes, edges = [], []
    for (root, ds), d in load(tables_dir).items():
        if d["header"] is None:
            continue
        names, types, groups = field_info(d["header"])
        for _, _, f in d["records"]:
            if len(f) != len(d["header"]):
                continue
            if ds.startswith("node_"):
                nodes.append((root, ds[len("node_"):], f[types.index("ID")] if "ID" in types
                              else None))
            else:
                s, t = types.index("START_ID"), types.index("END_ID")
                src, dst = groups[s], groups[t]
                name = ds[len("rel_"):]
                rel = name[len(src) + 1: len(name) - len(dst) - 1] if (
                    name.startswith(src + "_") and name.endswith("_" + dst)
                    and len(name) > len(src) + len(dst) + 2) else name
                edges.append((root, rel, src, f[s], dst, f[t]))
    return nodes, edges


@pytest.fixture(scope="module", params=["mid_dir", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_nodes_and_edges(spark, tables):
    nodes, edges = graph(tables)
    assert sorted(map(tuple, br.bundle_nodes(spark, tables).collect()), key=repr) == \
        sorted(nodes, key=repr)
    assert sorted(map(tuple, br.bundle_edges(spark, tables).collect()), key=repr) == \
        sorted(edges, key=repr)


def test_duplicates_and_dangling(spark, tables):
    nodes, edges = graph(tables)
    counts = collections.Counter(nodes)
    want = sorted((k + (v,) for k, v in counts.items() if v > 1), key=repr)
    assert sorted(map(tuple, br.duplicate_ids(spark, tables).collect()), key=repr) == want
    ids = set(nodes)
    dang = []
    for root, rel, s, a, t, b in edges:
        if (root, s, a) not in ids:
            dang.append((root, rel, a, b, "start"))
        if (root, t, b) not in ids:
            dang.append((root, rel, a, b, "end"))
    assert sorted(map(tuple, br.dangling_edges(spark, tables).collect()), key=repr) == \
        sorted(dang, key=repr)


def test_degrees_loops_parallel_isolated(spark, tables):
    nodes, edges = graph(tables)
    ids = set(nodes)
    outd, ind = collections.Counter(), collections.Counter()
    for root, rel, s, a, t, b in edges:
        outd[(root, s, a)] += 1
        ind[(root, t, b)] += 1
    want = sorted(((r, l, i, outd[(r, l, i)], ind[(r, l, i)]) for r, l, i in ids), key=repr)
    assert sorted(map(tuple, br.node_degrees(spark, tables).collect()), key=repr) == want
    iso = sorted((k for k in ids if outd[k] == 0 and ind[k] == 0), key=repr)
    assert sorted(map(tuple, br.isolated_nodes(spark, tables).collect()), key=repr) == iso
    par = collections.Counter(edges)
    want = sorted((k + (v,) for k, v in par.items() if v > 1), key=repr)
    assert sorted(map(tuple, br.parallel_edges(spark, tables).collect()), key=repr) == want
    loops = collections.Counter((r, rel, s, a) for r, rel, s, a, t, b in edges
                                if s == t and a == b)
    want = sorted((k + (v,) for k, v in loops.items()), key=repr)
    assert sorted(map(tuple, br.self_loops(spark, tables).collect()), key=repr) == want


def test_case_nodes_typed(spark, tables):
    want = []
    for (root, ds), d in load(tables).items():
        if ds != "node_Case" or d["header"] is None:
            continue
        names, types, _ = field_info(d["header"])
        for _, _, f in d["records"]:
            if len(f) != len(names):
                continue
            rec = dict(zip(names, f))
            bad = any(v is not None and t in ("Int", "Long") and not re.fullmatch(r"[+-]?\d+", v)
                      for v, t in zip(f, types))
            key = rec.get("unique_key")
            if bad or (key is not None and not re.fullmatch(r"[+-]?\d+", key)):
                continue
            want.append((root, int(key) if key is not None else None, rec.get("case_number"),
                         rec.get("date"), rec.get("description"),
                         int(rec["year"]) if rec.get("year") is not None else None))
    got = sorted(map(tuple, br.bundle_case_nodes(spark, tables).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_summary_counts(spark, tables):
    want = []
    for (root, ds), d in load(tables).items():
        hdr = ",".join(d["header"]) if d["header"] is not None else None
        want.append((root, ds, "node" if ds.startswith("node_") else "rel", hdr,
                     len(d["records"])))
    got = sorted(map(tuple, br.bundle_summary(spark, tables).collect()), key=repr)
    assert got == sorted(want, key=repr)


def test_bad_rows(spark, tables):
    want = []
    for (root, ds), d in load(tables).items():
        if d["header"] is None:
            continue
        _, types, _ = field_info(d["header"])
        for path, raw, f in d["records"]:
            if len(f) != len(types):
                want.append((root, ds, path, raw, "field count"))
                continue
            for v, t in zip(f, types):
                if v is None:
                    continue
                if t in ("Int", "Long") and not re.fullmatch(r"[+-]?\d+", v):
                    want.append((root, ds, path, raw, "type"))
                    break
                if t in ("Float", "Double") and not re.fullmatch(
                        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity", v):
                    want.append((root, ds, path, raw, "type"))
                    break
    got = sorted(map(tuple, br.bundle_bad_rows(spark, tables).collect()), key=repr)
    assert got == sorted(want, key=repr)


def components_of(nodes, edges):
    verts = sorted({n for n in nodes}, key=lambda v: (v[0], v[1], v[2] is not None, v[2] or ""))
    parent = {v: v for v in verts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for root, rel, s, a, t, b in edges:
        u, v = (root, s, a), (root, t, b)
        if u in parent and v in parent:
            ru, rv = find(u), find(v)
            if ru != rv:
                parent[ru] = rv
    best = {}
    order = {v: i for i, v in enumerate(verts)}
    for v in verts:
        r = find(v)
        best[r] = min(best.get(r, v), v, key=order.get)
    return {v: best[find(v)] for v in verts}


def test_connected_components(spark, tables):
    nodes, edges = graph(tables)
    comp = components_of(nodes, edges)
    want = sorted(((r, l, i, c[1], c[2]) for (r, l, i), c in comp.items()), key=repr)
    got = sorted(map(tuple, br.connected_components(spark, tables).collect()), key=repr)
    assert got == want


def test_pagerank(spark, tables):
    nodes, edges = graph(tables)
    verts = sorted(set(nodes), key=lambda v: (v[0], v[1], v[2] is not None, v[2] or ""))
    idx = {v: i for i, v in enumerate(verts)}
    want = {}
    for root in {v[0] for v in verts}:
        vs = [v for v in verts if v[0] == root]
        local = {v: i for i, v in enumerate(vs)}
        n = len(vs)
        m = np.zeros((n, n))
        outdeg = np.zeros(n)
        for r, rel, s, a, t, b in edges:
            u, v = (r, s, a), (r, t, b)
            if r == root and u in local and v in local:
                m[local[v], local[u]] += 1
                outdeg[local[u]] += 1
        x = np.full(n, 1.0 / n)
        for _ in range(1000):
            contrib = m @ np.where(outdeg > 0, x / np.maximum(outdeg, 1), 0.0)
            new = 0.15 / n + 0.85 * (contrib + x[outdeg == 0].sum() / n)
            if np.abs(new - x).max() < 1e-14:
                x = new
                break
            x = new
        for v, i in local.items():
            want[v] = x[i]
    got = {(r.root, r.label, r.id): r.score for r in br.pagerank(spark, tables).collect()}
    assert set(got) == set(idx)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-3 * v


def test_approx_distinct(spark, tables):
    nodes, _ = graph(tables)
    by = collections.defaultdict(list)
    for r, l, i in nodes:
        by[(r, l)].append(i)
    got = {(r.root, r.label): (r.records, r.distinct_ids)
           for r in br.approx_distinct_ids(spark, tables).collect()}
    assert set(got) == set(by)
    for k, ids in by.items():
        exact = len({i for i in ids if i is not None})
        records, est = got[k]
        assert records == len(ids)
        assert est <= records
        assert abs(est - exact) <= 0.05 * exact


def test_load_check_and_import_counts(spark, tables):
    data = load(tables)
    nodes, edges = graph(tables)
    roots = {r for r, _ in data}
    ids = set(nodes)
    want, counts = [], []
    for root in roots:
        ds = {d: v for (r, d), v in data.items() if r == root}
        if not any(d.startswith("node_") for d in ds):
            want.append((root, "no nodes", None, None, None, None))
            continue
        if any(v["header_files"] != 1 for v in ds.values()):
            want.append((root, "bad header", None, None, None, None))
            continue
        rn = [n for n in nodes if n[0] == root]
        re_ = [e for e in edges if e[0] == root]
        dup = sum(1 for v in collections.Counter(rn).values() if v > 1)
        dang = sum(1 for e in re_ if (root, e[2], e[3]) not in ids or (root, e[4], e[5]) not in ids)
        want.append((root, "ok", len(rn), len(re_), dup, dang))
        for label in {n[1] for n in rn}:
            counts.append((root, "node", label, len({n for n in rn if n[1] == label})))
        for rel in {e[1] for e in re_}:
            k = sum(1 for e in re_ if e[1] == rel and (root, e[2], e[3]) in ids
                    and (root, e[4], e[5]) in ids)
            counts.append((root, "rel", rel, k))
    got = sorted(map(tuple, br.bundle_load_check(spark, tables).collect()), key=repr)
    assert got == sorted(want, key=repr)
    got = sorted(map(tuple, br.bundle_import_counts(spark, tables).collect()), key=repr)
    assert got == sorted(counts, key=repr)
