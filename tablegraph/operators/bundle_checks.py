"""Loading bundles as graphs and checking them before an offline import.

An importer rejects a bundle with repeated node ids in one id space, and
drops or rejects edges whose ends match no node. It silently skips files
it does not recognise and datasets it cannot pair with one header. These
operators report all of that from the files alone, as DataFrame plans.

Node ids are compared as exact text within a bundle root and label; edge
ends are matched against nodes of the label named in the edge header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import BACKSLASH, CsvDialect, dialect as as_dialect, fits_type
from tablegraph.session import materialize
from tablegraph.sources.bundle_files import dataset_headers, dataset_records, file_layout, manifest

NODE_KEY = ["root", "label", "id"]


def bundle_nodes(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """One row per well-formed node record: root, label, id (text)."""
    r = dataset_records(files, dialect, kind="node").where(F.col("well_formed"))
    return r.select("root", F.col("name").alias("label"),
                    F.when(F.col("id_pos") > 0,
                           F.try_element_at(F.col("fields"), F.col("id_pos"))).alias("id"))


def bundle_edges(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """One row per well-formed edge record: root, rel_type, labels and ends."""
    r = dataset_records(files, dialect, kind="rel").where(F.col("well_formed"))
    return r.select(
        "root", "rel_type", "source_label",
        F.when(F.col("start_pos") > 0, F.try_element_at("fields", F.col("start_pos"))).alias("start_id"),
        "target_label",
        F.when(F.col("end_pos") > 0, F.try_element_at("fields", F.col("end_pos"))).alias("end_id"))


def staged_graph(files: DataFrame,
                 dialect: str | CsvDialect = BACKSLASH) -> tuple[DataFrame, DataFrame]:
    """The tables of :func:`bundle_edges` and :func:`bundle_nodes`, from files
    parsed once: ids and ends are written as a table that both read."""
    def at(pos: str):
        return F.when(F.col(pos) > 0, F.try_element_at("fields", F.col(pos)))

    records = dataset_records(files, dialect).where(F.col("well_formed")).select(
        "root", "kind", F.col("name").alias("label"), at("id_pos").alias("id"), "rel_type",
        "source_label", at("start_pos").alias("start_id"), "target_label",
        at("end_pos").alias("end_id"))
    staged, _ = materialize(records, "bundle_graph")
    return (staged.where(F.col("kind") == "rel").drop("kind", "label", "id"),
            staged.where(F.col("kind") == "node").select(*NODE_KEY))


def node_ids(nodes: DataFrame) -> DataFrame:
    """Distinct (root, label, id) of a node table."""
    return nodes.select(*NODE_KEY).distinct()


def duplicate_ids(nodes: DataFrame) -> DataFrame:
    """(root, label, id) seen more than once, with the number of copies."""
    return (nodes.groupBy(*NODE_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _ends(edges: DataFrame, side: str) -> DataFrame:
    lab, idc = ("source_label", "start_id") if side == "start" else ("target_label", "end_id")
    return edges.withColumn("label", F.col(lab)).withColumn("id", F.col(idc))


def dangling_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per edge record and end that matches no node of its label."""
    ids = node_ids(nodes)
    out = None
    for side in ("start", "end"):
        miss = (_ends(edges, side).join(ids, NODE_KEY, "left_anti")
                .select("root", "rel_type", "start_id", "end_id", F.lit(side).alias("side")))
        out = miss if out is None else out.unionByName(miss)
    return out


def flag_missing_ends(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with two flags: ``start_missing`` and ``end_missing``.

    Two left joins against the distinct node ids, so each edge record stays
    exactly once.
    """
    ids = node_ids(nodes).withColumn("__hit", F.lit(True))
    s = ids.select(F.col("root"), F.col("label").alias("source_label"),
                   F.col("id").alias("start_id"), F.col("__hit").alias("__s"))
    t = ids.select(F.col("root"), F.col("label").alias("target_label"),
                   F.col("id").alias("end_id"), F.col("__hit").alias("__t"))
    out = (edges.join(s, ["root", "source_label", "start_id"], "left")
           .join(t, ["root", "target_label", "end_id"], "left"))
    return out.select(*edges.columns, F.col("__s").isNull().alias("start_missing"),
                      F.col("__t").isNull().alias("end_missing"))


def edges_with_both_ends(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edge records whose start and end both exist as nodes of their labels."""
    ids = node_ids(nodes)
    e = _ends(edges, "start").join(ids, NODE_KEY, "left_semi")
    e = e.drop("label", "id")
    e = _ends(e, "end").join(ids, NODE_KEY, "left_semi")
    return e.drop("label", "id")


def parallel_edges(edges: DataFrame) -> DataFrame:
    """Edges occurring more than once between the same two nodes."""
    keys = ["root", "rel_type", "source_label", "start_id", "target_label", "end_id"]
    return (edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def self_loops(edges: DataFrame) -> DataFrame:
    """Edges from a node to itself, counted per (root, rel_type, label, id)."""
    return (edges.where((F.col("source_label") == F.col("target_label"))
                        & (F.col("start_id") == F.col("end_id")))
            .groupBy("root", "rel_type", F.col("source_label").alias("label"),
                     F.col("start_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("copies")))


def edge_end_keys(edges: DataFrame) -> DataFrame:
    """Every (root, label, id) touched by an edge, at either end, once each."""
    s = edges.select("root", F.col("source_label").alias("label"), F.col("start_id").alias("id"))
    t = edges.select("root", F.col("target_label").alias("label"), F.col("end_id").alias("id"))
    return s.unionByName(t).distinct()


def isolated_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct nodes that no edge touches in their root."""
    return node_ids(nodes).join(edge_end_keys(edges), NODE_KEY, "left_anti")


def node_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Out- and in-degree of every distinct node; parallel edges count each."""
    out_d = (edges.groupBy("root", F.col("source_label").alias("label"),
                           F.col("start_id").alias("id"))
             .agg(F.count(F.lit(1)).alias("out_degree")))
    in_d = (edges.groupBy("root", F.col("target_label").alias("label"),
                          F.col("end_id").alias("id"))
            .agg(F.count(F.lit(1)).alias("in_degree")))
    return (node_ids(nodes).join(out_d, NODE_KEY, "left").join(in_d, NODE_KEY, "left")
            .select(*NODE_KEY, F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
                    F.coalesce("in_degree", F.lit(0)).alias("in_degree")))


def approx_distinct_ids(nodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact record count and HyperLogLog estimate of distinct ids per label.

    The estimate is capped at the record count, which it can never exceed.
    """
    return (nodes.groupBy("root", "label")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct("id", rsd).alias("distinct_ids"))
            .select("root", "label", "records",
                    F.least("distinct_ids", "records").alias("distinct_ids")))


def record_counts(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """Records (of any field count) per dataset, over its ``.csv`` data parts.

    Counts the records of each file without exploding them, so a file's
    rows never leave its task.
    """
    d = as_dialect(dialect)
    data = file_layout(files, keep_content=True).where(F.col("role") == "data")
    return (data.groupBy("root", "dataset")
            .agg(F.sum(F.size(d.records(F.col("content").cast("string")))).alias("rows")))


def bundle_summary(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """One row per dataset: root, dataset, kind, header line, records."""
    m = manifest(files).select("root", "dataset", "kind")
    heads = dataset_headers(files, dialect).select("root", "dataset", "header")
    counts = record_counts(files, dialect)
    return (m.join(heads, ["root", "dataset"], "left").join(counts, ["root", "dataset"], "left")
            .select("root", "dataset", "kind", "header",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def bundle_errors(files: DataFrame) -> DataFrame:
    """What would make an import fail or silently lose data.

    Problems: ``missing header``, ``too many headers`` (per dataset),
    ``no node datasets`` (per root), ``skipped file`` (per file directly in
    a dataset directory that the loader ignores, such as a compressed part).
    """
    m = manifest(files)
    by_dataset = m.where(F.col("status") != "ok").select(
        "root", "dataset", F.lit(None).cast("string").alias("path"),
        F.col("status").alias("problem"))
    roots = (m.groupBy("root").agg(F.max((F.col("kind") == "node").cast("int")).alias("has_node"))
             .where(F.col("has_node") == 0)
             .select("root", F.lit(None).cast("string").alias("dataset"),
                     F.lit(None).cast("string").alias("path"),
                     F.lit("no node datasets").alias("problem")))
    skipped = (file_layout(files).where(F.col("role") == "skipped")
               .select("root", "dataset", "path", F.lit("skipped file").alias("problem")))
    return by_dataset.unionByName(roots).unionByName(skipped)


def record_problem() -> Column:
    """Why an importer would reject a record of ``dataset_records``: ``field
    count``, ``type`` (a value that does not fit its header type: Int/Long
    integers; Float/Double decimal numbers, NaN or Infinity) or null."""
    fits = F.forall(F.arrays_zip(F.col("fields").alias("v"), F.col("types").alias("t")),
                    lambda z: fits_type(z["v"], z["t"]))
    return F.when(~F.col("well_formed"), "field count").when(~fits, "type")


def bad_records(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """Records an importer would reject, with the problem (see :func:`record_problem`)."""
    return (dataset_records(files, dialect).withColumn("problem", record_problem())
            .where(F.col("problem").isNotNull())
            .select("root", "dataset", "path", "record", "problem"))


def stale_datasets(files: DataFrame, graph_datasets: DataFrame) -> DataFrame:
    """Dataset directories in any root that are not among ``graph_datasets``
    (a one-column ``dataset`` table of the names the current spec makes)."""
    m = manifest(files).select("root", "dataset")
    return m.join(F.broadcast(graph_datasets.select("dataset").distinct()), "dataset",
                  "left_anti").select("root", "dataset")


def load_check(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """Per root: import status and, for importable roots, graph counts.

    ``status`` is ``no nodes`` without a node dataset, ``bad header`` if any
    dataset lacks exactly one header, else ``ok``. A bad root gets null
    counts; the other roots are still loaded.
    """
    status = load_check_status(files)
    edges, nodes = staged_graph(files, dialect)
    n_nodes = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("nodes"))
    n_edges = edges.groupBy("root").agg(F.count(F.lit(1)).alias("edges"))
    dups = duplicate_ids(nodes).groupBy("root").agg(F.count(F.lit(1)).alias("duplicate_ids"))
    dang = (flag_missing_ends(edges, nodes)
            .where(F.col("start_missing") | F.col("end_missing"))
            .groupBy("root").agg(F.count(F.lit(1)).alias("dangling_edges")))
    ok = F.col("status") == "ok"
    out = (status.join(n_nodes, "root", "left").join(n_edges, "root", "left")
           .join(dups, "root", "left").join(dang, "root", "left"))
    return out.select(
        "root", "status",
        *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
          for c in ("nodes", "edges", "duplicate_ids", "dangling_edges")])


def import_counts(files: DataFrame, dialect: str | CsvDialect = BACKSLASH) -> DataFrame:
    """What importing each ``ok`` root creates: distinct nodes per label and
    edges per type whose both ends exist."""
    ok_roots = load_check_status(files).where(F.col("status") == "ok").select("root")
    # Spark broadcasts the roots if they measure small.
    edges, nodes = [t.join(ok_roots, "root", "left_semi") for t in staged_graph(files, dialect)]
    n = (node_ids(nodes).groupBy("root", "label").agg(F.count(F.lit(1)).alias("count"))
         .select("root", F.lit("node").alias("kind"), F.col("label").alias("name"), "count"))
    r = (edges_with_both_ends(edges, nodes).groupBy("root", "rel_type")
         .agg(F.count(F.lit(1)).alias("count"))
         .select("root", F.lit("rel").alias("kind"), F.col("rel_type").alias("name"), "count"))
    return n.unionByName(r)


def load_check_status(files: DataFrame) -> DataFrame:
    """Just the per-root status of :func:`load_check`, from file names alone."""
    m = manifest(files)
    return (m.groupBy("root")
            .agg(F.max((F.col("kind") == "node").cast("int")).alias("has_node"),
                 F.max((F.col("status") != "ok").cast("int")).alias("has_bad"))
            .select("root", F.when(F.col("has_node") == 0, "no nodes")
                    .when(F.col("has_bad") == 1, "bad header")
                    .otherwise("ok").alias("status")))
