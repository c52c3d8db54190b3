"""Writing bundles: headerless CSV parts plus one header file per dataset.

Layout under a bundle root::

    node_<Label>/part-*.csv                rows, no header line
    node_<Label>/headers/part-*.csv        exactly one file, one line
    rel_<Source>_<TYPE>_<Target>/...       the same for an edge set

Each dataset costs two write jobs: the rows (in parallel, one file per
task, never coalesced; the row count is observed in the same job) and the
one-line header, written after the rows because overwriting the rows
directory removes ``headers/``. A dataset whose header is missing is
therefore unfinished, and a rerun rewrites it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import RFC4180, CsvDialect, dialect as as_dialect
from tablegraph.functions.headers import check_writable, edge_header_fields, node_header_fields
from tablegraph.operators.model import decompose, dedup_by_key, drop_null_keys, project_edges
from tablegraph.session import child_names
from tablegraph.spec import (EdgeSpec, GraphSpec, NodeSpec, SpecError, StaleRootError, col_of,
                             resolve)


@dataclass(frozen=True)
class Written:
    """What one dataset write produced. Writes of raw tables also count their
    input rows, those without a key or an end, and repeats of a kept key."""

    dataset: str
    header: str
    rows: int
    path: str
    input_rows: int | None = None
    null_keys: int | None = None
    repeats: int | None = None


WRITTEN_SCHEMA = "dataset string, header string, rows bigint"


def write_parts(df: DataFrame, path: str, dialect: str | CsvDialect = RFC4180,
                max_records_per_file: int | None = None) -> int:
    """Write ``df`` as headerless CSV parts, replacing ``path``; return the row count."""
    d = as_dialect(dialect)
    obs = Observation()
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(
        **d.write_options())
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.csv(path)
    return int(obs.get["rows"])


def header_row(spark: SparkSession, fields: list[str]) -> DataFrame:
    """One-row, all-text table whose values are the annotated names."""
    return spark.range(1, numPartitions=1).select(
        *[F.lit(h).alias(f"c{i}") for i, h in enumerate(fields)])


def write_header(spark: SparkSession, fields: list[str], path: str,
                 dialect: str | CsvDialect = RFC4180) -> None:
    """Write the header line as exactly one file under ``<path>/headers``."""
    d = as_dialect(dialect)
    header_row(spark, fields).coalesce(1).write.mode("overwrite").options(
        **d.write_options()).csv(f"{path}/headers")


def header_line(fields: list[str]) -> str:
    return ",".join(fields)


def write_dataset(df: DataFrame, dataset: str, fields: list[str], root: str,
                  dialect: str | CsvDialect = RFC4180,
                  max_records_per_file: int | None = None) -> Written:
    check_writable(df, dataset)
    path = f"{root.rstrip('/')}/{dataset}"
    rows = write_parts(df, path, dialect, max_records_per_file)
    write_header(df.sparkSession, fields, path, dialect)
    return Written(dataset, header_line(fields), rows, path)


def write_nodes(nodes: DataFrame, spec: NodeSpec, root: str,
                dialect: str | CsvDialect = RFC4180, keep: str = "min", **kw) -> Written:
    """Write a raw node table: rows without a key are dropped and one row per
    key is kept, as the importer requires. The result counts what was dropped."""
    key = resolve(nodes, spec.key)
    # Rows are counted per key and summed in the stage that writes, so a task
    # run again after a lost executor is not counted twice.
    counted = dedup_by_key(nodes, key, keep=keep, copies="__copies")
    seen = Observation()
    counted = counted.observe(
        seen, F.sum("__copies").alias("rows"),
        F.sum(F.when(col_of(counted, key).isNull(), F.col("__copies"))).alias("null_keys"))
    written = _write_clean_nodes(drop_null_keys(counted, key).drop("__copies"), spec, root,
                                 dialect, **kw)
    rows, nulls = seen.get["rows"] or 0, seen.get["null_keys"] or 0
    return replace(written, input_rows=rows, null_keys=nulls, repeats=rows - nulls - written.rows)


def write_edges(edges: DataFrame, spec: EdgeSpec, root: str,
                dialect: str | CsvDialect = RFC4180, **kw) -> Written:
    """Write a raw edge table: the ends are found by the spec's key names and
    edges without one of them are dropped. Columns stay in table order; the
    result counts what was dropped."""
    source, target = resolve(edges, spec.source_key), resolve(edges, spec.target_key)
    if source == target:  # both ends are one column, which is written twice
        edges = project_edges(edges, source, target, [c for c in edges.columns if c != source])
        target = edges.columns[1]
    start, end = edge_header_fields(spec.source_label, spec.target_label, [])
    fields = [{source: start, target: end}.get(c, c) for c in edges.columns]
    no_end = col_of(edges, source).isNull() | col_of(edges, target).isNull()
    seen = Observation()
    whole = edges.observe(seen, F.count(F.lit(1)).alias("rows"),
                          F.count_if(no_end).alias("null_keys")).where(~no_end)
    written = write_dataset(whole, spec.dataset, fields, root, dialect, **kw)
    return replace(written, input_rows=seen.get["rows"], null_keys=seen.get["null_keys"], repeats=0)


def _write_clean_nodes(nodes: DataFrame, spec: NodeSpec, root: str,
                       dialect: str | CsvDialect = RFC4180, **kw) -> Written:
    """Write a node table that is clean already (see :func:`node_table`)."""
    fields = node_header_fields(nodes.schema, resolve(nodes, spec.key), spec.label)
    return write_dataset(nodes, spec.dataset, fields, root, dialect, **kw)


def _write_clean_edges(edges: DataFrame, spec: EdgeSpec, root: str,
                       dialect: str | CsvDialect = RFC4180, **kw) -> Written:
    """Write an edge table that is clean already (see :func:`edge_table`)."""
    fields = edge_header_fields(spec.source_label, spec.target_label, edges.columns[2:])
    return write_dataset(edges, spec.dataset, fields, root, dialect, **kw)


def refuse_stale(spark: SparkSession, root: str, datasets: list[str],
                 existing: list[str] | None = None) -> None:
    """Raise if ``root`` holds dataset directories other than ``datasets``."""
    if existing is None:
        existing = [n for n in child_names(spark, root) if n.startswith(("node_", "rel_"))]
    stale = sorted(set(existing) - set(datasets))
    if stale:
        raise StaleRootError(f"root {root} holds datasets not in the graph: {', '.join(stale)}")


def write_graph(source: DataFrame, graph: GraphSpec, root: str,
                dialect: str | CsvDialect = RFC4180, keep: str = "min",
                share: str = "none", existing: list[str] | None = None,
                other_labels: tuple[str, ...] = (), parallel: int = 4, strict: bool = False,
                **kw) -> list[Written]:
    """Export every dataset of ``graph`` cut from ``source`` under ``root``.

    Specs and column types are checked before any file is touched.
    ``existing`` lists dataset directories already under the root, which is
    looked up unless given; if any of them is not produced by ``graph`` the export is refused, since the
    loader would import the stale dataset along with the new ones.
    ``strict`` hashes keys so that different parts never share an id.
    Up to ``parallel`` datasets are written at once (see
    :func:`write_tables`); results keep the spec order.
    """
    if root is None:
        raise SpecError("a bundle root is required")
    refuse_stale(source.sparkSession, root, graph.datasets, existing)
    tables, shared = decompose(source, graph, keep=keep, share=share, other_labels=other_labels,
                               strict=strict)
    for name, t in tables.items():
        check_writable(t, name)
    pairs = ([(tables[n.dataset], n) for n in graph.nodes]
             + [(tables[e.dataset], e) for e in graph.edges])
    try:
        return write_tables(pairs, root, dialect, parallel, **kw)
    finally:
        if share == "persist":
            shared.unpersist()


def write_tables(pairs: list[tuple[DataFrame, NodeSpec | EdgeSpec]], root: str,
                 dialect: str | CsvDialect = RFC4180, parallel: int = 4,
                 **kw) -> list[Written]:
    """Write cleaned node and edge tables, each with its spec, under ``root``.

    Up to ``parallel`` datasets are written at once from driver threads, so
    small datasets do not leave the cluster idle between jobs; each dataset
    still writes its rows before its header. Results keep the input order.
    """
    def one(table: DataFrame, spec: NodeSpec | EdgeSpec) -> Written:
        if isinstance(spec, NodeSpec):
            return _write_clean_nodes(table, spec, root, dialect, **kw)
        return _write_clean_edges(table, spec, root, dialect, **kw)

    for table, spec in pairs:
        check_writable(table, spec.dataset)
    if parallel <= 1:
        return [one(t, s) for t, s in pairs]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(one, t, s) for t, s in pairs]
        return [f.result() for f in futures]


def written_table(spark: SparkSession, written: list[Written]) -> DataFrame:
    """The per-dataset report of an export: dataset, header, rows."""
    return spark.createDataFrame([(w.dataset, w.header, w.rows) for w in written],
                                 WRITTEN_SCHEMA)


VERIFY_SCHEMA = "dataset string, written bigint, read bigint, missing bigint, extra bigint"


def verify_written(tables: dict[str, DataFrame], root: str,
                   dialect: str | CsvDialect = RFC4180) -> DataFrame:
    """Compare each written dataset under ``root`` with the table it came from.

    Every dataset is read back from its files, typed by position with the
    source table's types, and compared as multisets: ``missing`` rows were
    written but did not come back, ``extra`` rows came back but were not
    written. A lossless export has zeros in both.
    """
    from tablegraph.sources.bundle_files import positional_rows, read_dataset

    spark = next(iter(tables.values())).sparkSession
    out = None
    for name, t in tables.items():
        back = positional_rows(read_dataset(spark, f"{root.rstrip('/')}/{name}", dialect)[1],
                               t.schema)
        counts = (t.select(F.lit(1).alias("side"), "*")
                  .unionByName(back.select(F.lit(2).alias("side"), "*")))
        cols = [c for c in counts.columns if c != "side"]
        per_row = (counts.groupBy(*cols)
                   .agg(F.sum((F.col("side") == 1).cast("long")).alias("a"),
                        F.sum((F.col("side") == 2).cast("long")).alias("b")))
        row = per_row.agg(F.sum("a").alias("written"), F.sum("b").alias("read"),
                          F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("missing"),
                          F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("extra"))
        row = row.select(F.lit(name).alias("dataset"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                           for c in ("written", "read", "missing", "extra")])
        out = row if out is None else out.unionByName(row)
    return out
