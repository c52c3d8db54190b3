"""Bundles as DataFrames: file listing, dataset layout, headers and records.

Everything starts from a *files table* with one row per file:
``path, modification_time, length, content``. :func:`list_bundle_files`
makes one from any folder through Spark's ``binaryFile`` source; a table of
that shape written elsewhere works the same.

Layout rules, applied to each path: the first directory whose name starts
with ``node_`` or ``rel_`` is a dataset and the path before it is the
bundle root. Files directly in the dataset directory whose names end in
``.csv`` are data parts; ``.csv`` files directly in ``<dataset>/headers/``
are header files. A dataset is readable only with exactly one header
file. Other files (markers, checksums, logs, compressed parts) are never
parsed.

Parsing is done by :mod:`tablegraph.functions.csv_text` inside the JVM.
Dataset-level metadata (one row per dataset) is joined to the file rows
before their contents are split into records, so file contents are never
shuffled; the metadata side is broadcast after its row count is checked.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import BACKSLASH, CsvDialect, dialect as as_dialect, fits_type
from tablegraph.functions.headers import parse_header_fields
from tablegraph.operators.joins import join_small
from tablegraph.session import child_names, path_kind

_LAYOUT = r"^(.*?)/((?:node_|rel_)[^/]*)/(.+)$"


def list_bundle_files(spark: SparkSession, root: str | list[str]) -> DataFrame:
    """Every visible file under ``root``, one folder or several, as a files table.

    Spark's file listing skips names starting with ``_`` or ``.`` (commit
    markers, checksums), which are never parsed anyway.
    """
    return (spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", F.col("modificationTime").alias("modification_time"),
                    "length", "content"))


def file_layout(files: DataFrame, keep_content: bool = False) -> DataFrame:
    """Classify each file path: root, dataset, kind, name and role.

    ``role`` is ``data``, ``header``, ``skipped`` (a file directly in the
    dataset directory that is not ``.csv`` and not a marker or hidden
    file) or ``other``. Files outside any dataset are dropped. This is a
    projection of ``files``; with ``keep_content`` the file bytes ride along
    without any join.
    """
    p = F.col("path")
    rest = F.regexp_extract(p, _LAYOUT, 3)
    base = F.regexp_extract(p, r"([^/]*)$", 1)
    direct = ~rest.contains("/")
    role = (F.when(direct & rest.endswith(".csv"), "data")
            .when(rest.rlike(r"^headers/[^/]*\.csv$"), "header")
            .when(direct & ~base.startswith("_") & ~base.startswith("."), "skipped")
            .otherwise("other"))
    dataset = F.regexp_extract(p, _LAYOUT, 2)
    return (files.select("path", *(["content"] if keep_content else []))
            .where(p.rlike(_LAYOUT))
            .select(
                "path", *(["content"] if keep_content else []),
                F.regexp_extract(p, _LAYOUT, 1).alias("root"),
                dataset.alias("dataset"),
                F.when(dataset.startswith("node_"), "node").otherwise("rel").alias("kind"),
                F.regexp_replace(dataset, r"^(node_|rel_)", "").alias("name"),
                role.alias("role")))


def manifest(files: DataFrame, with_data_files: bool = False) -> DataFrame:
    """One row per dataset: root, dataset, kind, name, header_files,
    header_path, status (``ok``, ``missing header``, ``too many headers``)
    and, if asked, the sorted list of its data part paths."""
    lay = file_layout(files)
    is_h = F.col("role") == "header"
    aggs = [
        F.sum(is_h.cast("int")).cast("int").alias("header_files"),
        F.max(F.when(is_h, F.col("path"))).alias("any_header_path"),
    ]
    if with_data_files:
        aggs.append(F.array_sort(F.collect_list(
            F.when(F.col("role") == "data", F.col("path")))).alias("data_files"))
    m = lay.groupBy("root", "dataset", "kind", "name").agg(*aggs)
    cols = [
        "root", "dataset", "kind", "name", "header_files",
        F.when(F.col("header_files") == 1, F.col("any_header_path")).alias("header_path"),
    ]
    if with_data_files:
        cols.append("data_files")
    cols.append(F.when(F.col("header_files") == 0, "missing header")
                .when(F.col("header_files") > 1, "too many headers")
                .otherwise("ok").alias("status"))
    return m.select(*cols)


def _rel_type(name: Column, source_label: Column, target_label: Column) -> Column:
    pre = F.concat(source_label, F.lit("_"))
    suf = F.concat(F.lit("_"), target_label)
    inner_len = F.length(name) - F.length(pre) - F.length(suf)
    return (F.when(name.startswith(pre) & name.endswith(suf) & (inner_len > 0),
                   name.substr(F.length(pre) + 1, inner_len))
            .otherwise(name))


def dataset_headers(files: DataFrame, dialect: str | CsvDialect = BACKSLASH,
                    datasets: int | None = None) -> DataFrame:
    """One row per readable dataset with its parsed header.

    Columns: root, dataset, kind, name, header_path, header (the line),
    header_fields, names, types, groups, id_pos, start_pos, end_pos,
    source_label, target_label, rel_type (edges: the directory name minus
    both labels, from the header's ``START_ID``/``END_ID`` groups).
    ``datasets``, when known, bounds the number of datasets (it decides
    whether the dataset list is broadcast).
    """
    d = as_dialect(dialect)
    ok = manifest(files).where(F.col("status") == "ok").select("root", "dataset")
    text = (file_layout(files, keep_content=True).where(F.col("role") == "header")
            .select("root", "dataset", "kind", "name", "path",
                    F.col("content").cast("string").alias("text")))
    bound = datasets if datasets is not None else manifest(files)
    h = join_small(text, ok, ["root", "dataset"], bound=bound)
    line = F.try_element_at(d.records(F.col("text")), F.lit(1))
    h = h.select("root", "dataset", "kind", "name", F.col("path").alias("header_path"),
                 line.alias("header"))
    h = h.withColumn("header_fields", F.coalesce(d.fields(F.col("header")),
                                                 F.array().cast("array<string>")))
    parts = parse_header_fields(F.col("header_fields"))
    h = h.select("*", *[c.alias(k) for k, c in parts.items()])
    return h.withColumn(
        "rel_type",
        F.when(F.col("kind") == "rel",
               _rel_type(F.col("name"), F.col("source_label"), F.col("target_label"))))


def dataset_records(files: DataFrame, dialect: str | CsvDialect = BACKSLASH,
                    kind: str | None = None, dataset: str | None = None) -> DataFrame:
    """One row per record of every readable dataset's data parts.

    Adds to the header columns of :func:`dataset_headers`: path (the part
    file), record (raw text), fields (values), n_fields and
    ``well_formed`` (field count equals the header's). Records of any
    field count are kept; filter on ``well_formed`` to load.
    """
    d = as_dialect(dialect)
    n_datasets = manifest(files).count()
    heads = dataset_headers(files, d, n_datasets)
    if kind is not None:
        heads = heads.where(F.col("kind") == kind)
    if dataset is not None:
        heads = heads.where(F.col("dataset") == dataset)
    data = file_layout(files, keep_content=True).where(F.col("role") == "data")
    if kind is not None:
        data = data.where(F.col("kind") == kind)
    if dataset is not None:
        data = data.where(F.col("dataset") == dataset)
    data = data.select("path", "content", "root", "dataset")
    joined = join_small(data, heads, ["root", "dataset"], bound=n_datasets)
    rec = joined.select(
        *[c for c in joined.columns if c not in ("content",)],
        F.explode(d.records(F.col("content").cast("string"))).alias("record"))
    rec = rec.withColumn("fields", d.fields(F.col("record")))
    return (rec.withColumn("n_fields", F.size("fields"))
            .withColumn("well_formed", F.col("n_fields") == F.size("header_fields")))


def field_value(name: str) -> Column:
    """The value under header column ``name`` of a record row (null if absent)."""
    pos = F.array_position(F.col("names"), name).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos))


def typed_rows(records: DataFrame, columns: list[tuple[str, str]],
               keep: tuple[str, ...] = ("root",)) -> DataFrame:
    """Load well-formed records as typed columns.

    ``columns`` lists ``(header column name, Spark type)``. A record is left
    out when one of its non-null fields does not fit the header type or
    cannot be converted to the requested type.
    """
    rec = records.where(F.col("well_formed"))
    rec = rec.where(F.forall(F.arrays_zip(F.col("fields").alias("v"), F.col("types").alias("t")),
                             lambda z: fits_type(z["v"], z["t"])))
    vals = [(n, t, field_value(n)) for n, t in columns]
    out = rec.select(*keep, *[v.try_cast(t).alias(n) for n, t, v in vals],
                     *[v.alias(f"__raw_{i}") for i, (n, t, v) in enumerate(vals)])
    ok = F.lit(True)
    for i, (n, t, _) in enumerate(vals):
        ok = ok & (F.col(f"__raw_{i}").isNull() | F.col(n).isNotNull())
    return out.where(ok).select(*keep, *[n for n, _ in columns])


def positional_rows(records: DataFrame, schema) -> DataFrame:
    """Well-formed records typed by position with the types of ``schema``.

    Used to read a dataset back with the types of the table it was written
    from (edge headers carry no names, so positions are the common ground).
    Values that cannot be converted come back as null.
    """
    rec = records.where(F.col("well_formed"))
    return rec.select(*[F.try_element_at(F.col("fields"), F.lit(i + 1)).try_cast(f.dataType)
                        .alias(f.name) for i, f in enumerate(schema.fields)])


class BundleError(ValueError):
    """A bundle or dataset that cannot be loaded as the importer would."""


def _headers(spark: SparkSession, folder: str, datasets: list[str],
             dialect: CsvDialect) -> dict[str, Row]:
    """The parsed header of each of the ``datasets`` in ``folder``. Reads their
    ``headers/`` folders and nothing else; fails unless each holds one file."""
    heads = [f"{folder}/{name}/headers" for name in datasets]
    heads = [path for path in heads if path_kind(spark, path) == "dir"]
    status, found = {}, {}
    if heads:
        # The datasets are known here, so names of their parent folders don't count.
        files = list_bundle_files(spark, heads).withColumn(
            "path", F.concat(F.lit("bundle/"), F.regexp_extract("path", r"([^/]+/headers/[^/]+)$", 1)))
        status = {r.dataset: r.status for r in manifest(files).collect()}
        found = {r.dataset: r for r in dataset_headers(files, dialect).collect()}
    bad = [f"{name} ({status.get(name, 'missing header')})" for name in datasets if name not in found]
    if bad:
        raise BundleError(f"{folder}: {', '.join(bad)}")
    return found


def _one_header(spark: SparkSession, dataset_dir: str, dialect: CsvDialect) -> Row:
    folder, _, name = dataset_dir.rstrip("/").rpartition("/")
    return _headers(spark, folder, [name], dialect)[name]


def _spark_type(importer_type: str, default: str = "string") -> str:
    from tablegraph.functions.headers import READ_TYPES
    return READ_TYPES.get(importer_type, default)


def read_nodes(spark: SparkSession, dataset_dir: str, dialect: str | CsvDialect = "rfc4180",
               types: dict[str, str] | None = None) -> DataFrame:
    """Load one node dataset (``.../node_<Label>``) typed by its header.

    Fails unless the dataset has exactly one header file. Columns take the
    header's names; types come from the header (``String``, ``Int``,
    ``Long``, ``Float``, ``Double``; ids and other fields are text) unless
    ``types`` names a Spark type for a column. Records with the wrong field
    count, or with a value that does not convert, are left out.
    """
    head, recs = read_dataset(spark, dataset_dir, dialect)
    types = types or {}
    cols = [(n, types.get(n, _spark_type(t))) for n, t in zip(head.names, head.types)]
    return typed_rows(recs, cols, keep=())


def read_edges(spark: SparkSession, dataset_dir: str, dialect: str | CsvDialect = "rfc4180",
               types: dict[str, str] | None = None) -> DataFrame:
    """Load one edge dataset (``.../rel_<Source>_<TYPE>_<Target>``).

    Columns: ``src`` and ``dst`` (text), then the edge properties under
    their header names, as text unless ``types`` says otherwise. The edge
    type is the directory name minus both labels named in the header.
    """
    head, recs = read_dataset(spark, dataset_dir, dialect)
    types = types or {}
    recs = recs.where(F.col("well_formed"))
    props = [(i + 1, n) for i, (n, t) in enumerate(zip(head.names, head.types))
             if t not in ("START_ID", "END_ID")]
    return recs.select(
        F.lit(head.rel_type).alias("rel_type"),
        F.try_element_at("fields", F.lit(head.start_pos)).alias("src"),
        F.try_element_at("fields", F.lit(head.end_pos)).alias("dst"),
        *[F.try_element_at("fields", F.lit(i)).try_cast(types.get(n, "string")).alias(n)
          for i, n in props])


def malformed_records(spark: SparkSession, dataset_dir: str,
                      dialect: str | CsvDialect = "rfc4180",
                      types: dict[str, str] | None = None) -> DataFrame:
    """The records of a dataset that its readers leave out or cannot read in full.

    Columns: ``reason``, either ``field count`` or ``value of <column>`` (the
    first one that does not fit), ``record`` (raw text, for a wrong field count)
    and ``fields``. ``types`` are those given to ``read_nodes`` or ``read_edges``.
    An empty result proves that reading loses nothing.
    """
    head, recs = read_dataset(spark, dataset_dir, dialect)
    reason = F.when(~F.col("well_formed"), F.lit("field count"))
    for i, (name, kind) in enumerate(zip(head.names, head.types)):
        value = F.try_element_at("fields", F.lit(i + 1))
        wanted = (types or {}).get(name, _spark_type(kind) if head.kind == "node" else "string")
        unfit = value.isNotNull() & value.try_cast(wanted).isNull()
        if head.kind == "node":
            unfit = unfit | ~fits_type(value, F.lit(kind))
        reason = reason.when(unfit, F.lit(f"value of {name or kind}"))
    return (recs.select(reason.alias("reason"), "record", "fields")
            .where(F.col("reason").isNotNull()))


def read_graph(spark: SparkSession, root: str,
               dialect: str | CsvDialect = "rfc4180") -> tuple[DataFrame, DataFrame]:
    """Load every ``node_*`` and ``rel_*`` dataset under ``root`` as one graph.

    Returns ``nodes(label, id)`` and ``edges(rel_type, src_label, src,
    dst_label, dst)``. Part files are streamed, so they may be of any size.
    Other entries are ignored; a root without a node dataset, or a dataset
    without exactly one header, is an error. A root without edge datasets gives
    an empty edge table.
    """
    d = as_dialect(dialect)
    root = root.rstrip("/")
    names = [n for n in child_names(spark, root)
             if n.startswith(("node_", "rel_")) and path_kind(spark, f"{root}/{n}") == "dir"]
    if not any(n.startswith("node_") for n in names):
        raise BundleError(f"{root}: no node datasets")
    nodes = spark.createDataFrame([], "label string, id string")
    edges = spark.createDataFrame(
        [], "rel_type string, src_label string, src string, dst_label string, dst string")
    for name, head in _headers(spark, root, names, d).items():
        recs = read_parts(spark, f"{root}/{name}", len(head.header_fields), d).where("well_formed")

        def at(pos: int | None) -> Column:
            return (F.try_element_at("fields", F.lit(pos)) if pos else F.lit(None)).cast("string")

        if head.kind == "node":
            nodes = nodes.unionByName(recs.select(F.lit(head.name).alias("label"),
                                                  at(head.id_pos).alias("id")))
        else:
            edges = edges.unionByName(recs.select(
                F.lit(head.rel_type).alias("rel_type"),
                F.lit(head.source_label).alias("src_label"), at(head.start_pos).alias("src"),
                F.lit(head.target_label).alias("dst_label"), at(head.end_pos).alias("dst")))
    return nodes, edges


def read_parts(spark: SparkSession, folder: str, n_fields: int,
               dialect: str | CsvDialect = "rfc4180") -> DataFrame:
    """Records of the headerless CSV parts in a folder as ``f1..fN`` text columns, streamed.

    Spark's CSV source parses each file as a stream (quoted fields may span
    lines), so no file is ever held whole in memory. A record whose field
    count differs from ``n_fields`` is set aside: ``well_formed`` is false
    and ``record`` holds its raw text.
    """
    d = as_dialect(dialect)
    # An unquoted empty field is null and '""' the empty string only if something
    # else marks null; a new random mark occurs in no file.
    null_mark = uuid4().hex
    schema = ", ".join([f"f{i + 1} string" for i in range(n_fields)] + ["_bad string"])
    df = (spark.read.schema(schema)
          .option("header", "false").option("multiLine", "true").option("lineSep", "\n")
          .option("quote", '"').option("escape", d.escape).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", null_mark).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", "_bad")
          .option("pathGlobFilter", "*.csv").csv(folder))
    cols = [F.col(f"f{i + 1}") for i in range(n_fields)]
    # The check reads every field, so the source always parses whole records
    # (column pruning would otherwise skip the field count).
    whole = F.length(F.concat_ws(",", *cols)) >= 0
    return df.select(F.array(*cols).alias("fields"), F.col("_bad").alias("record"),
                     (F.col("_bad").isNull() & whole).alias("well_formed"))


def read_dataset(spark: SparkSession, dataset_dir: str, dialect: str | CsvDialect = "rfc4180"):
    """Header row and streamed records of one dataset directory.

    Returns ``(header, records)``: the parsed header (names, types, groups,
    positions, rel_type) and a records table with ``fields`` and
    ``well_formed``, plus the header's ``types`` and ``names`` for typing.
    """
    d = as_dialect(dialect)
    head = _one_header(spark, dataset_dir, d)
    recs = read_parts(spark, dataset_dir, len(head.header_fields), d)
    recs = recs.select("*", F.lit(head.names).cast("array<string>").alias("names"),
                       F.lit(head.types).cast("array<string>").alias("types"))
    return head, recs
