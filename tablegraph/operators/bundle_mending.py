"""Repairing bundles before an import, and merging them into one import set.

Both read the records of a table of bundle files once, decide what the importer
would accept, and write new bundles; the files they read are never changed.
Decisions are made on ids and record numbers alone, so the field values of a
record are not shuffled to find repeated ids or missing ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import BACKSLASH, RFC4180, CsvDialect
from tablegraph.operators.bundle_checks import NODE_KEY, edges_with_both_ends, record_problem
from tablegraph.operators.joins import join_small
from tablegraph.session import materialize
from tablegraph.sinks.bundle_sets import write_bundles
from tablegraph.sources.bundle_files import BundleError, dataset_headers, dataset_records, manifest

REASONS = ("bad", "null_keys", "repeated", "dangling")


def _at(position: str) -> Column:
    return F.when(F.col(position) > 0, F.try_element_at("fields", F.col(position)))


def _keyed(records: DataFrame, *columns: str) -> DataFrame:
    """Records with their ids by name, and why the importer can't take them:
    ``reason`` is ``bad``, ``null_keys`` or null."""
    no_key = F.when(F.col("kind") == "node", _at("id_pos").isNull()).otherwise(
        _at("start_pos").isNull() | _at("end_pos").isNull())
    return records.select(
        *columns, "root", "dataset", "kind", "fields", F.col("name").alias("label"),
        _at("id_pos").alias("id"), "rel_type", "source_label", _at("start_pos").alias("start_id"),
        "target_label", _at("end_pos").alias("end_id"),
        F.when(record_problem().isNotNull(), "bad").when(no_key, "null_keys").alias("reason"))


def _unusable(sound: DataFrame) -> DataFrame:
    """``(row, reason)`` of node records beyond one per id and of edge records
    with an end that is no node id of its label in their root."""
    nodes = sound.where(F.col("kind") == "node")
    first = nodes.groupBy(*NODE_KEY).agg(F.min("row").alias("row"))
    repeated = nodes.select("row").join(first, "row", "left_anti")
    ends = sound.where(F.col("kind") == "rel").select("root", "row", F.inline(F.array(
        F.struct(F.col("source_label").alias("label"), F.col("start_id").alias("id")),
        F.struct(F.col("target_label").alias("label"), F.col("end_id").alias("id")))))
    dangling = ends.join(first.drop("row"), NODE_KEY, "left_anti").select("row").distinct()
    return (repeated.withColumn("why", F.lit("repeated"))
            .unionByName(dangling.withColumn("why", F.lit("dangling"))))


def repair_bundles(files: DataFrame, out: str, quarantine: str,
                   dialect: str | CsvDialect = BACKSLASH,
                   copy_dialect: str | CsvDialect = RFC4180) -> DataFrame:
    """Write a copy of every bundle root that the importer accepts.

    The copy of a root lies under ``out``, at the root's own path. It holds all
    datasets with exactly one header; roots without such a node dataset are
    left out. Each record either is copied with all its values or goes to the
    Parquet table ``quarantine`` with the first reason that applies: ``bad``
    (wrong field count, or a value that does not fit its type), ``null_keys``,
    ``repeated`` (another record of the node id is copied) or ``dangling`` (an
    end is no copied node). Returns these counts for each dataset.
    """
    listed = manifest(files)
    n_datasets = listed.count()
    roots = listed.where((F.col("status") == "ok") & (F.col("kind") == "node")).select("root").distinct()
    headers, _ = materialize(
        join_small(dataset_headers(files, dialect, n_datasets), roots, "root", "left_semi", n_datasets)
        .select("root", "dataset", "header_fields"), "bundle_headers")
    records = join_small(dataset_records(files, dialect), roots, "root", "left_semi", n_datasets)
    read, _ = materialize(_keyed(records, "path", "record")
                          .withColumn("row", F.monotonically_increasing_id()), "bundle_records")
    judged, _ = materialize(
        read.join(_unusable(read.where("reason is null")), "row", "left")
        .select("root", "dataset", "path", "record", "fields",
                F.coalesce("reason", "why").alias("reason")), "judged_records")
    (judged.where("reason is not null").select("root", "dataset", "path", "record", "reason")
     .write.parquet(quarantine))

    def copied(table: DataFrame) -> DataFrame:
        # file:/data/a and /data/a keep their folders: <out>/file/data/a, <out>/data/a
        return table.withColumn("root", F.ltrim(F.regexp_replace("root", ":?/+", "/"), F.lit("/")))

    write_bundles(copied(judged.where("reason is null")), copied(headers), out, copy_dialect)
    counts = judged.groupBy("root", "dataset").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
        F.count_if(F.col("reason").isNull()).alias("written"))
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("records", *REASONS, "written")]
    return headers.join(counts, ["root", "dataset"], "left").select("root", "dataset", *numbers)


def _column_keys(names: Column, types: Column) -> Column:
    """What header columns of different roots are matched by: ids and ends by
    their role, properties by name."""
    return F.transform(F.arrays_zip(names.alias("n"), types.alias("t")), lambda c: F.when(
        c["t"].isin("ID", "START_ID", "END_ID"), F.concat(F.lit(":"), c["t"])).otherwise(c["n"]))


def merged_headers(headers: DataFrame) -> DataFrame:
    """One header per directory name: ``dataset``, ``header_fields``, ``keys``.

    Properties match by name and stand where the first root has them. Where
    roots give a property different types, it gets the narrowest that holds
    all values: ``Long``, ``Double`` or ``String``.
    """
    columns = headers.select("dataset", F.posexplode(F.arrays_zip(
        F.col("header_fields").alias("raw"), F.col("names").alias("name"), F.col("types").alias("type"),
        _column_keys(F.col("names"), F.col("types")).alias("key"))).alias("pos", "c")).select(
            "dataset", "pos", "c.*")
    merged = columns.groupBy("dataset", "key").agg(
        F.min("pos").alias("pos"), F.min("raw").alias("raw"), F.min("name").alias("name"),
        F.collect_set("type").alias("types"))

    def only(*types: str) -> Column:
        return F.forall("types", lambda t: t.isin(*types))

    wide = F.when(only("Int", "Long"), "Long").when(
        only("Int", "Long", "Float", "Double"), "Double").otherwise("String")
    field = F.when(F.size("types") == 1, F.col("raw")).otherwise(F.concat_ws(":", "name", wide))
    listed = merged.groupBy("dataset").agg(F.array_sort(F.collect_list(
        F.struct("pos", "key", field.alias("field")))).alias("c"))
    return listed.select("dataset", F.col("c.field").alias("header_fields"), F.col("c.key").alias("keys"))


def merge_bundles(files: DataFrame, out: str, dialect: str | CsvDialect = BACKSLASH,
                  copy_dialect: str | CsvDialect = RFC4180) -> DataFrame:
    """Write the datasets of all roots as one new bundle root ``out``.

    Datasets of one directory name become one, with the columns of
    :func:`merged_headers`; a property that a root lacks is null there. One
    record per node id stays, whole, whichever root it is from (the least in
    its values). An edge stays if both ends are nodes in any root; repeats
    stay too. Records that the importer rejects and those without an id or end
    are left out. Merging the result again changes nothing.

    Returns, for each directory name, the roots that have it, the records read
    and the records written. Fails if roots name different end labels for one
    edge dataset, as one header can't state both.
    """
    heads, _ = materialize(dataset_headers(files, dialect), "bundle_headers")
    unclear = heads.groupBy("dataset").agg(
        F.count_distinct("source_label", "target_label").alias("n")).where("n > 1").select("dataset")
    names = [r.dataset for r in unclear.collect()]
    if names:
        raise BundleError(f"roots disagree about the end labels of {', '.join(sorted(names))}")
    layout, _ = materialize(merged_headers(heads), "merged_headers")

    keyed = join_small(_keyed(dataset_records(files, dialect), "names", "types"), layout, "dataset", "left")
    have = _column_keys(F.col("names"), F.col("types"))
    fields = F.transform("keys", lambda k: F.try_element_at(
        F.col("fields"), F.nullif(F.array_position("have", k), F.lit(0)).cast("int")))
    sound, _ = materialize(
        keyed.where("reason is null").withColumn("have", have).withColumn("fields", fields)
        .withColumn("root", F.lit(""))
        .drop("names", "types", "keys", "have", "header_fields", "reason"), "bundle_records")
    nodes = (sound.where(F.col("kind") == "node").groupBy("dataset", *NODE_KEY)
             .agg(F.min("fields").alias("fields")))
    edges = edges_with_both_ends(sound.where(F.col("kind") == "rel").drop("label", "id"), nodes)
    kept, _ = materialize(nodes.select("root", "dataset", "fields")
                          .unionByName(edges.select("root", "dataset", "fields")), "merged_records")
    write_bundles(kept, layout.withColumn("root", F.lit("")), out, copy_dialect)

    def count(table: DataFrame, name: str) -> DataFrame:
        return table.groupBy("dataset").agg(F.count(F.lit(1)).alias(name))

    return (count(heads, "roots").join(count(sound, "records"), "dataset", "left")
            .join(count(kept, "written"), "dataset", "left")
            .select("dataset", "roots", F.coalesce("records", F.lit(0)).alias("records"),
                    F.coalesce("written", F.lit(0)).alias("written")))
