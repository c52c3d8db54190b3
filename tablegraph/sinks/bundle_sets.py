"""Writing the datasets of many bundles at once.

The number of Spark jobs depends on how many header widths there are, not on
how many bundles or datasets are written: rows of all datasets of one width go
through one partitioned write, whose folders are then moved to their bundle
layout. A dataset gets its header last, so one without a header is unfinished.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import RFC4180, CsvDialect, dialect as as_dialect
from tablegraph.session import path_kind


def write_bundles(rows: DataFrame, headers: DataFrame, out: str,
                  dialect: str | CsvDialect = RFC4180) -> None:
    """Write ``rows(root, dataset, fields)`` as ``<out>/<root>/<dataset>``.

    ``headers(root, dataset, header_fields)`` names every dataset once, also
    those without rows; ``fields`` are text values in header order. ``out`` must
    not exist yet. Spark balances the rows over files of similar size, so a
    large dataset is written by many tasks and a small one gets one file.
    """
    spark = rows.sparkSession
    if path_kind(spark, out) is not None:
        raise FileExistsError(f"{out} exists already; bundles are written to a new folder")
    options = as_dialect(dialect).write_options()
    slot = F.sha2(F.concat_ws("/", "root", "dataset"), 256).alias("slot")

    def width(column: str) -> F.Column:
        return F.greatest(F.size(column), F.lit(1))

    placed = headers.select(slot, "root", "dataset", width("header_fields").alias("width")).collect()
    stage = f"{out}/_parts-{uuid.uuid4().hex[:12]}"
    for kind, table, column in (("rows", rows, "fields"), ("headers", headers, "header_fields")):
        for n in sorted({p.width for p in placed}):
            values = [F.get(column, F.lit(i)).alias(f"f{i + 1}") for i in range(n)]
            (table.where(width(column) == n).select(slot, *values).hint("rebalance", "slot")
             .write.partitionBy("slot").options(**options).csv(f"{stage}/{kind}-{n}"))

    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(out).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def move(source: str, target: str) -> None:
        if not fs.rename(Path(source), Path(target)):
            raise OSError(f"could not move {source} to {target}")

    def place(p) -> None:
        target, part = f"{out}/{p.root}/{p.dataset}", f"{p.width}/slot={p.slot}"
        if fs.exists(Path(f"{stage}/rows-{part}")):
            fs.mkdirs(Path(target).getParent())
            move(f"{stage}/rows-{part}", target)
        else:
            fs.mkdirs(Path(target))
        move(f"{stage}/headers-{part}", f"{target}/headers")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(place, placed))
    fs.delete(Path(stage), True)
