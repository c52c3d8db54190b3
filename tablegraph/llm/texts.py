"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.session import materialize

BITMAP_BITS = 1 << 15  # what bitmap_construct_agg returns
MAX_BITMAPS = 1 << 13
BITS_PER_KEY = 16
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text in an Arrow batch, one at a time; null
    is empty."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column called that."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def keyed_rows(docs: DataFrame, *order: Column) -> DataFrame:
    """``docs``, written once, with a last column that holds a key no two rows
    share, not even rows with equal or null ids. Keys sort by ``order``, nulls
    first."""
    number = F.monotonically_increasing_id().alias("number")
    key = F.struct(*order, number)
    return materialize(docs.withColumn(free_name(docs, "_row"), key), "keyed_rows")[0]


def mark_possible(rows: DataFrame, on: list[str],
                  keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a last column that is false only where no row of ``keys``
    has the same values in the columns ``on``; and ``keys``, written once.

    The keys set bits at their hashes in bitmaps of at most 32 MB together, which
    go to every task, so ``rows`` stay where they are. With more keys than
    the bitmaps have room for, more rows are marked, but none is missed."""
    keys, seen = materialize(keys.select(*on), "keys", [F.count(F.lit(1)).alias("n")])
    maps = min(MAX_BITMAPS, 1 + BITS_PER_KEY * (seen["n"] or 0) // BITMAP_BITS)
    slot = F.pmod(F.xxhash64(*on), F.lit(maps * BITMAP_BITS))
    number, bits, possible = (free_name(rows, n) for n in ("_map", "_bits", "_possible"))
    bitmaps = (keys.select(slot.alias("slot"))
               .groupBy(F.floor(F.col("slot") / BITMAP_BITS).alias(number))
               .agg(F.bitmap_construct_agg(F.col("slot") % BITMAP_BITS).alias(bits)))
    bit = (slot % BITMAP_BITS).cast("int")
    byte = F.conv(F.hex(F.substring(bits, F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
    hit = F.coalesce(F.getbit(byte.cast("int"), bit % 8) == 1, F.lit(False))
    marked = rows.join(F.broadcast(bitmaps), F.floor(slot / BITMAP_BITS) == F.col(number), "left")
    return marked.withColumn(possible, hit).drop(number, bits), keys


def without(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed_rows`` whose key is not a ``doc_id`` of ``dropped``,
    without their key. Only rows that are probably dropped are shuffled."""
    key = keyed.columns[-1]
    marked, keys = mark_possible(keyed, [key], dropped.select(F.col("doc_id").alias(key)))
    possible = F.col(marked.columns[-1])
    rest = marked.where(possible).join(keys, key, "left_anti")
    return marked.where(~possible).unionByName(rest).drop(key, marked.columns[-1])
