"""Steps along an order, split so that no task needs all rows of a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.session import materialize


def in_blocks(df: DataFrame, order: list[str], name: str = "blocks") -> DataFrame:
    """``df`` cut into ranges of ``order`` with about equally many rows each.

    ``block`` numbers the ranges in order. The table is written once, so a lost
    executor cannot change which rows share a block.
    """
    cut = df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    return materialize(cut, name)[0]


def with_next(df: DataFrame, key: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the last column of ``order``, taken from the next row of the
    same ``key``; null for the last one. That column must not be null.

    Rows are linked inside blocks first. Then the last row of a key in a block
    is linked to its first one in a later block, so that a key with most rows
    is still spread over many tasks.
    """
    value = order[-1]
    cut = in_blocks(df, [key, *order])
    inside = Window.partitionBy("block", key).orderBy(*order)
    linked = cut.withColumn(name, F.lead(value).over(inside))
    firsts = cut.groupBy(key, "block").agg(F.min(F.struct(*order)).alias("first"))
    later = (firsts.withColumn("later", F.lead(f"first.{value}").over(
        Window.partitionBy(key).orderBy("block")))
        .where(F.col("later").isNotNull()).select(key, "block", "later"))
    return (linked.join(later, [key, "block"], "left")
            .select(*df.columns, F.coalesce(name, "later").alias(name)))
