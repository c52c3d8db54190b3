"""Source checks that predict data loss or import failure before export.

Each is a grouping over the source with a map-side partial step, so skewed
keys (one block holding a tenth of all rows) are reduced per map task
before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.keys import hash_key


def heavy_hitters(df: DataFrame, column: str, threshold: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``threshold`` of all rows.

    Exact counts: one partial aggregate per map task, then one row per
    distinct value; nulls count in the total only. The total is a plain
    row count (answered from file metadata for Parquet).
    """
    total = df.count()
    if total == 0:
        return df.select(column, F.lit(0.0).alias("share")).limit(0)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return (counts.where(F.col(column).isNotNull())
            .select(column, (F.col("n") / F.lit(float(total))).alias("share"))
            .where(F.col("share") >= threshold))


def key_conflicts(df: DataFrame, value: str, key: str) -> DataFrame:
    """Non-null ``value`` seen with at least two distinct non-null ``key``s:
    value, keys (distinct keys), rows (rows with that value)."""
    per_pair = (df.where(F.col(value).isNotNull()).groupBy(value, key)
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy(value)
            .agg(F.count(F.col(key)).alias("keys"), F.sum("n").alias("rows"))
            .where(F.col("keys") >= 2))


def spelling_conflicts(df: DataFrame, key: str, value: str) -> DataFrame:
    """Non-null ``key`` having at least two distinct ``value``s (null counts
    as a value): key, spellings, rows."""
    per_pair = (df.where(F.col(key).isNotNull()).groupBy(key, value)
                .agg(F.count(F.lit(1)).alias("n")))
    return (per_pair.groupBy(key)
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"))
            .where(F.col("spellings") >= 2))


def blank_variants(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values that differ only by leading or trailing white space.

    One row per (column, trimmed) with at least two distinct stored values:
    column, trimmed, variants, rows. Case and Unicode form are kept. All
    columns are handled in one scan: each row is unpivoted into
    (column, value) pairs before the grouping.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                         F.col(c).cast("string").alias("value"))
                                for c in columns])).alias("p")
    per_value = (df.select(pairs).select("p.column", "p.value")
                 .where(F.col("value").isNotNull())
                 .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))
    trimmed = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    return (per_value.groupBy("column", trimmed.alias("trimmed"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
            .where(F.col("variants") >= 2))


def hash_collisions(df: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """Hashed ids produced by more than one distinct combination of parts
    (null is its own value): id, variants."""
    h = df.select(hash_key(*parts).alias(key), *parts)
    combos = h.groupBy(key, *parts).agg(F.count(F.lit(1)).alias("n"))
    return (combos.groupBy(key).agg(F.count(F.lit(1)).alias("variants"))
            .where(F.col("variants") > 1))


def property_conflicts(df: DataFrame, key: str, properties: list[str]) -> DataFrame:
    """Per key and property: distinct values (null included) when more than
    one, and rows in the group. Keeping one arbitrary row per key would lose
    the other values. One scan: rows are unpivoted into (property, value)."""
    pairs = F.explode(F.array(*[F.struct(F.lit(p).alias("property"),
                                         F.col(p).cast("string").alias("value"))
                                for p in properties])).alias("p")
    per_value = (df.select(key, pairs).select(key, "p.property", "p.value")
                 .groupBy(key, "property", "value").agg(F.count(F.lit(1)).alias("n")))
    return (per_value.groupBy(key, "property")
            .agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("rows"))
            .where(F.col("values") > 1))


def repeated_rows(df: DataFrame, identity: list[str]) -> DataFrame:
    """Rows occurring more than once, identified by ``identity`` columns
    (which must determine the whole row): identity columns and copies."""
    return (df.groupBy(*identity).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))
