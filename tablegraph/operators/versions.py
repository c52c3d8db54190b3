"""Case versions: newest row per key, merging a change feed, and what changed.

The extract holds several versions of a case (same key, later
``updated_on``). Picking the newest is an aggregate of ``max`` over a
struct that leads with the ordering columns, so it plans as one shuffle
with a map-side partial step: a key holding a large share of the rows is
cut down to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.operators.ordering import in_blocks


def newest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per non-null ``key``: the row greatest in ``order`` (then in
    the remaining columns, which only matters for equal copies)."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(f"v{i}") for i, c in enumerate(rest)])
    agg = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__row"))
    names = {key: F.col(key)}
    names |= {c: F.col(f"__row.o{i}").alias(c) for i, c in enumerate(order)}
    names |= {c: F.col(f"__row.v{i}").alias(c) for i, c in enumerate(rest)}
    return agg.select(*[names[c] for c in df.columns])


def latest_versions(incidents: DataFrame) -> DataFrame:
    """The newest version (greatest ``updated_on``) of every case."""
    return newest_per_key(incidents, "unique_key", ["updated_on"])


def _ranked_union(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Extract and feed rows with a source rank (feed wins ties) and arrival."""
    cols = base.columns
    b = base.select(*cols, F.lit(0).alias("__src"),
                    F.lit(None).cast("timestamp").alias("__arrived"))
    f = feed.select(*cols, F.lit(1).alias("__src"), F.col("ingested_at").alias("__arrived"))
    return b.unionByName(f)


def upsert_feed(base: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a change feed into an extract: per key the row with the greatest
    ``updated_on``; a feed row wins a tie with an extract row, and among
    tied feed rows the latest arrival wins. Older versions never replace
    newer ones, whatever order they arrive in."""
    cols = base.columns
    u = _ranked_union(base, feed)
    merged = newest_per_key(u, "unique_key", ["updated_on", "__src", "__arrived"])
    return merged.select(*cols)


def before_after(base: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    """Per key, ``columns`` of the newest extract row (``b_*``, null when the
    key is new) and of the merged row (``a_*``), in one aggregation."""
    u = _ranked_union(base, feed).where(F.col("unique_key").isNotNull())
    order = ["updated_on", "__src", "__arrived"]
    after = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"x_{c}") for c in columns])
    before = F.when(F.col("__src") == 0,
                    F.struct(F.col("updated_on"),
                             *[F.col(c).alias(f"x_{c}") for c in columns]))
    agg = (u.groupBy("unique_key")
           .agg(F.max(before).alias("__b"), F.max(after).alias("__a")))
    return agg.select(
        "unique_key", F.col("__b").isNotNull().alias("existed"),
        *[F.col(f"__b.x_{c}").alias(f"b_{c}") for c in columns],
        *[F.col(f"__a.x_{c}").alias(f"a_{c}") for c in columns])


def changed_nodes(base: DataFrame, feed: DataFrame, columns: list[str]) -> DataFrame:
    """Keys whose merged row is new or differs in ``columns`` (null equals
    null), with the merged values and ``change`` = ``new`` or ``updated``."""
    ba = before_after(base, feed, columns)
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    return (ba.where(~F.col("existed") | differs)
            .select("unique_key", *[F.col(f"a_{c}").alias(c) for c in columns],
                    F.when(F.col("existed"), "updated").otherwise("new").alias("change")))


def reclassified(base: DataFrame, feed: DataFrame, column: str = "primary_type") -> DataFrame:
    """Keys whose category differs between the newest extract row and the
    merged row (null is a value; new keys have a null old value)."""
    ba = before_after(base, feed, [column])
    return (ba.where(~F.col(f"b_{column}").eqNullSafe(F.col(f"a_{column}"))
                     | (~F.col("existed") & F.col(f"a_{column}").isNotNull()))
            .select("unique_key", F.col(f"b_{column}").alias("old_type"),
                    F.col(f"a_{column}").alias("new_type")))


def behind_watermark(feed: DataFrame, delay: str = "1 day") -> DataFrame:
    """Flag each feed row that arrives behind the event-time watermark.

    Rows arrive in ``ingested_at`` order, equal times together. The
    watermark of a row is the greatest ``updated_on`` among rows with a
    strictly earlier ``ingested_at``, minus ``delay``. Adds ``watermark``
    and ``late``.

    The running maximum is computed in two levels so no step sees all rows
    at once: first the greatest ``updated_on`` per arrival time (partial
    aggregation), then a prefix over blocks of about equally many arrival
    times (one row per block), then a prefix within each block.
    """
    per_arrival = in_blocks(feed.groupBy("ingested_at").agg(F.max("updated_on").alias("mx")),
                            ["ingested_at"], "arrivals")
    per_block = per_arrival.groupBy("block").agg(F.max("mx").alias("bmx"))
    prior_blocks = per_block.select(
        "block", F.max("bmx").over(Window.orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before_block"))
    within = Window.partitionBy("block").orderBy("ingested_at").rowsBetween(
        Window.unboundedPreceding, -1)
    marks = (per_arrival.withColumn("before_in_block", F.max("mx").over(within))
             .join(prior_blocks, "block")
             .select("ingested_at",
                     (F.greatest("before_block", "before_in_block")
                      - F.expr(f"INTERVAL {delay}")).alias("watermark")))
    out = feed.join(marks, "ingested_at", "left")
    return out.withColumn("late", F.coalesce(F.col("updated_on") < F.col("watermark"),
                                             F.lit(False)))
