"""Keeping graph datasets current from a change feed with Structured Streaming.

The feed is read as a file stream. Each job keeps its state in Spark's
state store (one row per key: the current CaseType or Case node) and its
offsets in a checkpoint folder, so a restart resumes after the last
committed micro-batch. Every micro-batch writes the rows it changed to its
own folder of an update log, replacing that folder if the batch is run
again after a failure; the current node set is the log read back and
reduced per key, which makes replays harmless.

No watermark is set on the node state, so rows arriving any time late are
still applied; the state grows with the number of keys, as the node table
itself does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablegraph.session import child_names, path_kind


def read_feed_stream(spark: SparkSession, path: str, schema: T.StructType,
                     files_per_batch: int = 64) -> DataFrame:
    """The feed's Parquet files as a stream, a bounded number per micro-batch.

    A folder is streamed as is; a single file is streamed from its parent
    folder through a file-name filter.
    """
    r = spark.readStream.schema(schema).option("maxFilesPerTrigger", str(files_per_batch))
    if path_kind(spark, path) == "file":
        parent, _, name = path.rstrip("/").rpartition("/")
        return r.option("pathGlobFilter", name).parquet(parent)
    return r.parquet(path)


Changes = Callable[[DataFrame, DataFrame], DataFrame]


def _log_writer(log_dir: str, changes: Changes | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        if changes is not None:
            # Only earlier batches count, so a batch run again writes the same rows.
            spark = batch.sparkSession
            earlier = [f"{log_dir}/{n}" for n in child_names(spark, log_dir)
                       if n.startswith("batch_id=") and int(n.partition("=")[2]) < batch_id]
            if earlier:
                batch = changes(batch, spark.read.schema(batch.schema).parquet(*earlier))
        batch.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")
    return write


def run_to_end(updates: DataFrame, log_dir: str, checkpoint: str, name: str,
               changes: Changes | None = None) -> None:
    """Run a streaming aggregate over everything available, then stop.

    ``changes(batch, log)`` picks the rows of a batch that tell more than the log
    of the earlier ones; without it, every key of a batch is logged again.

    ``availableNow`` processes what has arrived in bounded micro-batches and
    ends; running it again later picks up where the checkpoint stopped.
    """
    q = (updates.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
         .outputMode("update")
         .option("checkpointLocation", checkpoint)
         .foreachBatch(_log_writer(log_dir, changes))
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {q.exception()}")


def case_type_updates(feed: DataFrame) -> DataFrame:
    """Streaming CaseType nodes: each distinct category with its first arrival."""
    return (feed.where(F.col("primary_type").isNotNull())
            .groupBy("primary_type").agg(F.min("ingested_at").alias("first_seen")))


def new_case_types(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Categories not in the log yet, or seen earlier than it says."""
    known = log.groupBy("primary_type").agg(F.min("first_seen").alias("known"))
    return (batch.join(known, "primary_type", "left")
            .where(F.col("known").isNull() | (F.col("first_seen") < F.col("known")))
            .select(*batch.columns))


def current_case_types(spark: SparkSession, log_dir: str) -> DataFrame:
    return (spark.read.parquet(log_dir).groupBy("primary_type")
            .agg(F.min("first_seen").alias("first_seen")))


CASE_COLUMNS = ["case_number", "date", "description", "year"]


def case_node_updates(feed: DataFrame) -> DataFrame:
    """Streaming Case nodes: per key the row with the greatest
    (updated_on, ingested_at); older or repeated rows change nothing."""
    newest = F.struct("updated_on", "ingested_at", *CASE_COLUMNS)
    return (feed.where(F.col("unique_key").isNotNull())
            .groupBy("unique_key").agg(F.max(newest).alias("node")))


def current_case_nodes(spark: SparkSession, log_dir: str) -> DataFrame:
    log = spark.read.parquet(log_dir)
    best = log.groupBy("unique_key").agg(F.max("node").alias("node"))
    return best.select("unique_key", *[F.col(f"node.{c}").alias(c) for c in CASE_COLUMNS],
                       F.col("node.updated_on").alias("updated_on"))
