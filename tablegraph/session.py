"""Shared scratch space for the jobs.

Jobs that write bundles, state tables or staged inputs put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared
by all executors, so the files survive the loss of any one of them. Only a
local session with no such setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Frees the shuffle files of a query as soon as it has run.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders written by ``materialize`` in this process.
_made: set[str] = set()


def scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    On a ``local`` master without a setting, a new temporary folder is made
    and registered as the checkpoint folder; on a cluster the setting is
    required, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="tablegraph-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the scratch root for one run."""
    return f"{scratch_root(spark)}/tablegraph/{name}-{uuid.uuid4().hex[:12]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``'dir'``, ``'file'`` or None (missing), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return "dir" if fs.getFileStatus(p).isDirectory() else "file"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder; none if it does not exist."""
    if path_kind(spark, path) != "dir":
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def materialize(df, name: str, metrics=None):
    """Write ``df`` once as Parquet under the scratch root and read it back.

    This cuts the lineage of iterative jobs: a lost executor only costs the
    recomputation since the last written table. The shuffle files behind it
    are freed at once, since only the table is read from then on. ``metrics`` are aggregate
    columns observed in the same write job; they are returned with the
    table (as a dict, or None when not asked for).
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    path = fresh_dir(spark, name)
    obs = None
    if metrics:
        obs = Observation()
        df = df.observe(obs, *metrics)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.select("*").write.parquet(path)  # a new query, which sees the setting
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    _made.add(path)
    table = spark.read.parquet(path)
    table.materialized_path = path
    return table, (obs.get if obs is not None else None)


def discard(table) -> None:
    """Delete the files of a table that ``materialize`` wrote in this process
    and nothing reads any more. Any other table is left alone."""
    path = getattr(table, "materialized_path", None)
    if path in _made:
        _made.remove(path)
        jvm = table.sparkSession.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
