"""Tables written to the shared scratch folder."""

from pyspark.sql import functions as F

from tablegraph.session import materialize


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager() \
        .diskBlockManager().getAllFiles()
    return {f for f in files.mkString("\n").split("\n") if "shuffle_" in f}


def test_materialized_table_frees_its_shuffles(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    table, seen = materialize(counts, "counts", [F.sum("count").alias("rows")])
    assert not _shuffle_files(spark) - before
    assert seen == {"rows": 1000} and table.count() == 7
