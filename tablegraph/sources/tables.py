"""Source tables: whole-table scans and SQL extracts.

A source is any table Spark can read; the format and its options are
parameters, so a warehouse connector, JDBC or Parquet files all work the
same. Nothing is inferred from values: the schema is the source's own, or
one declared by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The incident extract: one row per case version, as the records system
# delivers it.
INCIDENT_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

# The change feed: incident columns plus the arrival time.
FEED_SCHEMA = T.StructType(INCIDENT_SCHEMA.fields + [
    T.StructField("ingested_at", T.TimestampType())])


def scan_table(spark: SparkSession, fmt: str, path: str | None = None,
               schema: T.StructType | str | None = None, **options: str) -> DataFrame:
    """Load a whole table through any installed connector."""
    r = spark.read.format(fmt).options(**options)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path) if path is not None else r.load()


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return scan_table(spark, "parquet", table_path(tables_dir, name), schema)


def scan_query(spark: SparkSession, query: str, args: dict | None = None,
               **tables: DataFrame) -> DataFrame:
    """Extract or reshape sources with SQL before modelling them.

    Tables are passed as keyword DataFrames and referenced as ``{name}`` in
    the query; values are bound through named parameter markers
    (``:name``) in ``args``, never pasted into the text.
    """
    return spark.sql(query, args=args, **tables)
