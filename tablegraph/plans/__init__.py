"""Named jobs over a folder of source tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet file or folder per table (``incidents.parquet``, ...), and returns
a DataFrame. Jobs that write bundles, logs or state put them in a fresh
folder under the session's shared checkpoint folder unless given one.
"""
