"""tablegraph: turn relational tables into property-graph bundles with Spark.

A wide source table is cut into one table per node label and one per edge
type, keys are cleaned and deduplicated, and each table is written as
headerless CSV parts plus a one-line typed header file, the layout an
offline graph importer bulk-loads. Bundles can be read back as DataFrames
and checked for repeated ids, dangling edges and unreadable records.

Everything runs as DataFrame plans on Spark; only headers, file names and
graph specs are ever handled on the driver.
"""

from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec

__all__ = ["EdgeSpec", "GraphSpec", "NodeSpec"]
