"""Order graphs over the order tables, plus round trips of text-heavy tables.

* orders joined to customers and nations: Order, Market and Priority nodes
  with Order-IN->Market and Order-HAS->Priority edges;
* order lines: Order, Part and Supplier nodes with Order-CONTAINS->Part and
  Supplier-SUPPLIES->Part edges, one per line (parallel edges kept).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.functions.csv_text import RFC4180
from tablegraph.operators.model import dedup_by_key, drop_null_keys, edge_table, node_table, project_nodes
from tablegraph.plans.incident_graph import read_back
from tablegraph.session import fresh_dir
from tablegraph.sinks.bundle import (write_edges, write_graph, write_tables,
                                     written_table)
from tablegraph.sources.bundle_files import read_dataset
from tablegraph.sources.tables import read_table
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec

ORDER = NodeSpec("Order", "o_orderkey", ("o_orderstatus", "o_totalprice", "o_orderdate"))
MARKET = NodeSpec("Market", "market_id", ("n_name", "c_mktsegment"),
                  key_parts=("n_name", "c_mktsegment"))
PRIORITY = NodeSpec("Priority", "o_orderpriority")
IN = EdgeSpec("Order", "o_orderkey", "IN", "Market", "market_id")
HAS = EdgeSpec("Order", "o_orderkey", "HAS", "Priority", "o_orderpriority")
ORDER_MARKET_GRAPH = GraphSpec((ORDER, MARKET, PRIORITY), (IN, HAS))

PART = NodeSpec("Part", "p_partkey", ("p_name", "p_brand", "p_type", "p_size", "p_retailprice"))
SUPPLIER = NodeSpec("Supplier", "s_suppkey", ("s_name", "s_acctbal"))
CONTAINS = EdgeSpec("Order", "l_orderkey", "CONTAINS", "Part", "l_partkey",
                    ("l_quantity", "l_extendedprice"))
SUPPLIES = EdgeSpec("Supplier", "l_suppkey", "SUPPLIES", "Part", "l_partkey")


def orders_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their customer's market segment and nation name.

    Inner joins; the optimizer (with adaptive execution) broadcasts the
    dimension sides only when their measured size is under the threshold.
    """
    o = read_table(spark, tables_dir, "orders")
    c = read_table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey", "c_mktsegment")
    n = read_table(spark, tables_dir, "nation").select("n_nationkey", "n_name")
    return (o.join(c, o.o_custkey == c.c_custkey)
            .join(n, c.c_nationkey == n.n_nationkey))


def order_market_graph_export(spark: SparkSession, tables_dir: str,
                              root: str | None = None) -> DataFrame:
    """Export the order-market graph; one report row per dataset.

    The joined source is staged once as Parquet in the scratch folder, so
    the five datasets read it instead of repeating the joins.
    """
    root = root or fresh_dir(spark, "order_market_graph")
    written = write_graph(orders_wide(spark, tables_dir), ORDER_MARKET_GRAPH, root, share="stage")
    return written_table(spark, written)


def lineitem_graph_export(spark: SparkSession, tables_dir: str,
                          root: str | None = None) -> DataFrame:
    """Export Order, Part and Supplier nodes with CONTAINS and SUPPLIES edges."""
    root = root or fresh_dir(spark, "lineitem_graph")
    orders = read_table(spark, tables_dir, "orders")
    parts = read_table(spark, tables_dir, "part")
    suppliers = read_table(spark, tables_dir, "supplier")
    lines = read_table(spark, tables_dir, "lineitem")
    written = write_tables([
        (node_table(orders, ORDER), ORDER),
        (node_table(parts, PART), PART),
        (node_table(suppliers, SUPPLIER), SUPPLIER),
        (edge_table(lines, CONTAINS), CONTAINS),
        (edge_table(lines, SUPPLIES), SUPPLIES),
    ], root)
    return written_table(spark, written)


def supplier_part_edges(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Export Supplier-SUPPLIES->Part edges and count the read-back edges per pair."""
    root = root or fresh_dir(spark, "supplier_part_edges")
    write_edges(edge_table(read_table(spark, tables_dir, "lineitem"), SUPPLIES), SUPPLIES, root)
    head, recs = read_dataset(spark, f"{root}/{SUPPLIES.dataset}", RFC4180)
    ends = recs.where(F.col("well_formed")).select(
        F.try_element_at("fields", F.lit(head.start_pos)).cast("bigint").alias("l_suppkey"),
        F.try_element_at("fields", F.lit(head.end_pos)).cast("bigint").alias("l_partkey"))
    return ends.groupBy("l_suppkey", "l_partkey").agg(F.count(F.lit(1)).alias("edges"))


def lineitem_dedup_by_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One order line per order key, as an Order node source would keep."""
    lines = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_returnflag",
        "l_shipdate")
    return dedup_by_key(drop_null_keys(lines, "l_orderkey"), "l_orderkey")


DOCUMENT = NodeSpec("Document", "doc_id", ("text", "lang", "source", "n_chars"))
EVENT = NodeSpec("Event", "event_id", ("ts", "user_id", "event_type", "value", "props"))


def documents_csv_roundtrip(spark: SparkSession, tables_dir: str,
                            root: str | None = None) -> DataFrame:
    """Export documents as Document nodes and read them back by their header."""
    root = root or fresh_dir(spark, "documents")
    # Document ids are unique, so the text needs no deduplication.
    docs = project_nodes(read_table(spark, tables_dir, "documents"), DOCUMENT.key, DOCUMENT.properties)
    write_tables([(docs, DOCUMENT)], root)
    cols = [("doc_id", "bigint"), ("text", "string"), ("lang", "string"), ("source", "string"),
            ("n_chars", "bigint")]
    return read_back(spark, root, DOCUMENT.dataset, cols)


def events_csv_roundtrip(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Export events as Event nodes (one per id) and read them back typed."""
    root = root or fresh_dir(spark, "events")
    write_tables([(node_table(read_table(spark, tables_dir, "events"), EVENT), EVENT)], root)
    cols = [("event_id", "bigint"), ("ts", "timestamp_ntz"), ("user_id", "bigint"),
            ("event_type", "string"), ("value", "double"), ("props", "string")]
    return read_back(spark, root, EVENT.dataset, cols)


# Reference SQL (DuckDB) for the jobs above, over the tables as views.
ORDER_MARKET_COUNTS_SQL = """
WITH w AS (
  SELECT o.*, c.c_mktsegment, n.n_name,
         sha256(concat_ws(',', n.n_name, c.c_mktsegment)) AS market_id
  FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
  JOIN nation n ON c.c_nationkey = n.n_nationkey)
SELECT 'node_Order' AS dataset,
       'o_orderkey:ID(Order),o_orderstatus:String,o_totalprice:Double,o_orderdate:string'
       AS header, count(DISTINCT o_orderkey) AS rows FROM w
UNION ALL
SELECT 'node_Market', 'market_id:ID(Market),n_name:String,c_mktsegment:String',
       count(DISTINCT market_id) FROM w
UNION ALL
SELECT 'node_Priority', 'o_orderpriority:ID(Priority)', count(DISTINCT o_orderpriority) FROM w
UNION ALL
SELECT 'rel_Order_IN_Market', ':START_ID(Order),:END_ID(Market)', count(o_orderkey) FROM w
UNION ALL
SELECT 'rel_Order_HAS_Priority', ':START_ID(Order),:END_ID(Priority)', count(*) FROM w
WHERE o_orderkey IS NOT NULL AND o_orderpriority IS NOT NULL
"""

LINEITEM_GRAPH_COUNTS_SQL = """
SELECT 'node_Order' AS dataset,
       'o_orderkey:ID(Order),o_orderstatus:String,o_totalprice:Double,o_orderdate:string'
       AS header, count(DISTINCT o_orderkey) AS rows FROM orders
UNION ALL
SELECT 'node_Part',
       'p_partkey:ID(Part),p_name:String,p_brand:String,p_type:String,p_size:Int,'
       || 'p_retailprice:Double', count(DISTINCT p_partkey) FROM part
UNION ALL
SELECT 'node_Supplier', 's_suppkey:ID(Supplier),s_name:String,s_acctbal:Double',
       count(DISTINCT s_suppkey) FROM supplier
UNION ALL
SELECT 'rel_Order_CONTAINS_Part', ':START_ID(Order),:END_ID(Part),l_quantity,l_extendedprice',
       count(*) FROM lineitem WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
UNION ALL
SELECT 'rel_Supplier_SUPPLIES_Part', ':START_ID(Supplier),:END_ID(Part)', count(*)
FROM lineitem WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL
"""

SUPPLIER_PART_EDGES_SQL = """
SELECT l_suppkey, l_partkey, count(*) AS edges FROM lineitem
WHERE l_suppkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY l_suppkey, l_partkey
"""

LINEITEM_DEDUP_BY_ORDER_SQL = """
SELECT DISTINCT ON (l_orderkey) l_orderkey, l_linenumber, l_quantity, l_extendedprice,
       l_returnflag, l_shipdate
FROM lineitem WHERE l_orderkey IS NOT NULL
ORDER BY l_orderkey, l_linenumber NULLS FIRST, l_quantity NULLS FIRST,
         l_extendedprice NULLS FIRST, l_returnflag NULLS FIRST, l_shipdate NULLS FIRST
"""

DOCUMENTS_ROUNDTRIP_SQL = "SELECT doc_id, text, lang, source, n_chars FROM documents"

EVENTS_ROUNDTRIP_SQL = """
SELECT DISTINCT ON (event_id) event_id, ts, user_id, event_type, value, props FROM events
WHERE event_id IS NOT NULL
ORDER BY event_id, ts NULLS FIRST, user_id NULLS FIRST, event_type NULLS FIRST,
         value NULLS FIRST, props NULLS FIRST
"""
