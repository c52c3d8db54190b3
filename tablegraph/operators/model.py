"""Cutting a wide table into node and edge tables.

Node tables hold one label's key and properties; edge tables hold two keys
taken from the same source row (one edge per row, no join). Cleaning drops
null keys, and node tables keep one row per key.

Plan shape: edge tables are narrow projections and filters of the source
(no shuffle). Each node table costs exactly one shuffle on its key; the
deduplication is an aggregate with a map-side partial step, so a key that
holds a large share of the rows is reduced to one row per map task before
it is shuffled.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.functions.keys import hash_key
from tablegraph.session import fresh_dir
from tablegraph.spec import EdgeSpec, GraphSpec, NodeSpec, col_of, resolve


def with_hash_key(df: DataFrame, name: str, parts: list[str], strict: bool = False) -> DataFrame:
    """Add ``name`` = SHA-256 hex of the non-null ``parts`` joined by ``,``."""
    return df.withColumn(name, hash_key(*[col_of(df, p) for p in parts], strict=strict))


def project_nodes(df: DataFrame, key: str, properties: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The key and properties of one label, duplicates and null keys kept."""
    names = [resolve(df, c) for c in [key, *properties]]
    return df.select(*[col_of(df, c) for c in names])


def project_edges(df: DataFrame, source_key: str, target_key: str,
                  properties: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Both ends of one edge per source row, plus edge properties.

    When both ends are the same column it is projected twice, the second
    time as ``<name>_end``, so the edge still has two ends.
    """
    src, dst = resolve(df, source_key), resolve(df, target_key)
    dst_name = dst if dst != src else f"{dst}_end"
    return df.select(col_of(df, src).alias(src), col_of(df, dst).alias(dst_name),
                     *[col_of(df, p) for p in properties])


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is null; empty-text and NaN keys stay."""
    return df.where(col_of(df, key).isNotNull())


def drop_null_endpoints(df: DataFrame, source_col: str | None = None,
                        target_col: str | None = None) -> DataFrame:
    """Remove edges with a null at either end (first two columns by default).

    Parallel edges, self-loops and dangling ends stay. NaN is not null.
    """
    s = source_col or df.columns[0]
    t = target_col or df.columns[1]
    return df.where(col_of(df, s).isNotNull() & col_of(df, t).isNotNull())


def distinct_nodes(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of a category column as a node (null survives)."""
    return df.select(col_of(df, column)).distinct()


def dedup_by_key(df: DataFrame, key: str, keep: str = "min",
                 copies: str | None = None) -> DataFrame:
    """Keep one row per key, with all of its values from one input row.

    ``keep="min"`` (default) keeps the row whose properties are least in
    column order, so reruns give the same table; it plans as one partial
    and one final aggregate per key. ``keep="any"`` uses
    ``dropDuplicates`` and lets Spark pick. Column order is unchanged.
    ``copies`` names a further column for the number of input rows per key.
    """
    k = resolve(df, key)
    props = [c for c in df.columns if c != k]
    if keep not in ("min", "any"):
        raise ValueError(f"keep must be 'min' or 'any', not {keep!r}")
    if copies is None and (keep == "any" or not props):
        return df.dropDuplicates([k]) if props else df.distinct()
    packed = F.struct(*[col_of(df, c).alias(f"p{i}") for i, c in enumerate(props)])
    kept = [(F.min if keep == "min" else F.any_value)(packed).alias("__row")] if props else []
    counted = [F.count(F.lit(1)).alias(copies)] if copies else []
    agg = df.groupBy(col_of(df, k).alias(k)).agg(*kept, *counted)
    by_name = {k: col_of(agg, k)} | {c: F.col(f"__row.p{i}").alias(c) for i, c in enumerate(props)}
    return agg.select(*[by_name[c] for c in df.columns], *([copies] if copies else []))


def add_hashed_keys(source: DataFrame, graph: GraphSpec, strict: bool = False) -> DataFrame:
    """Add every hashed node key of ``graph`` as a column of the source.

    Unused ones cost nothing: column pruning drops them from each plan.
    """
    out = source
    for n in graph.nodes:
        if n.key_parts is not None and n.key not in out.columns:
            out = with_hash_key(out, n.key, list(n.key_parts), strict=strict)
    return out


def node_table(source: DataFrame, spec: NodeSpec, keep: str = "min",
               strict: bool = False) -> DataFrame:
    """Cleaned node table: key and properties, no null keys, one row per key."""
    src = source
    if spec.key_parts is not None and spec.key not in src.columns:
        src = with_hash_key(src, spec.key, list(spec.key_parts), strict=strict)
    return dedup_by_key(drop_null_keys(project_nodes(src, spec.key, spec.properties), spec.key),
                        spec.key, keep=keep)


def edge_table(source: DataFrame, spec: EdgeSpec) -> DataFrame:
    """Cleaned edge table: both ends and properties, no null ends, repeats kept."""
    e = project_edges(source, spec.source_key, spec.target_key, spec.properties)
    return drop_null_endpoints(e, e.columns[0], e.columns[1])


def decompose(source: DataFrame, graph: GraphSpec, keep: str = "min", share: str = "none",
              strict: bool = False,
              other_labels: tuple[str, ...] = ()) -> tuple[dict[str, DataFrame], DataFrame]:
    """Split one wide table into all cleaned node and edge tables of ``graph``.

    Returns ``(tables, shared)``: the tables by dataset name and the shared
    narrowed source. ``share`` picks how the source is shared:

    * ``none``: each table re-reads its own columns (best for columnar
      files, where every table reads only what it needs);
    * ``persist``: the narrowed source is persisted (memory, then disk) and
      all tables read it once materialised; call ``shared.unpersist()``
      when done;
    * ``stage``: the narrowed source is written once as Parquet to the
      shared scratch folder and read back, which suits sources that are
      costly to recompute (joins): each table then reads only its columns,
      and the lineage is cut.

    ``other_labels`` names labels that edges may point to although their
    nodes are cut from another source table of the same graph.
    """
    graph.validate(source.columns, other_labels)
    src = add_hashed_keys(source, graph, strict=strict)
    needed: list[str] = []
    for n in graph.nodes:
        needed += [n.key, *n.properties]
    for e in graph.edges:
        needed += [e.source_key, e.target_key, *e.properties]
    cols = []
    for c in needed:
        r = resolve(src, c)
        if r not in cols:
            cols.append(r)
    narrow = src.select(*[col_of(src, c) for c in cols])
    if share == "persist":
        narrow = narrow.persist(StorageLevel.MEMORY_AND_DISK)
    elif share == "stage":
        path = fresh_dir(narrow.sparkSession, "staged")
        narrow.write.parquet(path)
        narrow = narrow.sparkSession.read.parquet(path)
    elif share != "none":
        raise ValueError(f"share must be 'none', 'persist' or 'stage', not {share!r}")
    tables: dict[str, DataFrame] = {}
    for n in graph.nodes:
        tables[n.dataset] = node_table(narrow, NodeSpec(n.label, resolve(narrow, n.key),
                                                        [resolve(narrow, p) for p in n.properties]),
                                       keep=keep)
    for e in graph.edges:
        tables[e.dataset] = edge_table(narrow, e)
    return tables, narrow


def tables_as_strings(tables: dict[str, DataFrame]) -> DataFrame:
    """All tables as ``(dataset, id, other_id)`` text rows.

    Node rows carry their key in ``id`` and null ``other_id``; edge rows
    carry their start and end.
    """
    parts = []
    for name, t in tables.items():
        other = (col_of(t, t.columns[1]).cast("string") if name.startswith("rel_")
                 else F.lit(None).cast("string"))
        parts.append(t.select(F.lit(name).alias("dataset"),
                              col_of(t, t.columns[0]).cast("string").alias("id"),
                              other.alias("other_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
