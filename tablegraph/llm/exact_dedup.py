"""Exact duplicates by progressive refinement.

Documents are narrowed down in three steps, each on what the last one left:
those that share their byte length, then those that also share a hash of
their first characters, then those with the same hash of the whole text. Only
documents that pass the first two steps have their whole text normalised and
hashed. Texts count as equal when they are identical after lower-casing A-Z.

All groupings aggregate before they shuffle, so a group holding a large share
of the rows costs one row per task. The groups that survive a step reach the
documents as bitmaps of bounded size, so no text is ever shuffled to find them;
a document that passes by chance is told apart by its full hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.texts import fold_ascii_case, keyed_rows, mark_possible, without
from tablegraph.session import materialize

HEAD_CHARS = 64


def text_digest(text) -> F.Column:
    """SHA-256 (hex) of the normalised text in UTF-8; null counts as empty."""
    return F.sha2(fold_ascii_case(text).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The documents whose text occurs more than once: ``doc_id``,
    ``text_sha256``, ``keep_id`` (the largest id of the group, which stays)
    and ``group_size`` (rows in the group).

    Null and empty texts are equal. A row delivered twice, with the same id
    and text, counts twice in ``group_size`` but is listed once. Null ids are
    never kept over others; a group of null ids only has a null ``keep_id``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # A-Z and a-z have equal lengths, so the length needs no normalising.
    docs = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                       F.octet_length(text).alias("size"),
                       F.xxhash64(fold_ascii_case(F.substring(text, 1, HEAD_CHARS))).alias("head"))
    sizes, _ = materialize(docs.select("size", "head"), "text_sizes")
    shared = sizes.groupBy("size").count().where("count > 1")
    same_size, _ = mark_possible(sizes, ["size"], shared)
    heads = same_size.where("_possible").groupBy("size", "head").count().where("count > 1")
    same_head, _ = mark_possible(docs, ["size", "head"], heads)
    hashed, _ = materialize(
        same_head.where("_possible")
        .select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text_hashes")
    groups = (hashed.groupBy("text_sha256")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .where("group_size > 1"))
    return (hashed.distinct().join(groups, "text_sha256")
            .select("doc_id", "text_sha256", "keep_id", "group_size"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest
    ``doc_id``. Rows with a null id stay only where no other has their text."""
    keyed = keyed_rows(docs, F.col("doc_id"))
    return without(keyed, duplicate_groups(keyed, keyed.columns[-1]).where("doc_id < keep_id"))
