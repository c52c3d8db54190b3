"""Jobs that apply the text operators to whole tables.

Each takes ``(spark, tables_dir)``, like the library's other jobs, and returns
one row per document with digests of the operator's result, so that runs can
be compared without storing the texts again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegraph.llm import (chat, exact_dedup, filter_audit, line_dedup, mixing, packing, pii, quality,
                            ranked_search, repeated_text, similarity_join, simhash, toxicity)

FOLDS = 5


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 200 bytes that occur elsewhere leaves of each
    document."""
    docs = _documents(spark, tables_dir)
    left = repeated_text.remove_repeated_text(docs)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"),
                       removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> F.Column:
    """Whether a document is in the fold whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the
    labels."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document, with the
    texts labelled good as the trusted sample."""
    docs = _documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return quality.judge_quality(docs, quality.trusted_texts(docs, labels)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "score")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return line_dedup.remove_repeated_lines(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, tables_dir), shingle=3, radius=2)


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equals stays."""
    docs = _documents(spark, tables_dir)
    groups = exact_dedup.duplicate_groups(docs).select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha256"), "keep_id", "group_size")
    digests = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (digests.join(groups, (F.col("text_sha256") == F.col("_sha256"))
                         & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("doc_id", keep.alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of
    2,048 tokens."""
    pieces = packing.cut_documents(_documents(spark, tables_dir), packing.read_tokenizer())
    return (pieces.select("piece_id", "doc_id", "piece", "start", "length",
                          F.crc32("ids").alias("ids_crc32"))
            .join(packing.pack_pieces(pieces), "piece_id").drop("piece_id"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of personal data in every document, and counts and a digest
    of those found as written."""
    found = pii.find_personal_data(_documents(spark, tables_dir))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def told(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(told(plain).cast("binary"), 256).alias("base_sha256"),
                        told(F.col("spans")).alias("spans"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that each source's share of the text follows
    the square root of its size, in random order."""
    return mixing.mix_sources(_documents(spark, tables_dir))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their 5-word shingles."""
    return similarity_join.similar_documents(_documents(spark, tables_dir))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by its terms, to see
    which parts of the corpus give answers away."""
    return ranked_search.search(_documents(spark, tables_dir),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per language, in every order."""
    return filter_audit.audit_filters(_documents(spark, tables_dir),
                                      spark.read.parquet(f"{tables_dir}/labels.parquet"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations, from their text and loss ranges alone."""
    for b in batches:
        rows = []
        for conv, text, loss in zip(*(b.column(c).to_pylist() for c in ("tree_id", "text", "loss"))):
            turns = chat.parse_turns(text)
            learned = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in loss)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((conv, len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(text)))
        if rows:
            yield pa.record_batch([pa.array(c) for c in zip(*rows)],
                                  ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                   "formatted_chars"])


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and report, per conversation, what its text gives
    back: turns, learned texts and sizes."""
    formatted = chat.format_trees(chat.thread_nodes(conversations))
    return formatted.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, "
                                            "loss_chars long, loss_sha256 string, formatted_chars long")
