"""Remove runs of lines that repeat earlier text.

A document is a sequence of line ids (hashes of its lines with a word).
Suffixes of these sequences are told apart by prefix doubling: the name of
the first lines from a position is made from the names of two shorter runs
that cover them, so a few steps give every suffix its names. Suffixes with one
name form an interval of the suffix array whose common prefix is at least that
long. All but the first suffix of an interval begin a later copy, and
neighbouring ones add up to the maximal repeated runs.

A repeated run goes if it has ``min_lines`` lines, or fewer with ``min_words``
words together. Names of more than ``min_lines`` lines would not change what is
removed, since a longer repeated run consists of repeated runs of that length.
For the same reason a run is not named if it consists of two shorter ones that
have enough words by themselves.

Everything is built-in column functions. Intervals are counted with partial
aggregation before the shuffle, and only numbers are shuffled until the
removed lines meet their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegraph.session import materialize

MIN_LINES = 3
MIN_WORDS = 50
WORD_BYTES = 12  # so many bytes count as a word at least, for text without blanks


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _words(line: Column) -> Column:
    return F.greatest(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")),
                      (F.octet_length(line) / WORD_BYTES).cast("int"))


def suffix_names(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """``(key, at, n, name)`` for the runs of ``n`` lines from line ``at`` that
    are long enough to go; ``at`` counts the lines with a word."""
    named = docs.select("key", F.transform(
        F.filter(F.split("text", "\n"), _has_word),
        lambda s: F.struct(F.xxhash64(s).alias("name"), _words(s).alias("words"),
                           F.lit(False).alias("made"))).alias("runs1"))
    for n in range(2, min_lines + 1):
        shorter = f"runs{n - 1}"

        def longer(run: Column, i: Column) -> Column:
            following = F.get(shorter, i + 1)
            return F.struct(
                F.xxhash64(run["name"], following["name"]).alias("name"),
                (run["words"] + F.get("runs1", i + (n - 1))["words"]).alias("words"),
                ((run["words"] >= min_words) & (following["words"] >= min_words)).alias("made"))

        named = named.select("*", F.transform(
            F.slice(shorter, 1, F.greatest(F.size(shorter) - 1, F.lit(0))), longer).alias(f"runs{n}"))

    def long_enough(n: int) -> Column:
        placed = F.transform(f"runs{n}", lambda r, i: F.when(
            ~r["made"] & (F.lit(n == min_lines) | (r["words"] >= min_words)),
            F.struct(i.alias("at"), F.lit(n).alias("n"), r["name"].alias("name"))))
        return F.filter(placed, lambda r: r.isNotNull())

    runs = F.concat(*map(long_enough, range(1, min_lines + 1)))
    return named.select("key", F.inline(runs))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES,
                          min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text`` without the runs of at least
    ``min_lines`` lines or ``min_words`` words that occur earlier (in a document
    with a smaller id, or above in the same one), ``n_lines``, ``n_removed`` and
    ``n_runs``.

    Lines without a word neither break nor join a run and stay. Null texts
    count as empty. Rows that share both id and text are one document: a row
    delivered twice is not a copy of itself.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash")))
    names, _ = materialize(suffix_names(docs, min_lines, min_words).distinct(), "line_suffixes")
    first = (names.groupBy("name")
             .agg(F.min(F.struct("key", "at")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("name", "first"))
    later = (names.join(first, "name").where(F.struct("key", "at") != F.col("first"))
             .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("runs")))
    later = later.select(F.col("key.hash").alias("_hash"), F.col("key.doc_id").alias("_id"), "runs")

    joined = docs.join(later, (F.col("key.hash") == F.col("_hash"))
                       & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    # Numbers, among the lines with a word, of those that go; in order. Each
    # step keeps what it reads, so that it is computed once per row.
    covered = F.array_distinct(F.flatten(F.transform(
        F.coalesce("runs", F.array().cast("array<struct<at:int,n:int>>")),
        lambda r: F.sequence(r["at"], r["at"] + r["n"] - 1))))
    parts = joined.select("doc_id", F.split("text", "\n").alias("lines"), covered.alias("covered"))
    places = F.filter(F.transform("lines", lambda s, i: F.when(_has_word(s), i)),
                      lambda i: i.isNotNull())
    parts = parts.select("doc_id", "lines", "covered", places.alias("places"))
    parts = parts.select("*", F.transform("covered", lambda c: F.get("places", c)).alias("gone"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    runs = F.filter("covered", lambda c, i: ~F.get("covered", i - 1).eqNullSafe(c - 1))
    return parts.select(
        "doc_id", F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("gone").cast("long").alias("n_removed"), F.size(runs).cast("long").alias("n_runs"))
