"""Document quality: simple text statistics and a likelihood-ratio verdict.

Texts that are too short or too repetitive fail outright. The others are
judged by their hashed words and word pairs: a multinomial over hash buckets
is counted on a trusted sample and one on the whole raw corpus, and a document
is kept if its mean log-likelihood ratio between the two reaches a threshold.
The threshold is fixed, so a document's verdict never depends on chance.

Everything is built-in column functions. The bucket weights are one array of
``BUCKETS`` numbers at any corpus size.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words
BUCKETS = 10_000
PRIOR = 50_000
TRUSTED_ROWS = 20_000
THRESHOLD = -0.055


def _shifted(words: str, n: int) -> Column:
    """``n`` words in a row from each position on, as structs; positions near
    the end have nulls."""
    return F.arrays_zip(*[F.slice(words, i + 1, F.size(words)).alias(f"w{i}") if i else F.col(words)
                          for i in range(n)])


def _windows(words: str, n: int) -> Column:
    """A hash of each ``n`` words in a row."""
    hashes = F.transform(_shifted(words, n),
                         lambda w: F.xxhash64(*[w[f"w{i}" if i else words] for i in range(n)]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``words`` and per text ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word, equal to an earlier
    one), ``n_repeat_words`` (words inside three-word windows that occur more
    than once) and ``base_failed``. Null texts count as empty."""
    blank_free = F.array_remove(F.split("text", BLANKS), "")
    lines = F.filter(F.split("text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    # Each step uses the column of the one before more than once, so that it
    # is computed once per row and not inside the functions over arrays.
    counted = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
               .select("doc_id", "text", blank_free.alias("words"), lines.alias("lines"))
               .select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
                       .alias("n_dup_lines"),
                       F.sort_array(F.transform(_windows("words", 3),
                                                lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
                       .alias("seen")))
    again = F.filter("seen", lambda w, k: (
        w["h"].eqNullSafe(F.get("seen", k - 1)["h"]) | w["h"].eqNullSafe(F.get("seen", k + 1)["h"])))
    # Windows start at i and cover three words; overlapping ones add only
    # the words the last one did not reach.
    covered = F.aggregate(
        F.array_sort(F.transform(again, lambda w: w["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(i - s["last"], F.lit(3))).alias("n")),
        lambda s: s["n"])
    failed = (F.col("n_words") < MIN_WORDS) \
        | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (counted.withColumn("n_repeat_words", covered.cast("long")).drop("seen")
            .withColumn("base_failed", failed))


def _buckets(words: str) -> Column:
    """Hash buckets of a text's words and word pairs."""
    return F.transform(F.concat(_windows(words, 1), _windows(words, 2)),
                       lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def _words(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.array_remove(F.split(text, BLANKS), "").alias("words"))


def bucket_counts(docs: DataFrame) -> list[int]:
    """How often each hash bucket occurs over all texts."""
    rows = _words(docs).select(F.explode(_buckets("words")).alias("b")).groupBy("b").count()
    counts = [0] * BUCKETS
    for b, n in rows.collect():  # at most BUCKETS rows
        counts[b] = n
    return counts


def bucket_weights(target: list[int], raw: list[int]) -> list[float]:
    """Log-likelihood ratio of each bucket. The target's distribution is
    smoothed towards the raw one with the weight of ``PRIOR`` occurrences, so
    buckets the trusted sample says little about are no evidence."""
    t, r = sum(target), sum(raw)
    shares = [(b + 0.5) / (r + BUCKETS / 2) for b in raw]
    return [log((a + PRIOR * q) / ((t + PRIOR) * q)) for a, q in zip(target, shares)]


def trusted_texts(docs: DataFrame, labels: DataFrame, max_rows: int = TRUSTED_ROWS) -> DataFrame:
    """The texts that ``labels(doc_id, quality)`` marks 1, at most ``max_rows``
    of them, chosen by a hash of the id; few enough to broadcast."""
    chosen = (labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").alias("_id"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col("doc_id").alias("_doc"), "text")
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"), "left_semi").select("text")


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The statistics of every text with ``score``, its mean log-likelihood
    ratio, and ``kept``. One row per row of ``docs``; texts without words
    score 0 and fail."""
    weights = bucket_weights(bucket_counts(trusted), bucket_counts(docs))
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    stats = text_statistics(docs)
    total = F.aggregate(_buckets("words"), F.lit(0.0), lambda s, b: s + F.get(table, b))
    score = total / F.greatest(2 * F.col("n_words") - 1, F.lit(1))
    return (stats.withColumn("score", score).drop("words")
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
