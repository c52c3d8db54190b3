"""How text filters interact: what each removes, alone and after the others.

For a set of filters, every document becomes a word whose bit ``s`` says
whether it survives the subset ``s`` of them (filter ``i`` is in ``s`` if bit
``i`` of ``s`` is set). Five filters have 32 subsets, so a word has 32 bits.
Counting each bit over the documents of a part gives the survivors of every
subset, and from these follow the counts for every order of the filters, without
reading a document again.

The bits are counted by carry-save addition: three words become one word of sums
and one of carries, so most words are added without looking at single bits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.llm.texts import text_bytes
from tablegraph.session import materialize

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
SUBSETS = 1 << len(FILTERS)
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_SYMBOL = re.compile(rb"[#$%&*|]")
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: bytes) -> int:
    """The filters a UTF-8 text fails by itself, as bits: A under 100 words, B
    under 80% distinct words, C over 10% capitals A-Z, D a symbol of ``#$%&*|``."""
    words = text.split()
    chars = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = (len(words) < 100, 100 * len(set(words)) < 80 * len(words),
             100 * capitals > 10 * chars, _SYMBOL.search(text) is not None)
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        fails, digests = [], []
        for text in text_bytes(b):
            fails.append(failed_filters(text))
            digests.append(hashlib.sha256(text).digest())
        yield pa.record_batch([b.column("doc_id"), b.column("part"), pa.array(fails, pa.int32()),
                               pa.array(digests, pa.binary())], ["doc_id", "part", "fails", "digest"])


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set, lowest bit first."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) >= 3:
            n = len(words) // 3
            a, b, c, rest = np.split(words, [n, 2 * n, 3 * n])
            carries.append(a & b | (a ^ b) & c)
            words = np.concatenate([a ^ b ^ c, rest])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


# The survival word of each combination of failed filters.
_WORDS = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)],
                  np.uint32)


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset per part, over all, good and toxic documents."""
    for b in batches:
        parts = b.column("part").dictionary_encode()
        at = parts.indices.to_numpy()
        words = _WORDS[b.column("fails").to_numpy()]
        labels = [np.ones(len(at), bool), *(b.column(c).to_numpy(zero_copy_only=False)
                                            for c in ("good", "toxic"))]
        for i, part in enumerate(parts.dictionary.to_pylist()):
            counts = np.stack([bit_counts(words[(at == i) & label]) for label in labels])
            yield pa.record_batch([pa.array([part] * SUBSETS), pa.array(range(SUBSETS), pa.int32()),
                                   *map(pa.array, counts)], ["part", "subset", "every", "good", "toxic"])


def order_report(every: list[int], good: list[int], toxic: list[int]) -> Iterator[tuple]:
    """One row per order of the filters and step, from the survivors of each subset."""
    n, whole = len(FILTERS), SUBSETS - 1
    # Filter i comes right after exactly the filters of s in |s|! (n-1-|s|)! orders.
    shares = [sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count())
                  * (every[s] - every[s | 1 << i]) for s in range(SUBSETS) if not s >> i & 1)
              for i in range(n)]
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            removed = every[before] - every[after]
            yield ("".join(FILTERS[j] for j in order), step, every[after], removed,
                   every[0] - every[1 << i] - removed, every[whole ^ 1 << i] - every[whole],
                   good[before] - good[after], toxic[before] - toxic[after], shares[i])
            before = after


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    for b in batches:
        for row in b.to_pylist():
            counts = sorted((c["subset"], c["every"], c["good"], c["toxic"]) for c in row["counts"])
            _, every, good, toxic = zip(*counts)
            columns = [list(c) for c in zip(*order_report(every, good, toxic))]
            types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
            yield pa.record_batch([pa.array([row["part"]] * len(columns[0])),
                                   *map(pa.array, columns, types)], names)


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "lang") -> DataFrame:
    """Audit the five filters over ``docs(doc_id, text)`` and each part of them.

    Filters A to D are those of :func:`failed_filters`; E is a text that a
    smaller ``doc_id`` has too. The result has one row per part, order of the
    filters and step, with counts of documents: ``kept`` after the step,
    ``removed`` in it, ``redundant`` (fail its filter but were removed earlier),
    ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so) and ``shapley`` (removed by the filter, summed
    over all orders).

    Null texts are empty and a null part is the empty text. Rows delivered twice
    count twice and aren't copies of each other; a row without an id is never a
    copy. An empty table has no parts and gives no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("part", "string").add("fails", "integer") \
        .add("digest", "binary")
    judged, _ = materialize(rows.mapInArrow(_judge, schema), "judged_documents")
    # Only first copies are joined back, by id, so a text with very many copies
    # is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    is_copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    words = judged.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", (F.col("fails") + F.when(is_copy, COPY).otherwise(0)).alias("fails"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counts = words.mapInArrow(_survivors, "part string, subset int, every long, good long, toxic long")
    totals = counts.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("every", "good", "toxic")])
    # One part has 32 rows here, however many documents it holds.
    return (totals.groupBy("part").agg(F.collect_list(F.struct("subset", "every", "good", "toxic"))
                                       .alias("counts")).mapInArrow(_report, REPORT))
