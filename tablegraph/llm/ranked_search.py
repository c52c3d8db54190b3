"""Ranked lexical search of many items over all documents at once.

Items often have terms in common. Sets of terms that several items share are
found first, by joining the most frequent pairs of terms, then pairs of those
sets, and so on. This gives a graph in which each shared set is the sum of two
smaller ones and each item is the sum of a few sets. The score that a set adds to
a document is computed once and used by all items above it.

Documents are split into terms once. What is written of them holds only the
terms that occur in an item, and serves both the statistics and the scoring.
Items are handled in blocks of bounded size, so what tasks receive stays bounded
when there are very many items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegraph.llm.texts import text_bytes
from tablegraph.session import materialize

BLOCK_BYTES = 1 << 20  # item text searched for in one pass; a longer item has its own
CHUNK = 256  # documents scored together
MERGE = 512  # tasks whose best documents are compared first
_FOLD = bytes(c if c > 0x7F or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z lower-cased, of a UTF-8 text."""
    return text.translate(_FOLD).split()


@dataclass
class SharedSums:
    """Sums of terms that items share. Nodes ``0..n_terms-1`` are the terms;
    ``levels`` lists pairs of nodes whose sums are the next nodes, and ``items``
    the nodes that add up to each item."""

    n_terms: int
    levels: list[np.ndarray]
    items: list[list[int]]

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Item scores, given one row of values per term."""
        for pairs in self.levels:
            values = np.concatenate([values, values[pairs[:, 0]] + values[pairs[:, 1]]])
        ends = np.cumsum([0] + [len(i) for i in self.items[:-1]])
        return np.add.reduceat(values[np.concatenate(self.items)], ends, axis=0)


def share_sums(items: list[list[int]], n_terms: int) -> SharedSums:
    """Find the sets of nodes that items share. Repeated terms stay repeated."""
    left, levels, n = [Counter(i) for i in items], [], n_terms
    while True:
        seen = Counter(p for item in left for p in combinations(sorted(item), 2))
        taken, pairs = set(), []
        for pair, count in sorted(seen.items(), key=lambda x: (-x[1], x[0])):
            if count < 2:
                break
            if taken.isdisjoint(pair):
                taken.update(pair)
                pairs.append(pair)
        if not pairs:
            return SharedSums(n_terms, levels, [sorted(i.elements()) for i in left])
        partner = {a: (b, n + k) for k, (a, b) in enumerate(pairs)}
        for item in left:
            for a in [a for a in item if a in partner and partner[a][0] in item]:
                b, both = partner[a]
                times = min(item[a], item[b])
                item.update({both: times})
                item.subtract({a: times, b: times})
            for node in [x for x, times in item.items() if not times]:
                del item[node]
        levels.append(np.array(pairs))
        n += len(pairs)


def _count_terms(vocabulary: dict[bytes, int]):
    """Length of each document in terms, and its counts of the known terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, terms, counts = [], [], []
            for text in text_bytes(b):
                words = terms_of(text)
                found = {vocabulary[w]: n for w, n in Counter(words).items() if w in vocabulary}
                lengths.append(len(words))
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.record_batch([b.column("doc_id"), pa.array(lengths, pa.int64()),
                                   pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int64()))],
                                  ["doc_id", "n", "terms", "counts"])
    return run


def _best_documents(sums: SharedSums, weights: np.ndarray, n_docs: int, n_words: int, top: int):
    """The best documents of a task for each item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # item, score, document
        least = np.ones(len(sums.items), np.int64)  # score worth keeping
        for b in batches:
            for i in range(0, b.num_rows, CHUNK):
                part = b.slice(i, CHUNK)
                terms, counts = part.column("terms"), part.column("counts")
                at = np.repeat(np.arange(part.num_rows), terms.value_lengths().to_numpy())
                tf = counts.flatten().to_numpy()
                m = 25 + 75 * part.column("n").to_numpy() * n_docs // n_words
                known = terms.flatten().to_numpy()
                values = np.zeros((sums.n_terms, part.num_rows), np.int64)
                values[known, at] = weights[known] * (1_000_000_000 * tf // (1000 * tf + 8 * m[at]))
                scores = sums.add_up(values)
                item, doc = np.nonzero(scores >= least[:, None])
                new = np.stack([item, scores[item, doc], part.column("doc_id").to_numpy()[doc]])
                best = np.concatenate([best, new], 1)
                best = best[:, np.lexsort((best[2], -best[1], best[0]))]
                starts = np.searchsorted(best[0], np.arange(len(least)))
                place = np.arange(best.shape[1]) - starts[best[0]]
                best, place = best[:, place < top], place[place < top]
                full = place == top - 1
                least[best[0][full]] = best[1][full]
        yield pa.record_batch([pa.array(x) for x in best], ["item", "score", "doc_id"])
    return run


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items with their terms, in blocks of bounded text size."""
    block, size = [], 0
    for row in items.select("item_id", F.col("text").cast("string").alias("text")) \
            .where("item_id is not null").distinct().toLocalIterator():
        terms = terms_of((row.text or "").encode())
        if not terms:
            continue
        if block and size + len(row.text) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, terms))
        size += len(row.text)
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    The score is a BM25 sum (k1 1.2 in shares of the mean length, b 0.75) over the
    item's terms, repeats included, in whole numbers, so results don't depend on
    the order of additions. Only scores above 0 count; equal scores rank by
    ascending ``doc_id``.

    Null texts have no terms. Documents without an id count in the statistics but
    are never found; items without an id are left out. A document row delivered
    twice is found twice; an item row delivered twice counts once, and two texts
    of one item id are ranked together. Without documents or items the result is
    empty; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long, task int")
    for block in _blocks(items):
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
        counted, total = materialize(
            texts.mapInArrow(_count_terms(vocabulary),
                             "doc_id long, n long, terms array<int>, counts array<long>"),
            "term_counts", [F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("words")])
        if not total["words"]:
            break
        weights = np.full(len(vocabulary), floor(1000 * log(2 * total["docs"] + 2)), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = floor(1000 * log((2 * total["docs"] + 2) / (2 * df + 1)))
        sums = share_sums([[vocabulary[t] for t in terms] for _, terms in block], len(vocabulary))
        best = counted.where("doc_id is not null").mapInArrow(
            _best_documents(sums, weights, total["docs"], total["words"], top),
            "item long, score long, doc_id long")
        ids = F.array(*[F.lit(i).cast("long") for i, _ in block])
        found = found.unionByName(best.select(F.get(ids, F.col("item").cast("int")).alias("item_id"),
                                              "doc_id", "score",
                                              (F.spark_partition_id() / MERGE).cast("int").alias("task")))
    order = [F.col("score").desc(), "doc_id"]
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "task").orderBy(*order)))
    return (near.where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))
