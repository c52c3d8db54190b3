"""Groups of documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least
0.8; no link between different texts is missed. The search narrows down in steps:

* Documents with equal sets are one class, and only classes are compared.
* A similar pair shares a known number of the shingles with the smallest hashes.
  Only those are shuffled, and classes that share too few of them with others are
  done: most documents end here.
* Of the rest, a similar pair also shares one of the rarest shingles of each.
  Classes joined by such shingles form neighbourhoods, compared each by itself. A
  large neighbourhood is cut into a grid of cells of bounded size.
* In a cell, every class looks for partners that occur often enough in the lists
  of its shingles (DivideSkip): short lists are merged, long lists are only probed
  by binary search for the few candidates left. Classes known to be connected are
  not compared again, so a crowd of near copies costs few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegraph.llm.texts import text_bytes
from tablegraph.operators.graph_analysis import component_labels
from tablegraph.session import materialize

WORDS = 5
CELL_SHINGLES = 2_000_000  # shingles on one side of a cell
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, hashes: dict[bytes, int] | None = None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct 5-word shingles of a UTF-8 text, A-Z
    lower-cased. A shorter text is one shingle; without words the set is empty."""
    words = text.lower().split()
    h = np.fromiter(map((_WordHashes() if hashes is None else hashes).__getitem__, words),
                    np.uint64, len(words))
    size = min(WORDS, len(words))
    grams = np.full(max(0, len(words) - size + 1) if size else 0, size, np.uint64)
    for i in range(size):
        grams = grams * _FACTOR + h[i:i + len(grams)]
    return np.unique(grams.view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], list[int]]]:
    for b in batches:
        hashes = _WordHashes()
        sets = [shingle_set(t, hashes) for t in text_bytes(b)]
        yield b, sets, [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) for s in sets]


def _name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b, sets, names in _sets(batches):
        yield pa.record_batch([b.column("doc_id"), pa.array(names, pa.int64()),
                               pa.array(map(len, sets), pa.int64())], ["doc_id", "name", "n"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, sets, names in _sets(batches):
        yield pa.record_batch([pa.array(names, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                              ["name", "grams"])


def overlap(n):
    """Shingles that a set of ``n`` shares at least with any similar one."""
    return (4 * n + 4) // 5


def _least_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles with the smallest hashes of each set. A similar pair has
    ``need`` of them in common, whichever of the two asks."""
    for b, sets, names in _sets(batches):
        for i in range(0, len(sets), 256):
            few = [s[:len(s) - overlap(len(s)) + 1 + len(s) // 10] for s in sets[i:i + 256]]
            sizes = [len(f) for f in few]
            need = [1 + overlap(len(s)) // 10 for s in sets[i:i + 256]]
            yield pa.record_batch([pa.array(np.concatenate(few)),
                                   pa.array(np.repeat(np.array(names[i:i + 256], np.int64), sizes)),
                                   pa.array(np.repeat(np.array(need, np.int32), sizes))],
                                  ["gram", "name", "need"])


def connect(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, the index of one set of its component over similar pairs."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets)
    order = np.argsort(grams, kind="stable")  # each list stays sorted by owner
    owner, grams = owner[order], grams[order]
    label = np.arange(len(sets))
    for i, grams_i in enumerate(sets):
        lo, hi = np.searchsorted(grams, grams_i), np.searchsorted(grams, grams_i, "right")
        by_length = np.argsort(hi - lo, kind="stable")
        need = int(overlap(len(grams_i)))
        short, long = np.split(by_length, [len(by_length) - need + 1])
        found, times = np.unique(np.concatenate([owner[lo[k]:hi[k]] for k in short]), return_counts=True)
        new = (label[found] != label[i]) & (5 * sizes[found] >= 4 * sizes[i]) \
            & (4 * sizes[found] <= 5 * sizes[i])
        found, times = found[new], times[new]
        required = -(-4 * (sizes[found] + sizes[i]) // 9)  # of both: 0.8 of the union
        for done, k in enumerate(long):
            if not len(found):
                break
            members = owner[lo[k]:hi[k]]
            at = np.minimum(np.searchsorted(members, found), len(members) - 1)
            times = times + (members[at] == found)
            open_ = times + len(long) - done - 1 >= required
            found, times, required = found[open_], times[open_], required[open_]
        for other in np.unique(label[found[times >= required]]):
            label[label == other] = label[i]
    return label


def _search_cell(cell: pa.Table) -> pa.Table:
    names = cell.column("name").to_numpy()
    grams = cell.column("grams").combine_chunks()
    sets = np.split(grams.flatten().to_numpy(), np.cumsum(grams.value_lengths().to_numpy())[:-1])
    label = connect(sets)
    linked = label != np.arange(len(label))
    return pa.table({"src": names[linked], "dst": names[label[linked]]})


def _neighbourhoods(sets: DataFrame) -> DataFrame:
    """``(vid, comp)`` of the classes in ``sets(name, grams)`` that share one of
    their rarest shingles with another."""
    posts = sets.select("name", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    shared = posts.groupBy("gram").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    mine = Window.partitionBy("name")
    spare = F.count(F.lit(1)).over(mine) - F.floor((4 * F.col("n") + 4) / 5) + 1
    rare = (posts.join(shared, "gram").withColumn("spare", spare)
            .withColumn("place", F.row_number().over(mine.orderBy("df", "gram")))
            .where("place <= spare"))
    first = F.min("name").over(Window.partitionBy("gram"))
    return component_labels(rare.select(F.col("name").alias("src"), first.alias("dst")).distinct())


def _cells(sets: DataFrame, hoods: DataFrame) -> DataFrame:
    """Each class once for every cell of its neighbourhood's grid it belongs to.
    Any two classes of a neighbourhood meet in a cell."""
    placed, _ = materialize(sets.join(hoods.withColumnRenamed("vid", "name"), "name"), "neighbourhoods")
    sides = placed.groupBy("comp").agg(
        F.ceil(F.sum(F.size("grams")) / CELL_SHINGLES).cast("int").alias("side"))
    own: Column = F.pmod(F.xxhash64("name"), F.col("side")).cast("int")
    return (placed.join(sides, "comp").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1)))
            .select("comp", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("col"),
                    "name", "grams"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least id among the documents reachable over links.

    A text of fewer than five words is one shingle. Null texts and texts without
    words have none and link with nothing. Repeated rows give repeated rows; null
    ids never name a component unless all its ids are null. An empty table gives
    an empty result; other columns are ignored. Sets are told apart by a 64-bit
    hash of all their shingles.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([texts.schema["doc_id"]]).add("name", "long").add("n", "long")
    named, _ = materialize(texts.mapInArrow(_name_sets, schema), "shingle_sets")

    of_gram = Window.partitionBy("gram")
    several = F.min("name").over(of_gram) != F.max("name").over(of_gram)
    met = (texts.mapInArrow(_least_hashes, "gram long, name long, need int")
           .select("name", "need", several.alias("met")).where("met"))
    open_, _ = materialize(met.groupBy("name", "need").count().where("count >= need").select("name"),
                           "open_classes")
    asked = named.join(open_, "name").groupBy("name").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    sets, _ = materialize(texts.join(asked, "doc_id", "left_semi")
                          .mapInArrow(_full_sets, "name long, grams array<long>")
                          .dropDuplicates(["name"]), "open_sets")
    links = (_cells(sets, _neighbourhoods(sets)).groupBy("comp", "row", "col")
             .applyInArrow(_search_cell, "src long, dst long"))
    labels = component_labels(links)
    classes = named.where("n > 0").groupBy("name").agg(F.min("doc_id").alias("least"))
    joined = classes.join(labels.withColumnRenamed("vid", "name"), "name", "left") \
        .select("name", "least", F.coalesce("comp", "name").alias("comp"))
    heads = joined.groupBy("comp").agg(F.min("least").alias("component_id"))
    groups, _ = materialize(joined.join(heads, "comp").select("name", "component_id"), "groups")
    return named.join(groups, "name", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
