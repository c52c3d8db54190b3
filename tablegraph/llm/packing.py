"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised once and cut only if they are longer than a sequence.
The shorter pieces are dealt into pools of a few thousand, and each pool is
packed by a grouping genetic algorithm. Its individuals are whole packings;
crossover takes well-filled sequences of one parent into the other, removes
the sequences that hold the same pieces, and puts displaced pieces back where
they fit best. Every pool evolves on several islands at once, each a row of
its own, and after each epoch the best packing of an island moves on to the
next one.

Only piece lengths take part in this; token ids stay in the table of pieces
and are joined to their places at the end.
"""

from __future__ import annotations

import os
from base64 import b64decode
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.session import materialize

POOL = 4096  # pieces packed together, about
ISLANDS = 3
EPOCHS = 2
GENERATIONS = 12
POPULATION = 4
_CACHE = 200_000  # words whose ids a worker remembers
# How byte-level vocabularies split a text before merging bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_MARK = "<|endoftext|>"  # a token of its own, whose id follows those of the ranks
_MARKS = punctuation.replace("'", "")  # an apostrophe can belong to the letters after it


class _Uneven(Exception):
    """A word holds white space, so its text must be encoded whole."""


class WordIds(dict):
    """Token ids of texts as little-endian uint32 bytes, word by word.

    For byte-level BPE vocabularies that attach one blank to the word after
    it: no token then reaches across the end of a word that a single blank
    or line break follows, so words can be encoded one at a time and
    remembered. Texts with other white space are encoded whole.
    """

    def __init__(self, ranks: str):
        super().__init__()
        pairs = [line.split() for line in ranks.splitlines()]
        self.encoding = tiktoken.Encoding(
            "words", pat_str=WORDS, special_tokens={END_MARK: len(pairs)},
            mergeable_ranks={b64decode(token): int(rank) for token, rank in pairs})
        self.marks = lru_cache(maxsize=1000)(self._encode_word)

    def _encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()

    def _encode_word(self, word: str) -> bytes:
        ids = self.encoding.encode_ordinary(word)
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        if word[-1] in _MARKS:
            stem = word.rstrip(_MARKS)
            if stem[-1:].isalpha():  # the marks after a letter are encoded on their own
                return self[stem] + self.marks(word[len(stem):])
        if word.split() != [word.removeprefix("\n")]:
            raise _Uneven
        ids = self[word] = self._encode_word(word if word[0] == "\n" else " " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > _CACHE:
            self.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        if first.split() != [first] or "" in rest or "\n" in rest or END_MARK in text:
            return self._encode(text)
        try:
            return self._encode_word(first) + b"".join(map(self.__getitem__, rest))
        except _Uneven:
            return self._encode(text)


@lru_cache(maxsize=1)
def _word_ids(ranks: str) -> WordIds:
    return WordIds(ranks)


def cut_documents(docs: DataFrame, ranks: str, length: int = 2048,
                  end_id: int = 0) -> DataFrame:
    """The documents as pieces of at most ``length`` tokens, written once:
    ``piece_id`` (unique), ``doc_id``, ``piece`` (from 0), ``start`` (tokens
    before it), ``length`` and ``ids`` (little-endian uint32).

    Each document is its tokens and ``end_id``; null and empty texts are
    ``end_id`` alone. Of a document that is cut, only the first piece may be
    shorter than ``length``.
    """
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(ranks)
        end = np.array([end_id], "<u4").tobytes()
        for b in batches:
            rows = []
            for i, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                ids = words.encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % length or length, total, length), total]
                rows += [(i, k, a, z - a, ids[4 * a:4 * z])
                         for k, (a, z) in enumerate(zip(cuts, cuts[1:]))]
                if len(rows) >= 2048:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], schema)

    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in names])
    pieces = (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                          F.col("text").cast("string").alias("text"))
              .mapInArrow(run, "doc_id long, piece long, start long, length long, ids binary"))
    return materialize(pieces.withColumn("piece_id", F.monotonically_increasing_id()),
                       "pieces")[0]


def _best_fit(lengths: np.ndarray, bins: np.ndarray, loose: np.ndarray, room: np.ndarray,
              capacity: int) -> np.ndarray:
    """Put the ``loose`` pieces, in their order, into the fullest sequence
    that still holds them, or into new ones. ``room`` is the space left in
    each present sequence."""
    open_ = sorted((int(r), b) for b, r in enumerate(room) if r > 0)
    new = len(room)
    for i in loose:
        size = int(lengths[i])
        at = bisect_left(open_, (size, -1))
        if at < len(open_):
            left, b = open_.pop(at)
        else:
            left, b, new = capacity, new, new + 1
        bins[i] = b
        if left > size:
            insort(open_, (left - size, b))
    return bins


def _cross(a: np.ndarray, b: np.ndarray, lengths: np.ndarray, capacity: int,
           rng: np.random.Generator) -> np.ndarray:
    """A child of packing ``a`` that takes over well-filled sequences of ``b``."""
    fill = np.bincount(b, lengths)
    full = np.argsort(fill + rng.uniform(0, capacity / 8, len(fill)))[::-1]
    chosen = np.zeros(len(fill), bool)
    chosen[full[:max(1, int(len(full) * rng.uniform(0.2, 0.6)))]] = True
    taken = chosen[b]
    hit = np.zeros(a.max() + 1, bool)
    hit[a[taken]] = True
    loose = np.flatnonzero(hit[a] & ~taken)
    child = np.where(taken, b + len(hit), a)
    child[loose] = -1
    kept = child >= 0
    names, child[kept] = np.unique(child[kept], return_inverse=True)
    room = capacity - np.bincount(child[kept], lengths[kept], len(names)).astype(np.int64)
    order = loose[np.argsort(-lengths[loose], kind="stable")]
    return _best_fit(lengths, child, order, room, capacity)


def evolve(lengths: np.ndarray, capacity: int, seed: list[int],
           elites: list[np.ndarray]) -> np.ndarray:
    """The best packing found in one epoch of one island, as a sequence
    number per piece. Ends early once no packing could need fewer."""
    rng = np.random.default_rng(seed)
    least = -(-int(lengths.sum()) // capacity)

    def cost(bins: np.ndarray) -> tuple[int, float]:
        fill = np.bincount(bins, lengths) / capacity
        return len(fill), -float((fill ** 2).mean())

    people = [*elites]
    while len(people) < POPULATION:
        noise = rng.uniform(0, 0.1 * capacity * bool(people), len(lengths))
        people.append(_best_fit(lengths, np.zeros(len(lengths), np.int64),
                                np.argsort(-lengths - noise, kind="stable"),
                                np.zeros(0, np.int64), capacity))
    people.sort(key=cost)
    for _ in range(GENERATIONS):
        if cost(people[0])[0] <= least:
            break
        a, b = rng.choice(len(people), 2, replace=False)
        people.append(_cross(people[a], people[b], lengths, capacity, rng))
        people.sort(key=cost)
        people.pop()
    return people[0]


def _own_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces of full length, each with a sequence of its own."""
    return (pieces.where(F.col("length") >= capacity)
            .withColumns({"sequence_id": -1 - F.col("piece_id"), "offset": F.lit(0).cast("long")}))


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """A place for every piece: ``piece_id``, ``sequence_id`` and ``offset``.
    Sequences are gapless from 0; pieces of full length get their own."""
    alone = _own_sequences(pieces, capacity).select("piece_id", "sequence_id", "offset")
    return _pack_short(pieces, capacity).unionByName(alone)


def _pack_short(pieces: DataFrame, capacity: int) -> DataFrame:
    """Places of the pieces that are shorter than a sequence."""
    short = pieces.where(F.col("length") < capacity).select("piece_id", "length")
    pools = max(1, -(-short.count() // POOL))
    # About POOL pieces each, dealt by a hash of a unique id.
    pool = F.pmod(F.xxhash64("piece_id"), F.lit(pools)).alias("pool")
    dealt, _ = materialize(
        short.groupBy(pool).agg(F.sort_array(F.collect_list(F.struct("piece_id", "length")))
                                .alias("items"))
        .select("pool", "items.piece_id", "items.length"), "pools")
    state = dealt.select("pool", "length", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))
                         .alias("island"), F.array().cast("array<binary>").alias("elites"))

    def epoch(number: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                for r in b.to_pylist():
                    best = evolve(np.array(r["length"]), capacity,
                                  [r["pool"], r["island"], number],
                                  [np.frombuffer(e, "<i4").astype(np.int64) for e in r["elites"]])
                    yield pa.record_batch(
                        [pa.array([r["pool"]]), pa.array([r["island"]], pa.int32()),
                         pa.array([int(best.max()) + 1]), pa.array([best.astype("<i4").tobytes()])],
                        ["pool", "island", "used", "bins"])
        return run

    for number in range(EPOCHS):
        found, _ = materialize(
            state.repartition("pool", "island")
            .mapInArrow(epoch(number), "pool long, island int, used long, bins binary"), "packings")
        # An island goes on with its own best packing and its neighbour's.
        moved = found.select("pool", "bins", F.explode(F.array(
            F.col("island"), F.pmod(F.col("island") + 1, F.lit(ISLANDS)))).alias("island"))
        state = (dealt.select("pool", "length")
                 .join(moved.groupBy("pool", "island").agg(F.collect_list("bins").alias("elites")),
                       "pool"))
    best = found.groupBy("pool").agg(F.min(F.struct("used", "island", "bins"))["bins"].alias("bins"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in b.to_pylist():
                bins, sizes = np.frombuffer(r["bins"], "<i4").astype(np.int64), np.array(r["length"])
                order = np.argsort(bins, kind="stable")
                ends = np.cumsum(sizes[order])
                starts = ends - sizes[order]
                first = np.searchsorted(bins[order], bins[order])
                yield pa.record_batch([pa.array(np.array(r["piece_id"])[order]),
                                       pa.array((r["pool"] << 32) + bins[order]),
                                       pa.array(starts - starts[first])],
                                      ["piece_id", "sequence_id", "offset"])

    return dealt.join(best, "pool").mapInArrow(
        places, "piece_id long, sequence_id long, offset long")


def read_tokenizer(path: str | None = None) -> str:
    """A vocabulary's ranks; by default those of the 50k byte-level vocabulary
    in the folder ``TOKENIZER_DIR`` names. Read once, where the job is started."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, tokenizer: str | None = None,
                   length: int = 2048) -> DataFrame:
    """Training sequences of at most ``length`` tokens, one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and
    ``offset`` within the sequence. See ``cut_documents`` for odd texts;
    repeated rows are packed as often as they occur. An empty table gives no
    sequences."""
    pieces = cut_documents(docs, read_tokenizer(tokenizer), length)
    # Full pieces need no partner, so their tokens, often most of them, stay in place.
    short = pieces.where(F.col("length") < length).join(_pack_short(pieces, length), "piece_id")
    return short.unionByName(_own_sequences(pieces, length)).drop("piece_id")
