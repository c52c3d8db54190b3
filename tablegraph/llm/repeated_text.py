"""Remove long passages that also occur elsewhere in the corpus.

A byte goes if it lies in a string of ``length`` bytes (a window) that starts
at more than one place, in the same text or another. Every window is judged,
on the input as it is, and matches never cross texts.

Windows are too many to shuffle. Each is therefore represented by its anchor,
the shorter string inside it that has the least hash. Equal windows have equal
anchors, and neighbouring windows mostly share theirs, so one row stands for a
run of windows around one anchor. Anchors that occur once in
the corpus settle nearly all runs: their windows are unique. Runs that are
equal as a whole are settled by a hash of their bytes. Only runs that share
an anchor but differ are looked at window by window, each distinct run once,
however many copies it has. Those around one anchor form part of a shard, whose
suffixes are sorted by induction in one task; neighbours in that order that
share a whole window show what repeats. Where thousands of different runs have
one anchor, their windows are counted by a distributed aggregation instead.

All groupings aggregate before they shuffle, so a passage that a third of all
texts share is reduced in every task first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.llm.suffix_order import repeated_windows
from tablegraph.session import materialize

LENGTH = 200
CROWD = 4096  # runs around one anchor that are still compared in one task
SHARE = 10_000  # runs around one anchor that are joined in one task, about
_PLACE_BITS = 20
_BLOCK = 1 << _PLACE_BITS  # bytes hashed at once
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_ROWS = "key long, anchor long, content long, start long, windows long"


class _Hasher:
    """Hashes of substrings from running sums, the same wherever they stand."""

    def __init__(self, base: int):
        inverse = pow(base, -1, 1 << 64)
        size = _BLOCK + 1
        powers = np.array([[base], [inverse]], np.uint64).repeat(size, 1)
        powers[:, 0] = 1
        self.up, self.down = np.cumprod(powers, 1, np.uint64)
        self.letters = np.random.default_rng(base).integers(1, 1 << 63, 256, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        terms = self.letters[data] * self.up[:len(data)]
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (sums[end] - sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xFF51AFD7ED558CCD)
        return h ^ (h >> np.uint64(29))


_hashers: dict[int, _Hasher] = {}


def _hasher(which: int) -> _Hasher:
    if which not in _hashers:
        _hashers[which] = _Hasher(_BASES[which])
    return _hashers[which]


def _runs(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and content hash of each run of
    windows around one anchor; ``valid`` says where windows may start."""
    at = np.flatnonzero(valid)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    hasher = _hasher(0)
    sums = hasher.sums(data)
    span = 1 << (2 * length // 3).bit_length() - 1  # anchors to choose from in a window
    gram = length - span + 1
    n = len(data) - gram + 1
    grams = hasher.between(sums, np.arange(n), np.arange(gram, n + gram))
    # The place in the low bits makes the first of equal hashes the least.
    low = np.uint64(_BLOCK - 1)
    least = grams & ~low | np.arange(n, dtype=np.uint64)
    step = 1
    while step < span:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    places = least[at] & low
    new = np.ones(len(at), bool)
    new[1:] = (places[1:] != places[:-1]) | (np.diff(at) > 1)
    first = np.flatnonzero(new)
    sizes = np.diff(np.append(first, len(at)))
    starts = at[first]
    content = hasher.between(sums, starts, starts + sizes + (length - 1)) + sizes.astype(np.uint64)
    return starts, sizes, grams[places[first]].view(np.int64), content.view(np.int64)


def _find_runs(length: int):
    """All runs of all texts. Short texts are hashed together, long ones in
    overlapping blocks."""
    def blocks(batch):
        parts, size = [], 0
        for key, value in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary())):
            text = value.as_py()
            for begin in range(0, len(text) - length + 1, _BLOCK - length + 1):
                part = text[begin:begin + _BLOCK]
                if size + len(part) > _BLOCK:
                    yield parts
                    parts, size = [], 0
                parts.append((key, begin, part))
                size += len(part)
        if parts:
            yield parts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for parts in blocks(b):
                data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
                ends = np.cumsum([len(p[2]) for p in parts])
                begins = ends - [len(p[2]) for p in parts]
                valid = np.ones(len(data), bool)
                for e in ends:
                    valid[e - length + 1:e] = False
                starts, sizes, anchors, content = _runs(data, valid, length)
                own = np.searchsorted(ends, starts, "right")
                keys, offsets = (np.array([p[k] for p in parts], np.int64) for k in range(2))
                yield pa.record_batch(
                    [pa.array(x) for x in (keys[own], anchors, content,
                                           starts - begins[own] + offsets[own], sizes)],
                    ["key", "anchor", "content", "start", "windows"])
    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, which is then shuffled at less than half its size."""
    for b in batches:
        packed = [pa.compress(t.as_py(), "zstd", asbytes=True)
                  for t in b.column("text").cast(pa.binary())]
        yield pa.record_batch([b.column("doc_id"), b.column("key"), b.column("size"),
                               pa.array(packed, pa.binary())], ["doc_id", "key", "size", "packed"])


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for packed, size in zip(batch.column("packed"), batch.column("size").to_pylist()):
        yield pa.decompress(packed.as_py(), size, "zstd", asbytes=True) if size else b""


def _cut_runs(length: int):
    """The bytes of the runs listed beside each text; for runs of crowded
    anchors instead two hashes of each of their windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cut, windows = [], []
            for text, runs in zip(_texts(b), b.column("runs").to_pylist()):
                for r in runs:
                    n, own = r["windows"], (r["anchor"], r["content"], r["copies"])
                    data = text[r["start"]:r["start"] + n + length - 1]
                    if not r["crowded"]:
                        cut.append((*own, data))
                        continue
                    at, data = np.arange(n), np.frombuffer(data, np.uint8)
                    windows.append([*(np.full(n, x) for x in own), at,
                                    *(h.between(h.sums(data), at, at + length).view(np.int64)
                                      for h in (_hasher(0), _hasher(1)))])
            if cut:
                yield pa.record_batch([*(pa.array(c) for c in zip(*cut)),
                                       *[pa.nulls(len(cut), pa.int64())] * 3], names)
            if windows:
                columns = [pa.array(np.concatenate(c)) for c in zip(*windows)]
                yield pa.record_batch([*columns[:3], pa.nulls(len(columns[0]), pa.binary()),
                                       *columns[3:]], names)

    names = ["anchor", "content", "copies", "data", "at", "name", "name2"]
    return run


def _find_repeats(length: int):
    """Sort the suffixes of the runs around each anchor and report the windows
    that occur more than once, as ranges. Rows come sorted by anchor."""
    def whole_anchors(batches):
        rows, size = [], 0
        for b in batches:
            for r in zip(*(b.column(c).to_pylist() for c in ("anchor", "content", "copies", "data"))):
                if size > _BLOCK // 2 and r[0] != rows[-1][0]:
                    yield rows
                    rows, size = [], 0
                rows.append(r)
                size += len(r[3])
        if rows:
            yield rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_anchors(batches):
            anchors, contents, copies = (np.array([r[k] for r in rows], np.int64) for k in range(3))
            # No UTF-8 text holds the byte between runs, so no window of one
            # run equals a string that reaches into the next.
            data = np.frombuffer(b"".join(r[3] + b"\xff" for r in rows), np.uint8)
            sizes = np.array([len(r[3]) + 1 for r in rows])
            begins = np.cumsum(sizes) - sizes
            counts = sizes - length
            own = np.repeat(np.arange(len(rows)), counts)
            at = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
            again = repeated_windows(data, length)[begins[own] + at] | (copies[own] > 1)
            own, at = own[again], at[again]
            if not len(own):
                continue
            new = np.ones(len(own), bool)
            new[1:] = (np.diff(own) > 0) | (np.diff(at) > 1)
            first = np.flatnonzero(new)
            yield pa.record_batch([pa.array(x) for x in (
                anchors[own[first]], contents[own[first]], at[first],
                np.diff(np.append(first, len(own))))], ["anchor", "content", "offset", "windows"])
    return run


def _remove(length: int, spans_type: pa.DataType):
    """Cut the listed windows out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            kept, spans = [], []
            for text, found in zip(_texts(b), b.column("found")):
                own = []
                for r in sorted((r["start"], r["windows"]) for r in found.as_py() or ()):
                    begin, end = r[0], r[0] + r[1] + length - 1
                    if own and begin <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], end)
                    else:
                        own.append([begin, end])
                edges = [0, *(x for s in own for x in s), len(text)]
                kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": z} for a, z in own])
            yield pa.record_batch([b.column("doc_id"), pa.array(kept, pa.binary()),
                                   pa.array(spans, spans_type)], ["doc_id", "kept", "spans"])
    return run


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``kept`` (the bytes that stay, as
    binary, since a cut may fall inside a character) and ``spans`` (array of
    ``start`` and ``end`` of the removed runs, in bytes of the input).

    Null texts count as empty; texts shorter than ``length`` stay whole. A row
    delivered twice is a copy of itself like any other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.select("*", F.xxhash64("doc_id", "text").alias("key"))
    runs = docs.select("key", "text").mapInArrow(_find_runs(length), _ROWS)
    anchors, _ = materialize(
        runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"),
                                   F.max("content").alias("high"))
        .where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("differ"),
                                F.ceil(F.col("n") / SHARE).alias("shares")),
        "repeated_anchors")
    shared, _ = materialize(runs.join(anchors, "anchor"), "shared_runs")

    # Runs that differ: compare the windows of one copy of each.
    distinct, _ = materialize(
        shared.where("differ").groupBy("anchor", "content")
        .agg(F.min(F.struct("key", "start", "windows")).alias("at"), F.count(F.lit(1)).alias("copies")),
        "distinct_runs")
    crowds = (distinct.groupBy("anchor").count().where(F.col("count") > CROWD)
              .select("anchor", F.lit(True).alias("crowded")))
    listed = (distinct.join(crowds, "anchor", "left")
              .groupBy("at.key").agg(F.collect_list(F.struct(
                  "at.start", "at.windows", "anchor", "content", "copies",
                  F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("runs")))
    packed = docs.select("doc_id", "key", F.octet_length("text").alias("size"), "text").mapInArrow(
        _pack, "doc_id long, key long, size int, packed binary")
    # Rows with the same id and text are one here: copies counts them all.
    cut, _ = materialize(
        packed.join(listed, "key").dropDuplicates(["key"]).select("size", "packed", "runs")
        .mapInArrow(_cut_runs(length), "anchor long, content long, copies long, data binary, "
                                       "at long, name long, name2 long"), "runs_to_compare")
    ranges = "anchor long, content long, offset long, windows long"
    alone = (cut.where("data is not null").select("anchor", "content", "copies", "data")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_find_repeats(length), ranges))
    windows = cut.where("data is null")
    repeated = (windows.groupBy("name", "name2").agg(F.sum("copies").alias("n"))
                .where("n > 1").select("name", "name2"))
    crowded = (windows.join(repeated, ["name", "name2"])
               .select("anchor", "content", F.col("at").alias("offset"),
                       F.lit(1).cast("long").alias("windows")))

    # One row per run from here on, with the ranges of its repeated windows.
    within = (alone.unionByName(crowded).groupBy("anchor", "content")
              .agg(F.collect_list(F.struct("offset", "windows")).alias("ranges")))
    # Runs of a frequent anchor meet their ranges in several tasks.
    frequent = anchors.where("differ and shares > 1").select("anchor", "shares")
    within = (within.join(frequent, "anchor", "left")
              .select("anchor", "content", "ranges", F.explode(F.sequence(
                  F.lit(0).cast("long"), F.coalesce("shares", F.lit(1)) - 1)).alias("share")))
    partly = (shared.where("differ")
              .select("key", "anchor", "content", "start",
                      F.pmod(F.xxhash64("key", "start"), "shares").alias("share"))
              .join(within, ["anchor", "content", "share"])
              .select("key", F.transform("ranges", lambda r: F.struct(
                  (F.col("start") + r["offset"]).alias("start"), r["windows"].alias("windows")))
                  .alias("ranges")))
    entire = shared.where("not differ").select("key", F.array(F.struct("start", "windows")).alias("ranges"))
    found = (entire.unionByName(partly).groupBy("key")
             .agg(F.flatten(F.collect_list("ranges")).alias("found")))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return packed.join(found, "key", "left").select("doc_id", "size", "packed", "found").mapInArrow(
        _remove(length, spans), "doc_id long, kept binary, spans array<struct<start:long,end:long>>")
