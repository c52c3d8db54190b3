"""Near-duplicate documents by SimHash fingerprints.

Each text becomes a 64-bit fingerprint of its word shingles; documents whose
fingerprints differ in at most ``radius`` bits are linked, and linked
documents form groups. The comparison is exact: no link is missed.

Equal fingerprints are one point, however many documents share them. Points
are laid out in tiles by the population counts of their four 16-bit blocks.
Two fingerprints within the radius have population counts that differ by at
most the radius in sum, so each tile is compared with itself and its near
tiles only; all other tile pairs are skipped. Inside a tile, numpy compares
blocks by exclusive-or and bit counts. Crowded tiles are cut into a grid of
cells of bounded size, so a large group of near copies is spread over tasks.
A cell reports a spanning star of the points it connects, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablegraph.llm.texts import keyed_rows, text_bytes, without
from tablegraph.operators.graph_analysis import component_labels
from tablegraph.session import materialize

SEED = 42
BLOCKS = 4
SIDE = 64 // BLOCKS + 1  # possible population counts of one block
CELL_POINTS = 1024  # points of one tile, and of its neighbours, in one cell: at least
MOST_CELL_POINTS = 1 << 18  # and at most, however many points there are
_STEP = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of UTF-8 bytes: A-Z lower-cased, words between ASCII blanks,
    ``shingle`` words joined by a space and hashed with XXH64. A bit is set
    if it is set in over half of the hashes. Texts of fewer words count as one
    shingle; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) \
        if len(words) >= shingle else iter([b" ".join(words)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _STEP):
        bits = np.unpackbits(hashes[i:i + _STEP].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` per row of ``docs``; ``fp`` is the fingerprint as a
    signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.fromiter((fingerprint(t, shingle) for t in text_bytes(b)), np.uint64,
                              b.num_rows)
            yield pa.record_batch([b.column("doc_id"), pa.array(fps.view(np.int64))],
                                  ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, StructType([rows.schema["doc_id"], StructField("fp", LongType())]))


def _tile_coords(fps: np.ndarray) -> np.ndarray:
    """Population count of each 16-bit block, one row per fingerprint."""
    return np.bitwise_count(fps.view(np.uint16).reshape(-1, BLOCKS)).astype(np.int64)


def _tile_ids(coords: np.ndarray) -> np.ndarray:
    return coords @ SIDE ** np.arange(BLOCKS)


def _near_tiles(radius: int) -> np.ndarray:
    """Steps to the tiles a tile is compared with: itself, and one of each
    pair of opposite steps whose length is within the radius."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=BLOCKS)
             if sum(map(abs, s)) <= radius and s >= (0,) * BLOCKS]
    return np.array(steps)


def _cell_rows(steps: np.ndarray, homes: np.ndarray,
               guests: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]],
                                               Iterator[pa.RecordBatch]]:
    """Send every point to the cells where it is compared.

    A tile's own points (homes) are dealt over the rows of its grid, the
    points visiting from near tiles (guests) over its columns; each goes to
    every cell of its row or column, so every pair meets in one cell.
    ``homes`` and ``guests`` are the grid's sides per tile."""
    def deal(tile, fps, side, across, home):
        # (cell, home, fp): own line by hash, repeated along the other side
        lines = (fps * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        lines %= side[tile]
        n = across[tile]
        at = np.repeat(np.arange(len(fps)), n)
        other = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        row, col = (lines[at], other) if home else (other, lines[at])
        cell = (tile[at] << 40) | (row << 20) | col
        return pa.record_batch([pa.array(cell), pa.array(np.full(len(at), home)),
                                pa.array(fps[at].view(np.int64))], ["cell", "home", "fp"])

    def run(batches):
        for b in batches:
            for i in range(0, b.num_rows, 4096):
                fps = b.column("fp").slice(i, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
                coords = _tile_coords(fps)
                yield deal(_tile_ids(coords), fps, homes, guests, True)
                for step in steps:
                    to = coords + step
                    ok = ((to >= 0) & (to < SIDE)).all(1)
                    ok[ok] = homes[_tile_ids(to[ok])] > 0  # nothing lives there: nothing to compare
                    if ok.any():
                        yield deal(_tile_ids(to[ok]), fps[ok], guests, homes, False)
    return run


def _connect(homes: np.ndarray, guests: np.ndarray, radius: int) -> np.ndarray:
    """Links between the points of one cell, as a star per connected set."""
    points, at = np.unique(np.concatenate([homes, guests]), return_inverse=True)
    home_at, guest_at = at[:len(homes)], at[len(homes):]
    root = np.arange(len(points))
    step = max(1, (1 << 20) // max(1, len(homes)))
    for i in range(0, len(guests), step):
        near = np.bitwise_count(guests[i:i + step, None] ^ homes[None, :]) <= radius
        g, h = np.nonzero(near)
        a, b = guest_at[i + g], home_at[h]
        a, b = a[a != b], b[a != b]
        while len(a):
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root[root] != root).any():
                root = root[root]
            open_ = root[a] != root[b]
            a, b = a[open_], b[open_]
    linked = root != np.arange(len(points))
    return np.stack([points[linked], points[root[linked]]]).view(np.int64)


def _compare_cells(radius: int):
    """Compare the cells of a partition, whose rows come sorted by cell."""
    def run(batches):
        rest: list[np.ndarray] = []  # rows of the cell still being read
        for b in batches:
            rows = np.stack([b.column("cell").to_numpy(), b.column("fp").to_numpy(),
                             b.column("home").to_numpy(zero_copy_only=False).astype(np.int64)])
            if rest and rows.shape[1] and rest[0][0, 0] == rows[0, -1]:
                rest.append(rows)
                continue
            rows = np.concatenate([*rest, rows], 1)
            if not rows.shape[1]:
                continue
            last = np.searchsorted(rows[0], rows[0, -1])
            yield from compare(rows[:, :last])
            rest = [rows[:, last:]]
        if rest:
            yield from compare(np.concatenate(rest, 1))

    def compare(rows):
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        found = []
        for i, j in zip(starts, [*starts[1:], rows.shape[1]]):
            fps, home = rows[1, i:j].view(np.uint64), rows[2, i:j] == 1
            if home.any() and (fps != fps[0]).any():
                found.append(_connect(fps[home], fps[~home], radius))
        if found:
            a, b = np.concatenate(found, 1)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["src", "dst"])
    return run


def near_fingerprints(points: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(src, dst)`` that connect the distinct fingerprints ``fp`` of
    ``points`` exactly as all pairs within ``radius`` bits would."""
    # One count per tile: at most SIDE ** BLOCKS = 83,521 rows at any size.
    tile = sum(F.bit_count(F.shiftrightunsigned("fp", 64 // BLOCKS * i)
                           .bitwiseAND(F.lit((1 << 64 // BLOCKS) - 1))) * SIDE ** i
               for i in range(BLOCKS))
    crowd = np.zeros((SIDE,) * BLOCKS, np.int64)
    for t, n in points.groupBy(tile.alias("tile")).count().collect():
        crowd[tuple(t // SIDE ** i % SIDE for i in range(BLOCKS))] = n
    steps = _near_tiles(radius)
    padded, guests = np.pad(crowd, radius), np.zeros_like(crowd)
    for s in steps:
        guests += padded[tuple(slice(radius - d, radius - d + SIDE) for d in s)]
    # Cells grow with the table, or else each point would be copied to ever more of them.
    cell = min(MOST_CELL_POINTS, max(CELL_POINTS, int(crowd.sum()) >> 10))
    sides = [-(-x.reshape(-1, order="F") // cell) for x in (crowd, guests)]
    return (points.select("fp").mapInArrow(_cell_rows(steps, *sides),
                                           "cell long, home boolean, fp long")
            .repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare_cells(radius), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the least id among the documents reachable
    over links of at most ``radius`` differing bits.

    A null text counts as empty; empty texts have fingerprint 0 and link like
    any other. Repeated rows give repeated rows. Null ids never name a
    component, unless all ids of a group are null.
    """
    prints, _ = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    points, _ = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "points")
    labels = component_labels(near_fingerprints(points, radius))
    joined = points.join(labels.withColumnRenamed("vid", "fp"), "fp", "left") \
        .select("fp", "least", F.coalesce("comp", "fp").alias("comp"))
    heads = joined.groupBy("comp").agg(F.min("least").alias("component_id"))
    groups, _ = materialize(joined.join(heads, "comp").select("fp", "component_id"), "groups")
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the least
    ``doc_id``. Rows with a null id stay only in groups without any other."""
    keyed = keyed_rows(docs, F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"))
    found = near_duplicates(keyed, shingle, radius, keyed.columns[-1])
    return without(keyed, found.where("doc_id <> component_id"))
