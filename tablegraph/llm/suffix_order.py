"""Sort the suffixes of a text by induction and find repeated windows.

A suffix is late if it is smaller than the one a byte further on, else early. The
late ones that follow an early one are seeds. Once these are in order, two
scans put all others in place, since a suffix follows the order of the one a
byte further on. The seeds themselves are ordered by the same two scans, which
sort the strings between seeds; the text is then a shorter sequence of names of
such strings, and that is ranked by doubling.

The scans keep suffixes in queues, one for each first byte. Every suffix
carries how many bytes it shares with the one before it, and passes that on.
All steps work on whole arrays. Bytes are compared, not hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_CHUNK = 1 << 16  # suffixes scanned at once
_LEVELS = np.frexp(np.arange(_CHUNK + 1))[1] - 1  # log2, rounded down


def _range_least(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values`` from each ``start`` to its ``end``, inclusive."""
    if not len(start):
        return values[:0]
    level = _LEVELS[end - start + 1]
    table = np.empty((level.max() + 1, len(values)), values.dtype)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        table[k] = table[k - 1]
        np.minimum(table[k - 1, :-half], table[k - 1, half:], out=table[k, :-half])
    return np.minimum(table[level, start], table[level, end + 1 - (1 << level)])


class _Queues:
    """Suffixes to come, by first byte, each with what it shares with the one
    queued before it."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, grow: int, most: int):
        self.text, self.wanted, self.grow, self.most = text, wanted, grow, most
        self.waiting: list[list] = [[] for _ in range(256)]
        # Least value scanned since the last suffix of each queue was put in.
        self.since = np.zeros(256, np.uint16)

    def take(self, first: int) -> tuple[np.ndarray, np.ndarray]:
        parts, self.waiting[first] = self.waiting[first], []
        return tuple(np.concatenate(p) for p in zip(*parts))

    def scan(self, at: np.ndarray, shared: np.ndarray) -> None:
        """Queue the wanted suffixes that start a byte before those at ``at``."""
        for k in range(0, len(at), _CHUNK):
            self._scan(at[k:k + _CHUNK], shared[k:k + _CHUNK])

    def _scan(self, at: np.ndarray, shared: np.ndarray) -> None:
        before = at - 1
        k = np.flatnonzero(self.wanted[before])
        since, least = self.since, np.minimum.accumulate(shared)
        self.since = np.minimum(since, least[-1])
        if not len(k):
            return
        first = self.text[before[k]]
        order = np.argsort(first, kind="stable")
        k, first = k[order], first[order]
        before = before[k]
        new = np.ones(len(k), bool)
        new[1:] = first[1:] != first[:-1]
        heads, rest = np.flatnonzero(new), np.flatnonzero(~new)
        value = np.empty(len(k), np.uint16)
        value[heads] = np.minimum(since[first[heads]], least[k[heads]])
        value[rest] = _range_least(shared, k[rest - 1] + 1, k[rest])
        value = np.minimum(value + np.uint16(self.grow), np.uint16(self.most))
        ends = np.append(heads[1:], len(k))
        after = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.uint16(self.most))
        self.since[first[heads]] = after[k[ends - 1] + 1]
        for a, z, byte in zip(heads.tolist(), ends.tolist(), first[heads].tolist()):
            self.waiting[byte].append((before[a:z], value[a:z]))


class SuffixOrder:
    """The suffixes of ``text`` (uint8), in order of their first ``length``
    bytes."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length = text, length
        size = len(text)
        padded = np.concatenate([text, np.zeros(length + 16, np.uint8)])
        self.words = np.ndarray(size + length + 8, "<u8", padded, strides=(1,))
        turns = np.flatnonzero(text[1:] != text[:-1])
        # One more entry stands for the place before the text.
        self.late, self.early = np.zeros(size + 1, bool), np.ones(size + 1, bool)
        if len(turns):
            self.late[:turns[-1] + 1] = np.repeat(text[turns] < text[turns + 1],
                                                  np.diff(turns, prepend=-1))
        self.early[:] = ~self.late
        self.early[-1] = False
        self.seeds = (np.flatnonzero(self.late[1:size] & self.early[:size - 1]) + 1).astype(np.int32)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes suffixes have in common, up to ``length``."""
        out, live = np.full(len(a), self.length, np.uint16), np.arange(len(a))
        for done in range(0, self.length, 8):
            x = self.words[a + done] ^ self.words[b + done]
            differ = x != 0
            low = x[differ] & (~x[differ] + np.uint64(1))
            out[live[differ]] = done + np.log2(low.astype(np.float64)).astype(np.int64) // 8
            a, b, live = a[~differ], b[~differ], live[~differ]
            if not len(live):
                break
        return np.minimum(out, np.uint16(self.length))

    def _induce(self, seeds: np.ndarray, shared: np.ndarray,
                grow: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes from the greatest to the least, given the seeds in
        order; each with what it shares with the one before."""
        text, most = self.text, self.length if grow else 1

        def seam(a: int, b: int) -> int:
            return self.shared(np.array([a]), np.array([b]))[0] if grow else 0

        queues = _Queues(text, self.early, grow, most)
        last = len(text) - 1
        queues.waiting[text[last]].append((np.array([last], np.int32), np.zeros(1, np.uint16)))
        bounds = np.searchsorted(text[seeds], np.arange(257))
        early = []
        for byte in range(256):
            found = []
            while queues.waiting[byte]:
                at, value = queues.take(byte)
                if not found:
                    value[0] = 0
                queues.scan(at, value)
                found.append((at, value))
            early.append(found)
            a, z = bounds[byte:byte + 2]
            if a < z:
                value = shared[a:z].copy()
                value[0] = seam(found[-1][0][-1], seeds[a]) if found else 0
                queues.scan(seeds[a:z], value)

        queues = _Queues(text, self.late, grow, most)
        for byte in reversed(range(256)):
            last = None
            while queues.waiting[byte]:
                at, value = queues.take(byte)
                if last is None:
                    value[0] = 0
                queues.scan(at, value)
                yield at, value
                last = at[-1]
            if early[byte]:
                at, value = (np.concatenate(p)[::-1] for p in zip(*early[byte]))
                value = np.append(np.uint16(0 if last is None else seam(at[0], last)), value[:-1])
                queues.scan(at, value)
                yield at, value

    def _ordered_seeds(self) -> np.ndarray:
        """The seeds in order of the suffixes they start."""
        seeds = self.seeds
        seed = np.zeros(len(self.text), bool)
        seed[seeds] = True
        names, count = np.zeros(len(self.text), np.int64), 0
        by_byte = seeds[np.argsort(self.text[seeds], kind="stable")]
        for at, same in self._induce(by_byte, np.ones(len(seeds), np.uint16), 0):
            number = count + np.cumsum(same == 0)
            count = number[-1]
            chosen = seed[at]
            names[at[chosen]] = number[chosen]
        rank = count + 1 - names[seeds]
        known = 1  # strings between seeds, each of two bytes or more, in a rank
        while 2 * known < self.length:
            follow = np.zeros(len(rank), np.int64)
            follow[:-known] = rank[known:]
            kinds, rank = np.unique(rank << 32 | follow, return_inverse=True)
            rank += 1
            known *= 2
            if len(kinds) == len(rank):
                break
        return seeds[np.argsort(rank, kind="stable")]

    def descending(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Arrays of suffix starts, from the greatest suffix to the least, and
        of the bytes each shares with the one before it."""
        if not len(self.text):
            return
        seeds = self._ordered_seeds() if len(self.seeds) else self.seeds
        shared = np.append(np.uint16(0), self.shared(seeds[:-1], seeds[1:]))
        yield from self._induce(seeds, shared, 1)


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For each place in ``text``, whether the ``length`` bytes from there also
    start elsewhere. Places nearer than that to the end mean nothing."""
    again, last = np.zeros(len(text), bool), 0
    for at, shared in SuffixOrder(text, length).descending():
        same = shared >= length
        again[at[same]] = True
        again[np.append(last, at[:-1])[same]] = True
        last = at[-1]
    return again
