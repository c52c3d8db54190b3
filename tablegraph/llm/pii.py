"""Find personal data, also where it is disguised.

Emails, IP addresses, card numbers and phone numbers are first found as
written. Then transducers rewrite disguises, one kind after the other:
look-alike letters, digits spelled as words, "at" and "dot" in place of their
signs. They remember for each rewritten piece where it came from. What the
same rules find in the rewritten text, and did not find before, is mapped back
to the characters of the original.

Texts are independent: one pass, no shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, place in KINDS, end (exclusive), in code points

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Letters of other scripts that look like a Latin one.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdhqwABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX"))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?a:" + "|".join(DIGIT_WORDS) + ")"  # without case, but only of A-Z
_SPELLED = re.compile(rf"\b{_DIGIT}\b", re.I)
_AT = r"\s*[(\[{<]\s*at\s*[)\]}>]\s*"
_DOT = r"\s*[(\[{<]\s*dot\s*[)\]}>]\s*|\s+dot\s+"
_PLAIN_LETTERS = str.maketrans(LOOK_ALIKES | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)})
# Spelled digits in a row, and a spelled plus before digits of either kind.
_DIGITS = re.compile(rf"\b(?:plus[\s-]+)?{_DIGIT}(?:[\s-]+{_DIGIT})*\b"
                     r"|\bplus[\s-]+(?=[0-9])", re.I)
# The signs of an address whose parts stand around them. A bare "at" is an
# ordinary word ("met at example.com") unless a disguised dot follows.
_SIGNS = re.compile(
    rf"(?P<at>(?<=[A-Za-z0-9_%+-])(?:{_AT}(?=[A-Za-z0-9-]+(?:{_DOT}|\.)[A-Za-z0-9-])"
    rf"|\s+at\s+(?=[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*(?:{_DOT})[A-Za-z0-9-])))"
    rf"|(?P<dot>(?<=[A-Za-z0-9-])(?:{_DOT})(?=[A-Za-z0-9-]))", re.I)
_SIGN_HINT = re.compile(r"[(\[{<]\s*(?:at|dot)\b|\sat\s|\sdot\s", re.I)


def _luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost emails. Each holds one ``@``, so only the text around those
    signs is looked at."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text[start - 1]):
            start -= 1
        found = _EMAIL.match(text, start) if start < at else None
        if found:
            free = found.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def find_plain(text: str) -> list[Span]:
    """Personal data as written. Matches of one kind do not overlap; those
    that fail their check are dropped."""
    spans = [(a, 0, z) for a, z in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _digits(m: re.Match) -> str:
    return "+" * m[0].lower().startswith("plus") \
        + "".join(DIGIT_WORDS[w.lower()] for w in _SPELLED.findall(m[0]))


def _sign(m: re.Match) -> str:
    return "@" if m.lastgroup == "at" else "."


class _Rewritten:
    """A text with all matches of a pattern rewritten, which knows where each
    place of it was before."""

    def __init__(self, text: str, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        out, size, last = [], 0, 0
        self.pieces: list[tuple[int, int, int, int]] = []  # start and end here, and before
        for m in pattern.finditer(text):
            piece = new(m)
            out += [text[last:m.start()], piece]
            size += m.start() - last
            self.pieces.append((size, size + len(piece), m.start(), m.end()))
            size, last = size + len(piece), m.end()
        self.text = "".join([*out, text[last:]])
        self.begins = [p[0] for p in self.pieces]

    def origin(self, at: int, end: bool) -> int:
        k = bisect_right(self.begins, at - end) - 1
        if k < 0:
            return at
        _, new_end, old, old_end = self.pieces[k]
        if at - end < new_end:  # inside a rewritten piece: all of it
            return old_end if end else old
        return old_end + at - new_end


def _touched(spans: list[Span], start: int, end: int) -> slice:
    """Which of ``spans``, sorted and apart from each other, overlap a stretch."""
    first = bisect_right(spans, start, key=itemgetter(2))
    return slice(first, max(first, bisect_left(spans, end, key=itemgetter(0))))


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only once disguises are rewritten, as spans of
    the original text that touch no plain span of the same kind.

    Each rewriting reads what the one before has left, so disguises may be
    combined. Numbers count as first found, since a later rewriting may add a
    word beside them; of emails that overlap, the one found last is whole."""
    found: list[list[Span]] = [[] for _ in KINDS]
    known = [[s for s in plain if s[1] == kind] for kind in range(len(KINDS))]
    clear, steps = text, []

    def look() -> None:
        for start, kind, end in find_plain(clear):
            a, z = start, end
            for step in reversed(steps):
                a, z = step.origin(a, False), step.origin(z, True)
            if text[a:z] == clear[start:end] or known[kind][_touched(known[kind], a, z)]:
                continue  # nothing in it was disguised, or known
            same = _touched(found[kind], a, z)
            if kind == 0 or not found[kind][same]:
                found[kind][same] = [(a, kind, z)]

    if not text.isascii():
        clear = text.translate(_PLAIN_LETTERS)
        if clear != text:
            look()
    for hint, pattern, new in ((_DIGITS, _DIGITS, _digits), (_SIGN_HINT, _SIGNS, _sign)):
        if hint.search(clear):
            step = _Rewritten(clear, pattern, new)
            if step.pieces:
                clear = step.text
                steps.append(step)
                look()
    return sorted(chain(*found))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, an array of (``kind``,
    ``start``, ``end``, ``disguised``) by start. Offsets are code points of
    the text, the end is exclusive. Null and empty texts have no spans."""
    span = "struct<kind:string,start:long,end:long,disguised:boolean>"
    kinds = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                       ("disguised", pa.bool_())])

    def spans(text: str) -> list[dict]:
        plain = find_plain(text)
        both = [(*s, False) for s in plain] + [(*s, True) for s in find_disguised(text, plain)]
        return [{"kind": KINDS[k], "start": a, "end": z, "disguised": d}
                for a, k, z, d in sorted(both)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [spans(t.as_py() or "") for t in b.column("text")]
            yield pa.record_batch([b.column("doc_id"), pa.array(found, pa.list_(kinds))],
                                  ["doc_id", "spans"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(run, f"doc_id long, spans array<{span}>"))
