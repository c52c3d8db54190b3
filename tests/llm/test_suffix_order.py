"""Induced suffix order against plain sorting of all suffixes."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tablegraph.llm.suffix_order import SuffixOrder, repeated_windows


def common(a, b):
    return len(os.path.commonprefix([a, b]))


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text("ab", max_size=80), st.text("abcé", max_size=60),
                 st.lists(st.sampled_from(["abab", "aaaa", "bca", "ca"]), max_size=20).map("".join)))
def test_order_and_shared_bytes(text):
    data = text.encode()
    length = 2 * len(data) + 8  # long enough to tell all suffixes apart
    got = list(SuffixOrder(np.frombuffer(data, np.uint8), length).descending())
    at = [int(x) for a, _ in got for x in a]
    shared = [int(x) for _, s in got for x in s]
    assert at == sorted(range(len(data)), key=lambda i: data[i:], reverse=True)
    assert shared == [common(data[a:], data[b:]) if k else 0
                      for k, (a, b) in enumerate(zip(at, [0, *at]))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", min_size=5, max_size=40), min_size=1, max_size=8), st.integers(2, 5))
def test_repeated_windows(texts, length):
    data = b"".join(t.encode() + b"\xff" for t in texts)
    windows = [data[i:i + length] for i in range(len(data) - length + 1)]
    again = repeated_windows(np.frombuffer(data, np.uint8), length)
    for i, w in enumerate(windows):
        if 0xff not in w:
            assert again[i] == (windows.count(w) > 1)
