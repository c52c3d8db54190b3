"""Packing: exact round trip of the token ids, gapless sequences, few of them."""

import os

import numpy as np
from tokenizers import Tokenizer

from tablegraph.llm import packing


def test_ids_come_back_and_sequences_are_gapless(spark, monkeypatch):
    monkeypatch.setattr(packing, "POOL", 64)
    rng = np.random.default_rng(3)
    # Invented words; some texts carry white space that must not be lost.
    texts = [" ".join(f"wö{x}," for x in rng.integers(0, 900, n)) for n in rng.integers(1, 60, 150)]
    texts += [None, "", "  two  blanks \n\n", "a\nb\r\n c", "x  y", "it's <|endoftext|> 's", "a<|endoftext|><|endoftext|>b c", "same",
              "same", "tail\n", "\nhead", "a b c", "word " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "again")],
                                 "doc_id long, text string").selectExpr("*", "9 as piece", "9 as ids")
    rows = packing.pack_documents(docs, length=128).collect()

    tok = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = [tok.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for i, ids in list(enumerate(want))[1:]:
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in np.frombuffer(r.ids, "<u4")] == ids
        assert [r.piece for r in own] == list(range(len(own)))
        assert all(r.length == 128 for r in own[1:])
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]

    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128
    assert len(sequences) <= 1.1 * sum(r.length for r in rows) / 128 + 1


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 100, 300)
    best = packing.evolve(lengths, 100, [1], [])
    assert len(best) == 300 and np.bincount(best, lengths).max() <= 100
    child = packing._cross(best, packing.evolve(lengths, 100, [2], []), lengths, 100, rng)
    assert np.bincount(child, lengths).max() <= 100 and np.bincount(child).min() > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0


def test_words_are_remembered_without_their_marks():
    words = packing.WordIds(packing.read_tokenizer())
    odd = ["one two two!?\ntwo... two", "one two\t two", "one don't two's", "one\t two",
           "a  b", "", "\n"]
    for text in odd:
        assert words.encode(text) == words._encode(text)
    assert {"two", "\ntwo", "don't", "two's"} == set(words)
