"""Toxicity scores by weak supervision.

Many weak voters each look for one sign: a word, or words that begin with one
stem. Signs are found in a bounded sample of labelled texts by how much more
often toxic texts use them. A generative label model then estimates, without
looking at the labels again, how accurate each voter is and which voters only
repeat each other, and turns the votes on the sample into posterior labels.
A linear classifier trained on those posteriors scores every text.

The labelled sample is the only part with a bound (``max_rows``); scoring is
one pass over all documents with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegraph.session import materialize

WORD = re.compile(r"[^\W\d_]+")
STEMS = (4, 5, 7)  # letters
MAX_ROWS = 20_000
MAX_VOTERS = 96
MIN_TEXTS = 4  # toxic texts that must show a sign
MIN_GAIN = 18.0  # log-likelihood a sign must add over all its toxic texts
SIGNS_HELD = 50_000  # counted at once by a worker
VOTE = 0.06  # strength at which a sign counts as a vote


def signs(word: str) -> list[str]:
    """The signs a word can give: its stems, and the whole word (``word$``)."""
    return [word[:n] for n in STEMS if len(word) >= n] + [word + "$"]


@dataclass(frozen=True)
class ToxicityModel:
    """Voters and the weights of the linear classifier over them."""

    voters: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Features:
    """How strongly a text shows each sign: its words that do, over the root
    of its length, so that long texts need more of them."""

    def __init__(self, voters: tuple[str, ...]):
        self.at = {v: i for i, v in enumerate(voters)}
        self.width = len(voters)
        self.known: dict[str, tuple[int, ...]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = WORD.findall((text or "").lower())
        hits = np.zeros(self.width)
        if len(self.known) > 200_000:
            self.known.clear()
        for word, n in Counter(words).items():
            found = self.known.get(word)
            if found is None:
                found = self.known[word] = tuple(self.at[s] for s in signs(word) if s in self.at)
            for i in found:
                hits[i] += n
        return hits / np.sqrt(len(words) + 20)


COUNTS = ("clean_texts", "toxic_texts", "clean_words", "toxic_words")


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts and words that show each sign, summed over some texts at a time,
    so that a worker never holds more than about ``SIGNS_HELD`` signs."""
    def flush() -> pa.RecordBatch:
        names = list(words[0].keys() | words[1].keys())
        return pa.record_batch([pa.array(names, pa.string()),
                                *[pa.array([c[s] for s in names], pa.int64())
                                  for c in (*texts, *words)]],
                               ["sign", *COUNTS])

    texts, words = (Counter(), Counter()), (Counter(), Counter())
    for b in batches:
        for text, toxic in zip(b.column("text"), b.column("toxic").to_pylist()):
            own: Counter = Counter()
            for word, n in Counter(WORD.findall((text.as_py() or "").lower())).items():
                for s in signs(word):
                    own[s] += n
            texts[toxic].update(own.keys())
            words[toxic].update(own)
            if len(words[0]) + len(words[1]) > SIGNS_HELD:
                yield flush()
                texts, words = (Counter(), Counter()), (Counter(), Counter())
    yield flush()


def _find_voters(sample: DataFrame) -> tuple[str, ...]:
    """The signs that tell most, none of them a special case of another. A
    sign must be commoner in toxic texts both by texts and by words, and by
    more than chance would give one among so many."""
    counts, n = materialize(
        sample.mapInArrow(_count_signs, "sign string, " + ", ".join(f"{c} long" for c in COUNTS))
        .groupBy("sign").agg(*[F.sum(c).alias(c) for c in COUNTS]),
        "signs", [F.sum(c).alias(c) for c in COUNTS])
    size = sample.agg(F.sum("toxic").alias("toxic"),
                      F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not size.toxic or not size.clean or not n["toxic_words"] or not n["clean_words"]:
        return ()

    def lift(toxic: str, clean: str, of_toxic: int, of_clean: int):
        return (F.log((F.col(toxic) + 0.5) / (of_toxic + 1))
                - F.log((F.col(clean) + 0.5) / (of_clean + 1)))

    best = (counts.where(F.col("toxic_texts") >= MIN_TEXTS)
            .withColumn("lift", F.least(
                lift("toxic_texts", "clean_texts", size.toxic, size.clean),
                lift("toxic_words", "clean_words", n["toxic_words"], n["clean_words"])))
            .withColumn("gain", F.col("toxic_texts") * F.col("lift"))
            .where((F.col("lift") > 1.2) & (F.col("gain") > MIN_GAIN))
            .orderBy(F.desc("gain"), "sign").limit(20 * MAX_VOTERS).collect())
    chosen: list[str] = []
    for r in best:
        stem = r.sign.rstrip("$")
        if len(chosen) < MAX_VOTERS and not any(
                stem.startswith(c.rstrip("$")) or c.startswith(stem) for c in chosen):
            chosen.append(r.sign)
    return tuple(chosen)


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Probability of label 1 per row, from binary ``votes`` (rows x voters).

    A latent-class model fitted by expectation maximisation. A voter abstains
    or votes for label 1; its accuracy is how much likelier it votes on toxic
    texts than on clean ones. One more voter never abstains: it speaks for
    label 0 where all others are silent, and for label 1 elsewhere. Voters that vote together more than the labels explain
    are correlated; each vote is weighted by one over the number of voters
    it effectively repeats. ``start`` is the first guess of the labels.
    """
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0]).astype(float)
    p = start.astype(float)
    for _ in range(rounds):
        fires = [(votes.T @ q + 0.1) / (q.sum() + 1) for q in (1 - p, p)]
        rest = votes - np.outer(1 - p, fires[0]) - np.outer(p, fires[1])
        scale = np.sqrt((rest ** 2).sum(0)) + 1e-9
        related = np.clip((rest.T @ rest) / np.outer(scale, scale), 0, 1)
        related[related < 0.1] = 0
        np.fill_diagonal(related, 1)
        accuracy = np.log(fires[1] / fires[0])
        accuracy[:-1] = accuracy[:-1].clip(0)  # a sign never speaks for a clean text
        prior = np.clip(p.mean(), 1e-3, 0.5)
        z = np.log(prior / (1 - prior)) + votes @ (accuracy / related.sum(0)) \
            + (1 - votes[:, -1]) * np.log((1 - fires[1][-1]) / (1 - fires[0][-1]))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    return p


def _fit_linear(x: np.ndarray, p: np.ndarray, ridge: float = 0.01) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps."""
    x1 = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x1.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(30):
        q = 1 / (1 + np.exp(-np.clip(x1 @ w, -30, 30)))
        step = np.linalg.solve((x1.T * (q * (1 - q))) @ x1 + np.diag(penalty + 1e-6),
                               x1.T @ (p - q) - penalty * w)
        w += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    At most ``max_rows`` labels are used, chosen by a hash of the id, so they
    are few enough to broadcast. Without labels of both kinds the model has
    no voters and scores every text 0.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null")
              .select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    texts = docs.select(F.col("doc_id").alias("_doc"), F.col("text").cast("string").alias("text"))
    sample, _ = materialize(texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
                            .select("text", "toxic"), "labelled_texts")
    voters = _find_voters(sample)
    if not voters:
        return ToxicityModel((), np.zeros(0), -30.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Features(voters)
        for b in batches:
            rows = [of(t.as_py()).astype("<f4").tobytes() for t in b.column("text")]
            yield pa.record_batch([pa.array(rows, pa.binary())], ["x"])

    rows = sample.mapInArrow(features, "x binary").collect()
    x = np.stack([np.frombuffer(r.x, "<f4") for r in rows]).astype(float)
    posterior = label_posteriors(x >= VOTE, x.max(1) >= VOTE)
    return ToxicityModel(voters, *_fit_linear(x, posterior))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) per row of ``docs``. Null and empty
    texts show no sign and get the score of such texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Features(model.voters)
        for b in batches:
            scores = [float(model.score(of(t.as_py()))) for t in b.column("text")]
            yield pa.record_batch([b.column("doc_id"), pa.array(scores, pa.float64())],
                                  ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.col("text").cast("string").alias("text"))
            .mapInArrow(run, "doc_id long, score double"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    model = fit_toxicity(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = _Features(model.voters)
        for b in batches:
            texts = b.column("text")
            yield b.filter(pa.array([bool(model.score(of(t.as_py())) < threshold) for t in texts],
                                    pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
