"""Toxic documents and the sentences that make them so, learned from document labels alone.

Every sentence has a probability of being toxic, a logistic function of its
words. A document is toxic if any of its sentences is (noisy-or), so labels of
whole documents are enough to train the sentence model.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from social_lake.llm.texts import with_text_columns

TOKENS = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"[.!?\n]")
KNOWN_WORDS = 150_000
#: Word beginnings that count as features beside the whole word.
STEMS = (4, 5)


def features(word: str) -> list[str]:
    """The whole word and its beginnings, which also recognise inflected and compound forms."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


@dataclass(frozen=True)
class SentenceModel:
    """Weights of known words and the bias of a sentence."""

    weights: dict[str, float]
    bias: float

    def sentences(self, text: str, known: dict[str, float]) -> np.ndarray:
        """The probability of every sentence; a text without words has none.

        ``known`` remembers the summed weights of words between calls.
        """
        if len(known) > KNOWN_WORDS:
            known.clear()
        weight, sums = self.weights.get, []
        for sentence in SENTENCE_END.split(text.lower()):
            words = set(TOKENS.findall(sentence))
            for word in words:
                if word not in known:
                    known[word] = sum(weight(f, 0.0) for f in features(word))
            if words:
                sums.append(sum(map(known.__getitem__, words)))
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -30, 30)))


def noisy_or(probabilities: np.ndarray) -> float:
    return float(-np.expm1(np.log1p(-np.minimum(probabilities, 1 - 1e-12)).sum()))


def training_sample(labelled: DataFrame, max_rows: int, max_chars: int) -> list[tuple[str, int]]:
    """At most ``max_rows`` labelled texts of at most ``max_chars`` characters, the same ones on every run."""
    rows = labelled.where((F.length("text") <= max_chars) & F.col("label").isNotNull())
    return [(r.text, r.label) for r in rows.orderBy(F.xxhash64("text"), "label").limit(max_rows).collect()]


def fit(sample: list[tuple[str, int]], min_texts: int = 4, least_excess: float = 2.0, rounds: int = 300,
        rate: float = 0.1, prior: float = 0.3) -> SentenceModel:
    """Maximise the likelihood of document labels under noisy-or, by full-batch Adam steps.

    Features count if they occur in ``min_texts`` texts and are more frequent
    in toxic ones than their share by ``least_excess`` standard deviations;
    ``prior`` pulls weights towards 0. Without labels of both kinds nothing
    can be learned, and every sentence scores near 0.
    """
    labels = np.array([y for _, y in sample], float)
    if len(set(labels)) < 2:
        return SentenceModel({}, -5.0)
    # Words are numbered at once, so that the sample is held as integers.
    number: dict[str, int] = {}
    doc_of, sizes, word_of = array("i"), array("i"), array("i")
    texts_with, toxic_with = Counter(), Counter()
    for doc, (text, label) in enumerate(sample):
        start = len(word_of)
        for sentence in SENTENCE_END.split(text.lower()):
            if words := set(TOKENS.findall(sentence)):
                doc_of.append(doc)
                sizes.append(len(words))
                word_of.extend(number.setdefault(w, len(number)) for w in words)
        present = set(word_of[start:])
        texts_with.update(present)
        if label:
            toxic_with.update(present)
    share = labels.mean()
    # A text may hold several words of one stem; it then counts once for each, in both sums alike.
    with_feature, toxic_feature = Counter(), Counter()
    for word, i in number.items():
        for f in features(word):
            with_feature[f] += texts_with[i]
            toxic_feature[f] += toxic_with[i]
    telling = sorted(f for f, n in with_feature.items()
                     if n >= min_texts and toxic_feature[f] - n * share >= least_excess * (n * share * (1 - share)) ** 0.5)
    index = {f: i for i, f in enumerate(telling)}
    del with_feature, toxic_feature, texts_with, toxic_with
    own = [[index[f] for f in features(w) if f in index] for w in number]
    many = np.array([len(o) for o in own], int)
    first = np.cumsum(many) - many
    flat = np.array([i for o in own for i in o], int)
    doc_of, word_of = np.array(doc_of), np.array(word_of)
    count = len(doc_of)
    kept = many[word_of]
    sentence_of = np.repeat(np.repeat(np.arange(count), np.array(sizes)), kept)
    words = flat[np.repeat(first[word_of] - np.cumsum(kept) + kept, kept) + np.arange(kept.sum())]
    weights = np.zeros(len(index) + 1)
    weights[-1] = -4.0
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    balance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    for step in range(1, rounds + 1):
        z = np.clip(np.bincount(sentence_of, weights[words], count) + weights[-1], -30, 30)
        s = np.minimum(1 / (1 + np.exp(-z)), 1 - 1e-9)
        p = np.clip(-np.expm1(np.bincount(doc_of, np.log1p(-s), len(labels))), 1e-9, 1)
        blame = (balance * (p - labels) / p)[doc_of] * s
        slope = np.append(np.bincount(words, blame[sentence_of], len(index)), blame.sum())
        slope[:-1] += prior / len(labels) * weights[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return SentenceModel({f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 1e-3}, float(weights[-1]))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_chars: int = 50_000) -> SentenceModel:
    """Fit the sentence model on a bounded sample of labelled documents.

    ``docs`` has (doc_id, text) and ``labels`` (doc_id, label). The ids of the
    sample are chosen first, so the texts are read once and never shuffled.
    """
    known = labels.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return fit(training_sample(docs.join(F.broadcast(chosen), "doc_id"), max_rows, max_chars))


def score_documents(docs: DataFrame, model: SentenceModel, text: str = "text", at_least: float = 0.5,
                    keep_text: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences``, the positions of sentences that reach ``at_least``.

    Null and empty texts score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known: dict[str, float] = {}

        def work(texts: list[str]) -> list[list]:
            found = [shared.value.sentences(t, known) for t in texts]
            return [[noisy_or(p) for p in found], [np.flatnonzero(p >= at_least).tolist() for p in found]]
        return work

    return with_text_columns(docs, text, "toxicity double, toxic_sentences array<int>", make, keep_text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the documents that is kept out of training, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
