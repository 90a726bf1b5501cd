"""Toxicity of texts by a linear classifier on character n-grams.

A text is the set of its character n-grams. Each n-gram's feature value is its
naive Bayes log-count ratio: how much more often toxic than clean training
texts contain it. Logistic regression weighs these values. As presence counts
and not frequency, a few insults stand out in a long text too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import labelled_sample, share_positive

SIZES = (4, 6, 8)
#: Letters in lower case; all other ASCII characters part words.
LETTERS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else 32 if b < 128 else b for b in range(256))
BLOCK = 1 << 20
#: N-grams to gather, at least, before they are added to those already counted.
GATHERED = 1 << 21


def packed_grams(text: bytes | None) -> Iterator[np.ndarray]:
    """The n-grams of a UTF-8 text, repeats included, in arrays of bounded length.

    Each is one integer of its bytes, below them its size if there is room. As
    no byte is under 32, different n-grams are different integers.
    """
    padded = np.frombuffer(b" " + (text or b"").translate(LETTERS) + b" ", np.uint8)
    for start in range(0, len(padded), BLOCK):
        block = padded[start:start + BLOCK + max(SIZES) - 1].astype(np.uint64)
        for size in SIZES:
            count = len(block) - size + 1
            if count < 1:
                continue
            packed = np.full(count, size, np.uint64)
            for i in range(size):
                packed = packed << np.uint64(8) | block[i:i + count]
            yield packed


def known_grams(text: bytes | None, grams: np.ndarray) -> np.ndarray:
    """Positions in the sorted array ``grams`` of those that a UTF-8 text has."""
    found = np.zeros(len(grams), bool)
    if len(grams):
        for packed in packed_grams(text):
            at = np.minimum(np.searchsorted(grams, packed), len(grams) - 1)
            found[at[grams[at] == packed]] = True
    return np.flatnonzero(found)


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Positions of the first of each run of equal values."""
    return np.flatnonzero(np.r_[np.ones(min(1, len(ordered)), bool), ordered[1:] != ordered[:-1]])


def distinct(grams: np.ndarray) -> np.ndarray:
    grams = np.sort(grams)
    return grams[run_starts(grams)]


def text_counts(texts: list[bytes | None], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct n-grams, sorted, and how many clean and how many toxic texts have each."""
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    waiting, size = [], 0
    for number, (text, label) in enumerate(zip(texts, toxic), 1):
        own = distinct(np.concatenate([np.empty(0, np.uint64), *map(distinct, packed_grams(text))]))
        # Both counts are in one integer, those of toxic texts in its upper half.
        waiting.append((own, np.full(len(own), 1 << 32 if label else 1)))
        size += len(own)
        if number == len(texts) or size > max(GATHERED, len(grams)):
            every, ones = (np.concatenate(parts) for parts in zip((grams, counts), *waiting))
            order = np.argsort(every)
            every = every[order]
            starts = run_starts(every)
            grams, counts = every[starts], np.add.reduceat(ones[order], starts)
            waiting, size = [], 0
    return grams, counts & 0xFFFFFFFF, counts >> 32


@dataclass(frozen=True)
class GramClassifier:
    """Sorted n-grams, their weights, already multiplied by the log-count ratios, and the bias."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def fit_classifier(texts: list[bytes | None], toxic: np.ndarray, prior: float, features: int = 3000,
                   steps: int = 200, penalty: float = 1e-3) -> GramClassifier:
    """Fit on texts in UTF-8; ``prior`` is the share of toxic texts to expect.

    The ``features`` n-grams whose log-count ratios differ most surely from zero are used.
    """
    if not toxic.any() or toxic.all():
        return GramClassifier(np.empty(0, np.uint64), np.empty(0), float(np.log(prior / (1 - prior))))
    grams, clean, bad = text_counts(texts, toxic)
    ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((clean + 0.5) / ((~toxic).sum() + 1))
    surety = np.abs(ratio) / np.sqrt(1 / (bad + 0.5) + 1 / (clean + 0.5))
    chosen = np.sort(np.argsort(surety)[-features:])
    grams, ratio = grams[chosen], ratio[chosen]
    columns = [known_grams(text, grams) for text in texts]
    row = np.repeat(np.arange(len(texts)), list(map(len, columns)))
    columns = np.concatenate(columns)
    values = ratio[columns]
    weights, bias, speed = np.zeros(len(grams)), 0.0, np.full(len(grams) + 1, 1e-8)
    for _ in range(steps):
        margin = bias + np.bincount(row, values * weights[columns], len(texts))
        error = (toxic - 1 / (1 + np.exp(-np.clip(margin, -30, 30)))) / len(texts)
        slope = np.append(np.bincount(columns, values * error[row], len(grams)) - penalty * weights, error.sum())
        speed += slope**2
        change = 0.05 * slope / np.sqrt(speed)
        weights, bias = weights + change[:-1], bias + change[-1]
    bias += np.log(prior / (1 - prior)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return GramClassifier(grams, weights * ratio, float(bias))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> GramClassifier:
    """Train on documents with ``labels.toxic`` 0 or 1, at most ``per_class`` of each."""
    texts, toxic = [], []
    for row in labelled_sample(docs, labels, "toxic", per_class).toLocalIterator():
        texts.append(row.text)
        toxic.append(row.label == 1)
    return fit_classifier(texts, np.array(toxic, bool), share_positive(labels, "toxic"))


def toxicity_score(model: GramClassifier) -> Callable[[Column], Column]:
    """Column function from a text in UTF-8 bytes to its probability of being toxic."""
    def score(texts: pa.Array) -> pa.Array:
        margins = np.array([model.weights[known_grams(text.as_py(), model.grams)].sum() for text in texts]) + model.bias
        return pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return F.arrow_udf(score, "double")


def score_toxicity(docs: DataFrame, model: GramClassifier) -> DataFrame:
    """``doc_id`` and ``score``, the probability of being toxic, for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeats
    kept. Null and empty texts have no n-grams and get the bias alone.
    """
    return docs.select("doc_id", toxicity_score(model)(F.col("text").cast("binary")).alias("score"))
