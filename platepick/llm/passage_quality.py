"""Quality of texts by attention-based multiple-instance learning.

Only whole documents are labelled, though often just some of their passages are
junk. Each document is a bag of passages: every passage is encoded, gated
attention gives it a weight learned from the document labels, and the weighted
sum of the encodings is scored. The weights also tell which passages decided.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import labelled_sample, share_positive

PASSAGE_WORDS = 40
#: Kinds of characters whose shares describe a passage; bytes of non-ASCII letters are a kind of their own.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", ".", ",;:", "!", "?", "|", "#$%&*", "<>{}[]()\\/=+_^~`@", "'\"-")
KIND_OF = bytes(next((i for i, kind in enumerate(KINDS) if chr(b) in kind), len(KINDS)) for b in range(256))
HIDDEN = 16
#: Runs of three bytes and pairs of neighbouring words, which carry the order of letters and words, are counted in so many hashed classes each.
HASHED = 16
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
WIDTH = len(KINDS) + 3 + 2 * HASHED


def hashed_shares(parts: list[np.ndarray], owner: np.ndarray, owners: int) -> np.ndarray:
    """For each owner, the share of each hashed class among the runs that ``parts``, neighbours in order, make up."""
    mixed = sum(part.astype(np.uint32) * factor for part, factor in zip(parts, MIX))
    classes = (mixed ^ mixed >> np.uint32(15)) * MIX[0] >> np.uint32(32 - HASHED.bit_length() + 1)
    counts = np.bincount(owner[:len(classes)] * HASHED + classes, minlength=owners * HASHED).reshape(owners, HASHED)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def passages(text: bytes | None) -> np.ndarray:
    """One row of features for every ``PASSAGE_WORDS`` words of a UTF-8 text; one for an empty text."""
    words = (text or b"").split()
    starts = range(0, max(1, len(words)), PASSAGE_WORDS)
    parts = [b" ".join(words[at:at + PASSAGE_WORDS]) for at in starts]
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    kinds = np.frombuffer(b"".join(parts).translate(KIND_OF), np.uint8)
    width = len(KINDS) + 1
    counts = np.bincount(np.repeat(np.arange(len(parts)) * width, lengths) + kinds, minlength=len(parts) * width)
    shares = counts.reshape(-1, width) / np.maximum(lengths, 1)[:, None]
    codes, each = np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(crc32, words), np.uint32, len(words))
    letters = hashed_shares([codes[:-2], codes[1:-1], codes[2:]], np.repeat(np.arange(len(parts)), lengths), len(parts))
    pairs = hashed_shares([each[:-1], each[1:]], np.arange(len(words)) // PASSAGE_WORDS, len(parts))
    sizes = np.array([min(PASSAGE_WORDS, len(words) - at) for at in starts])
    distinct = [len(set(words[at:at + PASSAGE_WORDS])) for at in starts] / np.maximum(sizes, 1)
    return np.column_stack([np.sqrt(shares), distinct, sizes / PASSAGE_WORDS, np.sqrt(letters), np.sqrt(pairs)]).astype(np.float32)


@dataclass
class AttentionModel:
    """Scaling of the features and the weights of encoder, attention gate and scorer."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for the bags that begin at ``starts`` in ``rows``."""
        w = self.weights
        x = (rows - self.centre) / self.spread
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        view, gate = np.tanh(h @ w["view"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (view * gate) @ w["attend"]
        sizes = np.diff(np.append(starts, len(rows)))
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        attention = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        bag = np.add.reduceat(attention[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["score"] + w["bias"], -30, 30)))
        return {"x": x, "h": h, "view": view, "gate": gate, "sizes": sizes, "attention": attention, "bag": bag, "score": score}

    def slopes(self, rows: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log-likelihood of the labels."""
        w, s = self.weights, self.forward(rows, starts)
        error = (good - s["score"]) / len(good)
        to_bag = np.repeat(error[:, None] * w["score"], s["sizes"], axis=0)
        pull = s["attention"] * ((s["h"] - np.repeat(s["bag"], s["sizes"], axis=0)) * to_bag).sum(axis=1)
        to_view = pull[:, None] * w["attend"] * s["gate"] * (1 - s["view"]**2)
        to_gate = pull[:, None] * w["attend"] * s["view"] * s["gate"] * (1 - s["gate"])
        to_h = (s["attention"][:, None] * to_bag + to_view @ w["view"].T + to_gate @ w["gate"].T) * (1 - s["h"]**2)
        return {"encode": s["x"].T @ to_h, "encode_bias": to_h.sum(axis=0), "view": s["h"].T @ to_view, "gate": s["h"].T @ to_gate,
                "attend": (s["view"] * s["gate"]).T @ pull, "score": s["bag"].T @ error, "bias": error.sum(keepdims=True)}


def fit_attention(bags: list[np.ndarray], good: np.ndarray, prior: float, steps: int = 250) -> AttentionModel:
    """Fit to bags of passage features and document labels by Adam; ``prior`` is the share of good ones to expect."""
    random = np.random.default_rng(0)
    shapes = {"encode": (WIDTH, HIDDEN), "encode_bias": (HIDDEN,), "view": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN),
              "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}
    weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    if not good.any() or good.all():
        weights["score"][:], weights["bias"][:] = 0, np.log(prior / (1 - prior))
        return AttentionModel(np.zeros(WIDTH, np.float32), np.ones(WIDTH, np.float32), weights)
    rows = np.concatenate(bags)
    starts = np.concatenate([[0], np.cumsum(list(map(len, bags)))[:-1]])
    # Many hashed classes say little each, so they start with less influence.
    model = AttentionModel(rows.mean(axis=0), (rows.std(axis=0) + 0.01) * np.where(np.arange(WIDTH) < WIDTH - 2 * HASHED, 1, 3).astype(np.float32), weights)
    first, second = ({name: np.zeros(shape) for name, shape in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for name, slope in model.slopes(rows, starts, good).items():
            slope = slope - 1e-5 * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope**2
            change = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
            weights[name] += (0.02 * change).astype(np.float32)
    weights["bias"] += np.log(prior / (1 - prior)) - np.log(good.mean() / (1 - good.mean()))
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> AttentionModel:
    """Train on documents with ``labels.quality`` 0 or 1, at most ``per_class`` of each."""
    bags, good = [], []
    for row in labelled_sample(docs, labels, "quality", per_class).toLocalIterator():
        bags.append(passages(row.text))
        good.append(row.label == 1)
    return fit_attention(bags, np.array(good, bool), share_positive(labels, "quality"))


def quality_score(model: AttentionModel) -> Callable[[Column], Column]:
    """Column function from a text in UTF-8 bytes to ``score``, the probability of good quality,
    and ``passage``, the number (from 0) of the passage with most attention."""
    def score(texts: pa.Array) -> pa.Array:
        results = [model.forward(passages(text.as_py()), np.array([0])) for text in texts]
        return pa.StructArray.from_arrays([
            pa.array([float(r["score"][0]) for r in results], pa.float64()),
            pa.array([int(r["attention"].argmax()) for r in results], pa.int32())], ["score", "passage"])

    return F.arrow_udf(score, "score double, passage int")


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id``, ``score`` and ``passage`` (see :func:`quality_score`) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeats
    kept. Null and empty texts are one empty passage.
    """
    return docs.select("doc_id", quality_score(model)(F.col("text").cast("binary")).alias("judged")).select("doc_id", "judged.*")
