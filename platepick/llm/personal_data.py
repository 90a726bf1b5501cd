"""Personal data in texts: plain patterns, and boosted trees for what they miss.

Plainly written email addresses, IP addresses, card and phone numbers are found by
patterns. For other spellings, generators propose every span that might be one:
spelled-out addresses, addresses of IP version 6 and all longer runs of digits,
each for every kind it could be, so that proposals overlap. Gradient boosted
trees judge a proposal by its format and by the words around it. Each kind has its
own cutoff, the lowest that keeps wrong findings rare on held-out lines.

The trees learn from the labelled lines of :mod:`platepick.llm.personal_lines`.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import map_batches
from platepick.llm.personal_lines import labelled_lines

KINDS = ("email", "ip", "card", "phone")
#: Start, end and position in KINDS, so that spans sort by place and then by kind.
Span = tuple[int, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
#: A longest run of digits with single blanks or hyphens between, if it has 14 digits or more.
CARD = re.compile(r"(?=[0-9](?:[ -]?[0-9]){13})[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Proposals beyond these patterns. An address's name and site are looked for this far around its "at".
AT = re.compile(r" ?[\[({] ?at ?[\])}] ?| at |@", re.I)
NAME_REACH, SITE_REACH = 64, 255
NAME_BEFORE = re.compile(r"[\w.+-]+\Z")
SITE_AFTER = re.compile(r"[\w-]+(?:(?: ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot |\.)[\w-]+)+", re.I)
COLONS = re.compile(r"(?<![\w:.])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])")
DIGITS = re.compile(r"(?<![\w.])\(?[0-9][0-9 ()./-]{5,}[0-9](?!\w)")

#: Starts of words around a span that speak for each kind in turn, or for some other number.
HINTS = [re.compile(rf"\b(?:{words})") for words in (
    "e?mail|contact|write|reach|correo|courriel|schreib", "ip|host|server|address|login|client|adresse",
    "card|visa|credit|debit|pay|paid|karte|carte|tarjeta", "phone|call|tel|mobile|fax|ring|whatsapp|anruf|llam|appel",
    "order|isbn|version|invoice|serial|total|page|year|part|ref|time|between|mac")]
AROUND = 32


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def only_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[Span]:
    """Spans that follow the plain patterns; each kind's are apart from each other."""
    spans: list[Span] = []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        site = DOMAIN.match(text, at + 1) if start < at else None
        if site:
            done = site.end()
            spans.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    for match in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in match[0].split("."))):
            spans.append((*match.span(), 1))
    for match in CARD.finditer(text):
        if len(digits := only_digits(match[0])) < 20 and passes_luhn(digits):
            spans.append((*match.span(), 2))
    for match in PHONE.finditer(text):
        if 10 <= len(only_digits(match[0])) <= 15:
            spans.append((*match.span(), 3))
    return sorted(spans)


def proposals(text: str) -> Iterator[Span]:
    """Every span that might be personal data in another spelling; they may overlap."""
    for sign in AT.finditer(text):
        name = NAME_BEFORE.search(text, max(0, sign.start() - NAME_REACH), sign.start())
        site = SITE_AFTER.match(text, sign.end(), sign.end() + SITE_REACH)
        if name and site:
            yield name.start(), site.end(), 0
    for match in COLONS.finditer(text):
        yield *match.span(), 1
    for match in DIGITS.finditer(text):
        if 7 <= len(only_digits(match[0])) <= 19:
            yield *match.span(), 2
            yield *match.span(), 3


def span_features(text: str, span: Span) -> list[float]:
    """Format of a span and the words around it, as numbers."""
    start, end, _ = span
    found = text[start:end]
    digits, groups = only_digits(found), re.findall("[0-9]+", found)
    sizes = [*map(len, groups), 0]
    before, after = text[max(0, start - AROUND):start].lower(), text[end:end + AROUND].lower()
    colons = [part for part in found.split(":") if part]
    return [
        len(found), len(digits), len(groups), sizes[0], max(sizes), sizes[-2] if groups else 0, bool(digits) and passes_luhn(digits),
        digits.startswith("0"), found.startswith("("), found.count("-"), found.count("."), found.count("/"), found.count(" "),
        "@" in found, bool(re.search(r"[\[({]", found)), bool(re.search(r"\bdot\b", found, re.I)), len(colons), "::" in found,
        max(map(len, colons), default=0), *(hint.search(around) is not None for around in (before, after) for hint in HINTS)]


@dataclass(frozen=True)
class Tree:
    """Rows with feature ``column`` up to ``cut`` go left, others right; a leaf has a value."""

    value: float
    column: int = -1
    cut: float = 0.0
    left: Tree | None = None
    right: Tree | None = None

    def predict(self, x: np.ndarray) -> np.ndarray:
        if self.column < 0:
            return np.full(len(x), self.value)
        return np.where(x[:, self.column] <= self.cut, self.left.predict(x), self.right.predict(x))


def grow_tree(x: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int, penalty: float = 1.0) -> Tree:
    """The tree whose leaves, each a Newton step, lower the loss most, split by split."""
    leaf = Tree(slope.sum() / (curve.sum() + penalty))
    if not depth or len(x) < 2:
        return leaf
    order = np.argsort(x, axis=0, kind="stable")
    ordered = np.take_along_axis(x, order, axis=0)
    slopes, curves = slope[order].cumsum(axis=0), curve[order].cumsum(axis=0)
    gain = slopes**2 / (curves + penalty) + (slopes[-1] - slopes)**2 / (curves[-1] - curves + penalty)
    gain = np.where(ordered[:-1] < ordered[1:], gain[:-1], -np.inf)
    at, column = np.unravel_index(gain.argmax(), gain.shape)
    if gain[at, column] <= slope.sum()**2 / (curve.sum() + penalty) + 1e-6:
        return leaf
    cut = float(ordered[at, column] + ordered[at + 1, column]) / 2
    left = x[:, column] <= cut
    return Tree(leaf.value, int(column), cut, grow_tree(x[left], slope[left], curve[left], depth - 1, penalty),
                grow_tree(x[~left], slope[~left], curve[~left], depth - 1, penalty))


@dataclass(frozen=True)
class SpanJudge:
    """Boosted trees and a score cutoff for each kind."""

    trees: list[list[Tree]]
    cutoffs: list[float]

    def scores(self, features: list[list[float]], kinds: np.ndarray) -> np.ndarray:
        """How surely each proposal is what it was proposed as: positive above its kind's cutoff."""
        x, scores = np.array(features, float), np.zeros(len(kinds))
        for kind in set(kinds.tolist()):
            own = kinds == kind
            scores[own] = sum(tree.predict(x[own]) for tree in self.trees[kind]) - self.cutoffs[kind]
        return scores

    def added_spans(self, texts: list[str], plain: list[list[Span]]) -> list[list[Span]]:
        """For each text the surest accepted proposals that overlap neither its ``plain`` spans nor each other."""
        offered = [(row, span) for row, text in enumerate(texts) for span in sorted(set(proposals(text)))]
        scores = self.scores([span_features(texts[row], span) for row, span in offered], np.array([span[2] for _, span in offered], int))
        added: list[list[Span]] = [[] for _ in texts]
        # Where each text is taken, as starts and ends in order: a new span fits between two stretches.
        edges: dict[int, list[int]] = {}
        for at in np.argsort(-scores, kind="stable").tolist():
            if scores[at] <= 0:
                break
            row, (start, end, _) = offered[at]
            taken = edges.setdefault(row, merged_edges(plain[row]))
            place = bisect_right(taken, start)
            if place % 2 == 0 and place == bisect_left(taken, end):
                taken[place:place] = [start, end]
                added[row].append(offered[at][1])
        return added


def merged_edges(spans: list[Span]) -> list[int]:
    """Starts and ends of the stretches that ordered ``spans`` cover."""
    edges: list[int] = []
    for start, end, _ in spans:
        if edges and start <= edges[-1]:
            edges[-1] = max(edges[-1], end)
        else:
            edges += [start, end]
    return edges


def labelled_spans(lines: Iterable[tuple[str, list[tuple[int, int, str]]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, kind and truth of all proposals in labelled lines that plain patterns don't cover."""
    features, kinds, truth = [], [], []
    for text, true in lines:
        wanted = {(start, end, KINDS.index(kind)) for start, end, kind in true}
        for span in set(proposals(text)) - set(plain_spans(text)):
            features.append(span_features(text, span))
            kinds.append(span[2])
            truth.append(span in wanted)
    return np.array(features, float), np.array(kinds), np.array(truth)


def lowest_cutoff(scores: np.ndarray, truth: np.ndarray, precision: float) -> float:
    """The lowest cutoff above which at least ``precision`` are true, amid the gap below a true one; infinite if there is none."""
    cutoff = np.inf
    for score in np.unique(scores[truth])[::-1]:
        if truth[scores >= score].mean() >= precision:
            cutoff = float((score + scores[scores < score].max(initial=score - 2)) / 2)
    return cutoff


def train_judge(lines: list[tuple[str, list[tuple[int, int, str]]]], rounds: int = 40, depth: int = 3, step: float = 0.3,
                precision: float = 0.98) -> SpanJudge:
    """Fit trees to four fifths of the labelled lines and set cutoffs on the others.

    A cutoff is the lowest at which ``precision`` of the held-out proposals above it are true.
    """
    x, kinds, truth = labelled_spans(line for i, line in enumerate(lines) if i % 5)
    held_x, held_kinds, held_truth = labelled_spans(lines[::5])
    judge = SpanJudge([], [])
    for kind in range(len(KINDS)):
        own, trees, margin = kinds == kind, [], 0.0
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-margin)) * np.ones(own.sum())
            tree = grow_tree(x[own], step * (truth[own] - chance), chance * (1 - chance), depth)
            trees.append(tree)
            margin = margin + tree.predict(x[own])
        judge.trees.append(trees)
        judge.cutoffs.append(lowest_cutoff(sum(tree.predict(held_x[held_kinds == kind]) for tree in trees), held_truth[held_kinds == kind], precision))
    return judge


@lru_cache(maxsize=1)
def default_judge() -> SpanJudge:
    """The judge trained on the library's own labelled lines."""
    return train_judge(list(labelled_lines()))


def find_personal_data(docs: DataFrame, judge: SpanJudge | None = None) -> DataFrame:
    """Where every document holds personal data.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each, repeats included, with ``doc_id`` and ``spans``: structs of ``start``
    and ``end`` in characters, ``kind`` and ``plain`` (found by a plain pattern), by place. Null and
    empty texts have none. Whole texts are searched, in time that grows with their length.
    """
    judge = judge or default_judge()

    def search(batch: pa.RecordBatch) -> list:
        texts = [(value.as_py() or b"").decode("utf-8", "replace") for value in batch["text"]]
        plain = [plain_spans(text) for text in texts]
        return [batch["doc_id"], [
            [{"start": a, "end": b, "kind": KINDS[kind], "plain": known} for (a, b, kind), known in sorted(
                [*((span, True) for span in own), *((span, False) for span in more)])]
            for own, more in zip(plain, judge.added_spans(texts, plain))]]

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(rows, search, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
                       "spans array<struct<start:bigint,end:bigint,kind:string,plain:boolean>>")


def redacted_text(judge: SpanJudge | None = None) -> Callable[[Column], Column]:
    """Column function from a text to the same text with personal data replaced by its kind, like ``<email>``."""
    judge = judge or default_judge()

    def redact(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, kind in spans:
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind]}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def redacted(values: pa.Array) -> pa.Array:
        texts = [value.as_py() or "" for value in values]
        plain = [plain_spans(text) for text in texts]
        more = judge.added_spans(texts, plain)
        return pa.array([redact(text, sorted(own + others)) if value.is_valid else None
                         for value, text, own, others in zip(values, texts, plain, more)], pa.string())

    return F.arrow_udf(redacted, "string")


def span_list(spans: Column) -> Column:
    """Spans as text, like ``email:3:20,ip:31:38``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
