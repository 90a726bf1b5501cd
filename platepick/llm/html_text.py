"""Main text of web pages by a linear-chain conditional random field.

A page is a chain of leaf blocks: stretches of text between block-level tags.
Each block is described by its ancestors (tags, words of their class and id)
and its text (length, links, punctuation), and is either part of the article or
not. The field scores blocks and the transitions between neighbours; Viterbi
decoding finds the best labelling of the whole page. It is trained on the
labelled pages of :mod:`platepick.llm.page_layouts` or on the caller's own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import map_batches
from platepick.llm.page_layouts import labelled_pages

#: Tags that end the block before them and are kept as ancestors.
BLOCK_TAGS = frozenset("""address article aside blockquote body button center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header html label legend li main menu nav ol option p pre section select
    summary table tbody td textarea tfoot th thead tr ul""".split())
#: Tags whose content is never text of the page. Without an end tag it lasts until the next block.
HIDDEN_TAGS = frozenset(("script", "style", "template", "noscript", "title", "svg", "iframe", "object"))
#: Tags that a new one of their kind closes.
SELF_CLOSING = frozenset(("p", "li", "dt", "dd", "td", "th", "tr", "option"))
NAME_WORD = re.compile(r"[a-z]+")


@dataclass
class Block:
    """A stretch of text and what surrounds it."""

    text: str
    ancestors: frozenset[str]
    tag: str
    linked: int
    labelled: str | None = None


@dataclass
class PageParser(HTMLParser):
    """Collects the blocks of a page, however badly its tags are nested."""

    blocks: list[Block] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, frozenset[str]]] = [("", frozenset())]
        self.parts: list[str] = []
        self.linked = self.links = 0
        self.hidden: str | None = None
        #: End tags of hidden tags: those in the whole page, and those already met.
        self.closers: dict[str, int] = {}
        self.ended: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![...>`` is a comment in HTML, whatever it says."""
        return self.parse_bogus_comment(i, 0)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN_TAGS:
            super().handle_startendtag(tag, attrs)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            tag, ancestors = self.open[-1]
            self.blocks.append(Block(text, ancestors, tag, self.linked))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.hidden and (self.closers[self.hidden] > self.ended[self.hidden] or tag not in BLOCK_TAGS):
            return
        self.hidden = None
        if tag in HIDDEN_TAGS:
            if tag not in self.closers:
                self.closers[tag] = len(re.findall(f"</{tag}", self.rawdata, re.I))
            self.hidden = tag
        elif tag in BLOCK_TAGS:
            self.end_block()
            if tag in SELF_CLOSING and self.open[-1][0] == tag:
                self.open.pop()
            names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
            self.open.append((tag, self.open[-1][1] | {f"<{tag}>", *NAME_WORD.findall(names)}))
            self.links = 0
        elif tag == "a":
            self.links = 1
        elif tag in ("br", "hr", "img"):
            self.parts.append(" ")

    def handle_endtag(self, tag: str) -> None:
        if tag in HIDDEN_TAGS:
            self.ended[tag] += 1
        if self.hidden:
            if tag == self.hidden:
                self.hidden = None
        elif tag in BLOCK_TAGS:
            self.end_block()
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
            if at:
                del self.open[at:]
        elif tag == "a":
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += self.links * len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order; none for null and for pages without text."""
    parser = PageParser()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(block: Block) -> set[str]:
    """Names of the features a block has."""
    words = block.text.count(" ") + 1
    marks = sum(map(block.text.count, ".,;:?!"))
    return block.ancestors | {
        f"in {block.tag}", f"words {min(words.bit_length(), 7)}", f"linked {round(4 * block.linked / len(block.text))}",
        f"marks {min(3, 10 * marks // words)}", f"ends {block.text[-1] in '.!?:;\"'}", f"rights {'©' in block.text}", "any"}


@dataclass(frozen=True)
class BlockField:
    """Weights of the field: by feature for being article text, and by pair of neighbouring labels."""

    weights: dict[str, float]
    transitions: np.ndarray

    def decode(self, blocks: list[Block]) -> list[bool]:
        """Viterbi: for each block, whether it belongs to the article in the best labelling of the page."""
        weight = self.weights.get
        (stay0, enter), (leave, stay1) = self.transitions.tolist()
        out = inside = 0.0
        came: list[tuple[bool, bool]] = []
        for number, block in enumerate(blocks):
            score = sum(weight(name, 0.0) for name in block_features(block))
            if number:
                came.append((inside + leave > out + stay0, inside + stay1 > out + enter))
                out, inside = max(out + stay0, inside + leave), max(out + enter, inside + stay1)
            inside += score
        labels = [inside > out]
        for from_inside in reversed(came):
            labels.append(from_inside[labels[-1]])
        return labels[::-1][:len(blocks)]


def train_block_field(pages: Iterable[tuple[list[Block], list[bool]]], steps: int = 120, penalty: float = 0.05) -> BlockField:
    """Fit the field to labelled pages by gradient ascent on their conditional likelihood.

    All pages take each forward and backward step together.
    """
    pages = [page for page in pages if page[0]]
    names = sorted({name for blocks, _ in pages for block in blocks for name in block_features(block)})
    column = {name: i for i, name in enumerate(names)}
    longest = max(len(blocks) for blocks, _ in pages)
    x, y = np.zeros((len(pages), longest, len(names)), np.float32), np.zeros((len(pages), longest), int)
    real = np.zeros((len(pages), longest), bool)
    for row, (blocks, labels) in enumerate(pages):
        real[row, :len(blocks)], y[row, :len(blocks)] = True, labels
        for at, block in enumerate(blocks):
            x[row, at, [column[name] for name in block_features(block)]] = 1
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][real[:, 1:]], y[:, 1:][real[:, 1:]]), 1)
    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(steps):
        scores = np.stack([np.zeros(real.shape), x @ weights], axis=2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1)
        for t in range(longest - 2, -1, -1):
            ahead = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(real[:, t + 1, None], ahead, 0)
        ends = real.sum(axis=1) - 1
        total = np.logaddexp.reduce(forward[np.arange(len(pages)), ends], axis=1)
        inside = np.exp(forward[:, :, 1] + backward[:, :, 1] - total[:, None]) * real
        joint = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - total[:, None, None, None])
        slopes = (np.einsum("ptf,pt->f", x, y * real - inside) - penalty * weights,
                  pairs - (joint * real[:, 1:, None, None]).sum(axis=(0, 1)) - penalty * moves)
        for value, slope, size in zip((weights, moves), slopes, speed):
            size += slope**2
            value += 0.5 * slope / np.sqrt(size)
    return BlockField(dict(zip(names, weights.tolist())), moves)


@lru_cache(maxsize=1)
def default_field() -> BlockField:
    """The field trained on the library's own labelled pages."""
    return train_block_field(
        (blocks, [block.text in article for block in blocks])
        for blocks, article in ((page_blocks(html), article) for html, article in labelled_pages()))


def extract_main_text(pages: DataFrame, model: BlockField | None = None) -> DataFrame:
    """Article text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Returns
    one row for each, repeats included, with ``page_id``, ``url``, ``text``
    (article blocks in page order, one on each line, white space inside a block as
    one space) and ``n_chars``. A null, empty or textless page has empty text.
    """
    model = model or default_field()

    def extract(batch: pa.RecordBatch) -> list:
        texts = []
        for html in batch["html"]:
            blocks = page_blocks(html.as_py())
            texts.append("\n".join(block.text for block, kept in zip(blocks, model.decode(blocks)) if kept))
        return [batch["page_id"], batch["url"], texts, list(map(len, texts))]

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", F.col("html")), extract,
                       f"page_id {id_type}, url string, text string, n_chars bigint")
