"""Main text of web pages: a linear-chain conditional random field over DOM leaf blocks.

A page is cut into leaf blocks, runs of text between block-level tags.  Each
block is described by the tags and class names above it and by its text; the
field labels the blocks in order, main text or not, and Viterbi decoding picks
the best sequence.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.labelled_pages import labelled_pages

#: Elements whose content is no text of the page.
SILENT = "script|style|title|noscript|template|textarea|select|button|iframe|svg|object"
#: Elements that stand inside a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A comment, an element without text, a tag (closing mark, name, attributes) or a declaration.
PARTS = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({SILENT})(?=[\s/>])[^>]*+(?<!/)>.*?(?:</\1\s*+>|\Z)"
    r"|(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|[!?/][^>]*+>)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))", re.I)


@dataclass
class Block:
    text: str
    above: frozenset[str]
    linked: float


def leaf_blocks(page: str) -> list[Block]:
    """Blocks in page order, references decoded and white space made one space."""
    blocks: list[Block] = []
    stack: list[tuple[str, list[str]]] = []
    # Places in the stack of the open elements of each name, and of those that are no inline ones.
    places: defaultdict[str, list[int]] = defaultdict(list)
    outer: list[int] = []
    above: Counter[str] = Counter()
    pieces: list[str] = []
    in_links = [0]

    def close_block() -> None:
        if not pieces:
            return
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, frozenset(above), min(1.0, in_links[0] / len(text))))
        pieces.clear()
        in_links[0] = 0

    def pop(depth: int) -> None:
        while len(stack) > depth:
            tag, names = stack.pop()
            places[tag].pop()
            if tag not in INLINE:
                outer.pop()
            for name in names:
                above[name] -= 1
                if not above[name]:
                    del above[name]

    at = 0
    for part in PARTS.finditer(page):
        if part.start() > at:
            pieces.append(page[at:part.start()])
            if above["a"]:
                in_links[0] += part.start() - at
            else:
                del above["a"]
        at = part.end()
        tag = (part[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
            continue
        if tag not in INLINE:
            close_block()
        if part[2]:
            if places[tag]:
                pop(places[tag][-1])
        elif tag not in VOID and not part[4].endswith("/"):
            if (tag == "p" or tag == "li") and outer and stack[outer[-1]][0] == tag:
                pop(outer[-1])
            names = [tag]
            for found in NAMES.finditer(part[4]) if part[4] else ():
                names += ["." + word for word in re.split(r"[\s_-]+", (found[1] or found[2] or found[3] or "").lower()) if word]
            places[tag].append(len(stack))
            if tag not in INLINE:
                outer.append(len(stack))
            stack.append((tag, names))
            above.update(names)
    pieces.append(page[at:])
    close_block()
    return blocks


def describe(block: Block) -> list[str]:
    """Features: names above the block and coarse traits of its text."""
    words = block.text.count(" ") + 1
    traits = [f"words:{min(6, words.bit_length())}", f"linked:{int(3 * block.linked)}", "always"]
    if block.text[-1] in ".!?\"'":
        traits.append("sentence")
    if "©" in block.text:
        traits.append("copyright")
    return [*block.above, *traits]


@dataclass
class ChainField:
    """Scores of each feature for both labels and of each step between labels; label 1 is main text."""

    number: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    @cached_property
    def gain(self) -> dict[str, float]:
        """How much each feature speaks for main text."""
        return dict(zip(self.number, (self.weights[:, 1] - self.weights[:, 0]).tolist()))

    def scores(self, features: list[list[str]]) -> np.ndarray:
        known = [[self.number[f] for f in own if f in self.number] for own in features]
        return np.array([self.weights[own].sum(axis=0) for own in known])

    def best(self, features: list[list[str]]) -> list[int]:
        """The most probable labels, by Viterbi decoding."""
        if not features:
            return []
        (a, b), (c, d) = self.steps.tolist()
        gains = [sum([self.gain.get(f, 0.0) for f in own]) for own in features]
        zero, one, back = 0.0, gains[0], []
        for gain in gains[1:]:
            back.append((int(one + c > zero + a), int(one + d > zero + b)))
            zero, one = max(zero + a, one + c), max(zero + b, one + d) + gain
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    @classmethod
    def learn(cls, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 15, rate: float = 0.5, decay: float = 0.002) -> ChainField:
        """Follow the gradient of the log-likelihood, page by page, with expectations from forward and backward sums."""
        number = {f: i for i, f in enumerate(sorted({f for features, _ in pages for own in features for f in own}))}
        field = cls(number, np.zeros((len(number), 2)), np.zeros((2, 2)))
        for turn in range(rounds):
            for features, labels in pages:
                scores = field.scores(features)
                ahead, behind = [scores[0]], [np.zeros(2)]
                for own in scores[1:]:
                    ahead.append(np.logaddexp(*(ahead[-1][:, None] + field.steps)) + own)
                for own in scores[:0:-1]:
                    behind.append(np.logaddexp(*(field.steps + own + behind[-1]).T))
                behind.reverse()
                total = np.logaddexp(*ahead[-1])
                pull = np.eye(2)[labels] - np.exp(np.array(ahead) + behind - total)
                size = rate / (1 + turn / 10) / len(labels)
                field.weights *= 1 - decay * size
                for own, by in zip(features, pull):
                    field.weights[[number[f] for f in own]] += size * by
                for i in range(1, len(labels)):
                    both = ahead[i - 1][:, None] + field.steps + scores[i] + behind[i] - total
                    seen = np.zeros((2, 2))
                    seen[labels[i - 1], labels[i]] = 1
                    field.steps += size * (seen - np.exp(both))
        return field


@cache
def trained_field() -> ChainField:
    pages = []
    for page, main in labelled_pages():
        blocks = leaf_blocks(page)
        pages.append(([describe(b) for b in blocks], [int(b.text in main) for b in blocks]))
    return ChainField.learn(pages)


def main_text(page: str | None, field: ChainField) -> str:
    blocks = leaf_blocks(page or "")
    labels = field.best([describe(b) for b in blocks])
    return " ".join(b.text for b, label in zip(blocks, labels) if label)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    Takes ``page_id``, ``url`` and ``html``; returns one row per input row:
    ``page_id``, ``url`` and ``text``, empty for null and empty pages and for
    pages without main text.  Markup left open or cut off is read as far as it goes.
    """
    shared = pages.sparkSession.sparkContext.broadcast(trained_field())

    @F.pandas_udf("string")
    def text_of(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, shared.value) for s in sources], dtype=object)

    return pages.select("page_id", "url", text_of("html").alias("text"))
