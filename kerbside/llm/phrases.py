"""Benchmark decontamination: an FM-index per shard of the corpus, searched for every phrase of the test items.

A shard is one batch of documents.  Its words are numbered by the vocabulary of
the phrases; what lies outside ends a piece, as no phrase reaches across it.
Phrases are searched backwards through the ranks of a wavelet matrix, found
places are read off sampled suffix positions, and overlapping places merge.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns what is no word character (0-9, a-z and everything beyond ASCII) into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<start:int,end:int>>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(FOLD).split()


def suffix_order(words: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Suffixes in order, by prefix doubling.  Each 0 ends a piece and is smaller than any word and any later 0.

    With a depth, suffixes that agree in so many words may stand in any order.
    """
    ends, n = words == 0, len(words)
    symbols = np.where(ends, np.cumsum(ends) - 1, words.astype(np.int64) + ends.sum())
    # A rank is the place of the first suffix that looks the same so far; only those with company are sorted again.
    rank, open_, key, step = np.zeros(n, np.int64), np.arange(n), symbols, 1
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        group = rank[open_]
        new_key, new_group = (np.diff(x, prepend=-1) != 0 for x in (key, group))
        first_key, first_group = (np.maximum.accumulate(np.where(new, np.arange(len(open_)), 0)) for new in (new_key, new_group))
        rank[open_] = group + first_key - first_group
        if depth and step >= depth:
            break
        open_ = open_[~(new_key & np.append(new_key[1:], True))]
        ahead = open_ + step
        key = rank[open_] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        step *= 2
    return np.argsort(rank)


class PhraseIndex:
    """FM-index over words numbered up to ``most``; 0 separates pieces and stands at the end."""

    def __init__(self, words: np.ndarray, most: int, sample_every: int = 16):
        order = suffix_order(words)
        self.last = words[order - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=most + 1))])
        self.levels = []
        column = self.last
        for bit in reversed(range(most.bit_length())):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(ones) - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        # The first word of a piece is always sampled: no step back crosses a separator.
        self.sampled = (order % sample_every == 0) | (self.last == 0)
        self.samples = order[self.sampled]
        self.sample_at = np.cumsum(self.sampled) - 1

    def before(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of each word's suffix, given the row of what follows it."""
        start, at = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = (word >> bit & 1).astype(bool)
            at, start = (np.where(one, zeros + ones[x], x - ones[x]) for x in (at, start))
        return self.first[word] + at - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the suffixes that begin with each phrase; phrases are right-aligned and filled with 0."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for words in phrases.T[::-1]:
            go = np.flatnonzero((words > 0) & (low < high))
            low[go], high[go] = self.before(words[go], low[go]), self.before(words[go], high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        places, rows, open_, steps = np.empty(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(open_):
            known = self.sampled[rows[open_]]
            done = open_[known]
            places[done] = self.samples[self.sample_at[rows[done]]] + steps
            open_ = open_[~known]
            rows[open_] = self.before(self.last[rows[open_]], rows[open_])
            steps += 1
        return places


class Phrases:
    """Windows of consecutive words of the test items, numbered for the index."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.names = sorted({name for name, _ in items if name is not None})
        number = {name: i for i, name in enumerate(self.names)}
        self.vocabulary: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for name, text in items:
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i:i + window]), set()).add(number.get(name, -1))
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.padded = np.array([(0,) * (window - len(p)) + p for p in owners], np.int32).reshape(-1, window)
        self.owners = np.array([o for own in owners.values() for o in own], np.int64)
        self.owned = np.concatenate([[0], np.cumsum([len(own) for own in owners.values()])]).astype(np.int64)

    def places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase and place of every occurrence in a shard's words."""
        stops = np.flatnonzero(words == 0)
        lengths = np.diff(stops, prepend=-1) - 1
        kept = np.repeat(lengths >= self.lengths.min(initial=1 << 40), lengths + 1)
        if not kept.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        place = np.flatnonzero(kept)
        index = PhraseIndex(words[place], len(self.vocabulary))
        low, high = index.search(self.padded)
        phrase = np.repeat(np.arange(len(low)), high - low)
        rows = spread(low, high)
        return phrase, place[index.locate(rows)]


def spread(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All whole numbers from each low up to its high."""
    counts = high - low
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)


def search_shard(texts: list[bytes | None], phrases: Phrases) -> Iterator[dict]:
    get = phrases.vocabulary.get
    numbered = []
    for text in texts:
        words = words_of(text)
        numbered.append(np.fromiter(map(get, words, repeat(0)), np.int32, len(words)))
        numbered.append(np.zeros(1, np.int32))
    ends = np.cumsum([len(n) + 1 for n in numbered[::2]])
    starts = np.concatenate([[0], ends[:-1]])
    words = np.concatenate(numbered)
    phrase, place = phrases.places(words)
    edges = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + phrases.lengths[phrase], minlength=len(words) + 1)
    hit = np.cumsum(edges) > 0
    turns = np.diff(hit.astype(np.int8), prepend=0)
    span_starts, span_ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    doc = np.searchsorted(ends, place, side="right")
    counts = phrases.owned[phrase + 1] - phrases.owned[phrase]
    owners = phrases.owners[spread(phrases.owned[phrase], phrases.owned[phrase + 1])]
    named = owners >= 0
    pairs = np.unique(np.stack([np.repeat(doc, counts)[named], owners[named]]), axis=1)
    for i, (start, end) in enumerate(zip(starts, ends)):
        lo, hi = np.searchsorted(span_starts, (start, end))
        own = [{"start": int(a - start), "end": int(b - start)} for a, b in zip(span_starts[lo:hi], span_ends[lo:hi])]
        lo, hi = np.searchsorted(pairs[0], (i, i + 1))
        yield {"n_words": int(end - start - 1), "n_hit": sum(s["end"] - s["start"] for s in own),
               "items": [phrases.names[o] for o in pairs[1, lo:hi]], "spans": own}


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, bytes | None]]]:
    block, held = [], 0
    for name, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        block.append((name, None if text is None else bytes(text)))
        held += len(text or b"")
        if held >= block_bytes:
            yield block
            block, held = [], 0
    yield block


def _merge(old: dict | None, new: dict) -> dict:
    if not old:
        return new
    merged: list[dict] = []
    for span in sorted(old["spans"] + new["spans"], key=lambda s: s["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(dict(span))
    return new | {"spans": merged, "n_hit": sum(s["end"] - s["start"] for s in merged), "items": sorted({*old["items"], *new["items"]})}


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a test item.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``.  Returns
    one row per document: ``doc``, a struct of all its columns, and ``found``:
    ``n_words``, ``n_hit`` (words inside a repeat), ``items`` (their ids, in
    order) and ``spans`` (merged, in words).  An item of fewer words is one
    phrase; null and empty texts have no words; an item without id counts but
    is not listed.  Items are taken in blocks of ``block_bytes``, one pass
    each, so that no task holds more of them however many there are.
    """
    found = docs.select(F.struct("*").alias("doc"), F.lit(None).cast(FOUND).alias("found"))
    for block in _blocks(items, block_bytes):
        found = _search_block(found, Phrases(block, window))
    return found


def _search_block(found: DataFrame, phrases: Phrases) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(phrases)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, before = batch.columns
            texts = doc.field(doc.type.get_field_index("text")).cast(pa.binary()).to_pylist()
            rows = [_merge(old, new) for old, new in zip(before.to_pylist(), search_shard(texts, shared.value))]
            yield pa.RecordBatch.from_arrays([doc, pa.array(rows, before.type)], ["doc", "found"])

    return found.mapInArrow(search, found.schema)


def without_leaks(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The documents that repeat no phrase of a test item, with their columns unchanged."""
    return find_phrases(docs, items, window).where("found.n_hit = 0").select("doc.*")
