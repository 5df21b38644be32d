"""Repeated passages of words, found by fixed-block anchors.

Every document is cut into blocks of half a window, side by side.  Any window
that two documents share holds a whole block of one of them; so each rolling
window of block length is looked up among the blocks, and only around hits are
full windows compared and joined to the longest repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm import chunks
from kerbside.llm.chunks import Message, Texts

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: A random number for each byte, from a fixed seed.
BYTES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
#: Picks the part of a full window, so that part and key together tell more windows apart than either.
OTHER_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """Hashes of a chunk's words, with the words that each document has."""

    def __init__(self, texts: Texts):
        data = np.frombuffer(b" ".join(texts.texts) + b" ", np.uint8)
        edge = np.diff(SPACES[data].astype(np.int8), prepend=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        self.hashes = chunks.segment_hashes(BYTES[data], starts, ends[-len(starts):] if len(starts) else starts)
        first = np.searchsorted(starts, texts.starts + np.arange(len(texts.starts)))
        self.counts = np.diff(first, append=len(starts))
        self.first, self.ids = first, texts.ids

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and first word of every run of so many words of one document."""
        doc = np.repeat(np.arange(len(self.counts)), np.maximum(0, self.counts - length + 1))
        fit = np.maximum(0, self.counts - length + 1)
        return doc, np.arange(len(doc)) - (np.cumsum(fit) - fit)[doc] + self.first[doc]

    def hashed(self, starts: np.ndarray, length: int, base: np.uint64 = chunks.BASE) -> np.ndarray:
        return chunks.segment_hashes(self.hashes, starts, starts + length, base)


def _lowest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct key, one place with the smallest id; and that id for every place."""
    order = np.lexsort((ids, keys))
    new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    least = np.empty_like(ids)
    least[order] = ids[order[new]][np.cumsum(new) - 1]
    return order[new], least


def drop_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each word that lies in a run of ``window`` words which also starts in a document with a smaller id.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the words left, joined by one
    space.  Null and blank texts have no words.  Runs are judged on the texts
    as given.  Rows that repeat a ``doc_id`` do not remove each other's words.
    """
    block = (window + 1) // 2
    table, parts = chunks.pack(docs)

    def rolling(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts)
        doc, starts = words.windows(block)
        return words.hashed(starts, block), (starts - words.first[doc]) % block == 0

    def around_hits(texts: Texts, answers: list[bytes]) -> Message:
        words = Words(texts)
        _, starts = words.windows(block)
        hits = starts[np.isin(chunks.deal(words.hashed(starts, block), parts), chunks.told(answers))]
        near = chunks.covered(np.maximum(0, hits - (window - block)), hits + 1, len(words.hashes) + 1)
        doc, starts = words.windows(window)
        doc, starts = doc[near[starts]], starts[near[starts]]
        keys, ids = words.hashed(starts, window), words.ids[doc]
        one, _ = _lowest(keys, ids)
        part = words.hashed(starts[one], window, OTHER_BASE) % np.uint64(parts)
        order = np.lexsort((ids[one], part))
        one, part = one[order], part[order]
        return {p: _bundle(keys[one[own]], ids[one[own]]) for p, own in chunks.by_part(part)}

    def earlier(messages: list[bytes]) -> list[bytes | None]:
        sent = [_unbundle(m) for m in messages]
        keys, ids = (np.concatenate(x) for x in zip(*sent))
        _, least = _lowest(keys, ids)
        again, at, out = ids > least, 0, []
        for own, _ in sent:
            out.append(own[again[at:at + len(own)]].tobytes())
            at += len(own)
        return out

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chunks.rows(batches):
            texts = Texts(row["packed"])
            words = Words(texts)
            doc, starts = words.windows(window)
            keys, ids = words.hashed(starts, window), words.ids[doc]
            _, least = _lowest(keys, ids)
            known = np.frombuffer(b"".join(row["answers"] or []), np.uint64)
            again = starts[(ids > least) | np.isin(keys, known)]
            gone = chunks.covered(again, again + window, len(words.hashes))
            left = []
            for text, first, n in zip(texts.texts, words.first, words.counts):
                own = gone[first:first + n]
                left.append(b" ".join(compress(text.split(), ~own) if own.any() else text.split()))
            removed = np.concatenate([[0], np.cumsum(gone)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts.ids), pa.array(words.counts), pa.array(removed[words.first + words.counts] - removed[words.first]),
                 pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    hit = chunks.ask_repeated(table, parts, rolling)
    return chunks.ask(hit, around_hits, earlier).mapInArrow(remove, "doc_id long, n_words long, n_removed long, text string")


def _bundle(keys: np.ndarray, ids: np.ndarray) -> bytes:
    """Keys as they are, as they do not compress, then the ids."""
    return len(keys).to_bytes(8, "little") + keys.tobytes() + chunks.squeeze(ids)


def _unbundle(message: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = int.from_bytes(message[:8], "little")
    return np.frombuffer(message, np.uint64, n, 8), chunks.unsqueeze(message[8 + 8 * n:])
