"""Repeated byte strings, found in sorted suffixes.

Every string of the wanted length belongs to the shard that the smallest hash
among its short substrings picks, so all its occurrences meet there.  Strings
whose smallest hash occurs once in the corpus cannot repeat and stay home.  A
short substring that would bring too much text to one shard, such as a part of
a common line, comes after all others, so its surroundings choose the shard.  A
shard sorts the suffixes of what it was sent; neighbours with a long enough
common prefix are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm import chunks
from kerbside.llm.chunks import Message, Texts
from kerbside.llm.suffixes import suffixes_from_largest


#: Marks the hashes of crowded substrings, which come after all others.
LAST = np.uint64(1 << 63)


class Pieces:
    """Stretches of a chunk in which all strings of the wanted length have the same smallest hash.

    ``crowded`` has the sorted hashes of substrings that choose a shard only for strings without any other.
    """

    def __init__(self, texts: Texts, length: int, crowded: np.ndarray):
        short = min(24, max(1, length // 4))
        data = b"".join(texts.texts)
        self.data = np.frombuffer(data + bytes(length + 8), np.uint8)
        n, hashes = len(data), np.uint64(0)
        for at in range(0, short, 8):
            eight = np.ndarray((len(data) + length - short,), "<u8", self.data, at, (1,))
            if short - at < 8:
                eight = eight & np.uint64((1 << 8 * (short - at)) - 1)
            hashes = (hashes ^ eight) * chunks.BASE
            hashes ^= hashes >> np.uint64(29)
        each, span = hashes >> np.uint64(1), length - short + 1
        if len(crowded):
            each[crowded[np.minimum(np.searchsorted(crowded, each), len(crowded) - 1)] == each] |= LAST
        self.each, self.short = each[:n], short
        hashes = _sliding(np.minimum, each, span)
        fit = np.maximum(0, texts.lengths - length + 1)
        whole = chunks.covered(texts.starts, texts.starts + fit, n)
        new = np.empty(n, bool)
        new[:1] = True
        new[1:] = hashes[1:n] != hashes[:n - 1]
        new[texts.starts[texts.lengths > 0]] = True
        first = np.flatnonzero(new & whole)
        stop = np.flatnonzero(np.append(new | ~whole, True))
        self.first = first
        self.ends = stop[np.searchsorted(stop, first, side="right")] + length - 1
        self.keys = hashes[first]
        # A short substring that is the smallest around it twice: the piece may hold a string more than once.
        reach = _sliding(np.maximum, np.concatenate([np.zeros(span - 1, np.uint64), hashes]), span)
        least = np.flatnonzero(reach == each[:len(reach)])
        twin = np.flatnonzero(each[least[1:]] == each[least[:-1]])
        self.within = np.searchsorted(least[twin + 1], self.ends - short, side="right") > np.searchsorted(least[twin], first)
        doc = np.searchsorted(texts.starts + texts.lengths, first, side="right")
        self.ids, self.places = texts.ids[doc], first - texts.starts[doc]
        # Of equal pieces in a chunk only the first one travels; the others repeat it as a whole.
        sizes = self.ends - first
        content = self._contents(first, self.ends)
        order = np.lexsort((self.places, self.ids, sizes, content))
        again = np.zeros(len(first), bool)
        again[1:] = (content[order][1:] == content[order][:-1]) & (sizes[order][1:] == sizes[order][:-1])
        leader = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))] if len(order) else order
        self.later = np.zeros(len(first), bool)
        self.later[order] = (self.ids[order] != self.ids[leader]) | (self.places[order] != self.places[leader])

    def _contents(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each piece, from its bytes eight at a time."""
        found = np.zeros(len(starts), np.uint64)
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, 0, (1,))
        open_, at = np.arange(len(starts)), starts.copy()
        while len(open_):
            here = np.minimum(at[open_], ends[open_] - 8) if len(open_) else at
            found[open_] = (found[open_] ^ eight[np.maximum(here, 0)]) * chunks.BASE
            found[open_] ^= found[open_] >> np.uint64(29)
            at[open_] += 8
            open_ = open_[at[open_] < ends[open_]]
        return found


def crowded_substrings(table: DataFrame, length: int, most: int) -> np.ndarray:
    """Sorted hashes of short substrings to pass over, so that no other one brings pieces of twice ``most`` bytes together.

    A chunk tells only of keys with at least its share of ``most``; what all chunks leave out is less than ``most``.
    """
    share = most / max(1, table.count())
    crowded = np.empty(0, np.uint64)
    while True:
        def weigh(batches: Iterator[pa.RecordBatch], crowded: np.ndarray = crowded) -> Iterator[pa.RecordBatch]:
            for row in chunks.rows(batches):
                pieces = Pieces(Texts(row["packed"]), length, crowded)
                going = np.flatnonzero(~pieces.later & (pieces.keys < LAST))
                _, which = np.unique(pieces.keys[going], return_inverse=True)
                sizes = np.bincount(which, (pieces.ends - pieces.first)[going])
                going = going[sizes[which] >= share]
                # All substrings of these pieces are weighed, as the next ones of a common line would crowd in turn.
                inside = chunks.covered(pieces.first[going], pieces.ends[going] - pieces.short + 1, len(pieces.each))
                found, counts = np.unique(pieces.each[inside], return_counts=True)
                weights = counts * (2 * length - pieces.short)
                told = (weights >= share) & (found < LAST)
                yield pa.RecordBatch.from_arrays([pa.array(found[told].astype(np.int64)), pa.array(weights[told])], ["key", "weight"])

        more = table.mapInArrow(weigh, "key long, weight long").groupBy("key").agg(F.sum("weight").alias("weight")) \
            .where(F.col("weight") >= most).select("key").collect()
        if not more:
            return crowded
        crowded = np.sort(np.concatenate([crowded, np.array([r["key"] for r in more], np.uint64)]))


def _sliding(best: np.ufunc, values: np.ndarray, span: int) -> np.ndarray:
    """The best of every ``span`` neighbouring values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = best(values[:len(values) - step], values[step:])
        done += step
    return values


def drop_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier is a document with a smaller id, or a smaller place in the same
    one; overlaps count.  Takes ``doc_id`` and ``text``; returns one row per
    input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (stretches
    removed) and ``kept``, the bytes left.  A null text is empty.  Strings are
    judged on the texts as given and never reach across documents.  Of rows
    that repeat a ``doc_id``, the same place in two of them is not earlier.
    ``length`` is 8 at least.
    """
    table, parts = chunks.pack(docs)
    crowded = crowded_substrings(table, length, chunks.PART_BYTES) if parts > 1 else np.empty(0, np.uint64)

    def smallest(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        pieces = Pieces(texts, length, crowded)
        keys = np.concatenate([pieces.keys, pieces.keys[pieces.within]])
        return keys, np.ones(len(keys), bool)

    def send_pieces(texts: Texts, answers: list[bytes]) -> Message:
        pieces = Pieces(texts, length, crowded)
        dealt = chunks.deal(pieces.keys, parts)
        going = np.flatnonzero(~pieces.later & np.isin(dealt, chunks.told(answers)))
        part = dealt[going] >> np.uint64(24)
        order = np.argsort(part, kind="stable")
        going, part = going[order], part[order]
        data = pieces.data.tobytes()
        out = {}
        for p, own in chunks.by_part(part):
            mine = going[own]
            body = b"".join([data[a:b] for a, b in zip(pieces.first[mine].tolist(), pieces.ends[mine].tolist())])
            columns = np.concatenate([pieces.first[mine], (pieces.ends - pieces.first)[mine], pieces.ids[mine], pieces.places[mine]])
            head = chunks.squeeze(columns)
            out[p] = len(head).to_bytes(8, "little") + head + zstandard.ZstdCompressor(6).compress(body)
        return out

    def repeated(messages: list[bytes]) -> list[bytes | None]:
        first, sizes, ids, places, source, bodies = [], [], [], [], [], []
        for i, message in enumerate(messages):
            head = 8 + int.from_bytes(message[:8], "little")
            columns = chunks.unsqueeze(message[8:head]).reshape(4, -1)
            for known, column in zip((first, sizes, ids, places), columns):
                known.append(column)
            source.append(np.full(columns.shape[1], i))
            bodies.append(np.frombuffer(zstandard.ZstdDecompressor().decompress(message[head:]), np.uint8))
        first, sizes, ids, places, source = (np.concatenate(x) for x in (first, sizes, ids, places, source))
        # Of equal pieces only the first one is sorted; the later ones repeat it as a whole.
        body, ends = np.concatenate(bodies), np.cumsum(sizes)
        data, kinds = body.tobytes(), {}
        kind = np.array([kinds.setdefault(data[a:b], len(kinds)) for a, b in zip((ends - sizes).tolist(), ends.tolist())], np.int64)
        order = np.lexsort((places, ids, kind))
        new = np.diff(kind[order], prepend=-1) != 0
        leader = order[np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.zeros(len(sizes), bool)
        later[order] = (ids[order] != ids[leader]) | (places[order] != places[leader])
        copied = first[later], (first + sizes - length + 1)[later], source[later]
        body = body[np.repeat(~later, sizes)]
        first, sizes, ids, places, source = (x[~later] for x in (first, sizes, ids, places, source))
        # Byte 0 ends every piece; a 0 of the texts becomes 255, which UTF-8 never uses.
        starts = np.cumsum(sizes + 1) - sizes - 1
        text = np.zeros(int((sizes + 1).sum()), np.uint8)
        text[np.arange(len(body)) + np.repeat(np.arange(len(sizes)), sizes)] = np.where(body == 0, 255, body)
        whole = chunks.covered(starts, starts + sizes - length + 1, len(text))
        again = np.zeros(len(text), bool)
        for group, at in _equal_starts(text, whole, length):
            piece = np.searchsorted(starts, at, side="right") - 1
            doc, place = ids[piece], places[piece] + at - starts[piece]
            order = np.lexsort((place, doc, group))
            new = np.diff(group[order], prepend=-1) != 0
            leader = order[np.flatnonzero(new)][np.cumsum(new) - 1]
            again[at[order]] = (doc[order] != doc[leader]) | (place[order] != place[leader])
        turns = np.diff(again.astype(np.int8), prepend=0, append=0)
        opened, closed = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
        piece = np.searchsorted(starts, opened, side="right") - 1
        opened, closed = (x - starts[piece] + first[piece] for x in (opened, closed))
        opened, closed, source = (np.concatenate(x) for x in zip((opened, closed, source[piece]), copied))
        order = np.argsort(source, kind="stable")
        opened, closed = opened[order], closed[order]
        ends = np.searchsorted(source[order], np.arange(len(messages) + 1))
        return [chunks.squeeze(np.concatenate([opened[a:b], closed[a:b]])) if b > a else None for a, b in zip(ends, ends[1:])]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in chunks.rows(batches):
            texts = Texts(row["packed"])
            pieces = Pieces(texts, length, crowded)
            runs = [chunks.unsqueeze(a).reshape(2, -1) for a in row["answers"] or []]
            runs.append(np.stack([pieces.first, pieces.ends - length + 1])[:, pieces.later])
            opened, closed = np.concatenate(runs, axis=1)
            n = int(texts.lengths.sum())
            gone = chunks.covered(opened, closed + length - 1, n)
            starts, ends = texts.starts, texts.starts + texts.lengths
            begins = gone & ~np.concatenate([[False], gone[:-1]])[:n]
            begins[starts[texts.lengths > 0]] = gone[starts[texts.lengths > 0]]
            removed, spans = (np.concatenate([[0], np.cumsum(x)]) for x in (gone, begins))
            left = [pieces.data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts.ids), pa.array(texts.lengths), pa.array(removed[ends] - removed[starts]), pa.array(spans[ends] - spans[starts]),
                 pa.array(left, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    hit = chunks.ask_repeated(table, parts, smallest)
    return chunks.ask(hit, send_pieces, repeated).mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _equal_starts(text: np.ndarray, whole: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Groups of places at which the same ``length`` bytes start, complete groups in each yield."""
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.ndarray((len(text),), "<u8", padded, 0, (1,))
    rest = np.empty(0, np.int64)
    for block in suffixes_from_largest(text, length):
        at = np.concatenate([rest, block[whole[block]]])
        if len(at) < 2:
            rest = at
            continue
        same = np.ones(len(at) - 1, bool)
        for step in [*range(0, length - 8, 8), length - 8]:
            open_ = np.flatnonzero(same)
            same[open_] = eight[at[open_] + step] == eight[at[open_ + 1] + step]
        group = np.concatenate([[0], np.cumsum(~same)])
        cut = int(np.searchsorted(group, group[-1]))  # the last group may go on in the next block
        rest = at[cut:]
        shared = np.concatenate([same[:1], same[1:] | same[:-1], same[-1:]])[:cut]
        if shared.any():
            yield group[:cut][shared], at[:cut][shared]
    if len(rest) > 1:
        yield np.zeros(len(rest), np.int64), rest
