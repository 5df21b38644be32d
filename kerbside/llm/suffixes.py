"""Suffix order by external induced sorting.

The few suffixes that start a rise after a fall are sorted first; all others
follow from them, each placed by the suffix that starts one byte later.
Placed suffixes wait in one queue per first byte.  Queues beyond a bound lie
on disk, so the text may be far longer than what fits into memory with its order.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

from kerbside.llm.chunks import by_part
from kerbside.llm.phrases import suffix_order


class Queue:
    """Places in order of arrival, at most ``memory`` of them outside an unnamed file."""

    def __init__(self, memory: int):
        self.memory, self.held, self.taken = memory, 0, 0
        self.blocks: list[np.ndarray | tuple[int, int]] = []
        self.file = None

    def add(self, places: np.ndarray) -> None:
        self.blocks.append(places)
        self.held += len(places)
        if self.held > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            for i, block in enumerate(self.blocks):
                if isinstance(block, np.ndarray):
                    self.blocks[i] = (self.file.seek(0, 2), len(block))
                    self.file.write(block.astype(np.int64).tobytes())
            self.held = 0

    def get(self, number: int) -> np.ndarray:
        block = self.blocks[number]
        if isinstance(block, np.ndarray):
            return block
        self.file.seek(block[0])
        return np.frombuffer(self.file.read(8 * block[1]), np.int64)

    def new(self) -> Iterator[np.ndarray]:
        """What has arrived and was not taken yet, and what arrives meanwhile."""
        while self.taken < len(self.blocks):
            some, size = [], 0
            while self.taken < len(self.blocks) and size <= self.memory:
                some.append(self.get(self.taken))
                size += len(some[-1])
                self.taken += 1
            yield np.concatenate(some)

    def backwards(self) -> Iterator[np.ndarray]:
        for number in reversed(range(len(self.blocks))):
            yield self.get(number)[::-1]


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the last one counts as such."""
    change = np.diff(text.astype(np.int16))
    at = np.where(change != 0, np.arange(len(change), dtype=np.int32), len(change))
    at = np.minimum.accumulate(at[::-1])[::-1]
    return np.append(np.append(change, 1)[at] > 0, True)


def _induce(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, memory: int) -> Iterator[np.ndarray]:
    """All places, largest suffix first, given the seeds in order."""
    falls, rises = ([Queue(memory) for _ in range(256)] for _ in range(2))

    def place(after: np.ndarray, queues: list[Queue], kind: bool) -> None:
        before = after[after > 0] - 1
        before = before[rising[before] == kind]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        for byte, own in by_part(text[before]):
            queues[byte].add(before[own])

    own_seeds = dict(by_part(np.sort(text[seeds])))
    seeds = seeds[np.argsort(text[seeds], kind="stable")]
    for byte in range(256):
        for some in falls[byte].new():
            place(some, falls, False)
        if byte in own_seeds:
            place(seeds[own_seeds[byte]], falls, False)
    for byte in reversed(range(256)):
        for some in rises[byte].new():
            yield some
            place(some, rises, True)
        for some in falls[byte].backwards():
            yield some
            place(some, rises, True)
    yield np.array([len(text) - 1])


def _names(text: np.ndarray, seeds: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Number the stretches from each seed to the next by their order; equal stretches share a number."""
    following = np.append(seeds[1:], seeds[-1])
    a, b = order[:-1], order[1:]
    length = (following - seeds)[a] + 1
    same = length == (following - seeds)[b] + 1
    eight = np.ndarray((len(text),), "<u8", np.append(text, np.zeros(8, np.uint8)), 0, (1,))
    open_, step = np.flatnonzero(same), 0
    while len(open_):
        unlike = eight[seeds[a[open_]] + step] ^ eight[seeds[b[open_]] + step]
        beyond = np.maximum(0, 8 - (length[open_] - step)).astype(np.uint64) * np.uint64(8)
        alike = unlike << beyond == 0
        same[open_[~alike]] = False
        step += 8
        open_ = open_[alike]
        open_ = open_[length[open_] > step]
    names = np.empty(len(seeds), np.int64)
    names[order] = np.concatenate([[1], 1 + np.cumsum(~same)])
    return names


def suffixes_from_largest(text: np.ndarray, depth: int | None = None, memory: int = 1 << 20) -> Iterator[np.ndarray]:
    """Places of all suffixes of a byte text, largest first, in blocks.

    The text ends with its only kind of byte 0 after another byte; 0 may also
    stand between pieces.  A queue keeps ``memory`` places outside its file.
    With a depth, suffixes that agree in so many bytes may stand in any order.
    """
    rising = _rising(text)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    rough = np.concatenate([some[is_seed[some]] for some in _induce(text, rising, seeds, memory)])[::-1]
    number = np.zeros(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    names = _names(text, seeds, number[rough])
    # Seeds are two bytes apart at least.
    return _induce(text, rising, seeds[suffix_order(names, depth and depth // 2 + 1)], memory)
