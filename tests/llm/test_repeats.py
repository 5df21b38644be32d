"""Suffix order and removal of repeated strings against plain versions."""

import random

import numpy as np
import pytest
from test_passages import repetitive_texts

from kerbside.llm import chunks, repeats, suffixes


@pytest.mark.parametrize("memory", [1 << 20, 5])
@pytest.mark.parametrize("letters", [b"\1", b"\1\2", b"\0\1\2", bytes(range(256))])
def test_suffixes_in_order(letters, memory):
    rng = random.Random(len(letters))
    for n in (1, 2, 3, 50, 400):
        text = bytes(rng.choices(letters, k=n)).rstrip(b"\0").lstrip(b"\0").replace(b"\0\0", b"\0") or b"\1"
        text += b"\0"
        found = np.concatenate(list(suffixes.suffixes_from_largest(np.frombuffer(text, np.uint8), memory=memory)))
        if letters[0]:
            assert found.tolist() == sorted(range(len(text)), key=lambda i: text[i:], reverse=True)
        assert sorted(found.tolist()) == list(range(len(text)))


def brute_bytes(rows, length):
    data = [(t or "").encode() for t in rows]
    first = {}
    for i, own in enumerate(data):
        for at in range(len(own) - length + 1):
            first.setdefault(own[at:at + length], (i, at))
    out = {}
    for i, own in enumerate(data):
        gone = np.zeros(len(own) + 1, bool)
        for at in range(len(own) - length + 1):
            if first[own[at:at + length]] != (i, at):
                gone[at:at + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out[i] = (len(own), int(gone.sum()), spans, bytes(b for b, g in zip(own, gone) if not g))
    return out


@pytest.mark.parametrize("length", [8, 41, 100])
def test_removed_bytes_equal_a_plain_search(texts, monkeypatch, length):
    monkeypatch.setattr(chunks, "PART_BYTES", 3000)
    monkeypatch.setattr(chunks.pack, "__defaults__", (1500,))
    rows = repetitive_texts(length) + ["\0\0a" * 90, "\0" * 300, "aé" * 200]
    found = repeats.drop_repeats(texts(rows), length=length).collect()
    assert {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in found} == brute_bytes(rows, length)
    assert len(found) == len(rows)


def test_a_common_line_brings_no_crowd_together(texts):
    rng = random.Random(5)
    noise = lambda: "".join(rng.choices("abcdefghij ", k=150))
    rows = [noise() + "This line of fifty characters stands in every text." + noise() for _ in range(400)]
    table, _ = chunks.pack(texts(rows), 20_000)
    packed = [chunks.Texts(r.packed) for r in table.collect()]

    def largest(crowded):
        sizes = {}
        for own in packed:
            pieces = repeats.Pieces(own, 100, crowded)
            for key, size in zip(pieces.keys.tolist(), (pieces.ends - pieces.first).tolist()):
                sizes[key] = sizes.get(key, 0) + size
        return max(sizes.values())

    most = 5000
    assert largest(np.empty(0, np.uint64)) > 2 * most
    assert largest(repeats.crowded_substrings(table, 100, most)) < 2 * most


def test_no_documents(texts):
    assert repeats.drop_repeats(texts([])).count() == 0
