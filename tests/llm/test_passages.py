"""Removal of repeated passages against a plain search of every window."""

import random

import pytest

from kerbside.llm import chunks, passages


def brute_words(rows, window):
    words = [(t or "").encode().split() for t in rows]
    first = {}
    for i, own in enumerate(words):
        for at in range(len(own) - window + 1):
            first.setdefault(tuple(own[at:at + window]), i)
    out = {}
    for i, own in enumerate(words):
        gone = {k for at in range(len(own) - window + 1) if first[tuple(own[at:at + window])] < i for k in range(at, at + window)}
        out[i] = (len(own), len(gone), b" ".join(w for k, w in enumerate(own) if k not in gone).decode())
    return out


def repetitive_texts(seed, unit=" "):
    """Made-up texts that share passages of many lengths, copies and runs of one word included."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 6)))
    passages = [unit.join(word() for _ in range(n)) for n in (5, 11, 12, 13, 30, 90)]
    rows = [None, "", " \n", "x", unit.join(["again"] * 70), unit.join(["again"] * 40), "  " * 40]
    for _ in range(70):
        pieces = [rng.choice(passages) if rng.random() < 0.4 else unit.join(word() for _ in range(rng.randint(0, 25))) for _ in range(rng.randint(0, 6))]
        rows.append(unit.join(pieces))
    return rows + rows[20:30]


@pytest.mark.parametrize("window", [12, 13])
def test_removed_words_equal_a_plain_search(texts, monkeypatch, window):
    monkeypatch.setattr(chunks, "PART_BYTES", 3000)
    monkeypatch.setattr(chunks.pack, "__defaults__", (1500,))
    rows = repetitive_texts(2)
    found = passages.drop_repeats(texts(rows), window=window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == brute_words(rows, window)
    assert len(found) == len(rows)


def test_no_documents(texts):
    assert passages.drop_repeats(texts([])).count() == 0
