"""Fingerprints, covering anchors and components against plain all-pairs versions."""

import random

import numpy as np
import pytest
import xxhash

from kerbside.llm import components, fingerprints


def brute_simhash(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(values, distance):
    """The smallest index that each value reaches over steps of at most ``distance`` bits."""
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("distance", [1, 3, 4, 5, 7])
def test_every_close_pair_meets_at_a_home_anchor(distance):
    rng = random.Random(distance)
    for _ in range(200):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), distance):
            b ^= 1 << bit
        met = False
        for first, width, threshold in fingerprints.blocks(distance):
            parts = np.array([a, b], np.uint64) >> np.uint64(first) & np.uint64((1 << width) - 1)
            index, anchor, home = fingerprints.anchors(parts, width, threshold)
            of_b = set(anchor[index == 1].tolist())
            met |= bool(of_b & set(anchor[(index == 0) & home].tolist()))
        assert met


@pytest.mark.parametrize("tile", [fingerprints.TILE, 3])
def test_groups_equal_all_pairs(texts, monkeypatch, tile):
    monkeypatch.setattr(fingerprints, "TILE", tile)
    rng = random.Random(4)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(300)) for _ in range(12)]
    rows = [None, "", " \t", "One two", "one TWO", "É é", "é é"] + base
    for text in base * 8:
        words = text.split()
        words[rng.randrange(300)] = "changed"
        rows.append(" ".join(words))
    values = [brute_simhash(t) for t in rows]
    expected = brute_components(values, 4)
    assert len(set(expected)) < len(rows) - 50
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in fingerprints.near_copies(texts(rows)).collect()}
    assert found == {i: (v, c) for i, (v, c) in enumerate(zip(values, expected))}


def test_long_chains_and_hubs_become_one_component(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    hub = [(100 + i, 100) for i in range(1, 50)] + [(7, 7)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    found = {r.node: r.component for r in components.connect(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 50)}


def test_no_documents(texts):
    assert fingerprints.near_copies(texts([])).count() == 0
