import hashlib
import random

import pytest

from kerbside.llm import conversations as conv

COLUMNS = "conv_id long, turn long, role string, text string, node int"


def expected(rows, ids):
    """The prefix tree built node by node; turns that share a place go by the digest that the operator orders by."""
    def digest(role, text):
        return hashlib.sha256(f"{len((role or '').encode())}:{role or ''}{text or ''}".encode()).digest()

    talks = {c: [] for c in ids}
    for c, turn, role, text, _ in rows:
        talks[c].append(((turn is not None, turn or 0), digest(role, text), (role or "", text or "")))
    talks = {c: tuple(t[2] for t in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(c)
    out = []
    for node, convs in members.items():
        subtree = [m for m in members if m[:len(node)] == node]
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                    sum(len(m) == len(node) + 1 for m in subtree), sum(not any(o[:-1] == m and o for o in subtree) for m in subtree),
                    sum((len(members[m]) - 1) * len(m[-1][1]) for m in subtree if m),
                    hashlib.sha256(",".join(map(str, sorted(c for c in convs if talks[c] == node))).encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids, **settings):
    turns = spark.createDataFrame(rows, COLUMNS)
    listed = spark.createDataFrame([(c,) for c in ids], "conv_id long")
    return sorted(map(tuple, conv.prefix_tree(conv.spoken(turns), listed, **settings).collect()), key=str)


def talks(seed):
    """Made-up chats: many share openings, one is long, one opening is very common, some turns are odd."""
    random.seed(seed)
    rows = []
    for c in range(60):
        length = 0 if c % 13 == 5 else 70 if c == 7 else random.randint(1, 7)
        for t in range(length):
            said = "hello" if t == 0 and c % 3 else random.choice(["yes", "no", "ä" * 5, "", None])
            rows.append((c, t, random.choice(["user", None]) if t > 1 else "user", said, 0))
    rows += [(c + 100, t, "user", "same", 0) for c in range(30) for t in range(4)]
    rows += [(200, None, "user", "without a turn", 0), (200, None, "user", "without a turn", 0), (200, 3, "user", "x", 0), (200, 3, None, "y", 0)]
    return rows, sorted({*range(60), *range(100, 130), 200, 300})


@pytest.mark.parametrize("piece", [1, 40, 10_000])
def test_prefix_tree_equals_one_built_node_by_node(spark, monkeypatch, piece):
    monkeypatch.setattr(conv, "STRETCH", 16)
    monkeypatch.setattr(conv, "ID_RANGE", 8)
    rows, ids = talks(piece)
    assert found(spark, rows, ids, piece=piece) == expected(rows, ids)


def test_odd_conversation_tables(spark):
    assert found(spark, [], []) == []
    empty = hashlib.sha256(b"4").hexdigest()
    assert found(spark, [], [4]) == [(4, 0, None, 1, 0, 1, 0, empty)]
    assert found(spark, [(None, 0, "user", "nobody's", 0)], [4]) == [(4, 0, None, 1, 0, 1, 0, empty)]
    text = "long " * 200_000
    assert found(spark, [(1, 0, "user", text, 0), (2, 0, "user", text, 0)], [1, 2])[1][6] == len(text)
