import random

import numpy as np

from kerbside.llm import toxicity

DOCS, LABELS = "doc_id long, text string, toxic string", "doc_id long, toxic int, text string"


def test_nearest_examples_equal_a_full_search():
    rng = np.random.default_rng(3)
    terms = [np.sort(rng.choice(40, rng.integers(0, 9), replace=False)) for _ in range(1000)]
    weights = [w / (np.linalg.norm(w) or 1) for w in (rng.random(len(t)) ** 3 for t in terms)]
    index = toxicity.Index(list(range(1000)), [0] * 1000, terms, weights, 40)
    full = np.zeros((1000, 40))
    for row, t, w in zip(full, terms, weights):
        row[t] = w
    for q in range(0, 1000, 20):
        if not len(terms[q]):
            continue
        near, close = index.nearest(terms[q], weights[q], 25)
        best = np.sort(full @ full[q])[::-1][:25]
        assert np.allclose(close, best[best > 0])
        assert np.allclose(full[index.ids[near]] @ full[q], close)


def test_probabilities_rise_with_votes():
    votes, labels = np.array([0.1, 0.1, 0.2, 0.4, 0.5, 0.9, 0.9]), np.array([0, 0, 1, 0, 0, 1, 1])
    steps, chances = toxicity.rising(votes, labels)
    assert steps.tolist() == [0.1, 0.2, 0.9] and (np.diff(chances) > 0).all()


def made_up(n):
    """Texts of made-up words; toxic ones hold one of a few made-up insults, in any of its forms."""
    random.seed(5)
    rows = []
    for i in range(n):
        words = ["".join(random.choices("abcdefghij", k=6)) for _ in range(40)]
        if i % 4 == 0:
            words[7] = random.choice(["Blorgish", "blorgen", "zwickel", "SNARF"])
        rows.append((i, " ".join(words), i % 4 == 0))
    return rows


def test_unseen_documents_are_told_apart(spark):
    rows = made_up(400)
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, int(toxic), "x") for i, _, toxic in rows if i % 5], LABELS)
    found = {r.doc_id: r for r in toxicity.score(docs, labels).collect()}
    for i, _, toxic in rows:
        assert (found[i].score >= 0.5) == toxic and 0 <= found[i].score <= 1
        assert all(rows[e][2] for e in found[i].evidence) and bool(found[i].evidence) == toxic


def test_odd_documents_and_labels(spark):
    rows = made_up(400)
    odd = [(1000, None, "x"), (1001, "", "x"), (1002, "zwickel " * 300_000, "x"), (5, rows[5][1], "x"), (None, "snarf", None)]
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows] + odd, DOCS)
    labels = spark.createDataFrame([(i, int(toxic), None) for i, _, toxic in rows] + [(0, 1, "again"), (7, None, None), (None, 1, None), (9999, 1, "gone")], LABELS)
    found = toxicity.score(docs, labels).collect()
    assert len(found) == len(rows) + len(odd)
    scores = {r.doc_id: r.score for r in found}
    assert scores[1000] == scores[1001] < 0.5 < scores[1002] and scores[None] > 0.5


def test_without_labels_of_both_kinds_all_score_alike(spark):
    docs = spark.createDataFrame([(1, "snarf", "x"), (2, None, "x")], DOCS)
    none, all_toxic = spark.createDataFrame([], LABELS), spark.createDataFrame([(1, 1, "x")], LABELS)
    assert {r.score for r in toxicity.score(docs, none).collect()} == {0.0}
    assert {r.score for r in toxicity.score(docs, all_toxic).collect()} == {1.0}
    assert toxicity.score(docs.limit(0), none).collect() == []
