"""Toxicity of documents by their nearest labelled examples.

A document is a vector of the words and word beginnings that labelled examples
show to go with toxic texts, weighted by TF-IDF.  Its nearest examples by
cosine vote on it, each by its closeness; votes become probabilities as they
did for the examples themselves, and the nearest examples are the evidence.

The search is exact.  Examples lie in blocks, and the index knows the greatest
weight of each term in each block; this bounds what a block can reach, so
blocks are read from the most promising one on until no other can matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import shared_folder

#: Labelled documents that the examples are drawn from at random; more are not used.
EXAMPLES = 20_000
NEIGHBOURS = 25
#: Examples in a block of the index, and blocks that are read at a time.
BLOCK, READ = 64, 4
#: A term is used if at least so many examples hold it, and its share of toxic ones is above the average by so much (chi-squared).
LEAST_HELD, LEAST_CHI2 = 5, 60
#: Lengths of word beginnings, which join the forms of one word.
STEMS = (4, 5, 6)
#: Closeness that a vote needs to count as much as the average of all examples.
PRIOR = 1.0
WORD = re.compile(r"[^\W\d_]+")
VECTOR = "doc_id long, terms array<int>, counts array<int>"


def terms_of(word: str) -> list[str]:
    return [word, *[word[:k] + "*" for k in STEMS if len(word) > k]]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, toxic = Counter(), Counter()
        for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic"))):
            found = {t for w in set(WORD.findall((text or "").lower())) for t in terms_of(w)}
            held.update(found)
            if label:
                toxic.update(found)
        yield pa.RecordBatch.from_pydict({"term": pa.array(list(held), pa.string()), "held": pa.array(list(held.values()), pa.int64()),
                                          "toxic": pa.array([toxic[t] for t in held], pa.int64())})


def choose_terms(examples: DataFrame) -> list[str]:
    """Terms that go with toxic examples; ``examples`` holds ``text`` and ``toxic``."""
    total = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < total[1] < total[0]:
        return []
    rate = total[1] / total[0]
    counts = examples.select("text", "toxic").mapInArrow(_count_terms, "term string, held long, toxic long").groupBy("term").agg(
        F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    over = F.col("toxic") - F.col("held") * rate
    chosen = counts.where((F.col("held") >= LEAST_HELD) & (over > 0) & (over * over / (F.col("held") * rate * (1 - rate)) >= LEAST_CHI2))
    return sorted(row.term for row in chosen.select("term").collect())


def vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """How often each document holds each of ``terms``, by their places in the list."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, known = {t: i for i, t in enumerate(terms)}, {}
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                counts = Counter()
                for word, n in Counter(WORD.findall((text or "").lower())).items():
                    own = known.get(word)
                    if own is None:
                        own = known[word] = tuple(places[t] for t in terms_of(word) if t in places)
                    for t in own:
                        counts[t] += n
                found.append(counts)
            if len(known) > 500_000:
                known.clear()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array([list(part(c)) for c in found], pa.list_(pa.int32())) for part in (Counter.keys, Counter.values))],
                                             ["doc_id", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, VECTOR)


class Index:
    """Examples as unit vectors, by term and block."""

    def __init__(self, ids: list[int], toxic: list[int], terms: list[np.ndarray], weights: list[np.ndarray], n_terms: int):
        # Examples with the same strongest term share blocks, which keeps the blocks' bounds close.
        order = sorted(range(len(ids)), key=lambda i: (terms[i][np.argmax(weights[i])] if len(terms[i]) else n_terms, ids[i]))
        self.ids, self.toxic = np.array([ids[i] for i in order], np.int64), np.array([toxic[i] for i in order], np.float64)
        self.blocks = -(-len(ids) // BLOCK)
        example = np.repeat(np.arange(len(order)), [len(terms[i]) for i in order])
        term = np.concatenate([terms[i] for i in order] + [np.empty(0, np.int64)]).astype(np.int64)
        weight = np.concatenate([weights[i] for i in order] + [np.empty(0)])
        cell = term * self.blocks + example // BLOCK
        by_cell = np.argsort(cell, kind="stable")
        self.example, self.weight = example[by_cell], weight[by_cell]
        self.start = np.searchsorted(cell[by_cell], np.arange(n_terms * self.blocks + 1))
        self.most = np.zeros(n_terms * self.blocks)
        np.maximum.at(self.most, cell, weight)
        self.most = self.most.reshape(n_terms, self.blocks)

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a term, nearest first."""
        bound = weights @ self.most[terms]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        near, scores, worst = np.empty(0, np.int64), np.empty(0), 0.0
        for first in range(0, len(order), READ):
            blocks = order[first:first + READ]
            if len(near) == k and bound[blocks[0]] <= worst:
                break
            read = np.zeros((len(blocks), BLOCK))
            for row, block in zip(read, blocks):
                for t, w in zip(terms, weights):
                    a, b = self.start[t * self.blocks + block], self.start[t * self.blocks + block + 1]
                    if a < b:
                        row[self.example[a:b] - block * BLOCK] += w * self.weight[a:b]
            row, column = np.nonzero(read)
            near, scores = np.concatenate([near, blocks[row] * BLOCK + column]), np.concatenate([scores, read[row, column]])
            best = np.lexsort((near, -scores))[:k]
            near, scores = near[best], scores[best]
            worst = scores[-1] if len(scores) else 0.0
        return near, scores


def rising(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Steps (vote, probability) that never fall as votes rise and fit the labels best; each keeps a little doubt."""
    steps: list[list[float]] = []
    for vote in np.unique(votes):
        own = labels[votes == vote]
        steps.append([vote, own.sum(), len(own)])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, toxic, n = steps.pop()
            steps[-1][1] += toxic
            steps[-1][2] += n
    return np.array([s[0] for s in steps]), np.array([(s[1] + 0.5) / (s[2] + 1) for s in steps])


def score(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Probability that a document is toxic, with the examples that say so.

    Takes ``doc_id`` and ``text`` of documents, and ``doc_id`` and ``toxic``
    (0 or 1; null is left out) of labelled ones among them.  Returns one row per
    document: ``doc_id``, ``score`` and ``evidence``, the ids of up to three
    nearest examples.  A text without any telling term, such as null or an empty
    one, gets the probability of such examples; without labels of both kinds
    every document gets the share of toxic ones, or 0 if there are none.
    """
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession, "toxicity")
    labels = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    drawn.join(docs.select("doc_id", "text"), "doc_id").dropDuplicates(["doc_id"]).write.parquet(f"{folder}/examples")
    drawn = spark.read.schema("doc_id long, toxic int, text string").parquet(f"{folder}/examples")
    terms = choose_terms(drawn)
    vectors(docs, terms).write.parquet(f"{folder}/vectors")
    stored = spark.read.schema(VECTOR).parquet(f"{folder}/vectors")
    held = dict(stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    n_docs = stored.count()
    rarity = np.array([math.log(1 + n_docs / held.get(t, 1)) for t in range(len(terms))])

    def weigh(places: list[int], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        at = np.array(places, np.int64)
        weights = (1 + np.log(np.array(counts, np.float64))) * rarity[at]
        return at, weights / (np.linalg.norm(weights) or 1)

    rows = vectors(drawn, terms).join(drawn.select("doc_id", "toxic"), "doc_id").collect()
    weighed = [weigh(row.terms, row.counts) for row in rows]
    index = Index([r.doc_id for r in rows], [r.toxic for r in rows], [t for t, _ in weighed], [w for _, w in weighed], len(terms))
    average = float(index.toxic.mean()) if rows else 0.0
    shared = spark.sparkContext.broadcast(index)

    def vote(doc: int, places: list[int], counts: list[int], alone: bool) -> tuple[float, list[int]]:
        """Share of toxic votes; ``alone`` keeps an example from voting on itself."""
        if not places:
            return -1.0, []
        near, close = shared.value.nearest(*weigh(places, counts), NEIGHBOURS + alone)
        if alone:
            other = shared.value.ids[near] != doc
            near, close = near[other][:NEIGHBOURS], close[other][:NEIGHBOURS]
        toxic = (close @ shared.value.toxic[near] + PRIOR * average) / (close.sum() + PRIOR)
        return float(toxic), shared.value.ids[near[:3]].tolist()

    def voted(alone: bool, probability: Callable[[np.ndarray], np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [vote(*row, alone) for row in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(probability(np.array([v for v, _ in found])), pa.float64()),
                                                  pa.array([e for _, e in found], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])
        return run

    scored = "doc_id long, score double, evidence array<long>"
    if not terms:
        return stored.mapInArrow(voted(False, lambda votes: np.full(len(votes), average)), scored)
    own = vectors(drawn, terms).mapInArrow(voted(True, lambda votes: votes), scored).select("doc_id", "score").collect()
    labelled = {r.doc_id: r.toxic for r in rows}
    votes, chances = rising(np.array([r.score for r in own]), np.array([labelled[r.doc_id] for r in own]))
    return stored.mapInArrow(voted(False, lambda found: chances[np.maximum(np.searchsorted(votes, found, "right") - 1, 0)]), scored)
