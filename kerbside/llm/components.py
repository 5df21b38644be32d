"""Connected components of links between documents, found in rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import materialized


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the given ones connect: every node to the smallest of its set."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            away = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[away], nodes[label[away]]
        label = new


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's partners, and the node itself, to the smallest of them; ``a`` is the node."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its set's smallest node, for every node that has a link to a smaller one.

    Takes links ``a``, ``b`` in any direction, repeats allowed.  Each round
    links the larger partners of every node to its smallest one, then the
    smaller ones, until every link leads to the smallest node of its set; the
    rounds grow with the logarithm of the longest chain.
    """
    down = materialized(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        tied = _to_smallest(larger)
        down = materialized(tied.select("a", F.col("least").alias("b"))
                            .unionByName(tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        now = down.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
