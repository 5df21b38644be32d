"""Merkle manifest of a data set, with a proof for every document.

Documents are the leaves of one hash tree per language; the roots of these
trees are the leaves of a last one, whose root stands for the whole data set.
Whoever holds that root can check a single document against it with the
digests beside its way up, its proof.

Proofs are found by pointer jumping.  Every node starts with the digests beside
it and points to its parent.  Joining the nodes with themselves doubles the
distance to the node that they point to and joins the two stretches of digests,
until every leaf points to the root: five joins for four thousand million leaves.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.places import numbered
from kerbside.session import shared_folder

#: Columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Languages up to which their roots and proofs, a few hundred bytes each, are sent to every task.
FEW_TREES = 10_000
#: Levels of a tree that one task builds at a time, over at most two to this power neighbouring nodes.
LEVELS = 10
STEP = "struct<before:binary,after:binary>"
NODES = "tree long, size long, level int, place long, digest string, step " + STEP


def leaf_digest(*values: Column) -> Column:
    """Digest of one row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def fold(digest: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    def hexed(value: Column) -> Column:
        return F.lower(F.hex(value))

    return F.aggregate(steps, digest, lambda low, step: F.sha2(F.concat(hexed(step["before"]), low, hexed(step["after"])), 256))


def proof_digest(steps: Column) -> Column:
    """Digest of all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"])))), ""), 256)


def _levels_of_block(nodes: pa.Table, levels: int) -> pa.Table:
    """The nodes above up to ``2 ** levels`` neighbours of one level, each with the digests beside it.

    The last node has no step: it is the root, or a node that the next block goes on with.
    """
    nodes = nodes.sort_by("place")
    tree, size, level, place = (nodes.column(c)[0].as_py() for c in ("tree", "size", "level", "place"))
    digests, found = nodes.column("digest").to_pylist(), []
    for _ in range(levels):
        if size <= 1 << level:
            break
        above = []
        for i in range(0, len(digests), 2):
            pair = digests[i:i + 2]
            raw = [bytes.fromhex(d) for d in pair]
            for k, digest in enumerate(pair):
                found.append((tree, size, level, place + i + k, digest, {"before": b"".join(raw[:k]), "after": b"".join(raw[k + 1:])}))
            above.append(hashlib.sha256("".join(pair).encode()).hexdigest())
        digests, place, level = above, place >> 1, level + 1
    found.append((tree, size, level, place, digests[0], None))
    names = ["tree", "size", "level", "place", "digest", "step"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.struct([("before", pa.binary()), ("after", pa.binary())])]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)


def prove(leaves: DataFrame, levels: int = LEVELS) -> tuple[DataFrame, DataFrame]:
    """Roots (``tree``, ``root``) and proofs (``tree``, ``place``, ``steps``) of hash trees.

    ``leaves`` holds ``tree``, ``size``, ``place`` and ``digest``.  A tree of
    one leaf has that leaf as its root and no proof.
    """
    spark, folder = leaves.sparkSession, shared_folder(leaves.sparkSession, "tree")
    height = int(leaves.agg(F.coalesce(F.max("size"), F.lit(1))).first()[0] - 1).bit_length()
    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    for level in range(0, max(height, 1), levels):
        blocks = nodes.groupBy("tree", F.shiftright("place", levels))
        blocks.applyInArrow(lambda block: _levels_of_block(block, levels), NODES).write.parquet(f"{folder}/from={level}")
        built = spark.read.schema(NODES).parquet(f"{folder}/from={level}")
        nodes = built.where((F.col("level") == level + levels) & F.col("step").isNull()).select("tree", "size", "level", "place", "digest")
    built = spark.read.schema(NODES).option("basePath", folder).parquet(f"{folder}/from=*")
    is_root = F.col("step").isNull() & (F.col("size") <= F.expr("shiftleft(1L, level)"))
    roots = built.where(is_root).select("tree", F.col("digest").alias("root"))
    paths = built.where("step is not null").select("tree", "level", "place", F.array("step").alias("steps"))
    span = 1
    while span < height:
        # Only nodes at every second multiple of the distance are still asked for; the ones between lead on from them.
        upper = paths.where(F.col("level") % (2 * span) == span).select(
            "tree", (F.col("level") - span).alias("level"), F.col("place").alias("above"), F.col("steps").alias("more"))
        lower = paths.where(F.col("level") % (2 * span) == 0).withColumn("above", F.shiftright("place", span))
        joined = lower.join(upper, ["tree", "level", "above"], "left").select(
            "tree", "level", "place", F.concat("steps", F.coalesce("more", F.array().cast(f"array<{STEP}>"))).alias("steps"))
        span *= 2
        if span < height:
            joined.write.parquet(f"{folder}/span={span}")
            joined = spark.read.schema(joined.schema).parquet(f"{folder}/span={span}")
        paths = joined
    return roots, paths.where("level = 0").select("tree", "place", "steps")


def manifest(docs: DataFrame, keep: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """Digest, roots and proof of every document.

    Takes the columns ``FIELDS``; returns one row per input row: ``doc_id``,
    the columns of ``keep``, ``leaf``, ``subroot`` (of its language), ``root``
    and ``steps``, the digests before and after it on each level, leaf to root.
    Leaves stand in the order of ``doc_id``, rows repeated with it in that of
    their digests; null comes first and is a value of its own.  An empty table
    gives no rows.
    """
    keep = keep or {}
    digests = docs.select("doc_id", "lang", leaf_digest(*[F.col(c) for c in FIELDS]).alias("leaf"), *[v.alias(k) for k, v in keep.items()])
    placed = numbered(digests, ["lang"], ["doc_id", "leaf"])
    folder = shared_folder(docs.sparkSession, "leaves")
    placed.write.parquet(folder)
    placed = docs.sparkSession.read.schema(placed.schema).parquet(folder)
    trees = numbered(placed.groupBy("lang").agg(F.first("size").alias("leaves")).withColumn("all", F.lit(0)), ["all"], ["lang"]).select(
        F.col("lang").alias("tree_lang"), F.col("place").alias("tree"), F.col("size").alias("trees"))
    leaves = placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).drop("lang", "tree_lang")
    subroots, low = prove(leaves.select("tree", "size", "place", F.col("leaf").alias("digest")), levels)
    tops = trees.join(subroots, "tree").select(F.lit(0).cast("long").alias("all"), "tree", "trees", F.col("root").alias("subroot"))
    roots, high = prove(tops.select(F.col("all").alias("tree"), F.col("trees").alias("size"), F.col("tree").alias("place"), F.col("subroot").alias("digest")))
    none = F.array().cast(f"array<{STEP}>")
    tops = tops.join(roots.withColumnRenamed("tree", "all"), "all").join(
        high.select(F.col("place").alias("tree"), F.col("steps").alias("high")), "tree", "left").select("tree", "subroot", "root", "high")
    if trees.count() <= FEW_TREES:  # so that a common language's documents are not dealt to one task
        tops = F.broadcast(tops)
    return leaves.join(low, ["tree", "place"], "left").join(tops, "tree").select(
        "doc_id", *keep, "leaf", "subroot", "root", F.concat(F.coalesce("steps", none), F.coalesce("high", none)).alias("steps"))
