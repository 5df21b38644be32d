"""Prefix tree of conversations: which openings they share, and what sharing them saves.

Every distinct opening, the first so many turns of a conversation, is a node;
its parent is the opening one turn shorter.  Sums over whole subtrees are found
by centroid decomposition, so that neither a long conversation nor an opening
that most of them share makes the work long.  A node whose subtree weighs more
than half of its piece of the tree lies on one path from the piece's top; the
lowest such node is the centre.  What lies below the centre is summed once and
added to all nodes on that path; then the centre goes, and the pieces left, at
most half as heavy, are taken in turn.  Heavy pieces are cut by joins over the
cluster, light ones many at a time within tasks, in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.places import numbered
from kerbside.session import shared_folder

#: Weight (turns of all conversations in it) above which a piece is cut over the cluster, and of what a task takes at a time.
PIECE = 10_000
#: Turns of a conversation that are added up in one go, and range of conversation ids that are written together.
STRETCH, ID_RANGE = 1024, 4096
ROOT = b"\0" * 16
SUMS = ("n_leaves", "saved_tokens")


def spoken(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``said``, a digest of role and text, and ``n_chars`` of the text; null counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return turns.select("conv_id", "turn", F.unhex(said).alias("said"), F.length(text).cast("long").alias("n_chars"))


def _key(*halves: Column) -> Column:
    return F.unhex(F.concat(*[F.lpad(F.hex(half), 16, "0") for half in halves]))


def openings(said: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and opening of it: ``node``, ``parent``, ``depth`` and how many turns follow.

    An opening's key joins the hashes of its turns, each taken with its place.
    They are joined within stretches of turns first, then over the stretches.
    """
    spark, folder = said.sparkSession, shared_folder(said.sparkSession, "openings")
    turns = numbered(said, ["conv_id"], ["turn", "said"]).withColumn("stretch", F.floor(F.col("place") / STRETCH))
    hashes = {"a": F.xxhash64("place", "said"), "b": F.xxhash64("said", "place")}
    turns.withColumns(hashes).write.parquet(f"{folder}/turns")
    turns = spark.read.schema(turns.withColumns(hashes).schema).parquet(f"{folder}/turns")
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    begun = turns.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0")).select(
        "conv_id", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(c) for c in ("a0", "b0")])
    within = Window.partitionBy("conv_id", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    joined = turns.withColumns({"a1": F.bit_xor("a").over(within), "b1": F.bit_xor("b").over(within)}).join(begun, ["conv_id", "stretch"])
    a, b = F.col("a0").bitwiseXOR(F.col("a1")), F.col("b0").bitwiseXOR(F.col("b1"))
    steps = joined.select("conv_id", (F.col("place") + 1).alias("depth"), _key(a, b).alias("node"),
                          _key(a.bitwiseXOR(F.col("a")), b.bitwiseXOR(F.col("b"))).alias("parent"), "n_chars",
                          (F.col("size") - F.col("place") - 1).alias("after"))
    lengths = turns.where("place = 0").select("conv_id", F.col("size").alias("after"))
    starts = conversations.select("conv_id").where("conv_id is not null").distinct().join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
        F.lit(0).cast("long").alias("n_chars"), F.coalesce("after", F.lit(0)).alias("after"))
    steps.unionByName(starts).write.parquet(f"{folder}/steps")
    return spark.read.schema(starts.schema).parquet(f"{folder}/steps")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of all ids of each node, whose rows follow each other; only one row's ids are held."""
    node = state = None
    for batch in batches:
        done = []
        for found, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if found == node:
                state.update(b"," + ids.encode())
                continue
            if state:
                done.append((node, state.hexdigest()))
            node, state = found, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])


def ends(steps: DataFrame) -> DataFrame:
    """Digest of the conversations that end at each node, their ids ascending and joined by commas."""
    written = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    chunks = steps.where("after = 0").groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("chunk")).agg(written.alias("ids"))
    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(_hash_ids, "node binary, ends_sha256 string")


def _cut(tree: DataFrame, steps: DataFrame, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Cut pieces heavier than ``limit`` at their centres until none is left; return the pieces' nodes and the centres taken out."""
    spark, folder, light, centres = tree.sparkSession, shared_folder(tree.sparkSession, "pieces"), [], []
    columns = tree.columns
    for turn in count():
        totals = tree.groupBy("piece").agg(F.max("weight").alias("total")).where(F.col("total") > limit)
        found = tree.join(totals, "piece").where("2 * weight > total").groupBy("piece", "total").agg(
            F.min_by(F.struct("node", "depth", "weight"), "weight").alias("centre"))
        found.write.parquet(f"{folder}/centres-{turn}")
        found = spark.read.schema(found.schema).parquet(f"{folder}/centres-{turn}")
        if found.isEmpty():
            return reduce(DataFrame.unionByName, light, tree), centres
        light.append(tree.join(found, "piece", "left_anti").select(columns))
        # A node's conversation tells through which child of the centre it passes, if through any.
        child = steps.select(F.col("conv_id").alias("owner"), F.col("depth").alias("at"), F.col("node").alias("child"), F.col("parent").alias("from"))
        placed = tree.join(found, "piece").join(
            child, (F.col("conv_id") == F.col("owner")) & (F.col("centre.depth") + 1 == F.col("at"))
            & (F.col("from") == F.col("centre.node")) & (F.col("depth") > F.col("centre.depth")), "left").select(*columns, "total", "centre", "child")
        placed.write.parquet(f"{folder}/placed-{turn}")
        placed = spark.read.schema(placed.schema).parquet(f"{folder}/placed-{turn}")
        is_centre = F.col("node") == F.col("centre.node")
        sums = placed.where(is_centre | F.col("child").isNotNull()).groupBy("piece").agg(*[F.sum(f"own_{c}").alias(f"more_{c}") for c in SUMS])
        on_path = F.col("2w") > F.col("total")
        changed = placed.withColumn("2w", 2 * F.col("weight")).join(sums, "piece").withColumns(
            {c: F.col(c) + F.when(on_path, F.col(f"more_{c}")).otherwise(0) for c in SUMS}
            | {"weight": F.col("weight") - F.when(on_path & ~is_centre, F.col("centre.weight")).otherwise(0),
               "piece": F.coalesce("child", "piece")})
        changed = changed.select(*columns, is_centre.alias("is_centre"))
        changed.write.parquet(f"{folder}/tree-{turn}")
        changed = spark.read.schema(changed.schema).parquet(f"{folder}/tree-{turn}")
        centres.append(changed.where("is_centre").select(columns))
        tree = changed.where("not is_centre").select(columns)


def _sum_pieces(table: pa.Table) -> pa.Table:
    """Add up ``SUMS`` over the subtrees of all pieces of a tree that a task holds, by centroid decomposition."""
    table = table.sort_by("depth")
    n = len(table)
    above = pc.index_in(table.column("parent"), value_set=table.column("node").combine_chunks())
    names = pc.dictionary_encode(table.column("piece").combine_chunks()).indices.to_pylist()
    parent = [-1 if a is None or names[a] != own else a for a, own in zip(above.to_pylist(), names)]
    # Places in depth-first order: a subtree takes as many places as it has nodes, from its top's place on.
    size, place, top, free = [1] * n, [0] * n, list(range(n)), 0
    for i in range(n - 1, -1, -1):
        if parent[i] >= 0:
            size[parent[i]] += size[i]
    following = [0] * n
    for i, p in enumerate(parent):
        if p < 0:
            place[i], free = free, free + size[i]
        else:
            place[i], top[i] = following[p], top[p]
            following[p] += size[i]
        following[i] = place[i] + 1
    parent, size, place, top = map(np.array, (parent, size, place, top))
    weight = table.column("weight").to_numpy().copy()
    own = np.stack([table.column(f"own_{c}").to_numpy() for c in SUMS], 1)
    found = np.stack([table.column(c).to_numpy() for c in SUMS], 1)
    left = np.arange(n)
    while len(left):
        path = left[2 * weight[left] > weight[top[left]]]
        centre = np.full(n, -1)
        centre[top[path]] = path  # the last one counts, and nodes are in order of depth
        of_path, of_left = centre[top[path]], centre[top[left]]
        below = (place[left] > place[of_left]) & (place[left] < place[of_left] + size[of_left])
        inside, sums = below | (left == of_left), np.zeros((n, len(SUMS)), np.int64)
        np.add.at(sums, of_left[inside], own[left[inside]])
        found[path] += sums[of_path]
        weight[path] -= np.where(path == of_path, 0, weight[of_path])
        # Nodes below a centre go to the piece of the centre's child above them: the nearest before them in their old piece.
        under = left[below]
        tops = under[parent[under] == of_left[below]]
        at = top[tops] * n + place[tops]
        order = np.argsort(at)
        if len(tops):
            top[under] = tops[order][np.searchsorted(at[order], top[under] * n + place[under], "right") - 1]
        left = left[left != of_left]
    for k, name in enumerate(SUMS):
        table = table.set_column(table.column_names.index(name), name, pa.array(found[:, k]))
    return table


def prefix_tree(said: DataFrame, conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row per distinct opening of conversations, the empty one included.

    ``said`` is what ``spoken`` returns, ``conversations`` lists all ``conv_id``,
    those without turns too.  Turns go by ``turn``, null first, equal ones by
    their digests; rows without a ``conv_id`` are left out.  Returns
    ``conv_id``, the smallest conversation with that opening; ``depth``, its
    turns; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the
    openings in its subtree that no conversation goes on from;
    ``saved_tokens``, the characters that its subtree need not store again; and
    ``ends_sha256`` (see ``ends``).  Without conversations there are no rows.
    """
    spark, folder = said.sparkSession, shared_folder(said.sparkSession, "nodes")
    steps = openings(said.where("conv_id is not null"), conversations)
    nodes = steps.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("n_chars").alias("n_chars"),
        F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("after") + 1).alias("weight"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(nodes.schema).parquet(f"{folder}/nodes")
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("parent", "node")
    zero = F.lit(0).cast("long")
    tree = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)).select(
        "node", "parent", "conv_id", "depth", "n_convs", "n_children", "weight", F.lit(ROOT).alias("piece"),
        (F.col("n_children") == 0).cast("long").alias("own_n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("own_saved_tokens"),
        *[zero.alias(c) for c in SUMS])
    tree.write.parquet(f"{folder}/tree")
    tree = spark.read.schema(tree.schema).parquet(f"{folder}/tree")
    tasks = 1 + (tree.where(F.col("node") == ROOT).select("weight").first() or [0])[0] // piece
    pieces, centres = _cut(tree, steps, piece)
    summed = pieces.groupBy(F.pmod(F.xxhash64("piece"), F.lit(tasks))).applyInArrow(_sum_pieces, tree.schema)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return reduce(DataFrame.unionByName, centres, summed).join(above, "parent", "left").join(ends(steps), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *SUMS, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
