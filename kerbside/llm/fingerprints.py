"""SimHash near-duplicates by anchor-point covering.

A fingerprint's bits fall into blocks; two fingerprints few bits apart are
close in at least one of them.  In each block the words of a covering code are
anchors: every fingerprint has a home anchor within the code's radius and is
copied to all anchors within that radius plus the block's threshold, so close
fingerprints meet at a home anchor and only there are they compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.components import connect, stars
from kerbside.session import materialized

BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Fingerprints compared at one anchor in one go; an anchor with more is split into tiles.
TILE = 4096


def simhash(text: str | None, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    count = max(1, len(words) - shingle + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64, count)
    planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(planes[:, k], minlength=256) @ BITS for k in range(8)])
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def blocks(max_distance: int) -> list[tuple[int, int, int]]:
    """First bit, width and threshold of each block.

    Were a pair further apart than its threshold in every block, it would be
    ``max_distance + 1`` bits apart at least.
    """
    n = max(1, min(64, max_distance + 1, 3 if max_distance <= 5 else max_distance // 2 + 1))
    edges = [64 * i // n for i in range(n + 1)]
    over = max_distance + 1 - n
    return [(edges[i], edges[i + 1] - edges[i], over // n + (i < over % n)) for i in range(n)]


def _hamming_bits(width: int) -> int:
    """Width of the largest Hamming code that fits; its words lie within one bit of any value."""
    return (1 << (width + 1).bit_length() - 1) - 1


def anchors(values: np.ndarray, width: int, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index, anchor and whether it is home, for all anchors within reach of each value of ``width`` bits.

    Anchors are a Hamming code on the low bits with the high bits kept as they
    are; with threshold 0 the values are their own anchors.
    """
    index = np.arange(len(values))
    if threshold == 0:
        return index, values, np.ones(len(values), bool)
    bits = _hamming_bits(width)

    def syndrome(x: np.ndarray) -> np.ndarray:
        out = np.zeros(len(x), np.uint64)
        for i in range(bits):
            out ^= np.where(x >> np.uint64(i) & np.uint64(1), np.uint64(i + 1), np.uint64(0))
        return out

    wrong = syndrome(values)
    home = np.where(wrong > 0, values ^ (np.uint64(1) << (np.maximum(wrong, np.uint64(1)) - np.uint64(1))), values)
    found_index, found = [index], [home]
    for n in range(threshold + 2):
        for flipped in combinations(range(width), n):
            mask = np.uint64(sum(1 << i for i in flipped))
            mark = np.uint64(0)
            for i in flipped:
                mark ^= np.uint64(i + 1 if i < bits else 0)
            near = np.flatnonzero(wrong == mark)
            found_index.append(near)
            found.append(values[near] ^ mask)
    index, anchor = np.concatenate(found_index), np.concatenate(found)
    is_home = np.arange(len(index)) < len(values)
    fresh = is_home | (anchor != home[index])
    return index[fresh], anchor[fresh], is_home[fresh]


def _place(max_distance: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, value = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for block, (first, width, threshold) in enumerate(blocks(max_distance)):
                part = value >> np.uint64(first) & np.uint64((1 << width) - 1)
                index, anchor, home = anchors(part, width, threshold)
                key = (anchor * np.uint64(64) + np.uint64(block)).view(np.int64)
                for at in range(0, len(index), 100_000):
                    cut = slice(at, at + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key[cut]), node.take(pa.array(index[cut])), batch.column(1).take(pa.array(index[cut])), pa.array(home[cut])],
                        ["anchor", "node", "value", "home"])

    return place


def _close_pairs(max_distance: int):
    """Compare home fingerprints with all others at their anchor; of each connected set, link all to the smallest."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            table = batch if rest is None else rest if batch is None else pa.concat_batches([rest, batch])
            if table is None:
                return
            anchor, node, value, home, tile = (c.to_numpy(zero_copy_only=False) for c in table.columns)
            new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(tile) != 0)) + 1
            if batch is not None:  # the last group may go on in the next batch
                cut = int(new[-1]) if len(new) else 0
                rest = table.slice(cut)
            else:
                cut = len(anchor)
            bounds = np.concatenate([[0], new[new < cut], [cut]]) if cut else np.zeros(1, np.int64)
            for u, v in _linked(node, value.view(np.uint64), home, bounds, max_distance):
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["a", "b"])

    return compare


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _linked(node, value, home, bounds, max_distance, most=2_000_000):
    sizes = np.diff(bounds)
    group = np.repeat(np.arange(len(sizes)), sizes)
    left = np.flatnonzero(home[:len(group)])
    left = left[sizes[group[left]] > 1]
    work = np.cumsum(sizes[group[left]])
    while len(left):
        n = max(1, int(np.searchsorted(work, work[0] - sizes[group[left[0]]] + most)))
        some, left, work = left[:n], left[n:], work[n:]
        counts = sizes[group[some]]
        a = np.repeat(some, counts)
        b = np.arange(len(a)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(bounds[group[some]], counts)
        near = (np.bitwise_count(value[a] ^ value[b]) <= max_distance) & (node[a] != node[b])
        if near.any():
            yield stars(node[a[near]], node[b[near]])


def near_copies(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints chain together, each step at most ``max_distance`` bits.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``fingerprint`` and ``component_id``, the smallest ``doc_id`` of its group.
    Null, empty and blank texts have fingerprint 0, which links like any other.
    Equal fingerprints count once in every comparison.
    """
    spark = docs.sparkSession
    marked = materialized(with_fingerprints(docs, shingle))
    nodes = materialized(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).select("node", "fingerprint"))
    placed = nodes.mapInArrow(_place(max_distance), "anchor long, node long, value long, home boolean")
    # An anchor with many fingerprints is compared tile by tile, in tasks of their own.
    full = placed.groupBy("anchor").count().where(F.col("count") > TILE) \
        .select("anchor", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    tiles, own = F.coalesce("tiles", F.lit(1)), F.pmod(F.xxhash64("node"), F.coalesce("tiles", F.lit(1))).cast("int")
    every = F.sequence(F.lit(0), tiles - 1)
    as_home = F.when(F.col("home"), F.transform(every, lambda t: F.struct((own * tiles + t).alias("tile"), F.lit(True).alias("home"))))
    as_other = F.transform(every, lambda t: F.struct((t * tiles + own).alias("tile"), F.lit(False).alias("home")))
    split = placed.join(full, "anchor", "left")
    whole = F.array(F.struct(F.lit(0).alias("tile"), F.col("home").alias("home")))
    cells = F.when(tiles == 1, whole).otherwise(F.concat(F.coalesce(as_home, F.array().cast("array<struct<tile:int,home:boolean>>")), as_other))
    dealt = split.select("anchor", "node", "value", F.explode(cells).alias("cell")) \
        .select("anchor", "node", "value", "cell.home", "cell.tile")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = dealt.repartition(parts, "anchor", "tile").sortWithinPartitions("anchor", "tile") \
        .mapInArrow(_close_pairs(max_distance), "a long, b long")
    joined = connect(links)
    component = nodes.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(component, "fingerprint").select("doc_id", "fingerprint", "component_id")
