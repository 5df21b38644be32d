"""Mix sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.spans import SPACE

#: Documents of one source and size are numbered in this many parts, so that a group of copies is no single task's work.
PARTS = 256
#: Random offsets drawn per source; the one whose copies come nearest to the target is used.
OFFSETS = 64


def count_words(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    gaps = F.size(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+", -1))
    text = F.coalesce(text, F.lit(""))
    edge = lambda pattern: text.rlike(pattern).cast("int")
    return F.when(text == "", 0).otherwise(F.greatest(F.lit(0), gaps - edge(f"^[{SPACE}]") - edge(rf"[{SPACE}]\z"))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0) -> DataFrame:
    """Words to take from each source: shares of the whole by weight, none above ``max_repeats`` times its size.

    ``sizes`` has one row per source with ``source`` and ``source_size``.
    Weights repeat along the sources in code point order, null last.  What a
    full source cannot take is shared anew by weight.  In order of limit per
    weight, the full sources come first, so running sums settle the shares.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("place", F.row_number().over(in_order)) \
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)) \
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(by_limit), F.lit(0.0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    level = weighed.withColumn("level", left / weight_left)
    full = F.col("most") <= F.col("level") * F.col("weight")
    open_level = F.max(F.when(~full, F.col("level"))).over(whole)
    return level.withColumn("target", F.when(full, F.col("most")).otherwise(open_level * F.col("weight"))) \
        .select("source", "source_size", "target")


def _crossed(place: Column, expected: Column, offset: Column) -> Column:
    """Whole numbers that the running sum of expected copies has crossed at a place."""
    return F.floor(place * expected + offset)


def _nearest_offsets(by_size: DataFrame, told: DataFrame, seed: int) -> DataFrame:
    """Per source the offset, of ``OFFSETS`` random ones, whose copies come nearest to the target.

    ``by_size`` has one row per source and size, with the number of documents
    of that size and of smaller ones, so no document is read again.
    """
    drawn = F.transform(F.sequence(F.lit(1), F.lit(OFFSETS)), lambda i: F.pmod(
        F.xxhash64(F.coalesce("source", F.lit("")), i, F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    offset, expected = F.col("offset"), F.col("expected")
    copies = _crossed(F.col("smaller") + F.col("n"), expected, offset) - _crossed(F.col("smaller"), expected, offset)
    return by_size.join(told, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("offset", F.explode(drawn)) \
        .groupBy("of_source", "source_size", "target", "expected", "offset").agg(F.sum(F.col("size") * copies).alias("taken")) \
        .groupBy("of_source", "source_size", "target", "expected") \
        .agg(F.min_by("offset", F.struct(F.abs(F.col("taken") - F.col("target")), "offset")).alias("offset"))


def draw_copies(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_repeats: float = 3.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``; returns one row per input row:
    ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and
    ``copies``.  Every document of a source expects target / size copies.
    Documents stand in order of size; the running sum of expected copies, moved
    by one random offset per source, gives a copy at each whole number crossed.
    Where one document is a large part of its source, a first offset can miss
    the target by far, so several are drawn and the nearest is used.
    A null text has no words, a null source is a source of its own, and an
    empty source has target 0.  The same rows and seed give the same copies.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).withColumn("part", part)
    groups = sized.groupBy("source", "size", "part").agg(F.count(F.lit(1)).alias("n"))
    by_size = groups.groupBy("source", "size").agg(F.sum("n").alias("n"))
    sizes = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats)

    before = lambda *keys: F.coalesce(F.sum("n").over(Window.partitionBy(*keys[:-1]).orderBy(keys[-1])
                                                      .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    smaller = by_size.select("source", "size", before("source", "size").alias("smaller"))
    same = groups.select("source", "size", "part", before("source", "size", "part").alias("same"))
    first = same.join(smaller, same["source"].eqNullSafe(smaller["source"]) & (same["size"] == smaller["size"])) \
        .select(same["source"].alias("in_source"), same["size"].alias("in_size"), same["part"].alias("in_part"),
                (F.col("smaller") + F.col("same")).alias("first"))

    number = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("doc_id"))
    placed = sized.withColumn("number", number) \
        .join(first, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("size") == F.col("in_size")) & (F.col("part") == F.col("in_part"))) \
        .select("doc_id", "source", "size", (F.col("first") + F.col("number")).alias("place"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    told = targets.select(F.col("source").alias("of_source"), "source_size", "target", expected.alias("expected"))
    told = _nearest_offsets(by_size.withColumn("smaller", before("source", "size")), told, seed)
    crossed = lambda place: _crossed(place, F.col("expected"), F.col("offset"))
    return placed.join(told, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "source", "size", "source_size", "target", (crossed(F.col("place")) - crossed(F.col("place") - 1)).alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as it is drawn, with its columns unchanged."""
    drawn = draw_copies(docs, **options).where("copies > 0").groupBy(F.col("doc_id").alias("drawn_id")) \
        .agg(F.max("copies").alias("times_drawn"))
    taken = docs.join(drawn, F.col("doc_id") == F.col("drawn_id"))
    return taken.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col("times_drawn").cast("int")))).drop("col")
