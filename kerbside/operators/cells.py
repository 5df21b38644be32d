"""Polygons cut into the cells of a tree, for equi-joins with points.

Cells have a few fixed sizes, each ``FAN`` times the next smaller one.  A polygon
starts with cells about as large as itself, and a cell is cut further only while
many edges matter in it.  A cell keeps the edges that can decide about its
points; one that no edge touches lies wholly inside and keeps none, or wholly
outside and is dropped.  So a small polygon costs a row or two, and a large one
has neither a row for each small cell nor its full outline in any of them.

The even-odd test over a cell's edges gives the same answer, bit for bit, as
over the whole outline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geometry import crossings

LEVELS = 3
#: A power of two, so that a point's small cell always lies within its large one.
FAN = 16
#: Cells with more edges than this are cut further.
MANY_EDGES = 32
#: Cells that a polygon starts with, each way, unless it is larger than that many of the largest.
ACROSS = 4
#: Edges this close to a cell, in degrees, count as touching it; far more than any rounding error.
MARGIN = 1e-9


def _size(level: Column, cell_deg: float, levels: int) -> Column:
    return F.element_at(F.array(*[F.lit(cell_deg * FAN**n) for n in range(levels)]), level + 1)


def _key(level: Column, x: Column, y: Column) -> Column:
    return F.struct(level.cast("int").alias("level"), x.cast("bigint").alias("x"), y.cast("bigint").alias("y"))


def around(x: Column, y: Column, cell_deg: float, levels: int = LEVELS) -> Column:
    """The cells that hold a point, one of each size."""
    sizes = [F.lit(cell_deg * FAN**n) for n in range(levels)]
    return F.array(*[_key(F.lit(n), F.floor(x / size), F.floor(y / size)) for n, size in enumerate(sizes)])


def _grid(level: Column, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """Keys of all cells from (x0, y0) to (x1, y1)."""
    return F.flatten(F.transform(F.sequence(x0, x1), lambda x: F.transform(F.sequence(y0, y1), lambda y: _key(level, x, y))))


def _side(e: Column, x: Column, y: Column) -> Column:
    return (x - e["x1"]) * (e["y2"] - e["y1"]) - (y - e["y1"]) * (e["x2"] - e["x1"])


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.transform(F.array(value), use)[0]


def _clip(cell: Column, edges: Column, crossed: Column, cell_deg: float, levels: int) -> Column:
    """The cell with the edges that matter in it, or null if it lies outside.

    ``crossed`` counts the edges that the ray from any of its points crosses.
    """
    size = _size(cell["level"], cell_deg, levels)
    box = F.struct((cell["x"] * size - MARGIN).alias("x0"), (cell["y"] * size - MARGIN).alias("y0"),
                   ((cell["x"] + 1) * size + MARGIN).alias("x1"), ((cell["y"] + 1) * size + MARGIN).alias("y1"))

    def part(b: Column) -> Column:
        in_rows = lambda e: (F.greatest(e["y1"], e["y2"]) > b["y0"]) & (F.least(e["y1"], e["y2"]) < b["y1"])
        beyond = lambda e: ((F.greatest(e["x1"], e["x2"]) < b["x0"])
                            & (F.least(e["y1"], e["y2"]) <= b["y0"]) & (F.greatest(e["y1"], e["y2"]) >= b["y1"]))
        near = F.filter(edges, lambda e: in_rows(e) & (F.least(e["x1"], e["x2"]) <= b["x1"]))
        return _bound(near, lambda n: _bound(
            F.struct(F.filter(n, lambda e: ~beyond(e)).alias("edges"), (crossed + F.size(F.filter(n, beyond))).alias("crossed")),
            lambda kept: decided(b, kept["edges"], kept["crossed"])))

    def touches(b: Column, e: Column) -> Column:
        corners = [_side(e, b[x], b[y]) for x in ("x0", "x1") for y in ("y0", "y1")]
        return (F.greatest(e["x1"], e["x2"]) >= b["x0"]) & (F.least(*corners) <= 0) & (F.greatest(*corners) >= 0)

    def decided(b: Column, kept: Column, count: Column) -> Column:
        middle = crossings((b["x0"] + b["x1"]) / 2, (b["y0"] + b["y1"]) / 2, kept, count)
        border = F.struct(cell.alias("cell"), kept.alias("edges"), (count % 2).alias("crossed"))
        inner = F.struct(cell.alias("cell"), F.slice(kept, 1, 0).alias("edges"), F.lit(1).alias("crossed"))
        return F.when(F.exists(kept, lambda e: touches(b, e)), border).when(middle % 2 == 1, inner)

    return _bound(box, part)


def cut(shapes: DataFrame, cell_deg: float, levels: int = LEVELS) -> DataFrame:
    """One row per polygon and cell that it reaches.

    Takes ``edges`` and the bounding box (``min_x``, ``max_x``, ``min_y``,
    ``max_y``); adds ``cell`` and ``crossed``, and leaves in ``edges`` what the
    cell needs.  Edges with a missing coordinate bound nothing and are dropped.
    """
    def clipped(keys: Column, edges: Column, crossed: Column) -> Column:
        return F.filter(F.transform(keys, lambda cell: _clip(cell, edges, crossed, cell_deg, levels)), lambda part: part.isNotNull())

    extent = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    level = F.lit(levels - 1)
    for n in reversed(range(levels - 1)):
        level = F.when(extent <= ACROSS * cell_deg * FAN**n, n).otherwise(level)
    ends = [F.floor(F.col(name) / _size(level, cell_deg, levels)) for name in ("min_x", "max_x", "min_y", "max_y")]
    known = F.filter("edges", lambda e: ~F.isnan(e["x1"] + e["y1"] + e["x2"] + e["y2"]))
    parts = shapes.withColumn("part", F.explode(clipped(_grid(level, *ends), known, F.lit(0)))).drop("edges")
    for _ in range(levels - 1):
        cell, edges = F.col("part.cell"), F.col("part.edges")
        smaller = _grid(cell["level"] - 1, cell["x"] * FAN, cell["x"] * FAN + FAN - 1, cell["y"] * FAN, cell["y"] * FAN + FAN - 1)
        crowded = (cell["level"] > 0) & (F.size(edges) > MANY_EDGES)
        parts = parts.withColumn("part", F.explode(
            F.when(crowded, clipped(smaller, edges, F.col("part.crossed"))).otherwise(F.array("part"))))
    return parts.select("*", "part.*").drop("part")
