"""Polygon containment and distances on hand-made shapes."""

import math
import random

import brute
from pyspark.sql import functions as F

from kerbside.functions.geometry import haversine_m, inside_polygon, polygon_edges

SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]


def _inside(spark, vertices, points):
    df = spark.createDataFrame(
        [([{"x": x, "y": y} for x, y in vertices], px, py) for px, py in points],
        "v array<struct<x:double,y:double>>, px double, py double",
    )
    edges = polygon_edges(F.col("v"))
    return [r.inside for r in df.select(inside_polygon(F.col("px"), F.col("py"), edges).alias("inside")).collect()]


def test_edges_of_an_upright_square(spark):
    # South and east sides are in; north and west sides are out.
    assert _inside(spark, SQUARE, [(0.5, 0.0), (1.0, 0.5), (0.5, 1.0), (0.0, 0.5), (0.5, 0.5), (2.0, 0.5)]) == [
        True, True, False, False, True, False]


def test_rotating_the_vertex_list_keeps_containment(spark):
    rng = random.Random(7)
    shape = [(0.0, 0.0), (4.0, 0.5), (3.0, 3.0), (2.0, 1.5), (0.5, 3.0), (0.5, 3.0)]  # repeated vertex
    points = [(rng.uniform(-1, 5), rng.uniform(-1, 4)) for _ in range(200)] + [(2.0, 1.5), (0.0, 0.0), (1.0, 0.0)]
    base = _inside(spark, shape, points)
    for k in range(1, len(shape)):
        assert _inside(spark, shape[k:] + shape[:k], points) == base
    want = [brute.inside(x, y, [{"x": a, "y": b} for a, b in shape]) for x, y in points]
    assert base == want


def test_self_crossing_polygon_uses_even_odd(spark):
    bowtie = [(0.0, 0.0), (2.0, 2.0), (2.0, 0.0), (0.0, 2.0)]
    points = [(0.5, 1.0), (1.5, 1.0), (1.0, 0.5), (1.0, 1.5)]
    want = [brute.inside(x, y, [{"x": a, "y": b} for a, b in bowtie]) for x, y in points]
    assert _inside(spark, bowtie, points) == want


def test_haversine_radius_and_symmetry(spark):
    row = spark.range(1).select(
        haversine_m(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("east"),
        haversine_m(F.lit(31.25), F.lit(121.61), F.lit(31.2524226077), F.lit(121.612447139)).alias("a"),
        haversine_m(F.lit(31.2524226077), F.lit(121.612447139), F.lit(31.25), F.lit(121.61)).alias("b"),
    ).first()
    assert math.isclose(row.east, 6378137.0 * math.pi / 180, rel_tol=1e-12)
    assert math.isclose(row.a, row.b, rel_tol=1e-12)
    assert math.isclose(row.a, brute.haversine(31.25, 121.61, 31.2524226077, 121.612447139), rel_tol=1e-9)
