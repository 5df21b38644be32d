"""Polygons cut into cells hold the same points as their whole outline."""

import math
import random

import brute
import pytest
from pyspark.sql import functions as F

from kerbside.operators import zones as zone_ops

ZONES = "zone_id string, kind string, road_id long, lane_id long, vertices array<struct<x:double,y:double>>, queue_anchor int"


def star(rng, x, y, radius, corners, least):
    turns = [2 * math.pi * i / corners for i in range(corners)]
    return [(x + r * math.cos(t), y + r * math.sin(t)) for t in turns for r in [radius * rng.uniform(least, 1)]]


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(4)
    return {
        "crossing": [(0.001, 0.001), (0.0025, 0.001), (0.0025, 0.003), (0.001, 0.003)],
        "on the grid": [(0.0, 0.0), (0.032, 0.0), (0.032, 0.032), (0.0, 0.032)],
        "town": star(rng, 0.05, -0.02, 0.06, 100, 0.6),
        "city": star(rng, 0.2, 0.1, 0.7, 1000, 0.995),
        "bow": [(-0.1, -0.1), (0.1, 0.1), (0.1, -0.1), (-0.1, 0.1)],
        "thin": [(-0.3, 0.0), (0.3, 0.0004), (0.3, 0.0005), (-0.3, 0.0001)],
        "point": [(0.002, 0.002)],
    }


def table(spark, shapes, kind):
    rows = [(name, kind, n, n, [{"x": x, "y": y} for x, y in shape], 0) for n, (name, shape) in enumerate(shapes.items())]
    return spark.createDataFrame(rows, ZONES)


def points(shapes):
    rng = random.Random(5)
    some = [(rng.gauss(0.05, s), rng.gauss(0.0, s)) for s in (0.003, 0.05, 0.5) for _ in range(150)]
    corners = [p for shape in shapes.values() for p in shape[:20]]
    return some + corners + [(x * 0.002, y * 0.002) for x in range(-3, 18, 3) for y in range(-3, 18, 3)] + [(None, 0.0), (math.nan, 0.0)]


def holds(x, y, shape):
    return x is not None and not math.isnan(x) and brute.inside(x, y, [{"x": a, "y": b} for a, b in shape])


def test_points_find_their_zones(spark, shapes):
    rows = [(i, x, y) for i, (x, y) in enumerate(points(shapes))]
    tagged = zone_ops.tag_zones(spark.createDataFrame(rows, "n long, lon double, lat double"), table(spark, shapes, "road"))
    assert sorted((r.n, r.zone_id) for r in tagged.collect()) == sorted(
        (i, name) for i, x, y in rows for name, shape in shapes.items() if holds(x, y, shape))


def test_points_find_their_lane(spark, shapes):
    lanes = {name: shape for name, shape in shapes.items() if name != "city"}
    rows = [(i, x, y) for i, (x, y) in enumerate(points(lanes))]
    found = zone_ops.assign_lanes(spark.createDataFrame(rows, "n long, lon double, lat double"), table(spark, lanes, "lane"))
    assert {r.n: r.lane_id for r in found.collect()} == {
        i: min((n for n, shape in enumerate(lanes.values()) if holds(x, y, shape)), default=0) for i, x, y in rows}


def test_large_zones_stay_small_tables(spark, shapes):
    cut = zone_ops.zone_cells(table(spark, shapes, "road")).groupBy("zone_id").agg(
        F.count("*").alias("cells"), F.max(F.size("edges")).alias("edges"), F.sum(F.size("edges")).alias("all"))
    found = {r.zone_id: r for r in cut.collect()}
    assert found["crossing"].cells <= 4
    # 490,000 small cells would cover the city's bounding box.
    assert found["city"].cells < 5000 and found["city"].all < 50 * 1000
