"""Planar point-in-polygon tests and haversine distances as column expressions.

Everything here is a composition of built-in expressions, so it runs inside the
JVM; the polygon test is a higher-order ``aggregate`` over a precomputed edge
array, evaluated only after a cheap bounding-box test has passed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the distance metrics, in metres (WGS-84 equatorial).
EARTH_RADIUS_M = 6378137.0

# Fixed anchor of the stop-count bins: (longitude, latitude).
STOP_ANCHOR_LON = 121.612447139
STOP_ANCHOR_LAT = 31.2524226077


def polygon_edges(vertices: Column) -> Column:
    """Edges (x1, y1, x2, y2) of a closed polygon, the closing edge included."""
    n = F.size(vertices)
    return F.transform(
        vertices,
        lambda v, i: F.struct(
            v["x"].alias("x1"),
            v["y"].alias("y1"),
            F.element_at(vertices, F.pmod(i + 1, n) + 1)["x"].alias("x2"),
            F.element_at(vertices, F.pmod(i + 1, n) + 1)["y"].alias("y2"),
        ),
    )


def edge_crosses(x: Column, y: Column, e: Column) -> Column:
    """1 when the horizontal ray from (x, y) crosses edge e by the even-odd rule.

    The edge counts when min(y1, y2) <= y < max(y1, y2) and
    (y - y1) * (x2 - x1) / (y2 - y1) + x1 < x, in that order of operations.
    The division is only evaluated once the y-range test holds, so horizontal
    and zero-length edges never divide by zero.
    """
    in_range = (F.least(e["y1"], e["y2"]) <= y) & (y < F.greatest(e["y1"], e["y2"]))
    x_cross = (y - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"]) + e["x1"]
    return F.when(in_range, F.when(x_cross < x, F.lit(1)).otherwise(F.lit(0))).otherwise(F.lit(0))


def crossings(x: Column, y: Column, edges: Column, start: Column | int = 0) -> Column:
    """``start`` and the number of edges that the ray from (x, y) crosses."""
    first = F.lit(start) if isinstance(start, int) else start
    return F.aggregate(edges, first, lambda acc, e: acc + edge_crosses(x, y, e))


def inside_polygon(x: Column, y: Column, edges: Column, start: Column | int = 0) -> Column:
    """Even-odd containment of (x, y) in the polygon given by its edge array.

    ``start`` counts edges that are known to be crossed and left out of the array.
    """
    return F.pmod(crossings(x, y, edges, start), F.lit(2)) == F.lit(1)


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres; the inner term is clamped to [0, 1]."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dphi = phi2 - phi1
    dlam = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2.0 * radius) * F.asin(F.sqrt(a))


def point_distance_m(lon: Column, lat: Column, to_lon: Column, to_lat: Column,
                     swapped: bool = False) -> Column:
    """Distance from (lon, lat) to (to_lon, to_lat).

    ``swapped=True`` feeds longitude where latitude belongs and the other way
    round, for parity with consumers that recorded distances computed that way.
    """
    if swapped:
        return haversine_m(lon, lat, to_lon, to_lat)
    return haversine_m(lat, lon, to_lat, to_lon)
