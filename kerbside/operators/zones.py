"""Matching observations to zone polygons.

Zones (crossings, approach roads and lanes) are a table, not constants, and
they overlap, so matching is a theta join: an observation gets one row per zone
that contains it.  To keep the join an equi-join at any number of zones, each
zone is cut into the grid cells of a tree (see ``kerbside.operators.cells``) and
each observation looks up only the cells it lies in; the exact even-odd test
runs on those few candidates and on the edges near the cell.  Spark broadcasts
the cell table while its size in bytes allows; beyond that the join shuffles on
the cell key and AQE splits hot cells.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geometry import (
    STOP_ANCHOR_LAT,
    STOP_ANCHOR_LON,
    inside_polygon,
    point_distance_m,
    polygon_edges,
)
from kerbside.operators import cells
from kerbside.session import materialized

DEFAULT_CELL_DEG = 0.002


def prepare_zones(zones: DataFrame) -> DataFrame:
    """Zones with their edge array, bounding box and queue anchor vertex."""
    v = F.col("vertices")
    anchor = F.element_at(v, F.col("queue_anchor") + 1)
    return zones.select(
        "zone_id",
        "kind",
        "road_id",
        "lane_id",
        polygon_edges(v).alias("edges"),
        F.array_min(F.transform(v, lambda p: p["x"])).alias("min_x"),
        F.array_max(F.transform(v, lambda p: p["x"])).alias("max_x"),
        F.array_min(F.transform(v, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(v, lambda p: p["y"])).alias("max_y"),
        anchor["x"].alias("anchor_x"),
        anchor["y"].alias("anchor_y"),
    )


def zone_cells(zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG, levels: int = cells.LEVELS) -> DataFrame:
    """Zones cut into cells: one row per zone and cell that holds some of its area."""
    return cells.cut(prepare_zones(zones).filter(F.size("edges") > 0), cell_deg, levels)


def kept_zone_cells(zones: DataFrame) -> DataFrame:
    """``zone_cells`` worked out now and kept, for streams, which would cut the zones again in every batch."""
    return materialized(zone_cells(zones))


def _in_zone(lon: Column, lat: Column, z: Callable[[str], Column]) -> Column:
    in_box = (lon >= z("min_x")) & (lon <= z("max_x")) & (lat >= z("min_y")) & (lat <= z("max_y"))
    return in_box & inside_polygon(lon, lat, z("edges"), z("crossed"))


def tag_zones(obs: DataFrame, zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Every (observation, containing zone) pair, with the zone's attributes.

    Adds zone_id, kind, road_id, lane_id and the queue anchor (anchor_x,
    anchor_y) to the observation columns.  Observations in no zone, or with
    no position, give no row.
    """
    return tag_cells(obs, zone_cells(zones, cell_deg), cell_deg)


def tag_cells(obs: DataFrame, cut_zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """``tag_zones`` with zones that ``zone_cells`` has cut, for jobs that match many batches."""
    lon, lat = F.col("lon"), F.col("lat")
    keyed = obs.filter(lon.isNotNull() & lat.isNotNull()).withColumn("cell", F.explode(cells.around(lon, lat, cell_deg)))
    joined = keyed.join(cut_zones, "cell", "inner")
    return joined.filter(_in_zone(lon, lat, F.col)).drop("cell", "edges", "crossed", "min_x", "max_x", "min_y", "max_y")


def geofence(obs: DataFrame, zones: DataFrame, zone_id: str, **kwargs) -> DataFrame:
    """Observations inside one zone, by the even-odd rule."""
    one = zones.filter(F.col("zone_id") == F.lit(zone_id))
    return tag_zones(obs, one, **kwargs)


def with_distances(tagged: DataFrame, swapped: bool = False) -> DataFrame:
    """Add queue_m (to the zone's queue anchor) and stop_m (to the fixed stop anchor)."""
    lon, lat = F.col("lon"), F.col("lat")
    return tagged.withColumns(
        {
            "queue_m": point_distance_m(lon, lat, F.col("anchor_x"), F.col("anchor_y"), swapped),
            "stop_m": point_distance_m(lon, lat, F.lit(STOP_ANCHOR_LON), F.lit(STOP_ANCHOR_LAT), swapped),
        }
    )


def stopped(speed: Column) -> Column:
    """Speed that truncates to zero: -1 < speed < 1; a null speed is not stopped."""
    return F.coalesce((speed > F.lit(-1.0)) & (speed < F.lit(1.0)), F.lit(False))


def assign_lanes(obs: DataFrame, zones: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Each observation with the smallest containing lane's lane_id and road_id, else 0.

    Lane ids compare as SQL ``min`` does: a lane listed without an id is taken
    only when no lane with an id contains the point.

    Lanes are short, so cells of one size do.  They are grouped per cell into a
    candidate array, and every observation looks up its cell with a left
    equi-join (at most one match per row), so the row count is kept and no
    shuffle of the observations is needed while the cell table is broadcast.
    """
    lanes = zones.filter(F.col("kind") == F.lit("lane"))
    lane = F.struct("lane_id", "road_id", "min_x", "max_x", "min_y", "max_y", "edges", "crossed")
    candidates = zone_cells(lanes, cell_deg, levels=1).groupBy("cell").agg(F.collect_list(lane).alias("_lanes"))
    lon, lat = F.col("lon"), F.col("lat")
    keyed = obs.withColumn("cell", cells.around(lon, lat, cell_deg, levels=1)[0])
    joined = keyed.join(candidates, "cell", "left")
    hits = F.filter(F.col("_lanes"), lambda z: _in_zone(lon, lat, lambda name: z[name]))
    # Smallest lane id first; a lane without an id only wins when it is the sole match.
    best = F.array_min(
        F.transform(
            hits,
            lambda z: F.struct(z["lane_id"].isNull().alias("n"), z["lane_id"].alias("l"), z["road_id"].alias("r")),
        )
    )
    none = F.col("_best").isNull()
    zero = F.lit(0).cast("bigint")
    return joined.withColumn("_best", best).withColumns(
        {
            "lane_id": F.when(none, zero).otherwise(F.col("_best")["l"]),
            "road_id": F.when(none, zero).otherwise(F.col("_best")["r"]),
        }
    ).drop("_best", "_lanes", "cell")
