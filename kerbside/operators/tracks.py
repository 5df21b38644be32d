"""Track points, arrival windows and the windowed speed change.

Track points flatten observations for export: coordinates scaled by 10^7,
attitude without roll and zeroed placeholder fields.  The speed change runs
over arrival-time (processing-time) windows, 10 s long every 5 s, per group of
a key and window:

* ``speed_delta``: against the first moving speed of the group, a fixed
  baseline.  The baseline is found with an aggregation (``min`` over a sort key
  struct), not a sort of the group, so a group holding every vehicle is
  handled by partial aggregation and a broadcast-size join of one row per group.
* ``speed_delta_previous``: against the previous sighting of the same vehicle,
  a ``lag`` over a time-bucketed sort so that one busy id does not become one
  task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

TRACK_POINT_COLUMNS = (
    "time", "id", "longitude", "latitude", "speed", "hdq", "pitch",
    "Gx", "Gy", "yaw", "lane_id", "road_id", "delta_speed",
)

COORD_SCALE = 1e7


def track_points(obs: DataFrame, scale: float = COORD_SCALE) -> DataFrame:
    """Flat track points: time, id, scaled coordinates, speed, heading, pitch, zeros."""
    zero_int = F.lit(0).cast("int")
    zero_long = F.lit(0).cast("bigint")
    return obs.withColumns(
        {
            "time": F.col("time_ms"),
            "id": F.col("vehicle_id"),
            "longitude": F.col("lon") * F.lit(scale),
            "latitude": F.col("lat") * F.lit(scale),
            "Gx": zero_int,
            "Gy": zero_int,
            "yaw": zero_int,
            "lane_id": zero_long,
            "road_id": zero_long,
            "delta_speed": F.lit(0.0),
        }
    )


ARRIVAL_SIZE = "10 seconds"
ARRIVAL_SLIDE = "5 seconds"
ORDER_COLUMNS = ("time_ms", "received_at", "delivery_id", "device_pos", "object_pos")


def in_arrival_windows(df: DataFrame, arrival_col: str = "received_at", size: str = ARRIVAL_SIZE,
                       slide: str = ARRIVAL_SLIDE) -> DataFrame:
    """One copy of each row per arrival-time window holding it (10 s every 5 s)."""
    w = F.window(F.col(arrival_col), size, slide)
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w")["start"])
        .withColumn("window_end", F.col("_w")["end"])
        .drop("_w")
    )


def _order_key(order_cols) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def speed_delta(rows: DataFrame, group_cols=("lane_id", "window_start"), order_cols=ORDER_COLUMNS,
                factor: float = 10.0) -> DataFrame:
    """delta_speed against the first non-zero speed of each group, a fixed baseline.

    Rows sorted by ``order_cols`` up to and including the baseline row get 0,
    later rows (speed - baseline) * factor, null when their speed is null.  A
    group with no moving row gets 0 everywhere.  The baseline of each group is
    one ``min`` over a struct of the sort key, so no group is ever sorted or
    held in one task; the per-group baselines (one row per group) are joined
    back.
    """
    groups = list(group_cols)
    key = _order_key(order_cols)
    moving = F.col("speed").isNotNull() & (F.col("speed") != F.lit(0.0))
    baselines = (
        rows.filter(moving)
        .groupBy(*groups)
        .agg(F.min(F.struct(key.alias("k"), F.col("speed").alias("s"))).alias("_base"))
    )
    joined = rows.alias("r").join(
        baselines.alias("b"), [F.col(f"r.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups], "left"
    ).select("r.*", F.col("b._base").alias("_base"))
    base = F.col("_base")
    delta = (
        F.when(base.isNull(), F.lit(0.0))
        .when(key <= base["k"], F.lit(0.0))
        .otherwise((F.col("speed") - base["s"]) * F.lit(factor))
    )
    return joined.withColumn("delta_speed", delta).drop("_base")


def speed_delta_previous(rows: DataFrame, group_cols=("vehicle_id", "window_start"), order_cols=ORDER_COLUMNS,
                         factor: float = 10.0, bucket_ms: int = 1000) -> DataFrame:
    """delta_speed against the previous row of the same group (a ``lag``).

    The first row of a group gets 0; later rows (speed - previous speed) *
    factor, null when either is null.  To keep one busy id (such as an
    unassigned track id shared by many objects) from becoming one task, rows
    are sorted within (group, frame-time bucket); the first row of each bucket
    takes the last speed of the nearest earlier bucket from a small per-bucket
    summary.
    """
    groups = list(group_cols)
    order = [F.col(c) for c in order_cols]
    bucketed = rows.withColumn("_bucket", F.floor(F.col("time_ms") / F.lit(bucket_ms)).cast("bigint"))
    part = groups + ["_bucket"]
    w = Window.partitionBy(*part).orderBy(*order)
    local = bucketed.withColumns(
        {"_prev": F.lag("speed").over(w), "_rank": F.row_number().over(w)}
    )
    key = _order_key(order_cols)
    summary = bucketed.groupBy(*part).agg(
        F.max(F.struct(key.alias("k"), F.col("speed").alias("s")))["s"].alias("_last")
    )
    wb = Window.partitionBy(*groups).orderBy("_bucket")
    summary = summary.withColumns(
        {"_carry": F.lag("_last").over(wb), "_has_prev": F.lag(F.lit(True)).over(wb).isNotNull()}
    ).drop("_last")
    joined = local.alias("r").join(
        summary.alias("s"), [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in part], "left"
    ).select("r.*", F.col("s._carry").alias("_carry"), F.col("s._has_prev").alias("_has_prev"))
    first_in_bucket = F.col("_rank") == F.lit(1)
    prev = F.when(first_in_bucket, F.col("_carry")).otherwise(F.col("_prev"))
    is_first = first_in_bucket & ~F.coalesce(F.col("_has_prev"), F.lit(False))
    delta = F.when(is_first, F.lit(0.0)).otherwise((F.col("speed") - prev) * F.lit(factor))
    return joined.withColumn("delta_speed", delta).drop("_bucket", "_prev", "_rank", "_carry", "_has_prev")


def ordered_tracks(rows: DataFrame, group_cols=("lane_id", "window_start", "window_end"),
                   order_cols=ORDER_COLUMNS) -> DataFrame:
    """Each group's track points as one list in sort order.

    The list holds the whole group, so its size grows with the traffic of one
    lane in one arrival window; it is meant for short windows.
    """
    entry = F.struct(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.col("vehicle_id").alias("id"),
        F.col("speed").alias("speed"),
    )
    listed = rows.groupBy(*group_cols).agg(F.array_sort(F.collect_list(entry)).alias("_sorted"))

    def point(e: Column) -> Column:
        return F.struct(
            e["_o0"].alias("time"),
            e["id"].alias("id"),
            e["speed"].alias("speed"),
            e["_o2"].alias("delivery_id"),
            e["_o3"].alias("device_pos"),
            e["_o4"].alias("object_pos"),
        )

    return listed.select(*group_cols, F.transform("_sorted", point).alias("points"))
