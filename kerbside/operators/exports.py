"""Text exports of observations and track points.

Each export is a column expression over observation rows, so it runs in the
JVM inside the projection that produces it.  Numbers print as the JVM prints a
double (8.0, 121.61231, 1.216124E9) and nulls as ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.text import double_text, plain_text

# Fixed tail of the comma-separated export: five fields of one space each.
CSV_TAIL = ", , , , , "

JSON_OPTIONS = {"ignoreNullFields": "false"}


def csv_line() -> Column:
    """time,id,lon,lat,speed,hdq,pitch,roll followed by five one-space fields; no quoting."""
    fields = [
        plain_text(F.col("time_ms")),
        plain_text(F.col("vehicle_id")),
        double_text(F.col("lon")),
        double_text(F.col("lat")),
        double_text(F.col("speed")),
        double_text(F.col("hdq")),
        double_text(F.col("pitch")),
        double_text(F.col("roll")),
    ]
    return F.concat(F.concat_ws(",", *fields), F.lit(CSV_TAIL))


def compact_json() -> Column:
    """JSON with time, id, lon, lat, speed and four null lane fields, nulls kept."""
    nothing = F.lit(None).cast("string")
    return F.to_json(
        F.struct(
            F.col("time_ms").alias("time"),
            F.col("vehicle_id").alias("id"),
            F.col("lon").alias("lon"),
            F.col("lat").alias("lat"),
            F.col("speed").alias("speed"),
            nothing.alias("Gx"),
            nothing.alias("Gy"),
            nothing.alias("yaw"),
            nothing.alias("lane_id"),
        ),
        JSON_OPTIONS,
    )


def compact_text() -> Column:
    """The compact record in its legacy, not-quite-JSON text form.

    No colon follows "lon", the id is unquoted and the four lane fields hold
    one space each.
    """
    return F.concat(
        F.lit('{"time":'),
        plain_text(F.col("time_ms")),
        F.lit(',"id":'),
        plain_text(F.col("vehicle_id")),
        F.lit(',"lon"'),
        double_text(F.col("lon")),
        F.lit(',"lat":'),
        double_text(F.col("lat")),
        F.lit(',"speed":'),
        double_text(F.col("speed")),
        F.lit(',"Gx": ,"Gy": ,"yaw": ,"lane_id": }'),
    )


def track_point_struct(scale: float, lane_id: Column | None = None, road_id: Column | None = None,
                       delta_speed: Column | None = None) -> Column:
    """The 13 track-point fields in declared order, coordinates times ``scale``."""
    zero_int = F.lit(0).cast("int")
    zero_long = F.lit(0).cast("bigint")
    return F.struct(
        F.col("time_ms").alias("time"),
        F.col("vehicle_id").alias("id"),
        (F.col("lon") * F.lit(scale)).alias("longitude") if scale != 1 else F.col("lon").alias("longitude"),
        (F.col("lat") * F.lit(scale)).alias("latitude") if scale != 1 else F.col("lat").alias("latitude"),
        F.col("speed").alias("speed"),
        F.col("hdq").alias("hdq"),
        F.col("pitch").alias("pitch"),
        zero_int.alias("Gx"),
        zero_int.alias("Gy"),
        zero_int.alias("yaw"),
        (lane_id if lane_id is not None else zero_long).alias("lane_id"),
        (road_id if road_id is not None else zero_long).alias("road_id"),
        (delta_speed if delta_speed is not None else F.lit(0.0)).alias("delta_speed"),
    )


def track_json() -> Column:
    """Track-point JSON with unscaled degrees and zeroed lane fields."""
    return F.to_json(track_point_struct(1.0), JSON_OPTIONS)


def speed_json(scale: float = 1e7) -> Column:
    """Track-point JSON after speed enrichment: scaled coordinates, the row's lane, road and delta."""
    return F.to_json(
        track_point_struct(scale, F.col("lane_id"), F.col("road_id"), F.col("delta_speed")), JSON_OPTIONS
    )
