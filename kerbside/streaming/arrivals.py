"""Arrival windows that stay complete however late a delivery lands.

A micro-batch takes the windows that its rows fall in, adds what earlier
batches left there, and puts these windows back whole.  Windows lie in parts
by minute, so a batch reads and writes only the minutes that it touches, and
readers see all its windows change at once (see ``ledger``).  A replayed batch
starts from what earlier batches left, so results depend neither on the order
of landing nor on the bounds of the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.text import MINUTE_FOLDER_FORMAT, utc_text
from kerbside.operators import frames, metrics, tracks
from kerbside.operators import zones as zone_ops
from kerbside.streaming.ledger import Ledger

#: A window table has one writer, the job that owns it.
WRITER = "job"
ROW_COLUMNS = ("delivery_id", "device_pos", "object_pos", "time_ms", "received_at", "vehicle_id", "lon", "lat", "speed",
               "hdq", "pitch", "lane_id", "road_id", "window_start", "window_end")


def arrival_rows(deliveries: DataFrame, lanes: DataFrame | None = None, text_col: str = "body") -> DataFrame:
    """Observations of queue deliveries once per arrival window; lane and road are 0 without a ``lanes`` table."""
    obs = frames.observation_rows(deliveries, text_col).drop(text_col)
    if lanes is None:
        obs = obs.withColumns({"lane_id": F.lit(0).cast("bigint"), "road_id": F.lit(0).cast("bigint")})
    else:
        obs = zone_ops.assign_lanes(obs, lanes)
    return tracks.in_arrival_windows(obs).select(*ROW_COLUMNS)


def lane_sightings(rows: DataFrame) -> DataFrame:
    """First and last frame time of each vehicle per lane and window: all that the stop delay needs."""
    ends = F.array_distinct(F.array(F.min("time_ms"), F.max("time_ms")))
    return rows.groupBy("lane_id", "window_start", "window_end", "vehicle_id").agg(ends.alias("ends")).select(
        "lane_id", "window_start", "window_end", "vehicle_id", F.explode("ends").alias("time_ms"))


def _minute() -> F.Column:
    return utc_text(F.col("window_start"), MINUTE_FOLDER_FORMAT)


def _table(spark: SparkSession, table: str) -> Ledger:
    return Ledger(spark, table, ("minute",))


def read_windows(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Every window of a table as the last batch that touched it left it; empty before any write."""
    held = _table(spark, table)
    return held.read(schema, held.state()[1])


def replace_windows(rows: DataFrame, table: str, minutes: list[str], batch_id: int) -> DataFrame:
    """Put whole windows, all of the given minutes, into ``table``; return what it held of these windows before.

    A replayed batch starts from what earlier batches left, so it comes to the same state.
    """
    held, slots = _table(rows.sparkSession, table), {f"minute={m}" for m in minutes}
    before = held.read(rows.schema, [p for p, v in held.state(WRITER, batch_id)[1].items() if v["slot"] in slots])
    touched = rows.select("window_start").distinct()
    others = before.join(touched, "window_start", "left_anti").select(rows.columns)
    now = {p: v for p, v in held.state()[1].items() if v["slot"] in slots}
    held.commit(rows.unionByName(others).withColumn("minute", _minute()), now, WRITER, batch_id)
    return before.join(touched, "window_start", "left_semi").select(rows.columns)


def whole_windows(new: DataFrame, table: str, batch_id: int) -> tuple[DataFrame, list[str]]:
    """All rows of the windows that new rows fall in, kept in ``table``, and the minutes of these windows."""
    new = metrics.materialized(new)
    minutes = [row.minute for row in new.select(_minute().alias("minute")).distinct().collect()]
    if not minutes:
        return new, minutes
    held = _table(new.sparkSession, table)
    earlier = held.read(new.schema, [p for p, v in held.state(WRITER, batch_id)[1].items() if v["slot"][7:] in minutes])
    whole = metrics.materialized(new.unionByName(earlier.join(new.select("window_start").distinct(), "window_start", "left_semi").select(new.columns)))
    replace_windows(whole, table, minutes, batch_id)
    return whole, minutes
