"""Zone traffic metrics over sliding event-time windows, and queue length.

All window metrics come from one reduction, the *cells*: observations matched
to zones are put in their windows and counted per (zone, window, vehicle,
distance bin), with the first and last frame time.  Everything else is an
aggregation or a join over cells, which are far fewer than observations:

* volume: distinct vehicles per zone and window;
* stop delay: per-vehicle dwell (last minus first sighting), then max, min and
  the allowance-adjusted mean;
* stop count: distance bins holding more than N div (5 V) sightings, all
  vehicles pooled, then hot bins per vehicle.

No step collects a zone's window into one row, so a crowded zone is handled by
partial aggregation rather than by one task.  Null vehicle ids form one group,
which ``groupBy`` keeps (``countDistinct`` would not).

Queue length is per device snapshot and zone: the greatest distance from the
zone's queue anchor to a stopped object.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import integer_text_value
from kerbside.functions.text import utc_text
from kerbside.session import materialized
from kerbside.operators.zones import stopped


@dataclass(frozen=True)
class MetricSettings:
    """Window and formula parameters of the zone metrics."""

    size: str = "60 seconds"
    slide: str = "30 seconds"
    allowance_ms: int = 6000
    bin_m: int = 2
    crowd_divisor: int = 5


DEFAULT = MetricSettings()

ZONE_KEYS = ("zone_id", "kind", "road_id", "window_start", "window_end")


def in_windows(df: DataFrame, time_col: str = "event_time", settings: MetricSettings = DEFAULT) -> DataFrame:
    """Give each row one copy per sliding window holding its time."""
    w = F.window(F.col(time_col), settings.size, settings.slide)
    return (
        df.withColumn("_w", w)
        .withColumn("window_start", F.col("_w")["start"])
        .withColumn("window_end", F.col("_w")["end"])
        .drop("_w")
    )


#: What the metrics read of a zone-matched observation, beside its record and device.
ZONE_ROW_COLUMNS = ("zone_id", "kind", "road_id", "time", "time_ms", "event_time", "vehicle_id", "speed", "queue_m", "stop_m")


def with_labels(df: DataFrame) -> DataFrame:
    """Add startTime and endTime as yyyy-MM-dd HH:mm:ss in UTC."""
    return df.withColumns(
        {"startTime": utc_text(F.col("window_start")), "endTime": utc_text(F.col("window_end"))}
    )


def stop_bin(stop_m, settings: MetricSettings = DEFAULT):
    """Stop bin of a distance: trunc(metres) div bin width."""
    return F.expr(f"cast({stop_m} as bigint) div {settings.bin_m}").cast("int")


def seconds_of(interval: str) -> int:
    """Seconds of an interval such as ``90 seconds`` or ``2 minutes``."""
    number, unit = interval.split()
    return int(number) * {"second": 1, "minute": 60, "hour": 3600}[unit.removesuffix("s")]


def pane(settings: MetricSettings = DEFAULT) -> str:
    """The longest stretch of time that every window holds whole or not at all."""
    return f"{math.gcd(seconds_of(settings.size), seconds_of(settings.slide))} seconds"


def by_pane(tagged: DataFrame, keys: list[str], time_col: str, settings: MetricSettings) -> DataFrame:
    """Counts and first and last frame time per keys and window, each observation aggregated once.

    Observations are reduced to panes first; only these few rows are copied into
    the windows that hold their pane.
    """
    ends = {"n": F.count(F.lit(1)), "t_first": F.min("time_ms"), "t_last": F.max("time_ms")}
    panes = tagged.groupBy(*keys, F.window(time_col, pane(settings))["start"].alias("_pane")).agg(*[v.alias(k) for k, v in ends.items()])
    return in_windows(panes, "_pane", settings).groupBy(*keys, "window_start", "window_end").agg(
        F.sum("n").alias("n"), F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last"))


def metric_cells(tagged: DataFrame, time_col: str = "event_time",
                 settings: MetricSettings = DEFAULT) -> DataFrame:
    """Counts per (zone, window, vehicle, stop bin) with first and last frame time.

    ``tagged`` holds zone-matched observations with stop_m (see
    ``zones.with_distances``).  Works on streams too, given a watermark on
    ``time_col``: there the grouping keeps the window struct, which carries it.
    """
    if not tagged.isStreaming:
        cells = by_pane(tagged.withColumn("bin", stop_bin("stop_m", settings)), ["zone_id", "kind", "road_id", "vehicle_id", "bin"], time_col, settings)
        return cells.select(*ZONE_KEYS, "vehicle_id", "bin", "n", "t_first", "t_last")
    windowed = tagged.withColumn("window", F.window(F.col(time_col), settings.size, settings.slide)).withColumn(
        "bin", stop_bin("stop_m", settings)
    )
    cells = windowed.groupBy("zone_id", "kind", "road_id", "window", "vehicle_id", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("time_ms").alias("t_first"),
        F.max("time_ms").alias("t_last"),
    )
    return cells.select(
        "zone_id", "kind", "road_id",
        F.col("window")["start"].alias("window_start"),
        F.col("window")["end"].alias("window_end"),
        "vehicle_id", "bin", "n", "t_first", "t_last",
    )


def vehicle_dwell(cells: DataFrame) -> DataFrame:
    """Per zone, window and vehicle: dwell_ms (last minus first sighting) and sightings."""
    return cells.groupBy(*ZONE_KEYS, "vehicle_id").agg(
        (F.max("t_last") - F.min("t_first")).alias("dwell_ms"),
        F.sum("n").alias("sightings"),
    )


def dwell_of(tagged: DataFrame, time_col: str = "event_time", settings: MetricSettings = DEFAULT) -> DataFrame:
    """``vehicle_dwell`` straight from zone-matched observations, for metrics that need no stop bins."""
    return vehicle_dwell(by_pane(tagged, ["zone_id", "kind", "road_id", "vehicle_id"], time_col, settings))


def zone_window_stats(cells: DataFrame) -> DataFrame:
    """Per zone and window: V vehicles, N observations and dwell max, min and sum."""
    return stats_from_dwell(vehicle_dwell(cells))


def stats_from_dwell(dwell: DataFrame, *more: Column) -> DataFrame:
    """``zone_window_stats`` from one row per zone, window and vehicle, with any ``more`` aggregates of these rows."""
    return dwell.groupBy(*ZONE_KEYS).agg(
        F.count(F.lit(1)).alias("V"),
        F.sum("sightings").alias("N"),
        F.max("dwell_ms").alias("max_dwell"),
        F.min("dwell_ms").alias("min_dwell"),
        F.sum("dwell_ms").alias("sum_dwell"),
        *more,
    )


def volume_from_stats(stats: DataFrame) -> DataFrame:
    return with_labels(stats).select(
        "zone_id", "startTime", "endTime", F.col("V").cast("int").alias("carCount"), F.col("road_id").alias("roadId")
    )


def delay_columns(settings: MetricSettings = DEFAULT) -> dict:
    """maxDelay, minDelay and avgDelay = ((sum div V) - allowance) / 1000."""
    return {
        "maxDelay": F.col("max_dwell") / F.lit(1000.0),
        "minDelay": F.col("min_dwell") / F.lit(1000.0),
        "avgDelay": (F.expr("sum_dwell div V") - F.lit(settings.allowance_ms)) / F.lit(1000.0),
    }


def delay_from_stats(stats: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    return with_labels(stats).withColumns(delay_columns(settings)).select(
        "zone_id", "startTime", "endTime", "maxDelay", "minDelay", "avgDelay", F.col("road_id").alias("roadId")
    )


def hot_bins(cells: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    """Per zone and window, ``hot``: the bins with more than N div (divisor * V) sightings, all vehicles pooled.

    Sightings per bin and per vehicle come from one pass.  A zone's bins lie
    within its extent, so their list does not grow with traffic.
    """
    keys = [F.col(k) for k in ZONE_KEYS]
    bins, vehicles = [*keys, F.col("bin")], [*keys, F.col("vehicle_id")]
    pooled = cells.groupingSets([bins, vehicles], *keys, "bin", "vehicle_id").agg(F.sum("n").alias("sightings"), F.grouping("vehicle_id").alias("is_bin"))
    is_bin = F.col("is_bin") == 1
    listed = pooled.groupBy(*ZONE_KEYS).agg(
        F.collect_list(F.when(is_bin, F.struct("bin", "sightings"))).alias("bins"),
        F.count_if(~is_bin).alias("V"), F.sum(F.when(is_bin, F.col("sightings"))).alias("N"))
    limit = F.expr(f"N div ({settings.crowd_divisor} * V)")
    return listed.select(*ZONE_KEYS, F.filter("bins", lambda b: b["sightings"] > limit).alias("hot"))


def stop_stats(cells: DataFrame, settings: MetricSettings = DEFAULT, kinds: list[str] | None = None) -> DataFrame:
    """``zone_window_stats`` with avgStopNum and maxStopNum, by one join of the cells with their window's hot bins.

    With ``kinds`` all zones are kept, but only those of these kinds have stops; ``hot`` is null for the others.
    """
    is_hot = F.exists("hot", lambda b: b["bin"] == F.col("bin"))
    hot = hot_bins(cells if kinds is None else cells.filter(F.col("kind").isin(kinds)), settings)
    per_vehicle = cells.join(hot, list(ZONE_KEYS), "inner" if kinds is None else "left").groupBy(*ZONE_KEYS, "vehicle_id").agg(
        (F.max("t_last") - F.min("t_first")).alias("dwell_ms"), F.sum("n").alias("sightings"),
        F.count_if(is_hot).alias("own_hot"), F.max(F.array_size("hot")).alias("hot"))
    return stats_from_dwell(per_vehicle, F.max("own_hot").cast("int").alias("maxStopNum"), F.max("hot").alias("hot")).withColumn(
        "avgStopNum", F.expr("hot div V").cast("int"))


def stop_count_from_cells(cells: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    return with_labels(stop_stats(cells, settings)).select(
        "zone_id", "startTime", "endTime", "maxStopNum", "avgStopNum", F.col("road_id").alias("roadId")
    )


def hotspots_from_cells(cells: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    return with_labels(hot_bins(cells, settings)).select("zone_id", "startTime", "endTime", F.inline("hot"))


def zone_metrics_from_cells(cells: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    """Volume, delay and stop count side by side, one row per zone and window."""
    return with_labels(stop_stats(cells, settings)).withColumns(delay_columns(settings)).select(
        "zone_id",
        "startTime",
        "endTime",
        F.col("road_id").alias("roadId"),
        F.col("V").cast("int").alias("carCount"),
        "maxDelay",
        "minDelay",
        "avgDelay",
        "maxStopNum",
        "avgStopNum",
    )


def queue_length(tagged: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Per device snapshot and zone, the farthest stopped object from the queue anchor.

    ``tagged`` holds observations matched to road or lane zones with queue_m.
    Only nonzero lengths give rows; nothing is windowed or merged across
    snapshots, so late and repeated frames each give their own rows.
    """
    return (
        tagged.filter(stopped(F.col("speed")))
        .groupBy(id_col, "device_pos", "zone_id", "road_id", "time")
        .agg(F.max("queue_m").alias("queueLength"))
        .filter(F.col("queueLength") != F.lit(0.0))
        .select(
            id_col,
            "device_pos",
            "zone_id",
            F.col("time").alias("timestamp"),
            "queueLength",
            F.col("road_id").alias("roadId"),
        )
    )


def occupancy(tagged: DataFrame, minutes: str = "60 seconds") -> DataFrame:
    """Distinct vehicles and observations per zone and tumbling window; a null id counts as one vehicle."""
    stats = stats_from_dwell(dwell_of(tagged, settings=MetricSettings(size=minutes, slide=minutes)))
    return with_labels(stats).select("zone_id", "startTime", "endTime", F.col("V").cast("int").alias("carCount"),
                                     F.col("N").alias("observations"), F.col("road_id").alias("roadId"))


def queue_by_window(queues: DataFrame, settings: MetricSettings = DEFAULT) -> DataFrame:
    """The longest of ``queue_length``'s rows per zone and sliding window of frame time."""
    timed = queues.withColumn("event_time", F.timestamp_millis(integer_text_value(F.col("timestamp"))))
    longest = in_windows(timed, "event_time", settings).groupBy("zone_id", "roadId", "window_start", "window_end") \
        .agg(F.max("queueLength").alias("queueLength"))
    return with_labels(longest).select("zone_id", "startTime", "endTime", "queueLength", "roadId")


def delay_by_key(rows: DataFrame, keys, settings: MetricSettings = DEFAULT) -> DataFrame:
    """Stop delay per arbitrary grouping keys (for example lane and arrival window).

    Dwell is the frame-time span of each vehicle within its group; repeated
    rows change nothing.
    """
    keys = list(keys)
    per_vehicle = rows.groupBy(*keys, "vehicle_id").agg(
        (F.max("time_ms") - F.min("time_ms")).alias("dwell_ms")
    )
    stats = per_vehicle.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("V"),
        F.max("dwell_ms").alias("max_dwell"),
        F.min("dwell_ms").alias("min_dwell"),
        F.sum("dwell_ms").alias("sum_dwell"),
    )
    return stats.withColumns(delay_columns(settings)).select(*keys, "maxDelay", "minDelay", "avgDelay")
