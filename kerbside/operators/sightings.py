"""Vehicles rather than reports: merged sightings, and whole stays in a zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.text import utc_text
from kerbside.operators.zones import stopped

#: Trackers give this id to every object that they have not identified.
UNASSIGNED_ID = "0"


def identified(vehicle_id: Column) -> Column:
    return F.coalesce(vehicle_id != F.lit(UNASSIGNED_ID), F.lit(False))


def fused_observations(obs: DataFrame, id_col: str = "record_id") -> DataFrame:
    """One row per vehicle and instant, whatever number of devices and resent frames report it.

    The report with the highest confidence gives the values; ties go to the
    smallest record, device and object.  Objects without an identity are one
    sighting only where their positions are equal too.
    """
    known = identified(F.col("vehicle_id"))
    order = [F.col("conf"), -F.col(id_col), -F.col("device_pos"), -F.col("object_pos")]
    best = F.max(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in (id_col, "device_pos", "object_pos", "lon", "lat", "speed")]))
    merged = obs.groupBy("vehicle_id", "time_ms", F.when(~known, F.col("lon")).alias("at_lon"),
                         F.when(~known, F.col("lat")).alias("at_lat")).agg(
        best.alias("best"), F.count(F.lit(1)).alias("reports"), F.count_distinct("device_name").alias("devices"))
    return merged.select(f"best.{id_col}", "best.device_pos", "best.object_pos", "vehicle_id", "time_ms", "best.lon",
                         "best.lat", "best.speed", F.col("best.o0").alias("conf"), "reports", "devices")


def zone_visits(tagged: DataFrame, max_gap_ms: int = 60_000) -> DataFrame:
    """Each identified vehicle's stays in each zone; a longer gap between sightings starts a new stay.

    ``stops`` counts unbroken runs of instants at which the vehicle stands
    still, and ``stopped_ms`` adds up the time within them.  Instants without
    any speed are passed over.  Takes zone-matched observations.
    """
    vehicle = ["zone_id", "vehicle_id"]
    instants = tagged.filter(identified(F.col("vehicle_id"))).groupBy(*vehicle, "road_id", "time_ms").agg(
        F.max(F.when(F.col("speed").isNotNull(), stopped(F.col("speed")))).alias("still"))
    in_order = Window.partitionBy(*vehicle).orderBy("time_ms")
    gap = F.col("time_ms") - F.lag("time_ms").over(in_order)
    stays = instants.withColumn("new", F.coalesce(gap > max_gap_ms, F.lit(False)).cast("int")).withColumn(
        "visit", F.sum("new").over(in_order))
    before = Window.partitionBy(*vehicle, "visit").orderBy("time_ms").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("still").isNotNull(), F.struct("still", "time_ms"))
    stays = stays.withColumn("last", F.last(known, ignorenulls=True).over(before))
    goes_on = F.coalesce(F.col("last.still"), F.lit(False))
    return stays.groupBy(*vehicle, "road_id", "visit").agg(
        F.min("time_ms").alias("first_ms"), F.max("time_ms").alias("last_ms"),
        F.count_if(F.col("still") & ~goes_on).cast("int").alias("stops"),
        F.sum(F.when(F.col("still") & goes_on, F.col("time_ms") - F.col("last.time_ms")).otherwise(0)).alias("stopped_ms"),
    ).select(*vehicle, "road_id", F.timestamp_millis("first_ms").alias("first_seen"),
             F.timestamp_millis("last_ms").alias("last_seen"), (F.col("last_ms") - F.col("first_ms")).alias("dwell_ms"),
             "stops", "stopped_ms")


def approach_performance(visits: DataFrame, queues: DataFrame, interval_ms: int = 300_000) -> DataFrame:
    """Vehicles served, travel time, stops and longest queue per road and interval.

    ``visits`` come from ``zone_visits`` and count where they end; ``queues``
    from ``metrics.queue_length``.
    """
    def start(ms: Column) -> Column:
        return F.floor(ms / interval_ms) * interval_ms

    served = visits.select(
        "zone_id", F.col("road_id").alias("roadId"), start(F.unix_millis("last_seen")).alias("start"), "dwell_ms",
        "stopped_ms", "stops", F.lit(None).cast("double").alias("queue"))
    waiting = queues.select(
        "zone_id", "roadId", start(F.col("timestamp").cast("bigint")).alias("start"),
        *[F.lit(None).cast("bigint").alias(c) for c in ("dwell_ms", "stopped_ms", "stops")],
        F.col("queueLength").alias("queue"))
    return served.unionByName(waiting).groupBy("zone_id", "roadId", "start").agg(
        F.count("dwell_ms").alias("visits"), (F.avg("dwell_ms") / 1000).alias("avg_travel"),
        (F.avg("stopped_ms") / 1000).alias("avg_stopped"), F.avg("stops").alias("avg_stops"),
        F.avg((F.col("stops") > 0).cast("int")).alias("stopped_share"),
        F.coalesce(F.max("queue"), F.lit(0.0)).alias("max_queue"),
    ).select("zone_id", "roadId", utc_text(F.timestamp_millis("start")).alias("startTime"),
             utc_text(F.timestamp_millis(F.col("start") + interval_ms)).alias("endTime"), "visits", "avg_travel",
             "avg_stopped", "avg_stops", "stopped_share", "max_queue")
