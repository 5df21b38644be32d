"""Named batch runs over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables
(``frame_log.parquet``, ``queue_log.parquet``, ``envelope_log.parquet``,
``record_log.parquet``, ``zones.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import envelopes, exports, frames, health, metrics, sightings, tracks
from kerbside.operators import zones as zone_ops
from kerbside.plans import reports
from kerbside.session import shared_folder
from kerbside.sources import replay, tables
from kerbside.streaming import jobs, sinks

DEFAULT_GEOFENCE_ZONE = "s00-r1-l1"

# ---------------------------------------------------------------- decoding


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.decode_frames(tables.frame_log(spark, data_dir))


def valid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.valid_frames(tables.frame_log(spark, data_dir))


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.frame_rejects(tables.frame_log(spark, data_dir))


def device_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.device_snapshots(tables.frame_log(spark, data_dir))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.observations(tables.frame_log(spark, data_dir))


def observations_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.observations(tables.frame_log(spark, data_dir), compat=True)


def observation_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.observation_event_time(tables.frame_log(spark, data_dir))


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.unwrap_envelopes(tables.envelope_log(spark, data_dir))


def envelope_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.envelope_observations(tables.envelope_log(spark, data_dir))


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.decode_records(tables.record_log(spark, data_dir))


# ---------------------------------------------------------------- zones


def _obs(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    return frames.observation_rows(tables.frame_log(spark, data_dir), compat=compat)


def _tagged(spark: SparkSession, data_dir: str, compat: bool = False) -> DataFrame:
    return zone_ops.tag_zones(_obs(spark, data_dir, compat), tables.zones(spark, data_dir))


KEY = ("record_id", "device_pos", "object_pos")


def geofence(spark: SparkSession, data_dir: str, zone_id: str = DEFAULT_GEOFENCE_ZONE) -> DataFrame:
    inside = zone_ops.geofence(_obs(spark, data_dir), tables.zones(spark, data_dir), zone_id)
    return inside.select(*KEY, "vehicle_id", "time_ms", "lon", "lat", "speed")


def tag_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tagged(spark, data_dir).select(*KEY, "zone_id", "kind", "road_id", "lane_id")


def assign_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    lanes = zone_ops.assign_lanes(_obs(spark, data_dir), tables.zones(spark, data_dir))
    return lanes.select(*KEY, "lane_id", "road_id")


def anchor_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_ops.with_distances(_tagged(spark, data_dir)).select(*KEY, "zone_id", "queue_m", "stop_m")


def anchor_distances_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = zone_ops.with_distances(_tagged(spark, data_dir), swapped=True)
    return tagged.select(*KEY, "zone_id", "queue_m", "stop_m")


def stopped_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = _tagged(spark, data_dir)
    return tagged.filter(zone_ops.stopped(F.col("speed"))).select(*KEY, "zone_id", "vehicle_id", "speed")


# ---------------------------------------------------------------- metrics


def _cells(spark: SparkSession, data_dir: str, swapped: bool = False, reused: bool = True) -> DataFrame:
    """Metric cells, checkpointed when several branches of the query read them."""
    tagged = zone_ops.with_distances(_tagged(spark, data_dir), swapped=swapped)
    cells = metrics.metric_cells(tagged)
    return metrics.materialized(cells) if reused else cells


def traffic_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volume_from_stats(metrics.stats_from_dwell(metrics.dwell_of(_tagged(spark, data_dir))))


def traffic_volume_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    vol = traffic_volume(spark, data_dir)
    return vol.select("startTime", "endTime", "carCount", F.lit(1).cast("bigint").alias("roadId"))


def vehicle_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    dwell = metrics.with_labels(metrics.dwell_of(_tagged(spark, data_dir)))
    return dwell.select("zone_id", "startTime", "endTime", "vehicle_id", "dwell_ms", "sightings")


def stop_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delay_from_stats(metrics.stats_from_dwell(metrics.dwell_of(_tagged(spark, data_dir))))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.hotspots_from_cells(_cells(spark, data_dir, reused=False))


def stop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.stop_count_from_cells(_cells(spark, data_dir))


def stop_count_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.stop_count_from_cells(_cells(spark, data_dir, swapped=True))


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.zone_metrics_from_cells(_cells(spark, data_dir))


def zone_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.occupancy(_tagged(spark, data_dir))


def queue_length_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.queue_by_window(_queue(spark, data_dir, compat=False))


def _queue(spark: SparkSession, data_dir: str, compat: bool) -> DataFrame:
    zone_table = tables.zones(spark, data_dir).filter(F.col("kind").isin("road", "lane"))
    tagged = zone_ops.tag_zones(_obs(spark, data_dir, compat), zone_table)
    return metrics.queue_length(zone_ops.with_distances(tagged, swapped=compat))


def queue_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return _queue(spark, data_dir, compat=False)


def queue_length_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _queue(spark, data_dir, compat=True)


# ---------------------------------------------------------------- reports


def intersection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.intersection_report(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir))


def road_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.road_report(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir))


def lane_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lane_report(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir))


def metric_backfill(spark: SparkSession, data_dir: str, start_ms: int | None = None, end_ms: int | None = None,
                    table_root: str | None = None) -> DataFrame:
    """Recompute the metrics of [start, end) and put them into the metric tables, new ones unless ``table_root`` is given."""
    root = table_root or shared_folder(spark, "metrics")
    report = reports.metric_backfill(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir), start_ms, end_ms)
    sinks.replace_metric_range(report, root, start_ms, end_ms)
    return sinks.read_metric_tables(spark, root).filter(reports.range_condition(start_ms, end_ms))


def network_report(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """All three feeds in one report; what cannot be read goes to the ``quarantine`` folder, a new one unless given."""
    frame_texts = metrics.materialized(reports.distinct_frames(
        tables.frame_log(spark, data_dir).select("value"), tables.queue_log(spark, data_dir).select("body"),
        envelopes.unwrap_envelopes(tables.envelope_log(spark, data_dir)).select("payload")))
    frames.frame_rejects(frame_texts, "frame_id").write.mode("append").parquet(quarantine or shared_folder(spark, "quarantine"))
    return reports.network_report(frame_texts, tables.zones(spark, data_dir))


def zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.zone_visits(_tagged(spark, data_dir)).drop("road_id")


def approach_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    roads = tables.zones(spark, data_dir).filter(F.col("kind") == "road")
    matched = metrics.materialized(reports.zone_inputs(tables.frame_log(spark, data_dir), roads).select(
        "record_id", "device_pos", *metrics.ZONE_ROW_COLUMNS))
    return sightings.approach_performance(sightings.zone_visits(matched), metrics.queue_length(matched))


def fused_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.fused_observations(_obs(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return health.feed_health(tables.frame_log(spark, data_dir))


def monitor_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monitor_compat(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir))


# ---------------------------------------------------------------- exports


def track_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_points(_obs(spark, data_dir)).select(*KEY, *tracks.TRACK_POINT_COLUMNS)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir).select(*KEY, exports.csv_line().alias("line"))


def export_compact_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir).select(*KEY, exports.compact_json().alias("value"))


def export_compact_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir).select(*KEY, exports.compact_text().alias("value"))


def export_track_json(spark: SparkSession, data_dir: str) -> DataFrame:
    return _obs(spark, data_dir).select(*KEY, exports.track_json().alias("value"))


# ---------------------------------------------------------------- queue feed

SPEED_COLUMNS = ("delivery_id", "device_pos", "object_pos", "window_start", "lane_id", "road_id",
                 "time", "id", "speed", "delta_speed")


def queue_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of queue deliveries, keyed by delivery id, with arrival time."""
    return frames.observation_rows(tables.queue_log(spark, data_dir), text_col="body")


def _queue_rows(spark: SparkSession, data_dir: str, with_lanes: bool, reused: bool = True) -> DataFrame:
    """Observations per arrival window, without the frame text; checkpointed when several branches read them."""
    obs = queue_observations(spark, data_dir).drop("body")
    if with_lanes:
        obs = zone_ops.assign_lanes(obs, tables.zones(spark, data_dir))
    else:
        obs = obs.withColumns({"lane_id": F.lit(0).cast("bigint"), "road_id": F.lit(0).cast("bigint")})
    rows = tracks.in_arrival_windows(obs)
    return metrics.materialized(rows) if reused else rows


def _speed_out(df: DataFrame) -> DataFrame:
    return df.withColumns({"time": F.col("time_ms"), "id": F.col("vehicle_id")}).select(*SPEED_COLUMNS)


def speed_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return _speed_out(tracks.speed_delta(_queue_rows(spark, data_dir, with_lanes=False)))


def speed_delta_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    return _speed_out(tracks.speed_delta(_queue_rows(spark, data_dir, with_lanes=True)))


def speed_delta_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _queue_rows(spark, data_dir, with_lanes=True)
    return _speed_out(tracks.speed_delta_previous(rows))


def export_speed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = tracks.speed_delta(_queue_rows(spark, data_dir, with_lanes=False))
    return rows.select("delivery_id", "device_pos", "object_pos", "window_start",
                       exports.speed_json().alias("value"))


def stop_delay_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _queue_rows(spark, data_dir, with_lanes=True, reused=False)
    return metrics.delay_by_key(rows, ["lane_id", "window_start", "window_end"])


def stop_delay_by_road(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _queue_rows(spark, data_dir, with_lanes=True, reused=False)
    return metrics.delay_by_key(rows, ["road_id", "window_start", "window_end"])


def ordered_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.ordered_tracks(_queue_rows(spark, data_dir, with_lanes=True, reused=False))


def late_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    from kerbside.operators import lateness

    return lateness.late_observations(tables.frame_log(spark, data_dir), tables.zones(spark, data_dir))


def resent_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return frames.resent_frames(tables.frame_log(spark, data_dir))


def envelope_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.envelope_rejects(tables.envelope_log(spark, data_dir))


def replay_table(spark: SparkSession, data_dir: str, batches: int = replay.BATCHES) -> DataFrame:
    """frame_log replayed as a stream in broker order; each record with the batch that delivered it."""
    feed, folder = tables.frame_log(spark, data_dir), shared_folder(spark, "replayed")
    stream = replay.replay(spark, replay.store_in_order(feed, ["broker_ts", "record_id"]), batches)
    query = jobs.start_batch_copy(stream, f"{folder}/out", f"{folder}/checkpoint")
    query.processAllAvailable()
    query.stop()
    return jobs.read_batch_copy(spark, f"{folder}/out", feed.schema)
