"""Streaming metric pipelines.

Window metrics keep one piece of state: the metric *cells* (counts and first
and last frame time per zone, window, vehicle and stop bin), aggregated in
append mode behind a 2 s watermark on frame time.  A window's cells are
emitted once, all in the same micro-batch, when the watermark passes the
window's end; each micro-batch then finishes volume, delay and stop count for
the closed windows with the batch operators, exactly as a backfill would.
Late observations are dropped only for windows already closed.

Queue length needs no state: every object of a device snapshot arrives in the
same record, so each micro-batch computes its own queue rows, late frames
included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators import frames, metrics
from kerbside.operators import zones as zone_ops
from kerbside.plans import reports
from kerbside.streaming import sinks

WATERMARK = "2 seconds"
TRIGGER = "5 seconds"
AVAILABLE_NOW = "available-now"


def with_trigger(writer, trigger: str | None):
    """A processing-time trigger ("5 seconds"), a one-off replay of everything
    landed so far (``AVAILABLE_NOW``, for backfills through the stream path),
    or Spark's default (None: next batch as soon as the last one ends)."""
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger) if trigger else writer


def watermarked_observations(records: DataFrame, text_col: str = "value", watermark: str = WATERMARK,
                             from_frames: bool = False, compat: bool = False) -> DataFrame:
    """Observation rows with a watermark on frame time.

    ``from_frames=True`` takes the watermark from valid frames before
    flattening, so frames without objects also advance event time.
    """
    if from_frames:
        valid = frames.valid_checked_frames(records, text_col).withColumn(
            "event_time", F.timestamp_millis(F.col("time_ms"))
        ).withWatermark("event_time", watermark)
        objs = frames.objects_of(frames.devices_of(valid), compat)
        return objs.filter(F.col("reason").isNull()).drop("reason")
    obs = frames.observation_rows(records, text_col, compat)
    return obs.withWatermark("event_time", watermark)


def cells_stream(records: DataFrame, zones: DataFrame, text_col: str = "value", watermark: str = WATERMARK,
                 from_frames: bool = False, settings: metrics.MetricSettings = metrics.DEFAULT,
                 cut_zones: DataFrame | None = None) -> DataFrame:
    """Streaming metric cells; zones are a static table, cut once (unless given as ``cut_zones``) and joined by broadcast."""
    obs = watermarked_observations(records, text_col, watermark, from_frames)
    tagged = zone_ops.with_distances(zone_ops.tag_cells(obs, cut_zones or zone_ops.kept_zone_cells(zones)))
    return metrics.metric_cells(tagged, "event_time", settings)


def start_window_metrics(records: DataFrame, zones: DataFrame, table_root: str, checkpoint: str,
                         query_id: str, volume_kinds=reports.ALL_KINDS, detail_kinds=reports.DETAIL_KINDS,
                         text_col: str = "value", watermark: str = WATERMARK, from_frames: bool = False,
                         trigger: str | None = TRIGGER,
                         settings: metrics.MetricSettings = metrics.DEFAULT,
                         cut_zones: DataFrame | None = None) -> StreamingQuery:
    """Run window metrics on a stream into replay-safe metric tables under ``table_root``.

    Jobs that match zones in several queries give them as ``cut_zones`` too (see ``zones.kept_zone_cells``).
    """
    cells = cells_stream(records, zones, text_col, watermark, from_frames, settings, cut_zones)

    def finish(batch: DataFrame, batch_id: int) -> None:
        # The closed windows' cells are read by several branches of the report;
        # checkpoint them so the stateful step is neither re-run nor re-planned
        # for each branch.
        closed = metrics.materialized(batch)
        if closed.isEmpty():
            return
        report = reports.report_from_cells(closed, volume_kinds, detail_kinds, settings)
        if report is not None:
            sinks.write_metric_batch(report, table_root, query_id, batch_id)

    writer = cells.writeStream.outputMode("append").foreachBatch(finish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).queryName(query_id).start()


def queue_sightings(records: DataFrame, zones: DataFrame, text_col: str = "value", id_col: str = "record_id") -> DataFrame:
    """Observations of raw records matched to road and lane zones, with all that queue length reads; works on streams."""
    obs = frames.observation_rows(records, text_col)
    lanes_roads = zones.filter(F.col("kind").isin(*reports.DETAIL_KINDS))
    tagged = zone_ops.with_distances(zone_ops.tag_zones(obs, lanes_roads))
    return tagged.select(id_col, "device_pos", "zone_id", "kind", "road_id", "time", "speed", "queue_m")


def queue_rows_of_batch(records: DataFrame, zones: DataFrame, text_col: str = "value",
                        id_col: str = "record_id") -> DataFrame:
    """Queue report rows of one micro-batch of raw records (road and lane zones)."""
    return reports.queue_report(queue_sightings(records, zones, text_col, id_col), reports.DETAIL_KINDS, id_col)


def start_queue_length(records: DataFrame, zones: DataFrame, table_root: str, checkpoint: str, query_id: str,
                       text_col: str = "value", trigger: str | None = TRIGGER) -> StreamingQuery:
    """Run queue length on a stream, appending each batch's rows as frames arrive.

    Decoding and matching belong to the stream, so they are planned once and not for each batch.
    """

    def finish(batch: DataFrame, batch_id: int) -> None:
        sinks.write_metric_batch(reports.queue_report(batch, reports.DETAIL_KINDS), table_root, query_id, batch_id,
                                 metrics_to_write=("queue",))

    writer = queue_sightings(records, zones, text_col).writeStream.foreachBatch(finish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).queryName(query_id).start()
