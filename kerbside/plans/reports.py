"""Metric reports in one row form, over stored frames.

A report is the union of volume, delay, stop-count and queue rows for a set of
zones.  Window rows fill the window and metric columns; queue rows fill the
snapshot columns; the rest stay null.  The observations are decoded, matched
and reduced to cells once per report, and one pass over the cells gives the
three window metrics.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators import frames, metrics, zones as zone_ops
from kerbside.schemas import REPORT_COLUMNS


def report_row(df: DataFrame, metric: str) -> DataFrame:
    """Project a metric DataFrame onto the shared report columns."""
    cols = []
    for name, dtype in REPORT_COLUMNS:
        if name == "metric":
            cols.append(F.lit(metric).alias("metric"))
        elif name in df.columns:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def zone_inputs(frame_records: DataFrame, zone_table: DataFrame, compat: bool = False,
                text_col: str = "value") -> DataFrame:
    """Observations matched to zones, with queue and stop distances.

    ``compat=True`` reads missing numbers as zero and computes distances with
    longitude and latitude swapped.
    """
    obs = frames.observation_rows(frame_records, text_col, compat=compat)
    tagged = zone_ops.tag_zones(obs, zone_table)
    return zone_ops.with_distances(tagged, swapped=compat)


def report_from_cells(cells: DataFrame, volume_kinds, detail_kinds,
                      settings: metrics.MetricSettings = metrics.DEFAULT) -> DataFrame | None:
    """Window report rows from metric cells: volume for ``volume_kinds``, delay and stops for ``detail_kinds``.

    All metrics of a zone and window are worked out together and then dealt out to their rows.
    """
    if not volume_kinds and not detail_kinds:
        return None
    stats = metrics.stop_stats(cells, settings, list(detail_kinds)) if detail_kinds else metrics.zone_window_stats(cells)
    values = metrics.with_labels(stats).withColumns(metrics.delay_columns(settings)).withColumns(
        {"roadId": F.col("road_id"), "carCount": F.col("V")})
    detailed = F.col("kind").isin(list(detail_kinds))
    rows = [F.when(F.col("kind").isin(list(volume_kinds)), _window_row("volume", "carCount"))]
    if detail_kinds:
        rows += [F.when(detailed, _window_row("delay", "maxDelay", "minDelay", "avgDelay")),
                 F.when(detailed & F.col("hot").isNotNull(), _window_row("stops", "maxStopNum", "avgStopNum"))]
    return values.select(F.inline(F.array_compact(F.array(*rows))))


def _window_row(metric: str, *names: str) -> Column:
    """A report row of one zone and window with the given metric columns."""
    filled = {"zone_id", "roadId", "startTime", "endTime", *names}
    fields = [f"'{name}', " + (f"'{metric}'" if name == "metric" else f"cast({name if name in filled else 'null'} as {dtype})")
              for name, dtype in REPORT_COLUMNS]
    # One expression: streams build these rows in every batch.
    return F.expr(f"named_struct({', '.join(fields)})")


def queue_report(tagged: DataFrame, queue_kinds, id_col: str = "record_id") -> DataFrame:
    """Queue report rows from zone-matched observations with distances."""
    queued = tagged.filter(F.col("kind").isin(list(queue_kinds)))
    return report_row(metrics.queue_length(queued, id_col).withColumnRenamed(id_col, "record_id"), "queue")


def union_all(parts):
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_from_tagged(tagged: DataFrame, volume_kinds, detail_kinds, queue_kinds,
                       time_col: str = "event_time", settings: metrics.MetricSettings = metrics.DEFAULT,
                       id_col: str = "record_id") -> DataFrame:
    """Union of report rows from zone-matched observations with distances.

    Volume rows for zones of ``volume_kinds``, delay and stop rows for
    ``detail_kinds`` and queue rows for ``queue_kinds``.  The matched rows
    (narrowed to the columns the metrics read) and the cells are kept for the
    job (checkpointed), so the frames are decoded and matched once for all
    four metrics.
    """
    window_kinds = sorted(set(volume_kinds) | set(detail_kinds))
    needed = [id_col, "device_pos", "zone_id", "kind", "road_id", "time", "time_ms", time_col, "vehicle_id",
              "speed", "queue_m", "stop_m"]
    matched = tagged.select(*dict.fromkeys(needed))
    if window_kinds and queue_kinds:
        matched = metrics.materialized(matched)
    parts = []
    if window_kinds:
        cells = metrics.metric_cells(matched.filter(F.col("kind").isin(window_kinds)), time_col, settings)
        # Stops read the cells twice.
        cells = metrics.materialized(cells) if detail_kinds else cells
        parts.append(report_from_cells(cells, volume_kinds, detail_kinds, settings))
    if queue_kinds:
        parts.append(queue_report(matched, queue_kinds, id_col))
    return union_all(parts)


def intersection_report(frame_records: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Volume rows for crossing zones."""
    tagged = zone_inputs(frame_records, zone_table.filter(F.col("kind") == "intersection"))
    return report_from_tagged(tagged, ["intersection"], [], [])


def road_report(frame_records: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Volume, delay, stop and queue rows for approach-road zones."""
    tagged = zone_inputs(frame_records, zone_table.filter(F.col("kind") == "road"))
    return report_from_tagged(tagged, ["road"], ["road"], ["road"])


def lane_report(frame_records: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Volume, delay, stop and queue rows for lane zones."""
    tagged = zone_inputs(frame_records, zone_table.filter(F.col("kind") == "lane"))
    return report_from_tagged(tagged, ["lane"], ["lane"], ["lane"])


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
ALL_KINDS = ("intersection", "road", "lane")
DETAIL_KINDS = ("road", "lane")


def all_zone_report(frame_records: DataFrame, zone_table: DataFrame) -> DataFrame:
    """The three reports at once: volume for every zone, details and queues for roads and lanes."""
    tagged = zone_inputs(frame_records, zone_table)
    return report_from_tagged(tagged, ALL_KINDS, DETAIL_KINDS, DETAIL_KINDS)


def range_condition(start_ms: int | None, end_ms: int | None) -> Column:
    """Whether a report row's window start (window rows) or frame time (queue rows) lies in [start, end)."""
    label = lambda ms: f"{EPOCH + timedelta(seconds=-(-ms // 1000)):%Y-%m-%d %H:%M:%S}"
    queue_ms = F.col("timestamp").try_cast("bigint")
    is_queue, cond = F.col("metric") == "queue", F.lit(True)
    # Window labels are UTC text of whole seconds, so they compare like the times they stand for.
    if start_ms is not None:
        cond = cond & F.when(is_queue, queue_ms >= start_ms).otherwise(F.col("startTime") >= label(start_ms))
    if end_ms is not None:
        cond = cond & F.when(is_queue, queue_ms < end_ms).otherwise(F.col("startTime") < label(end_ms))
    return cond


def metric_backfill(frame_records: DataFrame, zone_table: DataFrame, start_ms: int | None = None,
                    end_ms: int | None = None) -> DataFrame:
    """All zone metrics recomputed over stored frames, restricted to [start, end).

    Only observations that a window of that range can hold are matched to zones.
    """
    tagged = zone_inputs(frame_records, zone_table)
    if start_ms is not None:
        tagged = tagged.filter(F.col("time_ms") >= start_ms)
    if end_ms is not None:
        window_end = F.lit(EPOCH).cast("timestamp") + F.expr(f"INTERVAL {metrics.DEFAULT.size}")
        tagged = tagged.filter(F.col("time_ms") < F.lit(end_ms) + F.unix_millis(window_end))
    report = report_from_tagged(tagged, ALL_KINDS, DETAIL_KINDS, DETAIL_KINDS)
    return report.filter(range_condition(start_ms, end_ms))


def distinct_frames(*texts: DataFrame) -> DataFrame:
    """Frame texts of several feeds, each exact text once: ``frame_id`` (its digest) and ``value``.

    Takes one text column per feed, so frames sent again or over another feed count once.
    """
    values = union_all([text.toDF("value") for text in texts])
    return values.withColumn("frame_id", F.sha2("value", 256)).dropDuplicates(["frame_id"])


def network_report(frame_texts: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Volume, delay, stops and longest queue side by side for every zone and window.

    Takes ``distinct_frames``.  A road or lane without a queue has length 0, a crossing none.
    """
    matched = metrics.materialized(zone_inputs(frame_texts, zone_table).select(
        "frame_id", "device_pos", *metrics.ZONE_ROW_COLUMNS))
    queued = metrics.queue_length(matched.filter(F.col("kind").isin(*DETAIL_KINDS)), "frame_id")
    queues = metrics.queue_by_window(queued).select("zone_id", "startTime", "queueLength")
    cells = metrics.materialized(metrics.metric_cells(matched))
    has_queue = zone_table.select("zone_id", F.col("kind").isin(*DETAIL_KINDS).alias("has_queue"))
    length = F.when(F.col("has_queue"), F.coalesce(F.col("queueLength"), F.lit(0.0)))
    return (metrics.zone_metrics_from_cells(cells).join(queues, ["zone_id", "startTime"], "left")
            .join(has_queue, "zone_id").withColumn("queueLength", length).drop("has_queue"))


def monitor_compat(frame_records: DataFrame, zone_table: DataFrame) -> DataFrame:
    """The report as the earlier monitor wrote it, for comparison with its stored outputs.

    Missing numbers read as zero, windows use the later of frame and arrival
    time, distances swap longitude and latitude, window rows carry road 1 and
    no zone, and queue rows carry their zone's road but no zone.
    """
    obs = frames.observation_rows(frame_records, compat=True).withColumn(
        "event_time_compat", F.greatest(F.col("event_time"), F.col("broker_ts"))
    )
    tagged = zone_ops.with_distances(zone_ops.tag_zones(obs, zone_table), swapped=True)
    out = report_from_tagged(tagged, ALL_KINDS, DETAIL_KINDS, DETAIL_KINDS, time_col="event_time_compat")
    return out.withColumns(
        {
            "roadId": F.when(F.col("metric") == "queue", F.col("roadId")).otherwise(F.lit(1).cast("bigint")),
            "zone_id": F.lit(None).cast("string"),
        }
    )
