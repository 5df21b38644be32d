"""The live jobs: archives, topics, the console tap, the export and speed jobs, and the monitor.

Every ``start_*`` function takes a streaming DataFrame of raw records (broker
records or queue deliveries) and output locations, and returns the running
``StreamingQuery``.  Each query has its own checkpoint folder, so a stopped
job resumes from its offsets and state.  File outputs are exactly once: the
built-in file sink logs its commits, and ``foreachBatch`` writers overwrite
only their own batch's partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.functions.text import HOUR_FOLDER_FORMAT, utc_text
from kerbside.operators import exports, frames, metrics, tracks
from kerbside.operators import zones as zone_ops
from kerbside.plans import reports
from kerbside.streaming import arrivals, pipelines, revisions, sinks

ARCHIVE_TRIGGER = "1 minute"


def _with_trigger(writer, trigger: str | None):
    return pipelines.with_trigger(writer, trigger)


def hour_folder(arrival_col: str) -> F.Column:
    """Hour folder name of an arrival time: yyyy-MM-dd--HH in UTC."""
    return utc_text(F.col(arrival_col), HOUR_FOLDER_FORMAT)


def csv_archive_rows(records: DataFrame, text_col: str = "value", arrival_col: str = "broker_ts") -> DataFrame:
    """(hour, line): each observation's CSV line under its arrival hour."""
    obs = frames.observation_rows(records, text_col)
    return obs.select(hour_folder(arrival_col).alias("hour"), exports.csv_line().alias("line"))


def start_archive_text(records: DataFrame, folder: str, checkpoint: str, text_col: str = "value",
                       arrival_col: str = "broker_ts", trigger: str | None = ARCHIVE_TRIGGER) -> StreamingQuery:
    """CSV lines as UTF-8 text files, one folder per arrival hour; files close each trigger."""
    rows = csv_archive_rows(records, text_col, arrival_col).withColumnRenamed("line", "value")
    writer = (
        rows.writeStream.format("text")
        .partitionBy("hour")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_observation_archive(records: DataFrame, folder: str, checkpoint: str, text_col: str = "value",
                              arrival_col: str = "broker_ts", id_col: str = "record_id",
                              trigger: str | None = ARCHIVE_TRIGGER) -> StreamingQuery:
    """Every observation with all its fields as parquet, partitioned by arrival hour."""
    keyed = frames.observation_rows(records, text_col).select(
        id_col, *frames.OBSERVATION_COLUMNS, hour_folder(arrival_col).alias("hour")
    )
    writer = (
        keyed.writeStream.format("parquet")
        .partitionBy("hour")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_quarantine(records: DataFrame, folder: str, checkpoint: str, text_col: str = "value",
                     id_col: str = "record_id", trigger: str | None = ARCHIVE_TRIGGER) -> StreamingQuery:
    """Rejected frames, devices and objects, each with its reason, as parquet."""
    writer = (
        frames.frame_rejects(records, id_col, text_col)
        .writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    return _with_trigger(writer, trigger).start()


def start_feed_tap(records: DataFrame, text_col: str = "value", copy: str | None = None) -> StreamingQuery:
    """Print each record's text, whole, where its partition lies; ``copy`` names a folder that keeps the printed rows."""

    def print_rows(rows: Iterator[Row]) -> None:
        for row in rows:
            print(row["value"])

    def tap(batch: DataFrame, batch_id: int) -> None:
        batch.foreachPartition(print_rows)
        if copy:
            batch.write.mode("overwrite").parquet(f"{copy}/batch={batch_id}")

    return records.select(F.col(text_col).alias("value")).writeStream.foreachBatch(tap).start()


def start_copy(records: DataFrame, folder: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a stream's rows unchanged as parquet (a raw landing of the feed)."""
    writer = records.writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


def start_batch_copy(records: DataFrame, folder: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a stream's rows unchanged, each with the number of the micro-batch that delivered it."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return _with_trigger(records.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint), trigger).start()


def read_batch_copy(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What ``start_batch_copy`` has kept, with ``batch``; empty before any batch."""
    kept = StructType(list(schema.fields)).add("batch", "long")
    try:
        return spark.read.schema(kept).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], kept)


def _publish(messages: DataFrame, bootstrap_servers: str | None, topic_folder: str | None, batch_id: int) -> None:
    if bootstrap_servers:
        sinks.write_topics(messages, bootstrap_servers)
    if topic_folder:
        sinks.write_messages_to_folder(messages, topic_folder, batch_id)


def start_topic_publisher(records: DataFrame, checkpoint: str, bootstrap_servers: str | None = None,
                          topic_folder: str | None = None, csv_topic: str = "track_csv",
                          json_topic: str = "track_json", text_col: str = "value",
                          trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Publish every observation's CSV line and compact JSON to two unkeyed topics.

    With ``bootstrap_servers`` the messages go to Kafka (at least once);
    ``topic_folder`` keeps them as parquet per topic instead, or as well.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        obs = frames.observation_rows(batch, text_col)
        _publish(sinks.topic_messages(obs, csv_topic, json_topic), bootstrap_servers, topic_folder, batch_id)

    writer = records.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


EXPORT_COLUMNS = ("delivery_id", "device_pos", "object_pos", "hour", "csv_line", "track_json")


def export_rows(deliveries: DataFrame, text_col: str = "body", arrival_col: str = "received_at") -> DataFrame:
    """Per observation of a delivery: hour folder, CSV line and track JSON."""
    obs = frames.observation_rows(deliveries, text_col)
    return obs.select(
        "delivery_id", "device_pos", "object_pos",
        hour_folder(arrival_col).alias("hour"),
        exports.csv_line().alias("csv_line"),
        exports.track_json().alias("track_json"),
    )


def start_export_job(deliveries: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None,
                     csv_topic: str = "track_csv", json_topic: str = "track_json", text_col: str = "body",
                     arrival_col: str = "received_at", trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Stateless queue job: CSV archive by hour, two topics, quarantine and an export log.

    Under ``out_root``: ``archive`` (text, hour folders), ``topics`` (when no
    broker is given), ``quarantine`` and ``exports`` (the rows published).
    Each batch overwrites only its own partitions, so a replay adds nothing.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = export_rows(batch, text_col, arrival_col).withColumn(
            "batch_id", F.lit(int(batch_id)).cast("bigint")).persist()
        try:
            overwrite = {"partitionOverwriteMode": "dynamic"}
            (rows.select(F.col("csv_line").alias("value"), "hour", "batch_id").write.mode("overwrite")
             .options(**overwrite).partitionBy("hour", "batch_id").text(f"{out_root}/archive"))
            rows.write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(f"{out_root}/exports")
            messages = rows.select(F.lit(csv_topic).alias("topic"), F.col("csv_line").alias("value")).unionByName(
                rows.select(F.lit(json_topic).alias("topic"), F.col("track_json").alias("value")))
            _publish(messages, bootstrap_servers, None if bootstrap_servers else f"{out_root}/topics", batch_id)
            rejects = frames.frame_rejects(batch, "delivery_id", text_col).withColumn(
                "batch_id", F.lit(int(batch_id)).cast("bigint"))
            rejects.write.mode("overwrite").options(**overwrite).partitionBy("batch_id").parquet(
                f"{out_root}/quarantine")
        finally:
            rows.unpersist()

    writer = deliveries.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


SPEED_OUTPUT_SCHEMA = ("delivery_id bigint, device_pos int, object_pos int, window_start timestamp, lane_id bigint, "
                       "road_id bigint, time bigint, id string, speed double, delta_speed double, value string")


def read_speed_table(spark: SparkSession, out_root: str) -> DataFrame:
    """What ``start_speed_job`` has found so far: one row per observation and arrival window."""
    return arrivals.read_windows(spark, f"{out_root}/speed", StructType.fromDDL(SPEED_OUTPUT_SCHEMA))


def start_speed_job(deliveries: DataFrame, out_root: str, checkpoint: str, bootstrap_servers: str | None = None,
                    topic: str = "track_speed", text_col: str = "body", lanes: DataFrame | None = None,
                    trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Queue job: speed change per arrival window, and per lane if ``lanes`` is given, published as JSON.

    A delivery counts in both its windows however late it lands: the windows it
    falls in are worked out again, and the rows that are new or have changed are
    published.  Under ``out_root``: ``arrivals`` (the windows' observations),
    ``speed`` (see ``read_speed_table``) and, without a broker, ``topics``.
    """
    schema = StructType.fromDDL(SPEED_OUTPUT_SCHEMA)

    def run(batch: DataFrame, batch_id: int) -> None:
        rows, minutes = arrivals.whole_windows(
            arrivals.arrival_rows(batch, lanes, text_col), f"{out_root}/arrivals", batch_id)
        if not minutes:
            return
        speed = metrics.materialized(tracks.speed_delta(rows).withColumns(
            {"time": F.col("time_ms"), "id": F.col("vehicle_id"), "value": exports.speed_json()}).select(*schema.names))
        known = arrivals.replace_windows(speed, f"{out_root}/speed", minutes, batch_id)
        messages = speed.exceptAll(known).select(F.lit(topic).alias("topic"), "value")
        _publish(messages, bootstrap_servers, None if bootstrap_servers else f"{out_root}/topics", batch_id)

    writer = deliveries.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


LANE_DELAY_SCHEMA = ("lane_id bigint, window_start timestamp, window_end timestamp, maxDelay double, minDelay double, "
                     "avgDelay double")


def read_lane_delays(spark: SparkSession, out_root: str) -> DataFrame:
    """What ``start_lane_delay_job`` has found so far: one row per lane and arrival window."""
    return arrivals.read_windows(spark, f"{out_root}/delay", StructType.fromDDL(LANE_DELAY_SCHEMA))


def start_lane_delay_job(deliveries: DataFrame, lanes: DataFrame, out_root: str, checkpoint: str,
                         text_col: str = "body", trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Queue job: stop delay per lane and arrival window; a late delivery revises the windows it falls in."""

    def run(batch: DataFrame, batch_id: int) -> None:
        sightings = arrivals.lane_sightings(arrivals.arrival_rows(batch, lanes, text_col))
        rows, minutes = arrivals.whole_windows(sightings, f"{out_root}/sightings", batch_id)
        if minutes:
            delays = metrics.delay_by_key(rows, ["lane_id", "window_start", "window_end"])
            arrivals.replace_windows(delays, f"{out_root}/delay", minutes, batch_id)

    writer = deliveries.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).start()


REVISION_WINDOW = {"size": "60 seconds", "slide": "30 seconds", "delay": pipelines.WATERMARK, "lateness": "60 seconds"}


def start_revised_counts(records: DataFrame, zones: DataFrame, folder: str, checkpoint: str, text_col: str = "value",
                         trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Observation counts per zone and window, published as a window closes and again as late rows revise it."""

    obs, cut_zones = frames.observation_rows(records, text_col).select("event_time", "lon", "lat"), zone_ops.zone_cells(zones)

    def count(batch: DataFrame, batch_id: int) -> None:
        revisions.revise_counts(batch, folder, batch_id, "zone_id", "event_time", **REVISION_WINDOW,
                                match=lambda rows: zone_ops.tag_cells(rows, cut_zones))

    return _with_trigger(obs.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), trigger).start()


def read_revised_counts(spark: SparkSession, folder: str) -> DataFrame:
    """What ``start_revised_counts`` has published so far."""
    return revisions.read_revisions(spark, folder).select(
        F.col("key").alias("zone_id"), utc_text(F.col("window_start")).alias("startTime"), utc_text(F.col("window_end")).alias("endTime"),
        "revision", utc_text(F.col("fired_at")).alias("emitted_at"), "count", "tag")


def start_live_outputs(records: DataFrame, cut_zones: DataFrame, table_root: str, checkpoint: str, query_id: str,
                       bootstrap_servers: str | None = None, topic_folder: str | None = None, csv_topic: str = "track_csv",
                       json_topic: str = "track_json", text_col: str = "value",
                       trigger: str | None = pipelines.TRIGGER) -> StreamingQuery:
    """Queue length into the metric tables and observations to both topics, from one decoding of each frame.

    Does what ``start_queue_length`` and ``start_topic_publisher`` do, with zones
    from ``zones.kept_zone_cells``.  A batch's observations are kept until both
    outputs are written.
    """
    obs = frames.observation_rows(records, text_col).drop(text_col)
    lanes_roads = cut_zones.filter(F.col("kind").isin(*reports.DETAIL_KINDS))

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            _publish(sinks.topic_messages(rows, csv_topic, json_topic), bootstrap_servers, topic_folder, batch_id)
            matched = zone_ops.with_distances(zone_ops.tag_cells(rows, lanes_roads))
            sinks.write_metric_batch(reports.queue_report(matched, reports.DETAIL_KINDS), table_root, query_id, batch_id,
                                     metrics_to_write=("queue",))
        finally:
            rows.unpersist()

    writer = obs.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return _with_trigger(writer, trigger).queryName(query_id).start()


def start_monitor_job(records: DataFrame, zones: DataFrame, out_root: str, checkpoint_root: str,
                      bootstrap_servers: str | None = None, text_col: str = "value",
                      arrival_col: str = "broker_ts", trigger: str | None = pipelines.TRIGGER,
                      archive_trigger: str | None = ARCHIVE_TRIGGER) -> list[StreamingQuery]:
    """The main live job: exports, archive, topics, quarantine and all zone metrics.

    Starts four queries on the same source, each with its own checkpoint:
    window metrics (volume for every zone, delay and stops for roads and
    lanes) into the metric tables under ``out_root/metrics``; queue length into
    the same tables, together with the two topics; the hourly CSV archive; and
    the quarantine.
    """
    cut_zones = zone_ops.kept_zone_cells(zones)
    return [
        pipelines.start_window_metrics(
            records, zones, f"{out_root}/metrics", f"{checkpoint_root}/windows", "monitor_windows",
            volume_kinds=reports.ALL_KINDS, detail_kinds=reports.DETAIL_KINDS, text_col=text_col, trigger=trigger,
            cut_zones=cut_zones,
        ),
        start_live_outputs(
            records, cut_zones, f"{out_root}/metrics", f"{checkpoint_root}/queue", "monitor_queue", bootstrap_servers,
            None if bootstrap_servers else f"{out_root}/topics", text_col=text_col, trigger=trigger,
        ),
        start_archive_text(records, f"{out_root}/archive", f"{checkpoint_root}/archive", text_col, arrival_col,
                           archive_trigger),
        start_quarantine(records, f"{out_root}/quarantine", f"{checkpoint_root}/quarantine", text_col,
                         trigger=archive_trigger),
    ]
