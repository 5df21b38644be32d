"""Sinks: replay-safe metric tables, JDBC tables, topics, archives and the console.

A micro-batch can be replayed after a failure.  Metric tables store the query
and batch id with every row, so a replayed batch replaces what it wrote before
instead of adding to it.
"""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.text import HOUR_FOLDER_FORMAT, utc_text
from kerbside.plans.reports import EPOCH, range_condition, report_row
from kerbside.schemas import REPORT_COLUMNS
from kerbside.session import materialized
from kerbside.streaming.ledger import Conflict, Ledger

# Columns of each metric table, after the zone id.
METRIC_TABLE_COLUMNS = {
    "volume": ("zone_id", "startTime", "endTime", "carCount", "roadId"),
    "delay": ("zone_id", "startTime", "endTime", "maxDelay", "minDelay", "avgDelay", "roadId"),
    "stops": ("zone_id", "startTime", "endTime", "maxStopNum", "avgStopNum", "roadId"),
    "queue": ("zone_id", "record_id", "device_pos", "timestamp", "queueLength", "roadId"),
}


#: Parts that an hour of a metric may have before a batch merges them.
CROWDED = 8
BACKFILL = "backfill"


def _stored_schema() -> StructType:
    cols = [f"{n} {t}" for n, t in REPORT_COLUMNS if n != "metric"]
    return StructType.fromDDL(", ".join([*cols, "query_id string", "batch_id bigint", "metric string", "hour string"]))


def _tables(spark: SparkSession, root: str) -> Ledger:
    return Ledger(spark, root, ("metric", "hour"))


def _hour() -> F.Column:
    """Hour of a row's window start or frame time."""
    queued = utc_text(F.timestamp_millis(F.col("timestamp").try_cast("bigint")), HOUR_FOLDER_FORMAT)
    return F.coalesce(F.replace(F.substring("startTime", 1, 13), F.lit(" "), F.lit("--")), queued, F.lit("none"))


def _stored_rows(report: DataFrame, query_id: str, batch_id: int) -> DataFrame:
    rows = report.withColumns({"query_id": F.lit(query_id), "batch_id": F.lit(int(batch_id)).cast("bigint"), "hour": _hour()})
    return rows.select(_stored_schema().names)


def read_metric_table(spark: SparkSession, root: str, metric: str) -> DataFrame:
    """One metric table with its own columns plus query_id and batch_id; empty before any write."""
    held = _tables(spark, root)
    parts = [p for p, v in held.state()[1].items() if v["slot"].startswith(f"metric={metric}/")]
    return held.read(_stored_schema(), parts).select(*METRIC_TABLE_COLUMNS[metric], "query_id", "batch_id")


def write_metric_batch(report: DataFrame, root: str, query_id: str, batch_id: int,
                       metrics_to_write=tuple(METRIC_TABLE_COLUMNS)) -> None:
    """Write report rows into one table per metric, replacing this batch's earlier rows.

    The tables are divided by hour.  Each batch adds small parts; one that finds
    an hour with many of them merges these with its own, so the number of files
    follows the time covered and not the number of batches.  All changes of a
    batch show at once, to readers and to other jobs on the same tables.
    """
    rows = _stored_rows(report.filter(F.col("metric").isin(list(metrics_to_write))), query_id, batch_id)
    while True:
        held = _tables(report.sparkSession, root)
        parts = held.state()[1]
        per_slot = Counter(v["slot"] for v in parts.values())

        def rewritten(part: dict) -> bool:
            low, high = part["batches"].get(query_id, (0, -1))
            return low <= batch_id <= high or (per_slot[part["slot"]] >= CROWDED and part["slot"].split("/")[0][7:] in metrics_to_write)

        drop = {p: v for p, v in parts.items() if rewritten(v)}
        own = (F.col("query_id") == query_id) & (F.col("batch_id") == batch_id)
        try:
            return held.commit(rows.unionByName(held.read(_stored_schema(), drop).filter(~own)) if drop else rows, drop, query_id, batch_id)
        except Conflict:
            continue


def replace_metric_range(report: DataFrame, root: str, start_ms: int | None = None, end_ms: int | None = None) -> None:
    """Write report rows of [start, end) in place of whatever the metric tables hold for that range.

    Rows outside the range stay.  Only the hours of the range are read and
    written again, and all of them change at once; streams may go on meanwhile.
    """
    new = materialized(_stored_rows(report, BACKFILL, 0))
    first, last = (None if ms is None else f"{EPOCH + timedelta(milliseconds=ms):%Y-%m-%d--%H}" for ms in (start_ms, end_ms))
    inside = F.coalesce(range_condition(start_ms, end_ms), F.lit(False))
    while True:
        held = _tables(report.sparkSession, root)
        hours = {p: v["slot"].split("hour=")[1] for p, v in held.state()[1].items()}
        drop = {p: v for p, v in held.state()[1].items() if p in hours and (first or "") <= hours[p] <= (last or "~")}
        try:
            return held.commit(new.unionByName(held.read(_stored_schema(), drop).filter(~inside)), drop, BACKFILL, 0)
        except Conflict:
            continue


def read_metric_tables(spark: SparkSession, root: str, query_id: str | None = None) -> DataFrame:
    """The metric tables read back and combined in report row form."""
    parts = []
    for metric in METRIC_TABLE_COLUMNS:
        df = read_metric_table(spark, root, metric)
        if query_id is not None:
            df = df.filter(F.col("query_id") == F.lit(query_id))
        parts.append(report_row(df, metric))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_metric_jdbc(report: DataFrame, url: str, query_id: str, batch_id: int, properties: dict,
                      table_prefix: str = "") -> None:
    """Write report rows to one JDBC table per metric, replacing this batch's earlier rows.

    Every row carries query_id and batch_id; before appending, rows of the same
    query and batch are deleted, so a replayed batch does not add duplicates.
    Time columns are stored as text.  Needs the database's JDBC driver on the
    classpath.
    """
    spark = report.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, str(value))
    report = report.persist()
    try:
        for metric, cols in METRIC_TABLE_COLUMNS.items():
            table = f"{table_prefix}{metric}"
            part = report.filter(F.col("metric") == F.lit(metric)).select(
                *cols, F.lit(query_id).alias("query_id"), F.lit(int(batch_id)).cast("bigint").alias("batch_id")
            )
            conn = jvm.java.sql.DriverManager.getConnection(url, props)
            try:
                meta = conn.getMetaData()
                if meta.getTables(None, None, table.upper(), None).next() or meta.getTables(
                        None, None, table, None).next():
                    stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE query_id = ? AND batch_id = ?")
                    stmt.setString(1, query_id)
                    stmt.setLong(2, int(batch_id))
                    stmt.executeUpdate()
                    stmt.close()
            finally:
                conn.close()
            part.write.mode("append").option("batchsize", "1000").jdbc(url, table, properties=properties)
    finally:
        report.unpersist()


def topic_messages(obs: DataFrame, csv_topic: str = "track_csv", json_topic: str = "track_json") -> DataFrame:
    """Unkeyed messages for the two output topics, CSV lines and compact JSON, from one pass over the observations."""
    from kerbside.operators import exports

    texts = [(csv_topic, exports.csv_line()), (json_topic, exports.compact_json())]
    messages = [F.struct(F.lit(topic).alias("topic"), value.alias("value")) for topic, value in texts]
    return obs.select(F.inline(F.array(*messages)))


def write_topics(messages: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, value) rows to Kafka; at least once."""
    (
        messages.select("topic", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def write_messages_to_folder(messages: DataFrame, root: str, batch_id: int) -> None:
    """Stand-in for a broker: messages kept as parquet per topic and batch (replay-safe)."""
    (
        messages.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .parquet(root)
    )
