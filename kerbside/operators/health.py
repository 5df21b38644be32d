"""Health of the sensor feed: losses, rejects, miscounts, delays and silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import to_int
from kerbside.operators import frames


def feed_health(records: DataFrame, key_col: str = "record_key", id_col: str = "record_id",
                arrival_col: str = "broker_ts", text_col: str = "value") -> DataFrame:
    """One row per gateway and minute of arrival.

    Counts of records, rejects and observations, the delay from frame time to
    arrival, and the longest silence before a record of the minute.  Silence is
    found within minutes and between them, so a busy gateway is never sorted as
    one group.
    """
    checked = frames.checked_frames(records, text_col)
    valid = F.col("reason").isNull()
    devices = F.col("frame")["device_data"]
    listed = F.aggregate(devices, F.lit(0), lambda n, d: n + F.coalesce(F.array_size(d["object"]), F.lit(0)))
    miscounted = F.array_size(F.filter(devices, lambda d: to_int(d["object_num"]) != F.array_size(d["object"])))
    arrival = F.unix_millis(F.col(arrival_col))
    counted = checked.select(
        key_col, id_col, arrival_col, arrival.alias("arrival_ms"), F.date_trunc("minute", arrival_col).alias("minute"),
        valid.alias("valid"), F.when(valid, frames.reject_array()["level"]).alias("parts"),
        F.when(valid, listed).alias("listed"), F.when(valid, miscounted).alias("miscounted"),
        F.when(valid, arrival - F.col("time_ms")).alias("delay_ms"))
    minute = [key_col, "minute"]
    last = F.lag("arrival_ms").over(Window.partitionBy(*minute).orderBy(arrival_col, id_col))
    per_minute = counted.withColumn("gap", F.col("arrival_ms") - last).groupBy(*minute).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("valid")).alias("rejected_frames"),
        F.coalesce(F.sum(F.array_size("parts")), F.lit(0)).alias("rejected_parts"),
        F.coalesce(F.sum(F.col("listed") - F.array_size(F.filter("parts", lambda p: p == "object"))), F.lit(0)).alias("observations"),
        F.coalesce(F.sum("miscounted"), F.lit(0)).alias("miscounted_devices"),
        F.median("delay_ms").alias("median_delay_ms"),
        F.max("delay_ms").cast("double").alias("max_delay_ms"),
        F.max("gap").alias("gap"), F.min("arrival_ms").alias("first_ms"), F.max("arrival_ms").alias("last_ms"))
    before = F.lag("last_ms").over(Window.partitionBy(key_col).orderBy("minute"))
    return per_minute.withColumn("silence_ms", F.greatest("gap", F.col("first_ms") - before).cast("double")).drop(
        "gap", "first_ms", "last_ms")
