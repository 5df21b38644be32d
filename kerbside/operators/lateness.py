"""Auditing the streaming lateness rule over a stored feed.

A window [s, e) is closed for a record once some record earlier in stream
order carried an observation with frame time >= e + delay.  For each record
this needs the greatest frame time seen strictly before it: a running maximum
over the whole feed in stream order.  It is computed as a two-pass parallel
scan rather than one global window: the records are range-partitioned in
stream order, each range computes its own running maximum, and the maximum of
all earlier ranges (one row per range, so its size is bounded by the
partition count) is broadcast back and combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.text import utc_text
from kerbside.operators import frames, metrics
from kerbside.operators import zones as zone_ops
from kerbside.session import materialized


def max_before(df: DataFrame, order_cols, value_col: str, out_col: str = "seen_max",
               partitions: int | None = None) -> DataFrame:
    """Add the maximum of ``value_col`` over all rows strictly before each row in ``order_cols`` order."""
    order = [F.col(c) for c in order_cols]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored, as a range sampled anew for each branch could differ between them.
    ranged = materialized(df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value_col).over(before))
    per_range = ranged.groupBy("_range").agg(F.max(value_col).alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("_range", F.max("_range_max").over(earlier).alias("_carry"))
    combined = local.join(F.broadcast(carry), "_range", "left")
    return combined.withColumn(out_col, F.greatest(F.col("_local"), F.col("_carry"))).drop(
        "_range", "_local", "_carry"
    )


def late_observations(raw: DataFrame, zones: DataFrame, delay_ms: int = 2000, id_col: str = "record_id",
                      arrival_col: str = "broker_ts", text_col: str = "value",
                      settings: metrics.MetricSettings = metrics.DEFAULT) -> DataFrame:
    """Each (observation, zone, window) that arrives after its window closed, with how late.

    lag_ms is the greatest frame time seen before the record minus the
    observation's own frame time.
    """
    obs = metrics.materialized(
        frames.observation_rows(raw, text_col).select(
            id_col, arrival_col, "device_pos", "object_pos", "time_ms", "event_time", "lon", "lat"
        )
    )
    per_record = obs.groupBy(arrival_col, id_col).agg(F.max("time_ms").alias("record_max"))
    seen = max_before(per_record, [arrival_col, id_col], "record_max").select(id_col, "seen_max")
    # A window ends after its observations, so only these can be late for one.
    behind = obs.join(seen, id_col).filter(F.col("seen_max") >= F.col("time_ms") + F.lit(delay_ms))
    judged = metrics.in_windows(zone_ops.tag_zones(behind, zones), "event_time", settings)
    closed = F.col("seen_max") >= F.unix_millis(F.col("window_end")) + F.lit(delay_ms)
    return judged.filter(closed).select(
        id_col, "device_pos", "object_pos", "zone_id",
        utc_text(F.col("window_start")).alias("startTime"),
        (F.col("seen_max") - F.col("time_ms")).alias("lag_ms"),
    )
