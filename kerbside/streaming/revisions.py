"""Window counts that late rows revise: a first result, then updates.

Each micro-batch is counted per key and sliding window and added to the counts
of the windows still open.  A window is published once the watermark, the
latest event time seen less ``delay``, reaches its end; rows that come later but
within ``lateness`` publish it again with the new count, and still later ones
are ignored.  Open counts, watermark and published rows change in one commit (see
``ledger``), so a job that stops between two batches neither repeats nor skips a
revision, and a replayed batch starts from what the batches before it left.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.text import HOUR_FOLDER_FORMAT, utc_text
from kerbside.operators.metrics import seconds_of
from kerbside.session import materialized
from kerbside.streaming.ledger import Ledger

SCHEMA = StructType()
for _name, _type in (("key", "string"), ("window_start", "timestamp"), ("window_end", "timestamp"), ("revision", "integer"), ("count", "long"),
                     ("fired_at", "timestamp"), ("kind", "string"), ("hour", "string")):
    SCHEMA.add(_name, _type)
WRITER = "revisions"
#: Parts that an hour of published rows may have before a batch merges them.
CROWDED = 8


def read_revisions(spark: SparkSession, table: str) -> DataFrame:
    """All published counts: ``revision`` 0 is tagged ``first``, later ones ``updated``."""
    held = Ledger(spark, table, ("kind", "hour"))
    published = held.read(SCHEMA, [p for p, v in held.state()[1].items() if v["slot"].startswith("kind=published/")])
    return published.drop("kind", "hour").withColumn("tag", F.when(F.col("revision") == 0, F.lit("first")).otherwise(F.lit("updated")))


def revise_counts(rows: DataFrame, table: str, batch_id: int, key_col: str, time_col: str, size: str = "60 seconds",
                  slide: str = "30 seconds", delay: str = "2 seconds", lateness: str = "60 seconds",
                  match: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Count one micro-batch into ``table`` and publish the windows that it closes or revises.

    All rows advance the time; ``match`` then turns them into the rows to count.
    """
    rows = materialized(rows)
    held = Ledger(rows.sparkSession, table, ("kind", "hour"))
    before, now = held.state(WRITER, batch_id)[1], held.state()[1]
    per_slot = Counter(v["slot"] for v in before.values())
    rewritten = {p for p, v in before.items() if v["slot"].startswith("kind=open/") or per_slot[v["slot"]] >= CROWDED}
    kept = materialized(held.read(SCHEMA, rewritten))

    # The row of no window holds the watermark.
    passed = kept.where("window_start is null").agg(F.max(F.unix_millis("window_end"))).first()[0]
    latest = rows.agg(F.max(F.unix_millis(time_col))).first()[0]
    known = [ms for ms in (passed, None if latest is None else latest - 1000 * seconds_of(delay)) if ms is not None]
    if not known:
        return
    watermark, end = max(known), F.unix_millis("window_end")
    closed_at = end + 1000 * seconds_of(lateness)

    window = F.window(time_col, size, slide)
    new = match(rows).groupBy(F.col(key_col).cast("string").alias("key"), window.alias("w")).agg(F.count(F.lit(1)).alias("count")).select(
        "key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.lit(-1).alias("revision"), "count", F.col("count").alias("new"))
    if passed is not None:
        new = new.where(closed_at > passed)
    opened = kept.where("kind = 'open' and window_start is not null").select(
        "key", "window_start", "window_end", "revision", "count", F.lit(0).cast("long").alias("new"))
    counts = opened.unionByName(new).groupBy("key", "window_start", "window_end").agg(
        F.max("revision").alias("revision"), F.sum("count").alias("count"), F.sum("new").alias("new"))
    due = F.when(F.col("revision") < 0, end <= watermark).otherwise(F.col("new") > 0)
    kinds = F.array_compact(F.array(F.when(closed_at > watermark, F.lit("open")), F.when(due, F.lit("published"))))
    changed = counts.select("key", "window_start", "window_end", (F.col("revision") + due.cast("int")).alias("revision"), "count",
                            F.current_timestamp().alias("fired_at"), F.explode(kinds).alias("kind"))
    mark = rows.sparkSession.range(1).select(F.timestamp_millis(F.lit(watermark)).alias("window_end"), F.lit("open").alias("kind"))
    hour = F.when(F.col("kind") == "open", F.lit("all")).otherwise(utc_text(F.col("window_start"), HOUR_FOLDER_FORMAT))
    result = changed.unionByName(mark, allowMissingColumns=True).withColumn("hour", hour).unionByName(kept.where("kind = 'published'"))
    held.commit(result.select(SCHEMA.names), {p: v for p, v in now.items() if p in rewritten or p not in before}, WRITER, batch_id)
