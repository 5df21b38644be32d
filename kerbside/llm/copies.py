"""Exact duplicates by streaming keyed state.

Each text leaves a digest, its length and its stable identifier.  The digests
run through a stream whose state lies on disk (RocksDB) and never expires, so a
later delivery is still held against everything seen before.  Texts that share
a digest are then compared byte by byte with the text that stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import shared_folder

#: State on disk; its files are not allocated in advance, which would take megabytes for each of many small partitions.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def track_digests(arrivals: DataFrame) -> DataFrame:
    """Per digest and length, how many texts arrived and the locator of the one that stays.

    ``arrivals`` may be a stream: the aggregation has no watermark, so its
    state is kept for ever.
    """
    return arrivals.groupBy("digest", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def run_keyed_state(spark: SparkSession, arrivals: str, schema, state: str, out: str) -> DataFrame:
    """Take in what has landed in ``arrivals`` since the last run; return the state of every digest seen.

    ``state`` holds the stream's progress and keyed state, ``out`` the changed
    digests of each batch; the latest row of a digest holds.
    """
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        stream = track_digests(spark.readStream.schema(schema).parquet(arrivals))

        def keep_batch(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{out}/batch={batch}")

        stream.writeStream.outputMode("update").option("checkpointLocation", state).trigger(availableNow=True) \
            .foreachBatch(keep_batch).start().awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    columns = "digest string, n_bytes int, keep_id long, group_size long, batch int"
    changes = spark.read.schema(columns).parquet(out)
    latest = F.max_by(F.struct("keep_id", "group_size"), "batch")
    return changes.groupBy("digest", "n_bytes").agg(latest.alias("latest")).select("digest", "n_bytes", "latest.*")


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each document the one of equal text that stays: the largest ``doc_id``.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.  Null counts as
    the empty text.  Of rows repeated with their ``doc_id`` all are marked kept.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    folder = shared_folder(spark, "copies")
    digests = docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("n_bytes"))
    digests.write.parquet(f"{folder}/arrivals")
    arrived = spark.read.schema(digests.schema).parquet(f"{folder}/arrivals")
    state = run_keyed_state(spark, f"{folder}/arrivals", digests.schema, f"{folder}/state", f"{folder}/seen")
    located = arrived.join(state, ["digest", "n_bytes"])

    # A shared digest is a hit; its full bytes are held against the text that stays.
    shared = located.where("group_size > 1").select(F.col("doc_id").alias("copy_id"), "keep_id", "digest")
    docs.select("doc_id", text.alias("body")).join(shared, F.col("doc_id") == F.col("copy_id")) \
        .select("doc_id", "keep_id", "digest", "body").write.parquet(f"{folder}/hits")
    hits = spark.read.parquet(f"{folder}/hits")
    # Stored, so that the join below reads two plain tables and Spark can split the copies of one text among tasks.
    hits.where("doc_id = keep_id").dropDuplicates(["keep_id"]).select("keep_id", F.col("body").alias("kept_body")) \
        .write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept")
    differ = hits.where("doc_id <> keep_id").join(kept, "keep_id").where("body <> kept_body")
    # Different texts under one digest form groups of their own, by their full text.
    own = differ.groupBy("digest", "body").agg(F.max("doc_id").alias("own_id"), F.count(F.lit(1)).alias("own_size"))
    apart = differ.join(own, ["digest", "body"]).select("doc_id", "own_id", "own_size").distinct()
    fewer = differ.groupBy("keep_id").agg(F.count(F.lit(1)).alias("apart"))
    size = F.coalesce("own_size", F.col("group_size") - F.coalesce("apart", F.lit(0)))
    return located.join(apart, "doc_id", "left").join(fewer, "keep_id", "left").select(
        "doc_id", F.coalesce("own_id", "keep_id").alias("keep_id"), size.alias("group_size"),
        (F.col("doc_id") == F.coalesce("own_id", "keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
