"""Streaming sources: the broker topic and feeds landed as files.

The broker topic is read with Spark's Kafka source.  A message queue has no
Spark source, so its deliveries are read once they are landed as files (by
the queue consumer, or by a replay of a stored table); every landed file
becomes part of a micro-batch, in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside import schemas


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Frames from a Kafka topic, with the record metadata kept.

    Columns follow the landed frame table: record_key, topic_partition,
    record_offset, broker_ts and value (as text).  record_id packs partition
    and offset into one sortable number.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("key").cast("string").alias("record_key"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_landed_feed(spark: SparkSession, folder: str, schema: T.StructType, file_format: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of landed feed files as a stream; new files are picked up in order."""
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_landed_frames(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """Landed broker records (the frame table's columns) as a stream."""
    return read_landed_feed(spark, folder, schemas.FRAME_LOG, **kwargs)


def read_landed_queue(spark: SparkSession, folder: str, **kwargs) -> DataFrame:
    """Landed queue deliveries as a stream."""
    return read_landed_feed(spark, folder, schemas.QUEUE_LOG, **kwargs)
