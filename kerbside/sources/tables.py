"""Batch readers for the landed tables.

Every reader takes the folder that holds the tables; Catalyst prunes the
columns a query does not use down to the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import SPREAD_SCANS

TABLES = ("frame_log", "queue_log", "envelope_log", "record_log", "zones")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cores of a local session when it yields fewer splits than there are cores.

    Decoding JSON is the costliest step and runs where the rows are read; a
    small table stored as one row group would otherwise decode in one task.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landed feed table (JSON text to decode); sessions with ``SPREAD_SCANS`` set spread it over their cores."""
    table = read_table(spark, data_dir, name)
    return spread(table) if spark.conf.get(SPREAD_SCANS, "false") == "true" else table


def frame_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "frame_log")


def queue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "queue_log")


def envelope_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "envelope_log")


def record_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "record_log")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")
