"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Set by local sessions only: a cluster never shuffles the raw feed before decoding it.
SPREAD_SCANS = "spark.kerbside.spreadScans"

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "kerbside") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in (DEFAULTS | {SPREAD_SCANS: "true"}).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage every executor can reach.
    Only in a local session that leaves it unset is a fresh folder created and
    recorded, so later calls agree; on a cluster that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="kerbside-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Some sessions refuse runtime changes of core settings; the
            # context's checkpoint folder set above is what checkpoints use.
            pass
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{name}-", dir=root)


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below the checkpoint folder, for Spark to write to.

    The path keeps the scheme of ``spark.checkpoint.dir``, so every executor
    writes to the same store; the first write creates the folder.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """Write a DataFrame that several branches of one job read to the checkpoint folder.

    Each branch prunes different columns, so Spark cannot reuse one shuffle
    for all of them, and every adaptive re-plan would carry the whole decoding
    plan.  A reliable checkpoint (under ``spark.checkpoint.dir``) cuts the
    lineage: the frames are decoded once, later stages plan against a plain
    scan, and the copy survives lost executors.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
