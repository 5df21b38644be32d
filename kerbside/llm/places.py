"""Places of rows in an order, found without a task that holds a whole key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.session import shared_folder


def numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``place``, from 0 within the rows of equal ``keys``, and ``size``, the number of these rows.

    Rows are sorted by range over the whole cluster and stored, so a key that
    holds most of them is spread over many tasks; only the counts of each range
    are then added up by key.  Nulls come first and equal each other.
    """
    spark, by = rows.sparkSession, [*keys, *order]
    folder = shared_folder(spark, "ordered")
    ordered = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    stored = spark.read.schema(ordered.schema).parquet(folder).withColumn("_range", F.shiftright("_at", 33))
    counts = stored.groupBy("_range", *keys).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_range", *keys, (before - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("size"))
    same = reduce(lambda a, b: a & b, [F.col(f"r.{c}").eqNullSafe(F.col(f"o.{c}")) for c in ["_range", *keys]])
    return stored.alias("r").join(offsets.alias("o"), same).select(
        *[F.col(f"r.{c}") for c in rows.columns], (F.col("r._at") + F.col("o._shift")).alias("place"), F.col("o.size"))
