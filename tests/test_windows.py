"""Occupancy and longest queues per window, held against the metrics they go with."""

from pyspark.sql import functions as F

from kerbside.plans import runs


def test_occupancy_adds_up(spark, small_dir):
    found = runs.zone_occupancy(spark, small_dir)
    assert found.agg(F.sum("observations")).first()[0] == runs.tag_zones(spark, small_dir).count()
    volume = runs.traffic_volume(spark, small_dir).select("zone_id", "startTime", "carCount")
    assert found.count() == found.join(volume, ["zone_id", "startTime", "carCount"]).count() > 0


def test_longest_queue_of_each_window(spark, small_dir):
    queues = runs.queue_length(spark, small_dir).collect()
    expected = {}
    for r in queues:
        for start in (int(r.timestamp) // 30_000 * 30, int(r.timestamp) // 30_000 * 30 - 30):
            expected[r.zone_id, start] = max(r.queueLength, expected.get((r.zone_id, start), 0))
    rows = runs.queue_length_by_window(spark, small_dir).withColumn("start", F.unix_timestamp("startTime")).collect()
    assert {(r.zone_id, r.start): r.queueLength for r in rows} == expected
    assert len(rows) == len(expected) > 0
