"""Queue jobs over arrival windows: late deliveries revise their windows, whatever the order and size of batches."""

import os

import pytest

from kerbside.plans import runs
from kerbside.session import fresh_folder
from kerbside.sources import tables
from kerbside.streaming import arrivals, jobs, sources


def _same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def shuffled_feed(spark, data_root):
    """Deliveries landed in files that have nothing to do with their arrival order."""
    folder = os.path.join(data_root, "sf0.001")
    landed = fresh_folder(spark, "shuffled") + "/data"
    tables.queue_log(spark, folder).repartition(3, "delivery_id").write.parquet(landed)
    return folder, landed


def test_speed_job_by_lane_loses_no_late_delivery(spark, shuffled_feed):
    folder, landed = shuffled_feed
    out = fresh_folder(spark, "speed")
    query = jobs.start_speed_job(sources.read_landed_queue(spark, landed, max_files_per_trigger=1), out + "/out",
                                 out + "/checkpoint", lanes=tables.zones(spark, folder), trigger=None)
    query.processAllAvailable()
    query.stop()
    got = jobs.read_speed_table(spark, out + "/out")
    assert _same_rows(got.drop("value"), runs.speed_delta_by_lane(spark, folder))
    published = spark.read.parquet(out + "/out/topics").select("value").distinct()
    assert got.select("value").distinct().exceptAll(published).isEmpty()


def test_lane_delays_equal_the_stored_feed(spark, shuffled_feed):
    folder, landed = shuffled_feed
    out = fresh_folder(spark, "delay")
    query = jobs.start_lane_delay_job(sources.read_landed_queue(spark, landed, max_files_per_trigger=1),
                                      tables.zones(spark, folder), out + "/out", out + "/checkpoint", trigger=None)
    query.processAllAvailable()
    query.stop()
    assert _same_rows(jobs.read_lane_delays(spark, out + "/out"), runs.stop_delay_by_lane(spark, folder))


def test_deliveries_on_both_sides_of_a_full_hour(spark):
    """Made-up deliveries a few seconds before and after eight o'clock, the last one landing late."""
    import json
    from datetime import datetime

    from kerbside import schemas
    from kerbside.operators import tracks

    def delivery(i, second, speed):
        at = datetime(2026, 5, 11, 7 + (second >= 0), 0 if second >= 0 else 59, second % 60)
        obs = {"id": f"v{i}", "speed": speed, "location": {"longitude": 121.0, "latitude": 31.0}}
        frame = {"version": "1", "time": str(1_000 * i), "device_data": [{"device_name": "d", "object": [obs]}]}
        return i, "q", False, at, json.dumps(frame)

    feed = spark.createDataFrame([delivery(1, -8, 2.0), delivery(2, -2, 3.0), delivery(3, 1, 5.0), delivery(4, 64, 1.0), delivery(0, -4, 7.0)],
                                 schemas.QUEUE_LOG)
    out = fresh_folder(spark, "full-hour")
    for i in (1, 3, 4, 2, 0):
        feed.where(f"delivery_id = {i}").coalesce(1).write.mode("append").parquet(out + "/landed")
    query = jobs.start_speed_job(sources.read_landed_queue(spark, out + "/landed", max_files_per_trigger=1), out + "/out", out + "/checkpoint", trigger=None)
    query.processAllAvailable()
    query.stop()
    want = tracks.speed_delta(arrivals.arrival_rows(feed)).select("delivery_id", "window_start", "delta_speed")
    got = jobs.read_speed_table(spark, out + "/out").select("delivery_id", "window_start", "delta_speed")
    assert got.count() == 10 and _same_rows(got, want)
