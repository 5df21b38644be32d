"""Streaming window metrics: lateness, one emission per window, restart."""

import json
import os
import tempfile
import time

import brute
import pytest
from kerbside.operators import frames
from kerbside.operators.metrics import MetricSettings
from kerbside.plans import reports
from kerbside.streaming import jobs, pipelines, sinks, sources

BASE_MS = 1704067200000  # a multiple of 10 s
SETTINGS = MetricSettings(size="10 seconds", slide="5 seconds")


def _zone_df(spark):
    # A made-up square zone around the test points.
    square = [{"x": 121.0, "y": 31.0}, {"x": 121.1, "y": 31.0}, {"x": 121.1, "y": 31.1}, {"x": 121.0, "y": 31.1}]
    return spark.createDataFrame(
        [("z1", "road", 7, None, square, 1)],
        "zone_id string, kind string, road_id bigint, lane_id bigint, "
        "vertices array<struct<x:double,y:double>>, queue_anchor int",
    )


def _frame(vehicle, seconds, speed=3.0):
    # Made-up frame for the test: one device reporting one object in the zone.
    return json.dumps({
        "version": "1", "time": str(int(BASE_MS + seconds * 1000)),
        "device_data": [{"device_name": "d0", "object_num": 1, "object": [
            {"type": "car", "id": vehicle, "speed": speed,
             "location": {"longitude": 121.05, "latitude": 31.05}}]}],
    })


class Landing:
    """Writes one parquet file per step into a folder a stream reads."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.step, self.record = spark, folder, 0, 0

    def add(self, rows):
        self.step += 1
        data = []
        for row in rows:
            self.record += 1
            data.append((self.record, "gw", 0, self.record, None, _frame(*row)))
        df = self.spark.createDataFrame(
            data, "record_id bigint, record_key string, topic_partition int, record_offset bigint, "
                  "broker_ts timestamp, value string").coalesce(1)
        tmp = os.path.join(self.folder + "-tmp", str(self.step))
        df.write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.startswith("part-"):
                os.link(os.path.join(tmp, name), os.path.join(self.folder, f"step-{self.step:03d}.parquet"))
                stamp = time.time() + self.step
                os.utime(os.path.join(self.folder, f"step-{self.step:03d}.parquet"), (stamp, stamp))


def _volumes(spark, root):
    rows = sinks.read_metric_table(spark, root, "volume").collect()
    return {(r.startTime[-2:], r.carCount) for r in rows}


def test_late_rows_follow_the_watermark(spark):
    work = tempfile.mkdtemp(prefix="kerbside-stream-")
    landed = os.path.join(work, "landed")
    os.makedirs(landed)
    landing = Landing(spark, landed)
    tables = os.path.join(work, "tables")

    def start():
        stream = sources.read_landed_frames(spark, landed, max_files_per_trigger=1)
        return pipelines.start_window_metrics(
            stream, _zone_df(spark), tables, os.path.join(work, "checkpoint"), "late_rows",
            volume_kinds=reports.ALL_KINDS, detail_kinds=(), trigger=None, settings=SETTINGS,
        )

    query = start()
    try:
        landing.add([("a", 1), ("b", 2), ("a", 4)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == set()
        landing.add([("c", 11)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == {("55", 2)}  # window [-5, 5)
        landing.add([("d", 3)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == {("55", 2)}
        landing.add([("c", 13)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == {("55", 2), ("00", 3)}  # [0, 10) counts d
        # Stop and restart from the checkpoint: open windows survive.
        query.stop()
        query = start()
        landing.add([("late", 3.5)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == {("55", 2), ("00", 3)}
        landing.add([("z", 60)])
        query.processAllAvailable()
        assert _volumes(spark, tables) == {("55", 2), ("00", 3), ("05", 1), ("10", 1)}
    finally:
        query.stop()


def test_queue_rows_of_batch_match_batch_rule(spark):
    # Made-up frame: two stopped objects and one moving, in one device report.
    frame = json.dumps({"version": "1", "time": str(BASE_MS), "device_data": [{"device_name": "d", "object": [
        {"id": "a", "speed": 0.5, "location": {"longitude": 121.01, "latitude": 31.01}},
        {"id": "b", "speed": -0.5, "location": {"longitude": 121.09, "latitude": 31.09}},
        {"id": "c", "speed": 5.0, "location": {"longitude": 121.05, "latitude": 31.05}}]}]})
    raw = spark.createDataFrame([(1, frame)], "record_id bigint, value string")
    rows = pipelines.queue_rows_of_batch(raw, _zone_df(spark)).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.metric == "queue" and row.zone_id == "z1" and row.roadId == 7 and row.timestamp == str(BASE_MS)
    # Farthest stopped object from the anchor vertex (121.1, 31.0) is "b".
    want = max(brute.distance(121.01, 31.01, 121.1, 31.0), brute.distance(121.09, 31.09, 121.1, 31.0))
    assert abs(row.queueLength - want) < 1e-6


@pytest.mark.parametrize("job", ["queue", "revised"])
def test_frames_are_planned_once_per_stream(spark, monkeypatch, tmp_path, job):
    landed = str(tmp_path / "landed")
    os.makedirs(landed)
    landing, decode, planned = Landing(spark, landed), frames.observation_rows, []
    monkeypatch.setattr(frames, "observation_rows", lambda *args, **more: planned.append(args) or decode(*args, **more))
    landing.add([("a", 1)])
    landing.add([("a", 2), ("b", 3)])
    feed, zones, out, checkpoint = sources.read_landed_frames(spark, landed, max_files_per_trigger=1), _zone_df(spark), str(tmp_path / "out"), str(tmp_path / "c")
    query = {
        "queue": lambda: pipelines.start_queue_length(feed, zones, out, checkpoint, "queue", trigger=None),
        "revised": lambda: jobs.start_revised_counts(feed, zones, out, checkpoint, trigger=None),
    }[job]()
    try:
        query.processAllAvailable()
        assert query.lastProgress["batchId"] >= 1
    finally:
        query.stop()
    assert len(planned) == 1


def test_monitor_decodes_once_for_queues_and_topics(spark, monkeypatch, tmp_path):
    landed = str(tmp_path / "landed")
    os.makedirs(landed)
    landing, decode, planned = Landing(spark, landed), frames.observation_rows, []
    monkeypatch.setattr(frames, "observation_rows", lambda *args, **more: planned.append(args) or decode(*args, **more))
    landing.add([("a", 1, 0.0)])
    landing.add([("a", 2), ("b", 3, 0.0)])
    feed = sources.read_landed_frames(spark, landed, max_files_per_trigger=1)
    queries = jobs.start_monitor_job(feed, _zone_df(spark), str(tmp_path / "out"), str(tmp_path / "c"), trigger=None, archive_trigger=None)
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert len(planned) == 3  # window metrics, queues with topics, archive
    queues = sinks.read_metric_table(spark, str(tmp_path / "out/metrics"), "queue").collect()
    assert sorted((r.record_id, r.zone_id, r.roadId) for r in queues) == [(1, "z1", 7), (3, "z1", 7)]
    sent = spark.read.parquet(str(tmp_path / "out/topics")).groupBy("topic").count().collect()
    assert {r.topic: r["count"] for r in sent} == {"track_csv": 3, "track_json": 3}


def test_window_metrics_do_not_cut_zones_in_every_batch(spark, tmp_path):
    feed = sources.read_landed_frames(spark, str(tmp_path), max_files_per_trigger=1)
    plan = pipelines.cells_stream(feed, _zone_df(spark))._jdf.queryExecution().analyzed().toString()
    assert "anchor_x" in plan and "vertices" not in plan
