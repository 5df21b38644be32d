"""Merged sightings, zone visits, feed health and the written backfill, against plain-Python versions."""

import os
from collections import defaultdict

import pytest

from kerbside.plans import runs
from kerbside.session import fresh_folder
from kerbside.streaming import sinks


def _visits(rows, gap=60_000):
    """(zone, vehicle, first, last, stops, stopped) of each stay, one instant at a time."""
    speeds = defaultdict(list)
    for r in rows:
        if r.vehicle_id not in (None, "0"):
            speeds[r.zone_id, r.vehicle_id, r.time_ms].append(r.speed)
    found, last = [], None
    for (zone, vehicle, ms), seen in sorted(speeds.items()):
        if last is None or last[:2] != [zone, vehicle] or ms - last[3] > gap:
            last, still_since = [zone, vehicle, ms, ms, 0, 0], None
            found.append(last)
        last[3] = ms
        seen = [s for s in seen if s is not None]
        if any(-1 < s < 1 for s in seen):
            if still_since is None:
                last[4] += 1
            else:
                last[5] += ms - still_since
            still_since = ms
        elif seen:
            still_since = None
    return sorted(map(tuple, found))


def test_zone_visits(spark, small_dir):
    tagged = runs._tagged(spark, small_dir).select("zone_id", "vehicle_id", "time_ms", "speed").collect()
    got = runs.zone_visits(spark, small_dir).selectExpr(
        "zone_id", "vehicle_id", "unix_millis(first_seen)", "unix_millis(last_seen)", "stops", "stopped_ms").collect()
    assert sorted(map(tuple, got)) == _visits(tagged) != []


def test_approach_performance_counts_every_road_visit(spark, small_dir):
    rows = runs.approach_performance(spark, small_dir).collect()
    visits = [v for v in runs.zone_visits(spark, small_dir).collect() if "-r" in v.zone_id and "-l" not in v.zone_id]
    queues = [q for q in runs.queue_length(spark, small_dir).collect() if "-l" not in q.zone_id]
    assert sum(r.visits for r in rows) == len(visits)
    assert max(r.max_queue for r in rows) == max([q.queueLength for q in queues], default=0)
    travel = sum(r.avg_travel * r.visits for r in rows if r.visits)
    assert travel == pytest.approx(sum(v.dwell_ms for v in visits) / 1000)


def test_fused_observations(spark, small_dir):
    groups = defaultdict(list)
    for r in runs.observations(spark, small_dir).collect():
        known = r.vehicle_id not in (None, "0")
        groups[(r.vehicle_id, r.time_ms) if known else (r.vehicle_id, r.time_ms, r.lon, r.lat)].append(r)
    want = []
    for group in groups.values():
        best = min(group, key=lambda r: (r.conf is None, -(r.conf or 0), r.record_id, r.device_pos, r.object_pos))
        want.append((best.record_id, best.device_pos, best.object_pos, best.lon, best.speed, best.conf, len(group),
                     len({r.device_name for r in group} - {None})))
    got = runs.fused_observations(spark, small_dir).select(
        "record_id", "device_pos", "object_pos", "lon", "speed", "conf", "reports", "devices").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_feed_health(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "frame_log.parquet")).selectExpr(
        "record_id", "record_key", "broker_ts", "unix_millis(broker_ts) ms").collect()
    place = {r.record_id: (r.record_key, r.ms // 60_000) for r in log}
    want = defaultdict(lambda: [0, 0, 0, 0, 0, None])
    before = {}
    for r in sorted(log, key=lambda r: (r.broker_ts, r.record_id)):
        row = want[place[r.record_id]]
        row[0] += 1
        if r.record_key in before:
            row[5] = max(row[5] or 0, r.ms - before[r.record_key])
        before[r.record_key] = r.ms
    for r in runs.frame_rejects(spark, small_dir).collect():
        want[place[r.record_id]][1 if r.level == "frame" else 2] += 1
    for r in runs.observations(spark, small_dir).select("record_id").collect():
        want[place[r.record_id]][3] += 1
    for r in runs.device_snapshots(spark, small_dir).collect():
        want[place[r.record_id]][4] += None not in (r.object_num, r.object_count) and r.object_num != r.object_count
    got = runs.feed_health(spark, small_dir).selectExpr(
        "record_key", "unix_millis(minute) div 60000 minute", "records", "rejected_frames", "rejected_parts",
        "observations", "miscounted_devices", "silence_ms").collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == want


def test_backfill_replaces_its_range_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    root = fresh_folder(spark, "backfill") + "/tables"
    whole = runs.metric_backfill(spark, folder, table_root=root)
    starts = sorted(r.startTime for r in whole.select("startTime").where("startTime is not null").distinct().collect())
    middle = spark.sql(f"select unix_millis(timestamp'{starts[len(starts) // 2]} UTC')").first()[0]
    before = sorted(map(str, whole.collect()))
    # A made-up wrong count in the second half, written by a stream's batch.
    wrong = whole.where(f"startTime = '{starts[-1]}' and metric = 'volume'").selectExpr("* except (carCount)", "-1 carCount")
    sinks.write_metric_batch(wrong, root, "live", 7)
    assert sinks.read_metric_tables(spark, root).where("carCount = -1").count() > 0
    for _ in range(2):
        runs.metric_backfill(spark, folder, start_ms=middle, table_root=root).count()
        assert sorted(map(str, sinks.read_metric_tables(spark, root).collect())) == before


def test_network_report_counts_each_frame_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    quarantine = fresh_folder(spark, "quarantine")
    report = {(r.zone_id, r.startTime): r for r in runs.network_report(spark, folder, quarantine).collect()}
    assert spark.read.parquet(quarantine).where("reason is null").isEmpty()
    # Crossings of the topic feed alone have the metrics of that feed.
    metrics = {(r.zone_id, r.startTime): r for r in runs.zone_metrics(spark, folder).collect()}
    alone = [k for k in metrics if k[0] < "s16" and k in report]
    assert alone and len(report) > len(metrics)
    same = sum(report[k].carCount == metrics[k].carCount and report[k].maxDelay == metrics[k].maxDelay for k in alone)
    assert same > 0.9 * len(alone)
    assert all(report[k].carCount >= metrics[k].carCount for k in metrics)
    queues = {(r.zone_id, r.startTime): r.queueLength for r in runs.queue_length_by_window(spark, folder).collect()}
    for key, row in report.items():
        assert (row.queueLength is None) == ("-r" not in key[0])
        assert row.queueLength is None or row.queueLength >= queues.get(key, 0)
