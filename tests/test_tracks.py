"""Speed change, arrival-window delay and ordered tracks."""

import math
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest
from pyspark.sql import functions as F

from kerbside.operators import tracks
from kerbside.plans import runs
from kerbside.sources import tables

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _rows(spark, data):
    # Made-up track rows for the test: (vehicle, speed) in time order, one window.
    rows = [(i, 0, 0, 1000 + i, T0 + timedelta(milliseconds=100 * i), vid, spd, 0)
            for i, (vid, spd) in enumerate(data)]
    df = spark.createDataFrame(
        rows, "delivery_id bigint, device_pos int, object_pos int, time_ms bigint, received_at timestamp, "
              "vehicle_id string, speed double, lane_id bigint")
    return df.withColumn("window_start", F.lit(T0))


def _deltas(df):
    return [r.delta_speed for r in df.orderBy("time_ms").collect()]


def test_fixed_baseline_worked_example(spark):
    rows = _rows(spark, [("a", 0.0), ("b", 5.0), ("a", 7.0), ("b", 4.0), ("a", 0.0)])
    assert _deltas(tracks.speed_delta(rows)) == [0.0, 0.0, 20.0, -10.0, -50.0]


def test_previous_sighting_worked_example(spark):
    rows = _rows(spark, [("a", 0.0), ("b", 5.0), ("a", 7.0), ("b", 4.0), ("a", 0.0)])
    assert _deltas(tracks.speed_delta_previous(rows)) == [0.0, 0.0, 70.0, -10.0, -70.0]


def test_previous_sighting_across_buckets_and_nulls(spark):
    rows = _rows(spark, [("a", 1.0)] + [("a", None)] + [("a", 2.0)] * 30 + [(None, 3.0), (None, 5.0)])
    got = _deltas(tracks.speed_delta_previous(rows, bucket_ms=250))
    assert got[:4] == [0.0, None, None, 0.0]
    assert got[-2:] == [0.0, 20.0]


def test_no_moving_row_gives_zero(spark):
    rows = _rows(spark, [("a", 0.0), ("b", None), ("c", 0.0)])
    assert _deltas(tracks.speed_delta(rows)) == [0.0, 0.0, 0.0]


@pytest.fixture(scope="module")
def queue_plain(spark, small_dir):
    recs = [(r.delivery_id, r.body, r.received_at) for r in
            tables.queue_log(spark, small_dir).select("delivery_id", "body", "received_at").collect()]
    obs = brute.observations(recs)
    zones = [r.asDict(recursive=True) for r in tables.zones(spark, small_dir).collect()]
    lanes = [z for z in zones if z["kind"] == "lane"]
    for o in obs:
        hits = sorted(((z["lane_id"] is None, z["lane_id"] or 0), z["lane_id"], z["road_id"]) for z in lanes
                      if o["lon"] is not None and brute.inside(o["lon"], o["lat"], z["vertices"]))
        o["lane_id"], o["road_id"] = (hits[0][1], hits[0][2]) if hits else (0, 0)
        ms = int(o["extra"].timestamp() * 1000)
        o["arrival_ms"] = ms
        o["windows"] = brute.windows(ms, 10000, 5000)
    return obs


SORT = ("time_ms", "arrival_ms", "record_id", "device_pos", "object_pos")


def _groups(obs, key):
    g = defaultdict(list)
    for o in obs:
        for w in o["windows"]:
            g[(key(o), w)].append(o)
    for rows in g.values():
        rows.sort(key=lambda o: tuple(o[k] for k in SORT))
    return g


def _same(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, abs_tol=1e-9))


def _as_multiset(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))


def test_speed_delta_against_plain(spark, small_dir, queue_plain):
    want = []
    for (_, w), rows in _groups(queue_plain, lambda o: 0).items():
        base = next((o for o in rows if o["speed"] not in (None, 0.0)), None)
        for o in rows:
            if base is None or tuple(o[k] for k in SORT) <= tuple(base[k] for k in SORT):
                d = 0.0
            else:
                d = None if o["speed"] is None else (o["speed"] - base["speed"]) * 10
            want.append((o["record_id"], o["device_pos"], o["object_pos"], w, d))
    got = [(r.delivery_id, r.device_pos, r.object_pos, int(r.window_start.timestamp() * 1000), r.delta_speed)
           for r in runs.speed_delta(spark, small_dir).collect()]
    assert len(got) == len(want)
    for g, w in zip(_as_multiset(got), _as_multiset(want)):
        assert g[:4] == w[:4] and _same(g[4], w[4]), (g, w)


def test_speed_delta_previous_against_plain(spark, small_dir, queue_plain):
    want = []
    for (_, w), rows in _groups(queue_plain, lambda o: o["vehicle_id"]).items():
        for i, o in enumerate(rows):
            if i == 0:
                d = 0.0
            else:
                p = rows[i - 1]["speed"]
                d = None if o["speed"] is None or p is None else (o["speed"] - p) * 10
            want.append((o["record_id"], o["device_pos"], o["object_pos"], w, d))
    got = [(r.delivery_id, r.device_pos, r.object_pos, int(r.window_start.timestamp() * 1000), r.delta_speed)
           for r in runs.speed_delta_previous(spark, small_dir).collect()]
    assert len(got) == len(want)
    for g, w in zip(_as_multiset(got), _as_multiset(want)):
        assert g[:4] == w[:4] and _same(g[4], w[4]), (g, w)


@pytest.mark.parametrize("key", ["lane_id", "road_id"])
def test_stop_delay_by_key_against_plain(spark, small_dir, queue_plain, key):
    fn = runs.stop_delay_by_lane if key == "lane_id" else runs.stop_delay_by_road
    got = {(r[key], int(r.window_start.timestamp() * 1000)): r for r in fn(spark, small_dir).collect()}
    groups = _groups(queue_plain, lambda o: o[key])
    assert set(got) == set(groups)
    for k, rows in groups.items():
        per = defaultdict(list)
        for o in rows:
            per[o["vehicle_id"]].append(o["time_ms"])
        dw = [max(t) - min(t) for t in per.values()]
        r = got[k]
        assert _same(r.maxDelay, max(dw) / 1000) and _same(r.minDelay, min(dw) / 1000)
        assert _same(r.avgDelay, (sum(dw) // len(dw) - 6000) / 1000)


def test_ordered_tracks_against_plain(spark, small_dir, queue_plain):
    got = {(r.lane_id, int(r.window_start.timestamp() * 1000)):
           [(p.time, p.delivery_id, p.device_pos, p.object_pos) for p in r.points]
           for r in runs.ordered_tracks(spark, small_dir).collect()}
    groups = _groups(queue_plain, lambda o: o["lane_id"])
    assert set(got) == set(groups)
    for k, rows in groups.items():
        assert got[k] == [(o["time_ms"], o["record_id"], o["device_pos"], o["object_pos"]) for o in rows]


def test_results_ignore_partitioning(spark, small_dir):
    from kerbside.operators import frames, zones as zone_ops

    raw = tables.queue_log(spark, small_dir)
    shuffled = raw.repartition(5, F.rand(3)).sortWithinPartitions(F.rand(4))

    def speed(records, fn):
        obs = zone_ops.assign_lanes(frames.observation_rows(records, text_col="body"), tables.zones(spark, small_dir))
        rows = fn(tracks.in_arrival_windows(obs))
        return sorted(((r.delivery_id, r.device_pos, r.object_pos, r.window_start, r.delta_speed) for r in
                       rows.collect()), key=lambda t: tuple((x is None, x if x is not None else 0) for x in t))

    for fn in (tracks.speed_delta, tracks.speed_delta_previous):
        assert speed(raw, fn) == speed(shuffled, fn)
