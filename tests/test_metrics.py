"""Zone matching and window metrics against plain-Python versions."""

import math

import brute
import pytest
from pyspark.sql import functions as F

from kerbside.plans import runs
from kerbside.sources import tables


@pytest.fixture(scope="module")
def plain(spark, small_dir):
    recs = [(r.record_id, r.value, r.broker_ts) for r in
            tables.frame_log(spark, small_dir).select("record_id", "value", "broker_ts").collect()]
    zones = [r.asDict(recursive=True) for r in tables.zones(spark, small_dir).collect()]
    obs = brute.observations(recs)
    obs_c = brute.observations(recs, compat=True)
    return dict(obs=obs, pairs=brute.tag(obs, zones), pairs_c=brute.tag(obs_c, zones), zones=zones)


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_tag_zones(spark, small_dir, plain):
    got = sorted((r.record_id, r.device_pos, r.object_pos, r.zone_id) for r in runs.tag_zones(spark, small_dir).collect())
    want = sorted((o["record_id"], o["device_pos"], o["object_pos"], z["zone_id"]) for o, z in plain["pairs"])
    assert got == want


def _place(o):
    return o["record_id"], o["device_pos"], o["object_pos"]


def test_geofence_and_stopped_vehicles(spark, small_dir, plain):
    zone = runs.DEFAULT_GEOFENCE_ZONE
    fenced = sorted((r.record_id, r.device_pos, r.object_pos, r.time_ms, r.lon) for r in runs.geofence(spark, small_dir).collect())
    assert fenced == sorted((*_place(o), o["time_ms"], o["lon"]) for o, z in plain["pairs"] if z["zone_id"] == zone)
    halted = sorted((r.record_id, r.device_pos, r.object_pos, r.zone_id, r.speed) for r in runs.stopped_vehicles(spark, small_dir).collect())
    assert halted == sorted((*_place(o), z["zone_id"], o["speed"]) for o, z in plain["pairs"] if o["speed"] is not None and -1 < o["speed"] < 1)
    assert fenced and halted


@pytest.mark.parametrize("swapped", [False, True])
def test_anchor_distances(spark, small_dir, plain, swapped):
    query = runs.anchor_distances_compat if swapped else runs.anchor_distances
    got = sorted((r.record_id, r.device_pos, r.object_pos, r.zone_id, r.queue_m, r.stop_m) for r in query(spark, small_dir).collect())
    want = []
    for o, z in plain["pairs"]:
        anchor = z["vertices"][z["queue_anchor"]]
        want.append((*_place(o), z["zone_id"], brute.distance(o["lon"], o["lat"], anchor["x"], anchor["y"], swapped),
                     brute.distance(o["lon"], o["lat"], brute.STOP_LON, brute.STOP_LAT, swapped)))
    assert len(got) == len(want) > 0
    for g, w in zip(got, sorted(want)):
        assert g[:4] == w[:4]
        assert math.isclose(g[4], w[4], rel_tol=1e-6, abs_tol=1e-5) and math.isclose(g[5], w[5], rel_tol=1e-6, abs_tol=1e-5)


def test_assign_lanes(spark, small_dir, plain):
    got = {(r.record_id, r.device_pos, r.object_pos): (r.lane_id, r.road_id) for r in
           runs.assign_lanes(spark, small_dir).collect()}
    assert len(got) == len(plain["obs"])
    best = {}
    for o, z in plain["pairs"]:
        if z["kind"] == "lane":
            k = (o["record_id"], o["device_pos"], o["object_pos"])
            best[k] = min(best.get(k, (z["lane_id"], z["road_id"])), (z["lane_id"], z["road_id"]))
    for o in plain["obs"]:
        k = (o["record_id"], o["device_pos"], o["object_pos"])
        assert got[k] == best.get(k, (0, 0))


@pytest.mark.parametrize("compat", [False, True])
def test_window_metrics(spark, small_dir, plain, compat):
    want = brute.zone_window_metrics(plain["pairs"], swapped=compat)
    vol = runs.traffic_volume(spark, small_dir).collect()
    delay = {(r.zone_id, r.startTime): r for r in runs.stop_delay(spark, small_dir).collect()}
    stops_fn = runs.stop_count_compat if compat else runs.stop_count
    stops = {(r.zone_id, r.startTime): r for r in stops_fn(spark, small_dir).collect()}
    assert len(vol) == len(want) == len(delay) == len(stops)
    for (zid, s), w in want.items():
        key = (zid, brute.label(s))
        assert key in delay
        d = delay[key]
        assert _close(d.maxDelay, w["maxDelay"]) and _close(d.minDelay, w["minDelay"])
        assert _close(d.avgDelay, w["avgDelay"])
        st = stops[key]
        assert (st.avgStopNum, st.maxStopNum) == (w["avgStopNum"], w["maxStopNum"]), key
        assert st.maxStopNum >= st.avgStopNum
    for r in vol:
        w = want[(r.zone_id, [s for (z, s) in want if z == r.zone_id and brute.label(s) == r.startTime][0])]
        assert r.carCount == w["V"] and r.roadId == w["road_id"]


def test_stop_hotspots(spark, small_dir, plain):
    want = brute.zone_window_metrics(plain["pairs"])
    got = sorted((r.zone_id, r.startTime, r.bin, r.sightings) for r in runs.stop_hotspots(spark, small_dir).collect())
    exp = sorted((z, brute.label(s), b, c) for (z, s), w in want.items() for b, c in w["hot"].items())
    assert got == exp


def test_vehicle_dwell(spark, small_dir, plain):
    want = brute.zone_window_metrics(plain["pairs"])
    got = {(r.zone_id, r.startTime, r.vehicle_id): r.dwell_ms for r in runs.vehicle_dwell(spark, small_dir).collect()}
    exp = {(z, brute.label(s), v): d for (z, s), w in want.items() for v, d in w["dwell"].items()}
    assert got == exp


@pytest.mark.parametrize("compat", [False, True])
def test_queue_length(spark, small_dir, plain, compat):
    fn = runs.queue_length_compat if compat else runs.queue_length
    got = {(r.record_id, r.device_pos, r.zone_id): (r.queueLength, r.timestamp, r.roadId) for r in
           fn(spark, small_dir).collect()}
    want = brute.queue_rows(plain["pairs_c"] if compat else plain["pairs"], swapped=compat)
    assert set(got) == set(want)
    for k, (d, t, road) in want.items():
        assert _close(got[k][0], d) and got[k][1] == t and got[k][2] == road


def test_zone_metrics_joins_the_three(spark, small_dir):
    zm = runs.zone_metrics(spark, small_dir)
    vol = runs.traffic_volume(spark, small_dir)
    assert zm.count() == vol.count()
    assert zm.filter(F.col("maxDelay").isNull() | F.col("maxStopNum").isNull()).count() == 0


def test_reports_row_form(spark, small_dir):
    rep = runs.metric_backfill(spark, small_dir)
    counts = {r.metric: r["count"] for r in rep.groupBy("metric").count().collect()}
    vol = runs.traffic_volume(spark, small_dir).count()
    detail = runs.traffic_volume(spark, small_dir).join(
        tables.zones(spark, small_dir).filter(F.col("kind") != "intersection").select("zone_id"), "zone_id").count()
    assert counts["volume"] == vol
    assert counts["delay"] == counts["stops"] == detail
    assert counts["queue"] == runs.queue_length(spark, small_dir).count()


def test_late_observations(spark, small_dir, plain):
    rows = tables.frame_log(spark, small_dir).select("record_id", "broker_ts").collect()
    order = sorted((r.broker_ts, r.record_id) for r in rows)
    rec_max = {}
    for o in plain["obs"]:
        rec_max[o["record_id"]] = max(rec_max.get(o["record_id"], o["time_ms"]), o["time_ms"])
    seen, running = {}, None
    for _, rid in order:
        seen[rid] = running
        if rid in rec_max:
            running = rec_max[rid] if running is None else max(running, rec_max[rid])
    want = set()
    for o, z in plain["pairs"]:
        m = seen[o["record_id"]]
        for s in brute.windows(o["time_ms"]):
            if m is not None and m >= s + 60000 + 2000:
                want.add((o["record_id"], o["device_pos"], o["object_pos"], z["zone_id"], brute.label(s),
                          m - o["time_ms"]))
    got = {tuple(r) for r in runs.late_observations(spark, small_dir).collect()}
    assert got == want


def test_resent_copies_leave_volume_and_delay_unchanged(spark, small_dir):
    from kerbside.operators import frames, metrics, zones as zone_ops

    raw = tables.frame_log(spark, small_dir)
    # Every record landed a second time under a new id, as a broker resend would.
    doubled = raw.unionByName(raw.withColumn("record_id", F.col("record_id") + F.lit(10**12)))
    zones = tables.zones(spark, small_dir)

    def volume_and_delay(records):
        tagged = zone_ops.with_distances(zone_ops.tag_zones(frames.observation_rows(records), zones))
        stats = metrics.zone_window_stats(metrics.metric_cells(tagged))
        vol = metrics.volume_from_stats(stats)
        delay = metrics.delay_from_stats(stats)
        return sorted(tuple(r) for r in vol.collect()), sorted(tuple(r) for r in delay.collect())

    assert volume_and_delay(raw) == volume_and_delay(doubled)
