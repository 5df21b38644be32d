"""Text exports: exact lines and parsed JSON."""

import json
import math

import brute
import pytest

from kerbside.plans import runs
from kerbside.sources import tables


def java_double(x):
    """How the JVM prints a double: shortest digits, plain in [1e-3, 1e7), else d.dddE<n>."""
    if x is None:
        return "null"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    s = repr(abs(x))
    m, _, e = s.partition("e")
    e = int(e or 0)
    ip, _, fp = m.partition(".")
    allds = ip + fp
    lead = len(allds) - len(allds.lstrip("0"))
    k = len(ip) + e - lead
    digits = allds.lstrip("0").rstrip("0") or "0"
    if 1e-3 <= abs(x) < 1e7:
        if k <= 0:
            out = "0." + "0" * (-k) + digits
        elif k >= len(digits):
            out = digits + "0" * (k - len(digits)) + ".0"
        else:
            out = digits[:k] + "." + digits[k:]
    else:
        out = digits[0] + "." + (digits[1:] or "0") + "E" + str(k - 1)
    return ("-" if x < 0 else "") + out


def test_java_double_examples():
    assert [java_double(v) for v in (8.0, 121.61231, 1216124000.0, 0.0005, None)] == [
        "8.0", "121.61231", "1.216124E9", "5.0E-4", "null"]


@pytest.fixture(scope="module")
def plain_obs(spark, small_dir):
    recs = [(r.record_id, r.value, None) for r in
            tables.frame_log(spark, small_dir).select("record_id", "value").collect()]
    return {(o["record_id"], o["device_pos"], o["object_pos"]): o for o in brute.observations(recs)}


def _text(v):
    return "null" if v is None else str(v)


def test_csv_lines_exact(spark, small_dir, plain_obs):
    got = {(r.record_id, r.device_pos, r.object_pos): r.line for r in runs.export_csv(spark, small_dir).collect()}
    assert set(got) == set(plain_obs)
    for k, o in plain_obs.items():
        fields = [_text(o["time_ms"]), _text(o["vehicle_id"])] + [
            java_double(o[c]) for c in ("lon", "lat", "speed", "hdq", "pitch", "roll")]
        assert got[k] == ",".join(fields) + ", , , , , ", k


def test_compact_text_exact(spark, small_dir, plain_obs):
    got = {(r.record_id, r.device_pos, r.object_pos): r.value
           for r in runs.export_compact_text(spark, small_dir).collect()}
    for k, o in plain_obs.items():
        want = ('{"time":%s,"id":%s,"lon"%s,"lat":%s,"speed":%s,"Gx": ,"Gy": ,"yaw": ,"lane_id": }'
                % (o["time_ms"], _text(o["vehicle_id"]), java_double(o["lon"]), java_double(o["lat"]),
                   java_double(o["speed"])))
        assert got[k] == want


def test_json_exports_parse(spark, small_dir, plain_obs):
    compact = {(r.record_id, r.device_pos, r.object_pos): json.loads(r.value)
               for r in runs.export_compact_json(spark, small_dir).collect()}
    track = {(r.record_id, r.device_pos, r.object_pos): json.loads(r.value)
             for r in runs.export_track_json(spark, small_dir).collect()}
    for k, o in plain_obs.items():
        c = compact[k]
        assert list(c) == ["time", "id", "lon", "lat", "speed", "Gx", "Gy", "yaw", "lane_id"]
        assert c["time"] == o["time_ms"] and c["id"] == o["vehicle_id"] and c["speed"] == o["speed"]
        assert c["Gx"] is None and c["lane_id"] is None
        t = track[k]
        assert list(t) == ["time", "id", "longitude", "latitude", "speed", "hdq", "pitch", "Gx", "Gy", "yaw",
                           "lane_id", "road_id", "delta_speed"]
        assert t["longitude"] == o["lon"] and t["pitch"] == o["pitch"] and t["delta_speed"] == 0.0


def test_track_points_scale(spark, small_dir, plain_obs):
    for r in runs.track_points(spark, small_dir).collect():
        o = plain_obs[(r.record_id, r.device_pos, r.object_pos)]
        assert r.longitude == o["lon"] * 1e7 and r.latitude == o["lat"] * 1e7
        assert (r.Gx, r.Gy, r.yaw, r.lane_id, r.road_id, r.delta_speed) == (0, 0, 0, 0, 0, 0.0)
