"""Frame decoding against plain-Python decoding of the same records."""

import json
import math

import brute
from pyspark.sql import functions as F

from kerbside.operators import frames
from kerbside.plans import runs
from kerbside.sources import tables


def _records(spark, d):
    rows = tables.frame_log(spark, d).select("record_id", "value", "broker_ts").collect()
    return [(r.record_id, r.value, r.broker_ts) for r in rows]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


COLS = ["device_name", "time_ms", "vehicle_id", "type", "license_plate", "lon", "lat", "altitude",
        "speed", "hdq", "pitch", "roll", "conf"]


def _check_observations(spark, small_dir, compat):
    got = frames.observations(tables.frame_log(spark, small_dir), compat=compat).collect()
    want = brute.observations(_records(spark, small_dir), compat=compat)
    got_map = {(r.record_id, r.device_pos, r.object_pos): r for r in got}
    want_map = {(o["record_id"], o["device_pos"], o["object_pos"]): o for o in want}
    assert len(got) == len(got_map)
    assert set(got_map) == set(want_map)
    for k, o in want_map.items():
        r = got_map[k]
        for c in COLS:
            assert _same(r[c], o[c]), (k, c, r[c], o[c])


def test_observations_match_plain_decoding(spark, small_dir):
    _check_observations(spark, small_dir, compat=False)


def test_observations_compat_match_plain_decoding(spark, small_dir):
    _check_observations(spark, small_dir, compat=True)


def test_every_record_is_valid_or_rejected_once(spark, small_dir):
    raw = tables.frame_log(spark, small_dir)
    valid = {r.record_id for r in frames.valid_frames(raw).collect()}
    rejects = frames.frame_rejects(raw).collect()
    frame_level = [r.record_id for r in rejects if r.level == "frame"]
    assert len(frame_level) == len(set(frame_level))
    all_ids = {r.record_id for r in raw.select("record_id").collect()}
    assert valid.isdisjoint(frame_level)
    assert valid | set(frame_level) == all_ids
    for rid, value, _ in _records(spark, small_dir):
        fr = brute.parse_object(value)
        want = brute.frame_reason(fr)
        if want is None:
            assert rid in valid, rid
        else:
            assert [r.reason for r in rejects if r.record_id == rid and r.level == "frame"] == [want], (rid, value)


def test_objects_are_observations_or_rejected_once(spark, small_dir):
    raw = tables.frame_log(spark, small_dir)
    obs = {(r.record_id, r.device_pos, r.object_pos) for r in frames.observations(raw).collect()}
    rej = [(r.record_id, r.device_pos, r.object_pos, r.reason) for r in frames.frame_rejects(raw).collect()
           if r.level == "object"]
    keys = [(a, b, c) for a, b, c, _ in rej]
    assert len(keys) == len(set(keys))
    assert obs.isdisjoint(keys)
    for rid, value, _ in _records(spark, small_dir):
        fr = brute.parse_object(value)
        if brute.frame_reason(fr) is not None:
            continue
        for dpos, dev in enumerate(fr["device_data"]):
            objs = dev.get("object") if isinstance(dev, dict) else None
            if not isinstance(objs, list):
                continue
            for opos, ob in enumerate(objs):
                reason = brute.object_reason(ob)
                if reason is None:
                    assert (rid, dpos, opos) in obs
                else:
                    assert (rid, dpos, opos, reason) in rej


def test_decode_frames_flags_and_fields(spark, small_dir):
    raw = tables.frame_log(spark, small_dir)
    got = {r.record_id: r for r in frames.decode_frames(raw).collect()}
    for rid, value, _ in _records(spark, small_dir):
        fr = brute.parse_object(value)
        r = got[rid]
        assert r.parse_ok == (fr is not None), (rid, value)
        if fr is None:
            assert r.version is None and r.time is None and r.device_count is None
            continue
        assert r.version == brute.as_text(fr.get("version")) or isinstance(fr.get("version"), float)
        dd = fr.get("device_data")
        assert r.device_count == (len(dd) if isinstance(dd, list) else None)


def test_device_snapshots_keep_every_device(spark, small_dir):
    raw = tables.frame_log(spark, small_dir)
    got = {(r.record_id, r.device_pos): r for r in frames.device_snapshots(raw).collect()}
    n = 0
    for rid, value, _ in _records(spark, small_dir):
        fr = brute.parse_object(value)
        if brute.frame_reason(fr) is not None:
            continue
        for dpos, dev in enumerate(fr["device_data"]):
            n += 1
            r = got[(rid, dpos)]
            objs = dev.get("object") if isinstance(dev, dict) else None
            assert r.object_count == (len(objs) if isinstance(objs, list) else None)
            assert r.time_ms == brute.frame_time(fr)
    assert n == len(got)


def test_event_times(spark, small_dir):
    raw = tables.frame_log(spark, small_dir).selectExpr("record_id", "value", "unix_millis(broker_ts) as arrived").collect()
    want = sorted(((o["record_id"], o["device_pos"], o["object_pos"], o["time_ms"], max(o["time_ms"], o["extra"] or 0))
                   for o in brute.observations((r.record_id, r.value, r.arrived) for r in raw)))
    found = runs.observation_event_time(spark, small_dir).selectExpr(
        "record_id", "device_pos", "object_pos", "unix_millis(event_time)", "unix_millis(event_time_compat)")
    assert sorted(map(tuple, found.collect())) == want


def test_envelopes_and_what_they_carry(spark, small_dir):
    rows = tables.envelope_log(spark, small_dir).select("envelope_id", "body").collect()
    want, carried = [], []
    for r in rows:
        envelope = brute.parse_object(r.body)
        payload = (envelope or {}).get("payload")
        want.append((r.envelope_id, envelope is not None, (envelope or {}).get("name"), json.dumps(payload) if isinstance(payload, dict) else payload))
        carried.append((r.envelope_id, want[-1][3], None))
    plain_json = lambda text: text if text is None or brute.parse_object(text) is None else json.dumps(brute.parse_object(text))
    order = lambda found: sorted(((i, ok, name, plain_json(text)) for i, ok, name, text in found), key=repr)
    got = runs.unwrap_envelopes(spark, small_dir).select("envelope_id", "parse_ok", "name", "payload").collect()
    assert order(map(tuple, got)) == order(want)
    seen = runs.envelope_job(spark, small_dir).select("envelope_id", "device_pos", "object_pos", "vehicle_id").collect()
    assert sorted(map(tuple, seen), key=repr) == sorted(
        ((o["record_id"], o["device_pos"], o["object_pos"], o["vehicle_id"]) for o in brute.observations(carried)), key=repr)


def test_single_records(spark, small_dir):
    raw = {r.entry_id: r for r in tables.record_log(spark, small_dir).select("entry_id", "kind", "value").collect()}
    for r in runs.decode_records(spark, small_dir).collect():
        value, kind = brute.parse_object(raw[r.entry_id].value), raw[r.entry_id].kind
        assert (r.kind, r.parse_ok) == (kind, value is not None)
        value = value or {}
        place = value if kind == "location" else brute.sub(value, "location") if kind == "participant" else None
        assert r.longitude == brute.number((place or {}).get("longitude"))[0]
        assert r.speed == (brute.number(value.get("speed"))[0] if kind == "participant" else None)
        assert r.vehicle_id == (brute.as_text(value.get("id")) if kind == "participant" else None)
        assert r.object_count == (len(value["object"]) if kind == "device" and isinstance(value.get("object"), list) else None)


def test_made_up_frames_cover_odd_shapes(spark):
    # Made-up frames for the test: each line exercises one odd shape.
    texts = [
        '{"version":"1","time":"1000","device_data":[{"device_name":"d","object":[{"id":"a","speed":"2.5",'
        '"location":{"longitude":"121.6","latitude":31.2}}]}]}',
        '{"version":"1","time":1000,"device_data":{"not":"a list"}}',
        '{"version":"1","time":"abc","device_data":[]}',
        '{"version":"1","time":"1000","device_data":[{"object":{"x":1}}, null]}',
        '{"version":"1","time":"1000","device_data":[{"object":[{"id":"b","speed":NaN,'
        '"location":{"longitude":1,"latitude":2}}, {"id":"c","location":5}]}]}',
        "  ",
        "heartbeat",
    ]
    raw = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "record_id bigint, value string")
    obs = frames.observations(raw).collect()
    assert [(r.record_id, r.vehicle_id, r.speed, r.lon) for r in obs] == [(0, "a", 2.5, 121.6)]
    rej = sorted((r.record_id, r.level, r.device_pos, r.object_pos, r.reason) for r in
                 frames.frame_rejects(raw).collect())
    assert rej == [
        (1, "frame", None, None, "missing_device_data"),
        (2, "frame", None, None, "bad_time"),
        (3, "device", 0, None, "missing_object"),
        (3, "device", 1, None, "missing_object"),
        (4, "object", 0, 0, "bad_number"),
        (4, "object", 0, 1, "missing_location"),
        (5, "frame", None, None, "unparsable"),
        (6, "frame", None, None, "unparsable"),
    ]


def test_resent_frames(spark, small_dir):
    rows = tables.frame_log(spark, small_dir).select("record_id", "broker_ts", "value").collect()
    groups = {}
    for r in rows:
        if brute.frame_reason(brute.parse_object(r.value)) is None:
            groups.setdefault(r.value, []).append((r.broker_ts, r.record_id))
    want = set()
    for copies in groups.values():
        if len(copies) > 1:
            first = min(copies)
            for ts, rid in copies:
                if rid != first[1]:
                    want.add((rid, first[1], int((ts - first[0]).total_seconds() * 1000), len(copies)))
    got = {tuple(r) for r in frames.resent_frames(tables.frame_log(spark, small_dir)).collect()}
    assert got == want


def test_envelope_rejects_cover_every_envelope(spark, small_dir):
    from kerbside.operators import envelopes

    env = tables.envelope_log(spark, small_dir)
    rejects = envelopes.envelope_rejects(env)
    bad = {r.envelope_id for r in rejects.filter("level = 'envelope'").collect()}
    unwrapped = {r.envelope_id: r for r in envelopes.unwrap_envelopes(env).collect()}
    for eid, r in unwrapped.items():
        assert (eid in bad) == (not r.parse_ok or r.payload is None)


def test_the_jvm_can_compile_the_decoding_of_observations(spark):
    """HotSpot leaves methods of more than 8000 bytes of bytecode to its interpreter, many times slower."""
    raw = spark.createDataFrame([(1, "{}")], "record_id long, value string")
    stages = frames.observations(raw)._jdf.queryExecution().debug().codegenToSeq()
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert 0 < max(sizes) <= 8000


def test_a_filter_on_frame_time_does_not_decode_again(spark):
    rows = frames.observation_rows(spark.createDataFrame([(1, None)], "record_id long, value string"))
    timed = rows.filter("cast(time as bigint) > 0 and event_time is not null").select("record_id", "vehicle_id")
    plan = timed._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line.split("(")[0] and "from_json" in line]


def test_plain_and_quoted_numbers_read_the_same(spark):
    # Made-up frames: the same object with plain numbers, with quoted ones, and with one that is no number.
    frame = '{"version":"1","time":"1000","device_data":[{"object":[{"speed":%s,"location":{"longitude":%s,"latitude":31}}]}]}'
    texts = [frame % ("1.50", "121.25"), frame % ('"1.50"', '"121.25"'), frame % ('"1.5d"', "121.25"), frame % ("NaN", "121.25"),
             frame % ("1e999", "121.25"), frame % ("null", "121.25"), frame % ("1.50", "121.25") + ',{"version":"1"}']
    raw = spark.createDataFrame(list(enumerate(texts)), "record_id long, value string")
    found = {r.record_id: (r.speed, r.lon, r.lat) for r in frames.observation_rows(raw).collect()}
    assert found == {0: (1.5, 121.25, 31.0), 1: (1.5, 121.25, 31.0), 5: (None, 121.25, 31.0)}
    rejects = {r.record_id: r.reason for r in frames.frame_rejects(raw).collect()}
    assert rejects == {2: "bad_number", 3: "bad_number", 4: "bad_number", 6: "unparsable"}
