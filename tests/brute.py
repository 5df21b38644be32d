"""Plain-Python versions of the frame decoding and zone metrics.

Written straight from the definitions with ``json`` and ``math`` and no Spark,
for comparing against the DataFrame operators on small tables.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone

INT_TEXT = re.compile(r"^-?[0-9]+$")
R = 6378137.0
STOP_LON, STOP_LAT = 121.612447139, 31.2524226077


def parse_object(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except (ValueError, RecursionError):
        return None
    return v if isinstance(v, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v) if isinstance(v, (dict, list)) else repr(v)


def number(v):
    """(value, bad): value is a finite float or None; bad flags unreadable or non-finite."""
    if v is None:
        return None, False
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, True
    if isinstance(v, (int, float)):
        f = float(v)
    else:
        try:
            f = float(v.strip())
        except ValueError:
            return None, True
        if "_" in v:
            return None, True
    if math.isnan(f) or math.isinf(f):
        return None, True
    return f, False


def frame_time(fr):
    t = fr.get("time")
    if isinstance(t, bool) or t is None:
        return None
    if isinstance(t, int):
        return t
    if isinstance(t, str) and INT_TEXT.match(t):
        return int(t)
    return None


def frame_reason(fr):
    if fr is None:
        return "unparsable"
    if fr.get("version") is None:
        return "missing_version"
    if fr.get("time") is None:
        return "missing_time"
    if not isinstance(fr.get("device_data"), list):
        return "missing_device_data"
    if frame_time(fr) is None:
        return "bad_time"
    return None


OBJ_NUMS = [(None, "conf"), (None, "speed"), ("pose", "length"), ("pose", "width"), ("pose", "height"),
            ("location", "longitude"), ("location", "latitude"), ("location", "altitude"),
            ("location", "headroom"), ("arctan", "hdq"), ("arctan", "pitch"), ("arctan", "roll")]


def sub(d, key):
    v = d.get(key) if isinstance(d, dict) else None
    return v if isinstance(v, dict) else None


def object_reason(ob):
    if not isinstance(ob, dict):
        return "missing_location"
    loc = sub(ob, "location")
    if loc is None or loc.get("longitude") is None or loc.get("latitude") is None:
        return "missing_location"
    for cont, field in OBJ_NUMS:
        holder = ob if cont is None else sub(ob, cont)
        if holder is None:
            continue
        if number(holder.get(field))[1]:
            return "bad_number"
    return None


def observations(records, compat=False):
    """records: iterable of (record_id, value, extra). Returns list of dicts."""
    out = []
    for rid, value, extra in records:
        fr = parse_object(value)
        if frame_reason(fr) is not None:
            continue
        t = frame_time(fr)
        for dpos, dev in enumerate(fr["device_data"]):
            objs = dev.get("object") if isinstance(dev, dict) else None
            if not isinstance(objs, list):
                continue
            for opos, ob in enumerate(objs):
                if object_reason(ob) is not None:
                    continue
                loc = sub(ob, "location")
                att = sub(ob, "arctan")

                def num(holder, key, present=True):
                    v = number(holder.get(key))[0] if holder is not None else None
                    if compat and present and holder is not None and v is None:
                        return 0.0
                    return v

                out.append(dict(
                    record_id=rid, device_pos=dpos, object_pos=opos,
                    device_name=as_text(dev.get("device_name")), time_ms=t, time=as_text(fr.get("time")),
                    vehicle_id=as_text(ob.get("id")), type=as_text(ob.get("type")),
                    license_plate=as_text(ob.get("license_plate")),
                    lon=num(loc, "longitude"), lat=num(loc, "latitude"), altitude=num(loc, "altitude"),
                    speed=num(ob, "speed"), hdq=num(att, "hdq"), pitch=num(att, "pitch"),
                    roll=num(att, "roll"), conf=num(ob, "conf"), extra=extra,
                ))
    return out


def edges(vertices):
    n = len(vertices)
    return [(vertices[i]["x"], vertices[i]["y"], vertices[(i + 1) % n]["x"], vertices[(i + 1) % n]["y"])
            for i in range(n)]


def inside(x, y, vertices):
    c = 0
    for x1, y1, x2, y2 in edges(vertices):
        if min(y1, y2) <= y < max(y1, y2):
            if (y - y1) * (x2 - x1) / (y2 - y1) + x1 < x:
                c += 1
    return c % 2 == 1


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dp = p2 - p1
    dl = math.radians(lon2) - math.radians(lon1)
    a = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, max(0.0, a))))


def distance(lon, lat, lon2, lat2, swapped=False):
    if swapped:
        return haversine(lon, lat, lon2, lat2)
    return haversine(lat, lon, lat2, lon2)


def tag(obs, zones):
    out = []
    for o in obs:
        if o["lon"] is None or o["lat"] is None:
            continue
        for z in zones:
            if inside(o["lon"], o["lat"], z["vertices"]):
                out.append((o, z))
    return out


def label(ms):
    return datetime.fromtimestamp(ms / 1000, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def windows(t, size=60000, slide=30000):
    first = t - (t % slide)
    starts = []
    s = first
    while s > t - size:
        starts.append(s)
        s -= slide
    return sorted(starts)


def zone_window_metrics(pairs, swapped=False, time_key="time_ms"):
    """{(zone_id, start_ms): dict(V, N, delays, stop counts)} from (obs, zone) pairs."""
    groups = defaultdict(list)
    for o, z in pairs:
        for s in windows(o[time_key]):
            groups[(z["zone_id"], s)].append((o, z))
    out = {}
    for (zid, s), rows in groups.items():
        per_vid = defaultdict(list)
        bins = defaultdict(int)
        vid_bins = defaultdict(set)
        for o, z in rows:
            per_vid[o["vehicle_id"]].append(o["time_ms"])
            b = int(distance(o["lon"], o["lat"], STOP_LON, STOP_LAT, swapped)) // 2
            bins[b] += 1
            vid_bins[o["vehicle_id"]].add(b)
        V = len(per_vid)
        N = len(rows)
        dwell = {v: max(ts) - min(ts) for v, ts in per_vid.items()}
        thr = N // (5 * V)
        hot = {b for b, c in bins.items() if c > thr}
        out[(zid, s)] = dict(
            zone_id=zid, start=s, road_id=rows[0][1]["road_id"], V=V, N=N,
            maxDelay=max(dwell.values()) / 1000, minDelay=min(dwell.values()) / 1000,
            avgDelay=((sum(dwell.values()) // V) - 6000) / 1000,
            avgStopNum=len(hot) // V,
            maxStopNum=max(len(bs & hot) for bs in vid_bins.values()) if hot else 0,
            hot={b: bins[b] for b in hot}, dwell=dwell,
        )
    return out


def queue_rows(pairs, swapped=False):
    best = {}
    for o, z in pairs:
        if z["kind"] not in ("road", "lane"):
            continue
        if o["speed"] is None or not (-1 < o["speed"] < 1):
            continue
        a = z["vertices"][z["queue_anchor"]]
        d = distance(o["lon"], o["lat"], a["x"], a["y"], swapped)
        key = (o["record_id"], o["device_pos"], z["zone_id"])
        if key not in best or d > best[key][0]:
            best[key] = (d, o["time"], z["road_id"])
    return {k: v for k, v in best.items() if v[0] != 0}
