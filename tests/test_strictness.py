"""What must not pass as a frame, a number or a label.  The broken records are made up for the tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from kerbside.functions.numbers import integer_text_value, is_bad_number
from kerbside.functions.text import HOUR_FOLDER_FORMAT, utc_text
from kerbside.operators import envelopes, frames
from kerbside.operators.lateness import max_before
from kerbside.plans import reports, runs
from kerbside.streaming import sinks

FRAME = '{"version":"1","time":"1000","device_data":[]}'


@pytest.mark.parametrize("text, ok", [
    (FRAME, True), (f"  {FRAME}\n", True), ('{"version":NaN}', True), ("{}", True),
    (FRAME + " trailing", False), (FRAME + FRAME, False), (FRAME + "}", False), ("{'version':'1'}", False), (FRAME[:-1], False), ("[1]", False), (None, False),
])
def test_only_one_whole_object_is_a_frame(spark, text, ok):
    raw = spark.createDataFrame([(text,)], "value string")
    assert frames.parse_frames(raw).first()["parse_ok"] is ok
    wrapped = envelopes.unwrap_envelopes(spark.createDataFrame([(1, text)], "envelope_id long, body string"))
    assert wrapped.first()["parse_ok"] is ok


def test_forms_that_only_a_cast_reads_are_no_numbers(spark):
    texts = {"12": False, "-1.5e3": False, "12d": True, "1F": True, "0x1p3": True, "NaN": True, "Infinity": True, "x": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_bad_number(F.col("t")).alias("bad")).collect()
    assert {r.t: r.bad for r in rows} == texts
    whole = spark.createDataFrame([("1000",), ("1000\n",), ("-5",), ("1.0",)], "t string").select(integer_text_value(F.col("t")))
    assert [r[0] for r in whole.collect()] == [1000, None, -5, None]


def test_labels_are_utc_around_clock_changes(spark):
    moments = [datetime.datetime(2026, m, d, h, 30, tzinfo=datetime.timezone.utc) for m, d in ((3, 8), (11, 1)) for h in range(9)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(int(m.timestamp()),) for m in moments], "s long").select(F.timestamp_seconds("s").alias("t"))
        found = df.select(utc_text(F.col("t")), utc_text(F.col("t"), HOUR_FOLDER_FORMAT)).collect()
        report = df.select(F.lit("volume").alias("metric"), utc_text(F.col("t")).alias("startTime"), F.lit(None).cast("string").alias("timestamp"))
        ranged = report.filter(reports.range_condition(int(moments[2].timestamp() * 1000), int(moments[4].timestamp() * 1000))).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in found] == [(f"{m:%Y-%m-%d %H:%M:%S}", f"{m:%Y-%m-%d--%H}") for m in moments]
    assert ranged == 2


def test_running_maximum_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(20_000).select(F.col("id"), F.col("id").alias("v"))
        wrong = max_before(rows, ["id"], "v").where("not (seen_max <=> if(id = 0, null, id - 1))").count()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert wrong == 0


def test_a_part_of_the_range_has_the_same_rows(spark, data_root):
    data = f"{data_root}/sf0.001"
    whole = runs.metric_backfill(spark, data)
    low, high = (datetime.datetime(2026, 5, 11, 7, m, tzinfo=datetime.timezone.utc).timestamp() * 1000 for m in (1, 3))
    part = reports.metric_backfill(runs.tables.frame_log(spark, data), runs.tables.zones(spark, data), int(low), int(high))
    expected = whole.filter(reports.range_condition(int(low), int(high)))
    assert part.count() == expected.count() > 0
    assert part.exceptAll(expected).count() == 0


def test_queue_rows_carry_no_frame_text(spark, data_root):
    assert "body" not in runs._queue_rows(spark, f"{data_root}/sf0.001", with_lanes=False, reused=False).columns


def test_metric_table_before_any_write_is_empty(spark, tmp_path):
    assert sinks.read_metric_table(spark, str(tmp_path / "none"), "volume").count() == 0


def test_a_text_is_no_list_and_no_place(spark):
    place = {"longitude": 121.6, "latitude": 31.2}
    good = {"id": "1", "location": place}
    devices = [  # made up for the test: JSON sent as text where a list or an object belongs
        json.dumps([{"device_name": "a", "object": [good]}]),
        [{"device_name": "a", "object": json.dumps([good])}, {"device_name": "b", "object": [good]}],
        [{"device_name": "a", "object": [{"id": "2", "location": json.dumps(place)}, good, 5, {"id": "3", "location": place, "pose": [1]}]}],
    ]
    rows = [(i, json.dumps({"version": "1", "time": "1000", "device_data": d})) for i, d in enumerate(devices)]
    raw = spark.createDataFrame(rows, "record_id long, value string")
    seen = frames.observations(raw).select("record_id", "device_pos", "object_pos").collect()
    assert sorted(map(tuple, seen)) == [(1, 1, 0), (2, 0, 1), (2, 0, 3)]
    rejected = frames.frame_rejects(raw).select("record_id", "reason", "object_pos").collect()
    assert sorted(map(tuple, rejected), key=str) == [
        (0, "missing_device_data", None), (1, "missing_object", None), (2, "missing_location", 0), (2, "missing_location", 2)]


def test_keys_behind_the_object_make_a_text_unparsable(spark):
    """Made-up records: one whole object each, then the same with something behind it."""
    frame = '{"version":"1","time":"5","device_data":[{"device_name":"d","object":[{"id":"a","speed":%s}]}]}'
    behind = ["", ',"x":1', ',"x":{"y":1}', ',"value":{}', ',"end":1', " {}", "}"]
    texts = [(i, frame % speed + tail) for i, (speed, tail) in enumerate((s, t) for s in ("1.5", "NaN") for t in behind)]
    frames_ok = {r.record_id: r.parse_ok for r in frames.decode_frames(spark.createDataFrame(texts, "record_id long, value string")).collect()}
    assert frames_ok == {i: not behind[i % len(behind)] for i, _ in texts}
    body = '{"vhost":"/","name":"n","payload":"{}"}'
    bodies = spark.createDataFrame([(i, body + tail) for i, tail in enumerate(behind)], "envelope_id long, body string")
    assert [r.parse_ok for r in envelopes.unwrap_envelopes(bodies).orderBy("envelope_id").collect()] == [not tail for tail in behind]
    records = spark.createDataFrame([(i, "pose", '{"length":1}' + tail) for i, tail in enumerate(behind)], "entry_id long, kind string, value string")
    assert [r.parse_ok for r in envelopes.decode_records(records).orderBy("entry_id").collect()] == [not tail for tail in behind]
