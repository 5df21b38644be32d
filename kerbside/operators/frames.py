"""Decoding sensor frames into device snapshots and vehicle observations.

A raw record holds one JSON frame: a version, a frame time in epoch
milliseconds and a list of device reports, each with a list of detected
objects.  The operators here turn raw records into

* decoded frames (``decode_frames``), flagged when the text is not one object;
* valid frames (``valid_frames``) that carry a version, an integer time and a
  device list;
* one row per device report (``device_snapshots``);
* one row per detected object (``observations``), stamped with frame time;
* a quarantine (``frame_rejects``) holding one reason for everything that could
  not become an observation.

Every function takes a DataFrame with a landing id column and a text column, so
the same code serves the broker topic, queue deliveries and envelopes, in batch
and in Structured Streaming.  Parsing is one ``from_json`` per record; only
records with quoted or unreadable numbers are parsed again as text, and those
whose nested containers have an unexpected JSON type list element by list
element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside import schemas
from kerbside.session import materialized
from kerbside.functions.numbers import (
    finite_or_null,
    integer_text_value,
    to_int,
)

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT, "allowSingleQuotes": "false"}


def parse_object(text: Column, schema) -> Column:
    """Parse a text that should hold one JSON object and nothing else; see ``is_whole``.

    The text is put into an object of two keys.  Text with keys of its own after
    its object would add to these, so they are counted.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":1}'))
    # Counting does not know the bare tokens that frames may hold for numbers.
    keys = F.coalesce(F.json_object_keys(wrapped), F.json_object_keys(F.regexp_replace(wrapped, "-?(NaN|Infinity)", "0")))
    return F.when(F.coalesce(F.size(keys) == 2, F.lit(True)), F.from_json(wrapped, schemas.whole_text(schema), JSON_OPTIONS))


def _is_read(parsed: Column) -> Column:
    """Whether the text is one JSON object, though parts of it may have other types than the schema's."""
    return F.coalesce(parsed["value"].isNotNull() & (parsed["end"] == 1), F.lit(False))


def is_whole(parsed: Column) -> Column:
    """Whether ``parse_object`` read the text to its end."""
    return F.coalesce(parsed[schemas.CORRUPT].isNull() & parsed["value"].isNotNull() & (parsed["end"] == 1), F.lit(False))


def _is_object_text(text: Column) -> Column:
    return text.rlike(r"^\s*\{")


def _object_from_text(text: Column) -> Column:
    return F.when(_is_object_text(text), F.from_json(text, schemas.OBJECT))


def _device_from_text(text: Column) -> Column:
    dev = F.from_json(text, schemas.DEVICE_LISTS)
    objects = F.transform(dev["object"], _object_from_text)
    built = F.struct(dev["device_name"].alias("device_name"), dev["object_num"].alias("object_num"), objects.alias("object"))
    return F.when(_is_object_text(text), built)


def _frame_by_elements(lists: Column) -> Column:
    """Build the typed frame from its lists of texts; containers of another type become null."""
    devices = F.transform(lists["device_data"], _device_from_text)
    return F.struct(lists["version"].alias("version"), lists["time"].alias("time"), devices.alias("device_data"))


def _with_numbers(frame: Column) -> Column:
    """A frame of texts as ``schemas.PLAIN_FRAME``; a number that cannot be read becomes NaN."""
    def typed(value: Column, schema: T.DataType) -> Column:
        if isinstance(schema, T.DoubleType):
            return F.when(value.isNotNull(), F.coalesce(finite_or_null(value), F.lit(float("nan"))))
        if isinstance(schema, T.ArrayType):
            return F.transform(value, lambda v: typed(v, schema.elementType))
        if isinstance(schema, T.StructType):
            return F.when(value.isNotNull(), F.struct(*[typed(value[f.name], f.dataType).alias(f.name) for f in schema.fields]))
        return value

    return typed(frame, schemas.PLAIN_FRAME)


def parse_plain(text: Column) -> Column:
    """Parse a text as one frame whose numbers are all plain; see ``is_plain``.

    The text is put between two marks in a list, so that anything it holds
    beside one object moves a mark or breaks the record.
    """
    listed = F.concat(F.lit('{"value":[{"version":"first"},'), text, F.lit(',{"version":"last"}]}'))
    return F.from_json(listed, schemas.PLAIN_FRAMES, JSON_OPTIONS)


def is_plain(parsed: Column) -> Column:
    """Whether ``parse_plain`` read the text to its end, with nothing of another type in it."""
    listed = parsed["value"]
    marked = (F.size(listed) == 3) & (F.get(listed, F.lit(0))["version"] == "first") & (F.get(listed, F.lit(2))["version"] == "last")
    return F.coalesce(parsed[schemas.CORRUPT].isNull() & marked & F.get(listed, F.lit(1)).isNotNull(), F.lit(False))


def parse_frames(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``parse_ok`` and the typed ``frame`` struct (``schemas.PLAIN_FRAME``).

    ``parse_ok`` is true when the text is one JSON object; ``frame`` is null
    otherwise.  The bare tokens NaN, Infinity and -Infinity are accepted as
    numbers, though not as finite ones.
    """
    text, typed, plain = F.col(text_col), F.col("_typed"), F.col("_is_plain")
    parse_ok = plain | (F.coalesce(_is_object_text(text), F.lit(False)) & _is_read(typed))
    by_elements = F.when(F.col("parse_ok") & ~plain & ~is_whole(typed), parse_object(text, schemas.FRAME_LISTS))
    frame = F.when(plain, F.get(F.col("_plain")["value"], F.lit(1))) \
        .when(F.col("parse_ok") & is_whole(typed), _with_numbers(typed["value"])) \
        .when(F.col("parse_ok"), _with_numbers(_frame_by_elements(F.col("_lists")["value"])))
    return raw.withColumn("_plain", parse_plain(text)).withColumn("_is_plain", is_plain(F.col("_plain"))) \
        .withColumn("_typed", F.when(~plain, parse_object(text, schemas.FRAME))).withColumn("parse_ok", parse_ok) \
        .withColumn("_lists", by_elements).withColumn("frame", frame).drop("_plain", "_is_plain", "_typed", "_lists")


def frame_fields(parsed: DataFrame) -> DataFrame:
    """Add version, time text, time_ms and device_count from the parsed frame."""
    fr = F.col("frame")
    return (
        parsed.withColumn("version", fr["version"])
        .withColumn("time", fr["time"])
        .withColumn("time_ms", integer_text_value(fr["time"]))
        .withColumn("device_count", F.size(fr["device_data"]))
        .withColumn("device_count", F.when(fr["device_data"].isNotNull(), F.col("device_count")))
    )


def frame_reject_reason() -> Column:
    """First frame-level reason that applies, or null for a valid frame."""
    fr = F.col("frame")
    return (
        F.when(~F.col("parse_ok"), F.lit("unparsable"))
        .when(fr["version"].isNull(), F.lit("missing_version"))
        .when(fr["time"].isNull(), F.lit("missing_time"))
        .when(fr["device_data"].isNull(), F.lit("missing_device_data"))
        .when(integer_text_value(fr["time"]).isNull(), F.lit("bad_time"))
    )


def decode_frames(raw: DataFrame, id_col: str = "record_id", text_col: str = "value") -> DataFrame:
    """One row per record: parse_ok, version, time text and device count."""
    parsed = frame_fields(parse_frames(raw, text_col))
    return parsed.select(
        F.col(id_col),
        "parse_ok",
        "version",
        "time",
        F.col("device_count").cast("int").alias("device_count"),
    )


def checked_frames(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """All records with their parsed frame, frame fields and frame-level reason."""
    return frame_fields(parse_frames(raw, text_col)).withColumn("reason", frame_reject_reason())


def only_valid(checked: DataFrame, cols) -> DataFrame:
    """The given columns of valid frames only.

    Rows come out of a one-element list that is empty for invalid frames; a
    plain filter on the decoded fields would be pushed below the decoding
    projection and decode every record twice.
    """
    row = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return checked.select(F.inline(F.when(F.col("reason").isNull(), F.array(row))))


def valid_frames(raw: DataFrame, id_col: str = "record_id", text_col: str = "value") -> DataFrame:
    """Frames with a version, an integer time and a device list (possibly empty)."""
    checked = checked_frames(raw, text_col)
    return only_valid(
        checked, [id_col, "version", "time_ms", F.col("device_count").cast("int").alias("device_count")]
    )


def _devices(checked: DataFrame) -> DataFrame:
    """One row per device element of each valid frame, with its position.

    Invalid frames explode an empty list instead of being filtered out, and
    the frame time, as number and as text, travels inside the exploded
    element: a filter on either (for example the not-null test a time window
    adds) would otherwise be pushed below the decoding projection and decode
    every record again, in the scan's tasks.
    """
    devices = F.when(
        F.col("reason").isNull(),
        F.transform(F.col("frame")["device_data"], lambda d: F.struct(d.alias("d"), F.col("time_ms").alias("t"), F.col("time"))),
    )
    keep = [c for c in checked.columns if c not in ("frame", "reason", "time_ms")]
    exploded = checked.select(*keep, F.posexplode(devices).alias("device_pos", "_dt"))
    return exploded.select(
        *[F.col("_dt")["time"].alias(c) if c == "time" else c for c in keep],
        "device_pos", F.col("_dt")["d"].alias("device"), F.col("_dt")["t"].alias("time_ms")
    )


def device_rows(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Internal wide form of device reports, keeping every input column."""
    return _devices(checked_frames(raw, text_col))


def devices_of(checked: DataFrame) -> DataFrame:
    """Device rows of checked frames (see ``checked_frames``); invalid frames give none."""
    if "reason" not in checked.columns:
        checked = checked.withColumn("reason", F.lit(None).cast("string"))
    return _devices(checked)


def device_snapshots(raw: DataFrame, id_col: str = "record_id", text_col: str = "value") -> DataFrame:
    """One row per device report of each valid frame, carrying the frame time."""
    dev = F.col("device")
    return device_rows(raw, text_col).select(
        F.col(id_col),
        F.col("device_pos").cast("int").alias("device_pos"),
        dev["device_name"].alias("device_name"),
        F.col("time"),
        F.col("time_ms"),
        to_int(dev["object_num"]).alias("object_num"),
        F.when(dev["object"].isNotNull(), F.size(dev["object"])).cast("int").alias("object_count"),
    )


def _object_reject_reason(ob: Column) -> Column:
    loc = ob["location"]
    missing_location = loc.isNull() | loc["longitude"].isNull() | loc["latitude"].isNull()
    # NaN counts as the greatest number; missing ones are passed over.
    numbers = [ob[field] if container is None else ob[container][field] for container, field in schemas.OBJECT_NUMBERS]
    bad = F.greatest(*[F.abs(n) for n in numbers]) >= F.lit(float("inf"))
    return F.when(ob.isNull() | missing_location, F.lit("missing_location")).when(bad, F.lit("bad_number"))


def object_rows(raw: DataFrame, text_col: str = "value", compat: bool = False) -> DataFrame:
    """Internal wide form: every object of every listed device of valid frames.

    Keeps all input columns plus device_pos, object_pos, device_name, frame time
    (text, ms and timestamp), the decoded fields and ``reason`` (null when the
    object is a valid observation).  ``compat=True`` reads an absent or null
    number inside the object, or inside a present location or attitude, as 0.0.
    """
    return objects_of(device_rows(raw, text_col), compat)


def valid_checked_frames(raw: DataFrame, text_col: str = "value") -> DataFrame:
    """Valid frames with the parsed frame struct kept, for flattening."""
    checked = checked_frames(raw, text_col)
    return only_valid(checked, [c for c in checked.columns if c != "reason"])


def objects_of(devices: DataFrame, compat: bool = False) -> DataFrame:
    """Objects of device rows (see ``device_rows``) with decoded fields and reason.

    Numbers count only where ``reason`` is null: then each one present is known to be finite.
    An ``event_time`` column already present (for example one carrying a
    watermark) is kept; otherwise it is derived from the frame time.
    """
    objs = devices.select(
        "*",
        F.col("device")["device_name"].alias("device_name"),
        F.posexplode(F.col("device")["object"]).alias("object_pos", "ob"),
    ).drop("device")
    ob = F.col("ob")
    loc = ob["location"]
    att = ob["arctan"]

    def num(value: Column, present: Column | None = None) -> Column:
        if not compat:
            return value
        if present is None:
            return F.coalesce(value, F.lit(0.0))
        return F.when(present.isNotNull(), F.coalesce(value, F.lit(0.0)))

    keep = [c for c in objs.columns if c not in ("ob", "device_pos", "object_pos")]
    extra = [] if "event_time" in objs.columns else [F.timestamp_millis(F.col("time_ms")).alias("event_time")]
    return objs.select(
        *keep,
        F.col("device_pos").cast("int").alias("device_pos"),
        F.col("object_pos").cast("int").alias("object_pos"),
        *extra,
        ob["id"].alias("vehicle_id"),
        ob["type"].alias("type"),
        ob["license_plate"].alias("license_plate"),
        num(loc["longitude"]).alias("lon"),
        num(loc["latitude"]).alias("lat"),
        num(loc["altitude"], loc).alias("altitude"),
        num(ob["speed"]).alias("speed"),
        num(att["hdq"], att).alias("hdq"),
        num(att["pitch"], att).alias("pitch"),
        num(att["roll"], att).alias("roll"),
        num(ob["conf"]).alias("conf"),
        _object_reject_reason(ob).alias("reason"),
    )


OBSERVATION_COLUMNS = (
    "device_pos",
    "object_pos",
    "device_name",
    "time_ms",
    "event_time",
    "vehicle_id",
    "type",
    "license_plate",
    "lon",
    "lat",
    "altitude",
    "speed",
    "hdq",
    "pitch",
    "roll",
    "conf",
)


def observation_rows(raw: DataFrame, text_col: str = "value", compat: bool = False) -> DataFrame:
    """Internal wide observations: valid objects with every input column kept."""
    return object_rows(raw, text_col, compat).filter(F.col("reason").isNull()).drop("reason")


def observations(raw: DataFrame, id_col: str = "record_id", text_col: str = "value",
                 compat: bool = False) -> DataFrame:
    """One row per detected object of valid frames, stamped with frame time."""
    return observation_rows(raw, text_col, compat).select(id_col, *OBSERVATION_COLUMNS)


def observation_event_time(raw: DataFrame, id_col: str = "record_id", text_col: str = "value",
                           arrival_col: str = "broker_ts") -> DataFrame:
    """Event time from frame time, and the variant taking the later of frame and arrival time."""
    return observation_rows(raw, text_col).select(
        id_col,
        "device_pos",
        "object_pos",
        "event_time",
        F.greatest(F.col("event_time"), F.col(arrival_col)).alias("event_time_compat"),
    )


def reject_array() -> Column:
    """All reject units of one checked record as an array of structs.

    Built with higher-order functions over the parsed frame, so the quarantine
    needs no second parse and no re-read of the feed.
    """
    fr = F.col("frame")
    unit = "struct<level:string,device_pos:int,object_pos:int,reason:string>"

    def rej(level: str, dpos, opos, reason) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            (dpos.cast("int") if dpos is not None else F.lit(None).cast("int")).alias("device_pos"),
            (opos.cast("int") if opos is not None else F.lit(None).cast("int")).alias("object_pos"),
            reason.alias("reason"),
        )

    devices = fr["device_data"]
    device_units = F.filter(
        F.transform(
            devices,
            lambda d, i: F.when(d.isNull() | d["object"].isNull(), rej("device", i, None, F.lit("missing_object"))),
        ),
        lambda u: u.isNotNull(),
    )
    object_units = F.flatten(
        F.transform(
            devices,
            lambda d, i: F.filter(
                F.transform(
                    F.coalesce(d["object"], F.array().cast(f"array<{schemas.PLAIN_OBJECT.simpleString()}>")),
                    lambda o, j: F.when(
                        _object_reject_reason(o).isNotNull(), rej("object", i, j, _object_reject_reason(o))
                    ),
                ),
                lambda u: u.isNotNull(),
            ),
        )
    )
    frame_unit = F.array(rej("frame", None, None, F.col("reason")))
    return (
        F.when(F.col("reason").isNotNull(), frame_unit)
        .otherwise(F.concat(device_units, object_units))
        .cast(f"array<{unit}>")
    )


def frame_rejects(raw: DataFrame, id_col: str = "record_id", text_col: str = "value") -> DataFrame:
    """Quarantine: one row per rejected frame, device or object, with its reason.

    Every record is either a valid frame or has one frame-level row; every object
    of a listed device is either an observation or has one object-level row.
    """
    checked = checked_frames(raw, text_col)
    return checked.select(F.col(id_col), F.explode(reject_array()).alias("u")).select(
        id_col, "u.level", "u.device_pos", "u.object_pos", "u.reason"
    )


def resent_frames(raw: DataFrame, id_col: str = "record_id", text_col: str = "value",
                  arrival_col: str = "broker_ts") -> DataFrame:
    """Valid frames whose exact text arrived earlier under another landing id.

    Gateways resend frames after a timeout; every copy decodes into the same
    observations again.  Copies are grouped by a SHA-256 digest of the text
    (a fixed-size key, so long frames are not shuffled), the first arrival
    (arrival time, then id) is kept as the original, and every later copy is
    listed with the original's id and the number of copies.
    """
    checked = checked_frames(raw, text_col)
    valid = materialized(checked.select(
        id_col, arrival_col, F.when(F.col("reason").isNull(), F.sha2(F.col(text_col), 256)).alias("digest")
    )).filter(F.col("digest").isNotNull())
    firsts = valid.groupBy("digest").agg(
        F.min(F.struct(F.col(arrival_col).alias("t"), F.col(id_col).alias("i"))).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    joined = valid.join(firsts, "digest")
    return joined.filter(F.col(id_col) != F.col("first")["i"]).select(
        id_col,
        F.col("first")["i"].alias("first_record_id"),
        (F.unix_millis(F.col(arrival_col)) - F.unix_millis(F.col("first")["t"])).alias("delay_ms"),
        "copies",
    )
