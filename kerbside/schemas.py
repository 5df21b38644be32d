"""Schemas of sensor frames and of the landed feed tables.

Frames are JSON text.  Most send their numbers as plain JSON numbers and are read
as such (``PLAIN_FRAME``).  For the others every numeric leaf is read as text
first and converted afterwards: that way a number sent as quoted text still
reads as a number, while text that is not a number can be told apart from a
missing value and quarantined instead of silently becoming null.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

CORRUPT = "_corrupt"

POSE_FIELDS = ("length", "width", "height")
LOCATION_FIELDS = ("vehicle_judge", "longitude", "latitude", "altitude", "headroom")
ARCTAN_FIELDS = ("vehicle_judge", "hdq", "pitch", "roll")

# Numeric leaves of an object, as (container or None, field) pairs.
OBJECT_NUMBERS = (
    (None, "conf"),
    (None, "speed"),
    ("pose", "length"),
    ("pose", "width"),
    ("pose", "height"),
    ("location", "longitude"),
    ("location", "latitude"),
    ("location", "altitude"),
    ("location", "headroom"),
    ("arctan", "hdq"),
    ("arctan", "pitch"),
    ("arctan", "roll"),
)


def _text_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


POSE = _text_struct(POSE_FIELDS)
LOCATION = _text_struct(LOCATION_FIELDS)
ARCTAN = _text_struct(ARCTAN_FIELDS)

OBJECT = T.StructType(
    [
        T.StructField("type", S),
        T.StructField("license_plate", S),
        T.StructField("id", S),
        T.StructField("pose", POSE),
        T.StructField("location", LOCATION),
        T.StructField("arctan", ARCTAN),
        T.StructField("conf", S),
        T.StructField("speed", S),
        T.StructField("timestamp", S),
    ]
)

DEVICE = T.StructType(
    [
        T.StructField("device_name", S),
        T.StructField("object_num", S),
        T.StructField("object", T.ArrayType(OBJECT)),
    ]
)

# The typed frame: containers typed, leaves as text.
FRAME = T.StructType(
    [
        T.StructField("version", S),
        T.StructField("time", S),
        T.StructField("device_data", T.ArrayType(DEVICE)),
    ]
)


def _plain(name: str | None, schema: T.DataType) -> T.DataType:
    """The schema with the numbers of an object as numbers."""
    if isinstance(schema, T.ArrayType):
        return T.ArrayType(_plain(name, schema.elementType))
    if isinstance(schema, T.StructType):
        return T.StructType([
            T.StructField(f.name, T.DoubleType() if (name, f.name) in OBJECT_NUMBERS else _plain(f.name if schema == OBJECT else None, f.dataType))
            for f in schema.fields])
    return schema


PLAIN_OBJECT = _plain(None, OBJECT)
PLAIN_FRAME = _plain(None, FRAME)
#: Frames in a list; see ``frames.parse_plain``.
PLAIN_FRAMES = T.StructType([T.StructField("value", T.ArrayType(PLAIN_FRAME)), T.StructField(CORRUPT, S)])


def whole_text(schema: T.StructType) -> T.StructType:
    """Schema of a text put between two fields, so that anything behind its first JSON value breaks the record."""
    inner = T.StructType([f for f in schema.fields if f.name != CORRUPT])
    return T.StructType([T.StructField("value", inner), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, S)])



# For records that the typed parse does not take whole.  Lists are read element
# by element, so one bad element cannot spoil the others; a text that stands
# where a list belongs reads as null.
TEXT_ARRAY = T.ArrayType(S)
FRAME_LISTS = T.StructType([T.StructField("version", S), T.StructField("time", S), T.StructField("device_data", TEXT_ARRAY)])
DEVICE_LISTS = T.StructType([T.StructField("device_name", S), T.StructField("object_num", S), T.StructField("object", TEXT_ARRAY)])

# Broker envelope around a frame.
ENVELOPE = T.StructType(
    [
        T.StructField("vhost", S),
        T.StructField("name", S),
        T.StructField("payload", S),
        T.StructField(CORRUPT, S),
    ]
)

# Landed feed tables.
FRAME_LOG = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("record_key", S),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("value", S),
    ]
)

QUEUE_LOG = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("queue_name", S),
        T.StructField("redelivered", T.BooleanType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)

ENVELOPE_LOG = T.StructType(
    [
        T.StructField("envelope_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", S),
    ]
)

RECORD_LOG = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("kind", S),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", S),
    ]
)

VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

ZONES = T.StructType(
    [
        T.StructField("zone_id", S),
        T.StructField("kind", S),
        T.StructField("road_id", T.LongType()),
        T.StructField("lane_id", T.LongType()),
        T.StructField("vertices", T.ArrayType(VERTEX)),
        T.StructField("queue_anchor", T.IntegerType()),
    ]
)

# Row form shared by every metric report: window rows fill the window and
# metric columns, queue rows fill the snapshot columns.
REPORT_COLUMNS = (
    ("metric", "string"),
    ("zone_id", "string"),
    ("roadId", "bigint"),
    ("startTime", "string"),
    ("endTime", "string"),
    ("record_id", "bigint"),
    ("device_pos", "int"),
    ("timestamp", "string"),
    ("carCount", "int"),
    ("maxDelay", "double"),
    ("minDelay", "double"),
    ("avgDelay", "double"),
    ("maxStopNum", "int"),
    ("avgStopNum", "int"),
    ("queueLength", "double"),
)
