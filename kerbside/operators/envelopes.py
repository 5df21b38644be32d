"""Other feed shapes: frames inside broker envelopes, and single sub-records.

Envelopes are ``{"vhost", "name", "payload"}`` where the payload is normally
the frame serialised as a string (sometimes an object).  Sub-record feeds carry
one device, object, location, attitude or size record per message, labelled
by kind.  Both decode with ``from_json`` and reuse the frame operators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside import schemas
from kerbside.functions.numbers import finite_or_null
from kerbside.operators import frames



def _parsed_object(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(parse_ok, struct) for a text that should hold one JSON object."""
    parsed = frames.parse_object(text, schema)
    return F.coalesce(text.rlike(r"^\s*\{"), F.lit(False)) & frames.is_whole(parsed), parsed["value"]


def unwrap_envelopes(envelopes: DataFrame, id_col: str = "envelope_id", body_col: str = "body") -> DataFrame:
    """One row per envelope: parse_ok, vhost, name and the payload text.

    A payload sent as a JSON object comes back as that object's JSON text.
    """
    tmp = envelopes.withColumn("_env", frames.parse_object(F.col(body_col), schemas.ENVELOPE))
    env = F.col("_env")["value"]
    ok = F.coalesce(F.col(body_col).rlike(r"^\s*\{"), F.lit(False)) & frames.is_whole(F.col("_env"))
    return tmp.select(
        F.col(id_col),
        ok.alias("parse_ok"),
        F.when(ok, env["vhost"]).alias("vhost"),
        F.when(ok, env["name"]).alias("name"),
        F.when(ok, env["payload"]).alias("payload"),
    )


def envelope_observations(envelopes: DataFrame, id_col: str = "envelope_id", body_col: str = "body") -> DataFrame:
    """Observations of the frames carried by envelopes, keyed by envelope id."""
    # An unreadable envelope or a missing payload decodes as an unparsable
    # frame and yields no observation, so no filter is needed here.
    unwrapped = unwrap_envelopes(envelopes, id_col, body_col)
    return frames.observations(unwrapped, id_col=id_col, text_col="payload")


def envelope_rejects(envelopes: DataFrame, id_col: str = "envelope_id", body_col: str = "body") -> DataFrame:
    """Quarantine of envelopes: unreadable bodies, missing payloads, then frame rejects."""
    unwrapped = unwrap_envelopes(envelopes, id_col, body_col)
    bad = unwrapped.filter(~F.col("parse_ok") | F.col("payload").isNull()).select(
        F.col(id_col),
        F.lit("envelope").alias("level"),
        F.lit(None).cast("int").alias("device_pos"),
        F.lit(None).cast("int").alias("object_pos"),
        F.when(~F.col("parse_ok"), F.lit("unparsable_envelope")).otherwise(F.lit("missing_payload")).alias("reason"),
    )
    carried = unwrapped.filter(F.col("parse_ok") & F.col("payload").isNotNull())
    return bad.unionByName(frames.frame_rejects(carried, id_col=id_col, text_col="payload"))


_RECORD_FIELDS = (
    "device_name", "object", "id", "speed", "location", "arctan", "pose",
    "longitude", "latitude", "hdq", "pitch", "roll", "length", "width", "height",
)
RECORD_ANY = T.StructType([T.StructField(n, T.StringType()) for n in _RECORD_FIELDS] +
                          [T.StructField(schemas.CORRUPT, T.StringType())])


def decode_records(records: DataFrame, id_col: str = "entry_id", kind_col: str = "kind",
                   text_col: str = "value") -> DataFrame:
    """Decode each message with the schema its kind names, whatever it holds.

    Fields the kind's schema lacks, or the value lacks, are null; quoted
    numbers read as numbers.
    """
    ok, p = _parsed_object(F.col(text_col), RECORD_ANY)
    kind = F.col(kind_col)

    def pick(kinds, value: Column) -> Column:
        return F.when(ok & kind.isin(*kinds), value)

    def sub(text: Column, schema: T.StructType) -> Column:
        return F.when(text.rlike(r"^\s*\{"), F.from_json(text, schema))

    loc = sub(p["location"], schemas.LOCATION)
    att = sub(p["arctan"], schemas.ARCTAN)
    pose = sub(p["pose"], schemas.POSE)
    object_count = F.when(
        p["object"].rlike(r"^\s*\["), F.size(F.from_json(p["object"], schemas.TEXT_ARRAY))
    )
    return records.select(
        F.col(id_col),
        kind.alias("kind"),
        ok.alias("parse_ok"),
        pick(["device"], p["device_name"]).alias("device_name"),
        pick(["device"], object_count).cast("int").alias("object_count"),
        pick(["participant"], p["id"]).alias("vehicle_id"),
        pick(["participant"], finite_or_null(p["speed"])).alias("speed"),
        F.coalesce(pick(["participant"], finite_or_null(loc["longitude"])),
                   pick(["location"], finite_or_null(p["longitude"]))).alias("longitude"),
        F.coalesce(pick(["participant"], finite_or_null(loc["latitude"])),
                   pick(["location"], finite_or_null(p["latitude"]))).alias("latitude"),
        F.coalesce(pick(["participant"], finite_or_null(att["hdq"])),
                   pick(["arctan"], finite_or_null(p["hdq"]))).alias("hdq"),
        F.coalesce(pick(["participant"], finite_or_null(att["pitch"])),
                   pick(["arctan"], finite_or_null(p["pitch"]))).alias("pitch"),
        F.coalesce(pick(["participant"], finite_or_null(att["roll"])),
                   pick(["arctan"], finite_or_null(p["roll"]))).alias("roll"),
        F.coalesce(pick(["participant"], finite_or_null(pose["length"])),
                   pick(["pose"], finite_or_null(p["length"]))).alias("length"),
        F.coalesce(pick(["participant"], finite_or_null(pose["width"])),
                   pick(["pose"], finite_or_null(p["width"]))).alias("width"),
        F.coalesce(pick(["participant"], finite_or_null(pose["height"])),
                   pick(["pose"], finite_or_null(p["height"]))).alias("height"),
    )
