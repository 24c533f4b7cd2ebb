"""Decoding JSON message payloads of taxi points into typed columns.

Every number is first read as text, then cast: a numeric string therefore reads as its number,
and a value of the wrong type becomes null instead of voiding the whole record. A payload is
decodable only when it parses as a JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared fields of a taxi point and their types.
POINT_FIELDS: list[tuple[str, str]] = [
    ("ride_id", "string"),
    ("point_idx", "bigint"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("timestamp", "string"),
    ("meter_reading", "double"),
    ("meter_increment", "double"),
    ("ride_status", "string"),
    ("passenger_count", "bigint"),
]

# Text fields are read as variants, which know whether the payload holds a string.
_PARSED_SCHEMA = "array<struct<" + ", ".join(
    f"`{name}`: {'VARIANT' if kind == 'string' else 'STRING'}" for name, kind in POINT_FIELDS) + ">>"


def _text(value: Column) -> Column:
    """The text of a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


# Text that is a number; a cast alone would also take NaN, Infinity and suffixes such as 1.5d.
NUMBER_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _number(text: Column, kind: str) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text).try_cast(kind)


def decode_points(messages: DataFrame, payload_col: str = "payload", keep: list[str] | None = None) -> DataFrame:
    """Decode payloads into typed point columns plus ``event_time`` and a ``decoded`` flag.

    ``event_time`` is the payload timestamp (ISO 8601, offset honoured) as an instant.
    ``keep`` lists input columns carried along (default: all but the payload).

    Each payload is parsed exactly once: the parsed record comes out of a one-element generator,
    so the optimizer cannot copy the parse into every field access or pushed-down filter. It is
    parsed as the only element of an array, which fails for cut-off text and for anything before or
    after the object; an array or a bare value in its place gives no record.
    """
    keep = [c for c in messages.columns if c != payload_col] if keep is None else keep
    listed = F.concat(F.lit("["), F.col(payload_col), F.lit("]"))
    parsed = F.from_json(listed, _PARSED_SCHEMA, {"allowSingleQuotes": "false"})
    staged = messages.select(*keep, F.explode(F.array(parsed)).alias("_all"))
    staged = staged.select(*keep, F.when(F.size("_all") == 1, F.get("_all", F.lit(0))).alias("_p"))
    decoded = F.col("_p").isNotNull()
    typed = [
        (_text(F.col(f"_p.{name}")) if kind == "string" else _number(F.col(f"_p.{name}"), kind)).alias(name)
        for name, kind in POINT_FIELDS
    ]
    out = staged.select(*keep, decoded.alias("decoded"), *typed)
    return out.withColumn("event_time", F.col("timestamp").try_cast("timestamp"))


def decoded_points(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct messages whose payload decodes, as typed points with ``message_id``.

    Copies of a message share ``message_id`` and are identical, so they are dropped after
    decoding and projecting to ``columns``: the de-duplication shuffle then carries a few typed
    columns instead of whole payloads, and runs as a hash aggregate over those columns.
    """
    names = [n for n, _ in POINT_FIELDS] + ["event_time", "publish_time"]
    wanted = names if columns is None else columns
    points = decode_points(messages, keep=["message_id", "publish_time"])
    return points.where("decoded").select("message_id", *wanted).distinct()
