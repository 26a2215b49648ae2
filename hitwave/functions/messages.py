"""JSON codec of the track topic.

A message is a JSON object with exactly five keys.  Encoding always writes all five,
NULLs as JSON null.  Decoding classifies each value so the feed can reject bad
messages instead of stopping: it is accepted when it parses as an object holding all
five keys with popularity a JSON integer or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitwave.schemas import MESSAGE, MESSAGE_FIELDS

REASON_INVALID_JSON = "invalid_json"
REASON_MISSING_KEY = "missing_key"
REASON_BAD_TYPE = "bad_type"


def encode_message(
    track_id: Column, track_name: Column, artist_name: Column, country: Column, popularity: Column
) -> Column:
    """JSON text of one message, keeping NULL fields as JSON null."""
    payload = F.struct(
        track_id.alias("track_id"),
        track_name.alias("track_name"),
        artist_name.alias("artist_name"),
        country.alias("country"),
        popularity.cast("int").alias("popularity"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


#: Spark's JSON parser is milder than the standard unless told otherwise.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Whether a text is exactly one JSON value; an object may repeat a key.

    Spark's parser accepts text behind a value.  It does not inside brackets; a stray
    closing bracket would end either an array or an object early, but not both.
    """
    in_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)
    in_object = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "map<string,string>", STRICT)
    return F.coalesce((F.size(in_array) == 1) & (F.size(in_object) == 1), F.lit(False))


def parse_message(value: Column) -> Column:
    """Typed fields of a message value (explicit schema, corrupt values flagged)."""
    return F.from_json(
        value, MESSAGE, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
    )


def reject_reason(value: Column, parsed: Column) -> Column:
    """NULL for an accepted message, else why the feed refuses it."""
    keys = F.json_object_keys(value)
    required = F.array(*[F.lit(k) for k in MESSAGE_FIELDS])
    has_all = F.size(F.array_intersect(keys, required)) == len(MESSAGE_FIELDS)
    return (
        F.when(keys.isNull() | ~is_json(value), F.lit(REASON_INVALID_JSON))
        .when(~has_all, F.lit(REASON_MISSING_KEY))
        .when(parsed["_corrupt_record"].isNotNull(), F.lit(REASON_BAD_TYPE))
    )


def decode_messages(messages, keep: list[str]):
    """Add ``valid``, ``reason`` and the five decoded fields (NULL when invalid)."""
    parsed = parse_message(F.col("value"))
    staged = messages.select(*keep, "value", parsed.alias("_m"))
    reason = reject_reason(F.col("value"), F.col("_m"))
    staged = staged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    fields = [
        F.when(F.col("valid"), F.col(f"_m.{name}")).alias(name) for name in MESSAGE_FIELDS
    ]
    return staged.select(*keep, "value", "valid", "reason", *fields)
