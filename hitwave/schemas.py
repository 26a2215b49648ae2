"""Explicit schemas of the stored tables, the landed responses and the messages.

Every read names its schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_TRACKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("album_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("duration_ms", T.IntegerType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

# Columns a job returns when it shows the stored snapshot: everything but the
# surrogate id and the write time, which change with every write.
RAW_TRACK_FIELDS = [
    "track_id",
    "track_name",
    "artist_name",
    "album_name",
    "country",
    "popularity",
    "duration_ms",
    "fetch_date",
]

MARKETS = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_name", T.StringType()),
    ]
)

SEARCH_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("fetch_date", T.DateType()),
        T.StructField("query_idx", T.IntegerType()),
        T.StructField("query", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

TRACK_MESSAGES = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# A search response body.  Each item stays raw JSON text, so that an odd one does not
# spoil the others and an absent key can be told apart from a JSON null.
RESPONSE_BODY = T.StructType(
    [
        T.StructField(
            "tracks",
            T.StructType(
                [T.StructField("items", T.ArrayType(T.StringType()))]
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

# The keys of one item, and an object with a name (an album or an artist).
ITEM = T.MapType(T.StringType(), T.StringType())
NAMED = T.StructType([T.StructField("name", T.StringType())])

# One message of the track topic.
MESSAGE_FIELDS = ["track_id", "track_name", "artist_name", "country", "popularity"]
MESSAGE = T.StructType(
    [
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

LIVE_FEED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FEED_REJECTS = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
