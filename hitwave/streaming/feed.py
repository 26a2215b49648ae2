"""The live feed: the track topic streamed into an append-only table.

Each message is decoded with an explicit schema.  Accepted messages become feed rows
(stamped ``received_at``); malformed ones go to a reject table with their reason
instead of stopping the consumer.  The feed keeps repeats: every publish run sends
the whole day again by design.

Both tables are file sinks of their own streaming queries, each with a checkpoint,
so a restart resumes where the previous run committed: no message is written twice
and none is skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwave import schemas
from hitwave.config import FEED_TAIL
from hitwave.functions.messages import decode_messages
from hitwave.schemas import MESSAGE_FIELDS
from hitwave.sources.tables import read_or_empty


def decode_track_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``valid`` and its decoded fields (NULL fields when invalid)."""
    decoded = decode_messages(messages, ["partition", "offset", "timestamp"])
    return decoded.select("partition", "offset", "timestamp", "valid", *MESSAGE_FIELDS)


def feed_rows(messages: DataFrame, received_at=None) -> DataFrame:
    """Accepted messages as feed rows.

    ``received_at`` defaults to the message timestamp, which makes replays repeatable;
    pass ``F.current_timestamp()`` to stamp arrival time instead.
    """
    decoded = decode_messages(messages, ["partition", "offset", "timestamp"])
    stamp = F.col("timestamp") if received_at is None else received_at.cast("timestamp_ntz")
    return decoded.where(F.col("valid")).select(
        "partition", "offset", *MESSAGE_FIELDS, stamp.alias("received_at")
    )


def reject_rows(messages: DataFrame) -> DataFrame:
    """Refused messages with the reason: invalid_json, missing_key or bad_type."""
    decoded = decode_messages(messages, ["partition", "offset"])
    return decoded.where(~F.col("valid")).select("partition", "offset", "value", "reason")


def latest(feed: DataFrame, n: int = FEED_TAIL) -> DataFrame:
    """The n most recently received feed rows (ties: higher offset, then partition)."""
    order = [
        F.col("received_at").desc_nulls_last(),
        F.col("offset").desc(),
        F.col("partition").desc(),
    ]
    return feed.orderBy(*order).limit(n).select(
        "received_at", "track_name", "artist_name", "country", "popularity"
    )


@dataclass
class LiveFeed:
    """Where a live feed keeps its tables and checkpoints."""

    feed_path: str
    rejects_path: str
    checkpoint_path: str

    def start(
        self,
        messages: DataFrame,
        available_now: bool = False,
        processing_time: str = "10 seconds",
    ) -> list[StreamingQuery]:
        """Start the feed and reject queries over a streaming message source."""
        queries = []
        for name, rows, path in (
            ("feed", feed_rows(messages), self.feed_path),
            ("rejects", reject_rows(messages), self.rejects_path),
        ):
            writer = (
                rows.writeStream.format("parquet")
                .outputMode("append")
                .option("path", path)
                .option("checkpointLocation", f"{self.checkpoint_path}/{name}")
            )
            writer = (
                writer.trigger(availableNow=True)
                if available_now
                else writer.trigger(processingTime=processing_time)
            )
            queries.append(writer.start())
        return queries

    def run_available(self, messages: DataFrame) -> None:
        """Consume everything available now and stop."""
        for query in self.start(messages, available_now=True):
            query.awaitTermination()

    def read_feed(self, spark) -> DataFrame:
        return read_or_empty(spark, self.feed_path, schemas.LIVE_FEED)

    def read_rejects(self, spark) -> DataFrame:
        return read_or_empty(spark, self.rejects_path, schemas.FEED_REJECTS)
