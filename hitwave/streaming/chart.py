"""Each market's current chart, kept up to date from the track topic.

The topic repeats a whole day with every publish run, in any order.  A streaming aggregation
keeps the newest message of every track and market as its state; each micro-batch writes the
charts anew, with the tracks that changed.  There is no watermark, so no message is too late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwave.streaming.feed import feed_rows
from hitwave.streaming.versions import latest_version, write_version

CHART = "country string, track_id string, track_name string, artist_name string, popularity int, updated_at timestamp_ntz"


def newest_messages(messages: DataFrame) -> DataFrame:
    """The newest accepted message of every track and market, by time, partition and offset.

    Works on a batch and, as a stateful aggregation, on a stream.
    """
    rows = feed_rows(messages).where(F.col("track_id").isNotNull() & F.col("country").isNotNull())
    message = F.struct(F.col("received_at").alias("updated_at"), "partition", "offset", "track_name", "artist_name", "popularity")
    newest = rows.groupBy("country", "track_id").agg(F.max(message).alias("newest"))
    return newest.select("country", "track_id", "newest.track_name", "newest.artist_name", "newest.popularity", "newest.updated_at")


def on_chart(tracks: DataFrame) -> DataFrame:
    """Tracks whose newest message is from the same day as the newest one of their market."""
    day = F.col("updated_at").cast("date")
    last = tracks.groupBy("country").agg(F.max(day).alias("last_day"))
    return tracks.join(F.broadcast(last), "country").where(day == F.col("last_day")).select(*tracks.columns)


@dataclass
class CurrentChart:
    """The stored charts in ``path``, one version for each micro-batch, and the stream's checkpoint.

    A version holds only tracks on a chart, so it stays small.  A track that left a chart
    comes back with its next message, from the stream's own state.
    """

    spark: SparkSession
    path: str
    checkpoint_path: str

    def _version(self, before: int | None = None) -> DataFrame:
        return latest_version(self.spark, self.path, CHART, ["country", "track_id"], before)

    def _update(self, changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        try:
            if changed.isEmpty():
                return
            kept = self._version(before=batch_id).join(changed, ["country", "track_id"], "left_anti")
            charts = on_chart(kept.unionByName(changed))
            write_version(charts.hint("rebalance"), self.path, batch_id)
        finally:
            changed.unpersist()

    def start(self, messages: DataFrame, available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
        """Start updating the charts from a streaming message source."""
        writer = newest_messages(messages).writeStream.outputMode("update").foreachBatch(self._update)
        writer = writer.option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def read(self) -> DataFrame:
        """The charts after the last finished micro-batch."""
        return self._version()
