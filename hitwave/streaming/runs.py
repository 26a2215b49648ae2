"""Publish runs of the track topic, watched live: complete, or stopped halfway.

A run is a chain of messages without a pause of more than two minutes.  Messages may arrive in
any order, so a late one can prolong a run or join two.  Messages of the same minute always
belong to the same run; the monitor therefore keeps one row for each minute, from which the
runs follow at any time, and the distinct contents of each minute.  Every micro-batch compares
only the runs it touched with the snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwave.functions.messages import decode_messages
from hitwave.schemas import MESSAGE_FIELDS
from hitwave.sources.tables import read_or_empty
from hitwave.streaming.versions import latest_version, write_version

MINUTES = "minute timestamp_ntz, first timestamp_ntz, last timestamp_ntz, n_messages long, n_rejected long, version long"
CONTENTS = "minute timestamp_ntz, track_id string, track_name string, artist_name string, country string, popularity int"
RUNS = "started_at timestamp_ntz, ended_at timestamp_ntz, n_messages long, n_rejected long, n_missing long"
LONGEST_PAUSE = "INTERVAL '2' MINUTE"


def run_of_minutes(minutes: DataFrame) -> DataFrame:
    """Each minute with the start of its run.  The window sorts one row a minute, however many messages."""
    order = Window.orderBy("minute")
    pause = F.col("first") - F.lag("last").over(order)
    begins = F.when(pause.isNull() | (pause > F.expr(LONGEST_PAUSE)), F.col("first"))
    return minutes.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(order)).drop("begins")


def missing_rows(raw: DataFrame, sent: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the snapshot rows of its first day that none of its messages equals.

    Equal rows each count, and NULL equals NULL.
    """
    days = runs.select("started_at", F.col("started_at").cast("date").alias("fetch_date"))
    due = raw.select("fetch_date", *MESSAGE_FIELDS).join(days, "fetch_date").drop("fetch_date")
    both = due.withColumns({"due": F.lit(1), "sent": F.lit(0)}).unionByName(sent.withColumns({"due": F.lit(0), "sent": F.lit(1)}))
    counted = both.groupBy("started_at", *MESSAGE_FIELDS).agg(F.sum("due").alias("due"), F.max("sent").alias("sent"))
    return counted.where("sent = 0").groupBy("started_at").agg(F.sum("due").alias("n_missing"))


@dataclass
class PublishRuns:
    """The monitor's tables in ``path``, the stream's checkpoint, and the snapshot to compare with."""

    spark: SparkSession
    path: str
    checkpoint_path: str
    raw: DataFrame

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        timed = messages.withColumn("minute", F.window("timestamp", "1 minute")["start"])
        decoded = decode_messages(timed, ["minute", "timestamp"]).persist()
        try:
            if decoded.isEmpty():
                return
            counts = decoded.groupBy("minute").agg(
                F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                F.count("*").alias("n_messages"), F.count_if(~F.col("valid")).alias("n_rejected"),
            )
            write_version(counts.hint("rebalance"), f"{self.path}/minutes", batch_id)
            accepted = decoded.where("valid").select("minute", *MESSAGE_FIELDS).distinct()
            write_version(accepted, f"{self.path}/contents", batch_id)
        finally:
            decoded.unpersist()
        write_version(self._runs(batch_id).hint("rebalance"), f"{self.path}/runs", batch_id)

    def _runs(self, batch_id: int) -> DataFrame:
        """All runs after a micro-batch; those without new messages keep their comparison."""
        stored = read_or_empty(self.spark, f"{self.path}/minutes", MINUTES).where(F.col("version") <= batch_id)
        minutes = stored.dropDuplicates(["version", "minute"]).groupBy("minute").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_messages").alias("n_messages"),
            F.sum("n_rejected").alias("n_rejected"), F.max("version").alias("version"),
        )
        minutes = run_of_minutes(minutes)
        runs = minutes.groupBy("started_at").agg(
            F.max("last").alias("ended_at"), F.sum("n_messages").alias("n_messages"),
            F.sum("n_rejected").alias("n_rejected"), (F.max("version") == batch_id).alias("changed"),
        )
        changed = runs.where("changed").select("started_at")
        contents = read_or_empty(self.spark, f"{self.path}/contents", CONTENTS)
        touched = minutes.join(changed, "started_at", "left_semi").select("minute", "started_at")
        sent = contents.join(touched, "minute").select("started_at", *MESSAGE_FIELDS)
        missing = missing_rows(self.raw, sent, changed)
        known = self._version(before=batch_id).select("started_at", F.col("n_missing").alias("known"))
        n_missing = F.when(F.col("changed"), F.coalesce("n_missing", F.lit(0))).otherwise(F.col("known"))
        return runs.join(missing, "started_at", "left").join(known, "started_at", "left").select(
            "started_at", "ended_at", "n_messages", "n_rejected", n_missing.alias("n_missing")
        )

    def _version(self, before: int | None = None) -> DataFrame:
        return latest_version(self.spark, f"{self.path}/runs", RUNS, ["started_at"], before)

    def start(self, messages: DataFrame, available_now: bool = False, processing_time: str = "10 seconds") -> StreamingQuery:
        """Start watching a streaming message source; a restart goes on from the checkpoint."""
        writer = messages.writeStream.foreachBatch(self._update).option("checkpointLocation", self.checkpoint_path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
        return writer.start()

    def read(self) -> DataFrame:
        """The runs after the last finished micro-batch."""
        return self._version()
