"""Incremental ingest: landed search responses as a restartable stream.

Each micro-batch is first appended to a landed-responses table partitioned by
fetch_date (files sorted by market).  The (fetch_date, market) pairs the micro-batch touched are
then rebuilt in the snapshot from *all* landed rows of those pairs, which picks the
run with the greatest ``run_at`` seen so far; a run that lands after a later run of
the same pair therefore never replaces it, and the order of arrival does not matter.

Both steps are idempotent (copies of a response collapse in ingestion, and a slice
rebuild is a replacement), so replaying a micro-batch after a failure is harmless;
the checkpoint makes a restart resume after the last committed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hitwave import schemas
from hitwave.plans.refresh import ingest_into_store
from hitwave.plans.store import PartitionedTable, TrackStore


class ResponseIngest:
    """Streaming ingestion of landed responses into a :class:`TrackStore`."""

    def __init__(
        self,
        spark: SparkSession,
        store: TrackStore,
        path: str,
        seed: int = 0,
    ) -> None:
        self.spark = spark
        self.store = store
        self.path = path.rstrip("/")
        self.seed = seed
        self.landed = PartitionedTable(
            spark,
            f"{self.path}/landed",
            schemas.SEARCH_RESPONSES,
            ["fetch_date"],
            sort_by=["country"],
        )
        self.landed.ensure()

    def _append_landed(self, batch: DataFrame) -> None:
        self.landed.append(batch)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and rebuild the slices it touched."""
        self._append_landed(batch)
        touched = batch.select("fetch_date", "country").distinct()
        dates = [r[0] for r in touched.select("fetch_date").distinct().collect()]
        if not dates:
            return
        landed = self.landed.read().where(F.col("fetch_date").isin(dates))
        affected = landed.join(touched, ["fetch_date", "country"], "left_semi")
        ingest_into_store(
            self.spark,
            self.store,
            affected,
            f"{self.path}/work/{batch_id}",
            seed=self.seed,
            quarantine_path=f"{self.path}/quarantine",
        )

    def start(self, responses: DataFrame, available_now: bool = False) -> StreamingQuery:
        writer = responses.writeStream.foreachBatch(self.process).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


def read_response_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed response files in ``folder`` as a stream, with the explicit schema."""
    reader = spark.readStream.schema(schemas.SEARCH_RESPONSES).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
