"""Refresh jobs: ingest landed responses into the snapshot, rebuild marts, publish.

* :func:`ingest_into_store` rebuilds the requested (fetch_date, market) slices from
  their latest landed run, quarantining bad bodies and keeping slices whose rows
  break a column limit;
* :class:`Marts` writes the staging view and the three mart tables and can refresh
  one date of the dated marts;
* :func:`hourly_refresh` chains ingest, marts and publishing for one date, the job a
  scheduler runs every hour, and keeps a report of what happened to each market;
  :func:`backfill` re-ingests every landed day.

Intermediate results that feed several writes are materialised once as tables in the
run folder, so a lost executor never forces the JSON parsing to run again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitwave.plans import ingest, models
from hitwave.plans.store import PartitionedTable, TrackStore
from hitwave.sources.marks import ChangedDays, HighWaterMark
from hitwave.sources.tables import materialise
from hitwave.streaming.topic import FileTopic, message_values


@dataclass
class IngestResult:
    """What an ingest run did: slices rebuilt and slices kept because of length limits."""

    batch: DataFrame
    rebuilt: list[tuple] = field(default_factory=list)
    refused: list[tuple] = field(default_factory=list)


def ingest_into_store(
    spark: SparkSession,
    store: TrackStore,
    responses: DataFrame,
    work_path: str,
    as_of: dt.date | None = None,
    seed: int = 0,
    quarantine_path: str | None = None,
    requested: DataFrame | None = None,
) -> IngestResult:
    """Rebuild each requested slice of ``store`` from the latest landed run.

    ``requested`` lists the (fetch_date, country) slices to rebuild; without it, these are
    the slices with any landed response (for ``as_of`` only, or for every landed day).  A
    slice without usable hits or without any response ends empty; a slice with a row
    that breaks a column length limit keeps its stored rows and is reported, also in the
    table ``refused_slices`` under ``work_path``.
    """
    if as_of is not None:
        responses = responses.where(F.col("fetch_date") == F.lit(as_of).cast("date"))
    if requested is None:
        requested = ingest.requested_slices(responses)
    else:
        responses = responses.join(requested, ["fetch_date", "country"], "left_semi")
    if quarantine_path is not None:
        # A rerun replaces the bad responses of its slices instead of adding them again.
        bad = ingest.quarantine(responses).write.mode("overwrite").partitionBy("fetch_date", "country")
        bad.option("partitionOverwriteMode", "dynamic").parquet(quarantine_path)
    batch = materialise(spark, ingest.ingest(responses, seed=seed), f"{work_path}/batch")
    conformed = ingest.conform(batch)
    refused_df = materialise(spark, ingest.refused_slices(conformed), f"{work_path}/refused_slices")
    refused = [(r["fetch_date"], r["country"]) for r in refused_df.collect()]
    requested = requested.join(refused_df, ["fetch_date", "country"], "left_anti")
    accepted = batch.join(refused_df, ["fetch_date", "country"], "left_anti")
    store.replace_batch(accepted, requested, f"{work_path}/staged")
    rebuilt = [(r["fetch_date"], r["country"]) for r in requested.collect()]
    return IngestResult(batch=batch, rebuilt=rebuilt, refused=refused)


def backfill(
    spark: SparkSession,
    store: TrackStore,
    responses: DataFrame,
    work_path: str,
    seed: int = 0,
    quarantine_path: str | None = None,
) -> IngestResult:
    """Rebuild every (fetch_date, market) slice that landed responses cover."""
    return ingest_into_store(spark, store, responses, work_path, None, seed, quarantine_path)


TOP_TRACKS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("popularity", T.IntegerType()),
        T.StructField("rank", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)
ARTIST_STATS_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("nb_tracks_in_top50", T.LongType()),
        T.StructField("avg_popularity", T.DecimalType(4, 1)),
        T.StructField("fetch_date", T.DateType()),
    ]
)


class Marts:
    """The staging view and the mart tables kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, staging_view: str = "stg_tracks") -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.staging_view = staging_view
        self.top_tracks = PartitionedTable(spark, f"{self.path}/mart_top_tracks", TOP_TRACKS_SCHEMA, ["fetch_date"])
        self.artist_stats = PartitionedTable(
            spark, f"{self.path}/mart_top_artists", ARTIST_STATS_SCHEMA, ["fetch_date"]
        )
        self.momentum_path = f"{self.path}/mart_artist_momentum"

    def publish_staging(self, raw: DataFrame) -> DataFrame:
        """Publish the staging model as a view, recomputed from the snapshot on every read."""
        staging = models.staging_tracks(raw)
        staging.createOrReplaceTempView(self.staging_view)
        return staging

    def build_top_tracks(self, staging: DataFrame) -> None:
        """Rebuild the top-tracks mart, replacing the previous build."""
        self.top_tracks.create(models.top_tracks_mart(staging))

    def build_artist_stats(self, staging: DataFrame) -> None:
        """Rebuild the artist-statistics mart, replacing the previous build."""
        self.artist_stats.create(models.artist_stats_mart(staging))

    def build_momentum(self, staging: DataFrame, as_of: dt.date) -> None:
        """Rebuild the momentum mart of ``as_of``, replacing the previous build."""
        models.artist_momentum_mart(staging, as_of).write.mode("overwrite").parquet(self.momentum_path)

    def exist(self) -> bool:
        """Whether both dated marts have been built before."""
        return self.top_tracks.exists() and self.artist_stats.exists()

    def refresh(self, store: TrackStore, as_of: dt.date, work_path: str) -> None:
        """Bring all marts up to date with the snapshot.

        Existing dated marts get the dates rewritten that were written to the snapshot
        since the last refresh; the first run builds them in full.  The momentum mart
        covers one date and is always rebuilt.
        """
        raw = store.read()
        staging = self.publish_staging(raw)
        applied = HighWaterMark(self.spark, f"{self.path}/snapshot_changes")
        latest, days = ChangedDays(self.spark, store.path).since(applied.recorded())
        if self.exist():
            self.refresh_days(raw, sorted({as_of, *days}), work_path)
        else:
            self.build_top_tracks(staging)
            self.build_artist_stats(staging)
        self.build_momentum(staging, as_of)
        applied.record(latest)

    def rebuild(self, raw: DataFrame, as_of: dt.date) -> None:
        """Rebuild all marts from the snapshot, replacing the previous build."""
        staging = self.publish_staging(raw)
        self.build_top_tracks(staging)
        self.build_artist_stats(staging)
        self.build_momentum(staging, as_of)

    def refresh_days(self, raw: DataFrame, days: list[dt.date], work_path: str) -> None:
        """Rewrite only some dates of the dated marts from these dates' rows."""
        staging = models.staging_tracks(raw.where(F.col("fetch_date").isin(days)))
        requested = self.spark.createDataFrame([(day,) for day in days], "fetch_date date")
        self.top_tracks.replace_slices(
            models.top_tracks_mart(staging), requested, f"{work_path}/top_tracks"
        )
        self.artist_stats.replace_slices(
            models.artist_stats_mart(staging), requested, f"{work_path}/artist_stats"
        )

    def read_top_tracks(self) -> DataFrame:
        return self.top_tracks.read().select(*models.TOP_TRACKS_COLUMNS)

    def read_artist_stats(self) -> DataFrame:
        return self.artist_stats.read().select(*models.ARTIST_STATS_COLUMNS)

    def read_momentum(self) -> DataFrame:
        return self.spark.read.parquet(self.momentum_path).select(*models.MOMENTUM_COLUMNS)


def publish_day(raw: DataFrame, as_of: dt.date, topic: FileTopic) -> None:
    """Send every snapshot row of ``as_of`` to the topic as one message."""
    topic.publish(message_values(raw, as_of))


OUTCOME_KEPT = "kept"
OUTCOME_REFUSED = "refused"
OUTCOME_EMPTIED = "emptied"
OUTCOME_REPLACED = "replaced"
REPORT_COLUMNS = ["country", "outcome", "problem", "n_unusable", "n_before", "n_after", "n_published"]


def market_outcomes(responses: DataFrame, batch: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """What one refresh did to each market with responses or stored rows of the day.

    ``responses`` are the day's landed responses, ``batch`` the scored rows made from them;
    ``before`` and ``after`` count the stored rows by country.  A market without responses is
    'kept', one with a row over a length limit 'refused' (``problem`` names the column), one
    without usable hits 'emptied', any other 'replaced'.  All stored rows are published.
    """
    latest = ingest.validate_responses(ingest.latest_runs(responses)).groupBy("country")
    landed = latest.agg(F.count_if(F.col("status") != ingest.STATUS_OK).alias("n_unusable"))
    rows = ingest.conform(batch).groupBy("country").agg(
        F.min_by("problem", F.when(~F.col("valid"), F.col("rank"))).alias("problem")
    )
    found = landed.join(rows.withColumn("has_rows", F.lit(True)), "country", "left").withColumn("landed", F.lit(True))
    for name, counts in (("n_before", before), ("n_after", after)):
        found = found.join(counts.select("country", F.col("count").alias(name)), "country", "full")
    outcome = (
        F.when(F.col("landed").isNull(), OUTCOME_KEPT)
        .when(F.col("problem").isNotNull(), OUTCOME_REFUSED)
        .when(F.col("has_rows").isNull(), OUTCOME_EMPTIED)
        .otherwise(OUTCOME_REPLACED)
    )
    counted = {name: F.coalesce(F.col(name), F.lit(0)) for name in ("n_unusable", "n_before", "n_after")}
    return found.withColumns({"outcome": outcome, **counted}).withColumn("n_published", F.col("n_after")).select(*REPORT_COLUMNS)


def hourly_refresh(
    spark: SparkSession,
    store: TrackStore,
    responses: DataFrame,
    marts: Marts,
    topic: FileTopic,
    work_path: str,
    as_of: dt.date,
    seed: int = 0,
    quarantine_path: str | None = None,
    reports_path: str | None = None,
) -> DataFrame:
    """Ingest the day's latest runs, bring staging and marts up to date, publish the day's rows.

    Existing dated marts are refreshed for the dates that changed since their last refresh,
    by this job or another one, instead of being rebuilt over all history.

    Returns this run's :func:`market_outcomes`.  They are also added to the table in
    ``reports_path``, with the chart day and the time of the run.
    """
    quarantine_path = quarantine_path or f"{work_path}/quarantine"
    before = materialise(spark, _day_counts(store, as_of), f"{work_path}/before")
    result = ingest_into_store(spark, store, responses, f"{work_path}/ingest", as_of, seed, quarantine_path)
    marts.refresh(store, as_of, f"{work_path}/marts")
    publish_day(store.read(), as_of, topic)
    landed = responses.where(F.col("fetch_date") == F.lit(as_of))
    outcomes = market_outcomes(landed, result.batch, before, _day_counts(store, as_of))
    outcomes = materialise(spark, outcomes.hint("rebalance"), f"{work_path}/outcomes")
    run = outcomes.select(F.lit(as_of).alias("fetch_date"), F.localtimestamp().alias("finished_at"), *REPORT_COLUMNS)
    run.write.mode("append").parquet(reports_path or f"{work_path}/refresh_reports")
    return outcomes


def _day_counts(store: TrackStore, as_of: dt.date) -> DataFrame:
    """Stored rows of one day by country."""
    return store.read().where(F.col("fetch_date") == F.lit(as_of)).groupBy("country").count()
