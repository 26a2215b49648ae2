"""Runnable jobs over a folder of input tables, one per query of the library.

Every job takes ``(spark, tables_dir)``: the folder holds ``raw_tracks``,
``search_responses``, ``track_messages`` and ``markets`` as Parquet.  Parameters
have defaults taken from the data, so a job runs as is:

* ``as_of``, the report date: the latest ``fetch_date`` in raw_tracks (for ingestion jobs, the
  latest landed ``fetch_date`` in search_responses);
* ``market``: ``US``;
* ``artist``: the artist with the most snapshot rows (ties: smallest name).

Jobs that change the snapshot take ``store``, the folder of a running system, whose
``raw_tracks`` (and marts and topic) they change in place.  Without it they work on a
copy in a fresh folder under ``spark.checkpoint.dir``; the input folder is only read.
Each job returns a DataFrame; nothing is collected except scalars and
metadata-sized lists (dates, markets).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.config import DEFAULT_MARKET
from hitwave.plans import audits, comparisons, dashboard, forecasts, ingest, models, quality, refresh, reports
from hitwave.plans.store import TrackStore
from hitwave.schemas import RAW_TRACK_FIELDS
from hitwave.session import run_dir
from hitwave.sources import tables
from hitwave.streaming import feed as live
from hitwave.streaming.chart import CurrentChart
from hitwave.streaming.responses import ResponseIngest
from hitwave.streaming.runs import PublishRuns
from hitwave.streaming.topic import FileTopic, message_values


def report_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """Default report date: the latest chart day of the snapshot, today if it has no rows."""
    latest = tables.read_raw_tracks(spark, tables_dir).agg(F.max("fetch_date")).first()[0]
    return latest or dt.date.today()


def default_artist(spark: SparkSession, tables_dir: str) -> str | None:
    """Default artist: the one with the most snapshot rows (ties: smallest name)."""
    top = (
        tables.read_raw_tracks(spark, tables_dir)
        .where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("artist_name").asc())
        .first()
    )
    return None if top is None else top[0]


def ingest_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """Default ingestion date: the latest landed chart day, today if nothing has landed."""
    latest = tables.read_search_responses(spark, tables_dir).agg(F.max("fetch_date")).first()[0]
    return latest or dt.date.today()


def _raw(spark, d):
    return tables.read_raw_tracks(spark, d)


def _store(spark: SparkSession, tables_dir: str, work: str, store: str | None) -> TrackStore:
    """The snapshot in the folder ``store``; without one, a copy of the input raw_tracks in ``work``."""
    if store is not None:
        return TrackStore(spark, f"{store}/raw_tracks").ensure()
    return TrackStore(spark, f"{work}/raw_tracks").create(_raw(spark, tables_dir))


def _stored_rows(store: TrackStore) -> DataFrame:
    return store.read().select(*RAW_TRACK_FIELDS)


# -------------------------------------------------------------------- ingestion


def run_validate_search_responses(spark, tables_dir):
    """Status of every landed response; bad ones are written to a quarantine table."""
    responses = tables.read_search_responses(spark, tables_dir)
    ingest.quarantine(responses).write.mode("overwrite").parquet(
        f"{run_dir(spark, 'quarantine')}/quarantine"
    )
    return ingest.validate_responses(responses)


def run_latest_response_batch(spark, tables_dir):
    """The landed responses of each market and day's latest run (by run_at), one row per response id."""
    return ingest.latest_response_batch(tables.read_search_responses(spark, tables_dir))


def run_search_flatten(spark, tables_dir):
    """One row per returned track of every usable landed response, with the search client's field defaults."""
    return ingest.search_flatten(tables.read_search_responses(spark, tables_dir))


def run_search_dedup_rank(spark, tables_dir):
    """First sighting of each track per market and day across the ordered queries of the latest run, numbered in arrival order."""
    return ingest.dedup_rank(tables.read_search_responses(spark, tables_dir))


def run_popularity_score(spark, tables_dir):
    """The score of each ranked hit: its arrival rank plus a repeatable jitter, within 50 to 99."""
    scored = ingest.score(ingest.dedup_rank(tables.read_search_responses(spark, tables_dir)))
    return scored.select("country", "fetch_date", "rank", "track_id", "popularity")


def run_conform_track_rows(spark, tables_dir):
    """Which ranked hits a raw_tracks write would refuse for a column length limit, and why."""
    scored = ingest.score(ingest.dedup_rank(tables.read_search_responses(spark, tables_dir)))
    return ingest.conform(scored).select("country", "fetch_date", "rank", "valid", "problem")


def run_ingest_search_results(
    spark, tables_dir, as_of: dt.date | None = None, seed: int = 0, store: str | None = None
):
    """The scored chart rows of one day (default: the latest landed), also written into the snapshot."""
    as_of = as_of or ingest_date(spark, tables_dir)
    work = run_dir(spark, "ingest")
    result = refresh.ingest_into_store(
        spark,
        _store(spark, tables_dir, work, store),
        tables.read_search_responses(spark, tables_dir),
        f"{work}/ingest",
        as_of,
        seed,
        f"{store or work}/quarantine",
    )
    return result.batch.select(*ingest.BATCH_COLUMNS)


def run_ingest_summary(spark, tables_dir, as_of: dt.date | None = None):
    """Per market landed on the latest day: rows one ingestion produced and their top score (0 when none)."""
    as_of = as_of or ingest_date(spark, tables_dir)
    responses = tables.read_search_responses(spark, tables_dir)
    return ingest.summary(responses, ingest.ingest(responses, as_of), as_of)


def run_replace_day_slice(
    spark,
    tables_dir,
    as_of: dt.date | None = None,
    market: str = DEFAULT_MARKET,
    seed: int = 0,
    store: str | None = None,
):
    """Replace one market's day in the snapshot by a fresh ingest; it ends empty if nothing landed for it."""
    as_of = as_of or ingest_date(spark, tables_dir)
    work = run_dir(spark, "replace")
    tracks = _store(spark, tables_dir, work, store)
    requested = spark.createDataFrame([(as_of, market)], "fetch_date date, country string")
    responses = tables.read_search_responses(spark, tables_dir)
    refresh.ingest_into_store(spark, tracks, responses, f"{work}/ingest", as_of, seed, requested=requested)
    return _stored_rows(tracks)


def run_insert_if_absent(
    spark, tables_dir, as_of: dt.date | None = None, seed: int = 0, store: str | None = None
):
    """Add one day's ingest to the snapshot, keeping the rows of stored keys."""
    as_of = as_of or ingest_date(spark, tables_dir)
    work = run_dir(spark, "insert")
    tracks = _store(spark, tables_dir, work, store)
    batch = ingest.ingest(tables.read_search_responses(spark, tables_dir), as_of, seed)
    tracks.insert_if_absent(batch, f"{work}/insert")
    return _stored_rows(tracks)


def run_backfill_raw_tracks(spark, tables_dir, seed: int = 0, store: str | None = None):
    """Rebuild every (day, market) slice of the snapshot that landed responses cover."""
    work = run_dir(spark, "backfill")
    tracks = _store(spark, tables_dir, work, store)
    responses = tables.read_search_responses(spark, tables_dir)
    refresh.backfill(spark, tracks, responses, f"{work}/ingest", seed, f"{store or work}/quarantine")
    return _stored_rows(tracks)


def _hourly_refresh(spark, tables_dir, as_of, seed, store) -> tuple[TrackStore, DataFrame]:
    """One hourly run; the snapshot after it and what it did to each market."""
    as_of = as_of or ingest_date(spark, tables_dir)
    work = run_dir(spark, "refresh")
    base = store or work
    tracks = _store(spark, tables_dir, work, store)
    outcomes = refresh.hourly_refresh(
        spark,
        tracks,
        tables.read_search_responses(spark, tables_dir),
        refresh.Marts(spark, f"{base}/marts"),
        FileTopic(spark, f"{base}/topic"),
        f"{work}/run",
        as_of,
        seed,
        f"{base}/quarantine",
        f"{base}/refresh_reports",
    )
    return tracks, outcomes


def run_hourly_refresh(
    spark, tables_dir, as_of: dt.date | None = None, seed: int = 0, store: str | None = None
):
    """The hourly job for one day (default: the latest landed): ingest, marts, publish; the snapshot after it."""
    return _stored_rows(_hourly_refresh(spark, tables_dir, as_of, seed, store)[0])


def run_refresh_market_report(
    spark, tables_dir, as_of: dt.date | None = None, seed: int = 0, store: str | None = None
):
    """The hourly job for one day; what it did to each market, which is kept in the table refresh_reports."""
    return _hourly_refresh(spark, tables_dir, as_of, seed, store)[1]


def run_incremental_response_ingest(spark, tables_dir, seed: int = 0, store: str | None = None):
    """Stream the landed responses into the snapshot until all input is read."""
    work = run_dir(spark, "stream-ingest")
    tracks = _store(spark, tables_dir, work, store)
    job = ResponseIngest(spark, tracks, f"{store or work}/stream", seed)
    source = tables.stream_search_responses(spark, tables_dir)
    job.start(source, available_now=True).awaitTermination()
    return _stored_rows(tracks)


# ----------------------------------------------------------------------- models


def run_build_staging_tracks(spark, tables_dir):
    """The staging view (rows with a track id, trimmed names, minutes), published and read back."""
    marts = refresh.Marts(spark, run_dir(spark, "marts"))
    marts.publish_staging(_raw(spark, tables_dir))
    return spark.table(marts.staging_view)


def _marts(spark) -> refresh.Marts:
    return refresh.Marts(spark, run_dir(spark, "marts"))


def run_build_top_tracks_mart(spark, tables_dir):
    """The top-ten tracks mart over all history, written as a table and read back."""
    marts = _marts(spark)
    marts.build_top_tracks(marts.publish_staging(_raw(spark, tables_dir)))
    return marts.read_top_tracks()


def run_build_artist_stats_mart(spark, tables_dir):
    """The daily artist statistics mart over all history, written as a table and read back."""
    marts = _marts(spark)
    marts.build_artist_stats(marts.publish_staging(_raw(spark, tables_dir)))
    return marts.read_artist_stats()


def run_build_artist_momentum_mart(spark, tables_dir, as_of: dt.date | None = None):
    """The artist momentum mart of the latest chart day, written as a table and read back."""
    marts = _marts(spark)
    marts.build_momentum(marts.publish_staging(_raw(spark, tables_dir)), as_of or report_date(spark, tables_dir))
    return marts.read_momentum()


def run_refresh_marts_one_day(spark, tables_dir, as_of: dt.date | None = None):
    """Build the dated marts, then refresh only the report date from the current snapshot."""
    as_of = as_of or report_date(spark, tables_dir)
    marts = _marts(spark)
    staging = marts.publish_staging(_raw(spark, tables_dir))
    marts.build_top_tracks(staging)
    marts.build_artist_stats(staging)
    marts.refresh_days(_raw(spark, tables_dir), [as_of], f"{marts.path}/refresh-work")
    return marts.read_top_tracks()


def run_momentum_history(spark, tables_dir):
    """Artist momentum for every chart day at once, each day against its previous calendar day."""
    return models.momentum_history(models.staging_tracks(_raw(spark, tables_dir)))


def run_track_lifecycle(spark, tables_dir):
    """Chart life of every track in every market: first and last day, days charted, top-ten days and best rank."""
    return models.track_lifecycle(models.staging_tracks(_raw(spark, tables_dir)))


def run_chart_new_entries(spark, tables_dir):
    """Tracks on a market's chart that were not on its chart the previous calendar day."""
    return models.chart_new_entries(models.staging_tracks(_raw(spark, tables_dir)))


def run_artist_rising_streaks(spark, tables_dir):
    """Longest run of consecutive days with positive momentum per artist and market."""
    history = models.momentum_history(models.staging_tracks(_raw(spark, tables_dir)))
    return models.artist_rising_streaks(history)


# ------------------------------------------------------------------------ topic


def run_publish_track_messages(spark, tables_dir, as_of: dt.date | None = None):
    """Publish the latest day's snapshot rows to a new file topic and read the message values back."""
    as_of = as_of or report_date(spark, tables_dir)
    topic = FileTopic(spark, f"{run_dir(spark, 'topic')}/topic")
    topic.publish(message_values(_raw(spark, tables_dir), as_of))
    return topic.read().select("value")


def _consumed_feed(spark, tables_dir) -> live.LiveFeed:
    work = run_dir(spark, "feed")
    feed = live.LiveFeed(f"{work}/live_feed", f"{work}/rejects", f"{work}/checkpoint")
    if tables.exists(spark, tables_dir, "track_messages"):
        feed.run_available(tables.stream_track_messages(spark, tables_dir))
    return feed


def run_consume_live_feed(spark, tables_dir):
    """Stream the track topic into the live feed until all messages are consumed; the feed rows."""
    return _consumed_feed(spark, tables_dir).read_feed(spark)


def run_live_feed_latest(spark, tables_dir):
    """The fifteen most recently received feed rows after consuming the topic."""
    return live.latest(_consumed_feed(spark, tables_dir).read_feed(spark))


def run_live_feed_rejects(spark, tables_dir):
    """Topic messages the live feed refused, with the reason."""
    return _consumed_feed(spark, tables_dir).read_rejects(spark)


def run_decode_track_messages(spark, tables_dir):
    """Every topic message decoded as a batch, flagged valid or not."""
    return live.decode_track_messages(tables.read_track_messages(spark, tables_dir))


# ---------------------------------------------------------------------- quality


def run_raw_tracks_key_violations(spark, tables_dir):
    """Business keys (track, market, day) stored more than once; empty when the key holds."""
    return quality.key_violations(_raw(spark, tables_dir))


def run_raw_tracks_quality_profile(spark, tables_dir):
    """Per market and day, counts of the snapshot defects the models cope with."""
    return quality.quality_profile(_raw(spark, tables_dir))


# ---------------------------------------------------------------------- reports


def run_daily_kpis(spark, tables_dir, as_of: dt.date | None = None):
    """Distinct track names, artists and markets on the latest chart day; zeros without a table."""
    raw = tables.read_raw_tracks_or_none(spark, tables_dir)
    if raw is None:
        return reports.daily_kpis(None, dt.date.today(), spark)
    return reports.daily_kpis(raw, as_of or report_date(spark, tables_dir))


def run_daily_kpis_approx(spark, tables_dir, as_of: dt.date | None = None):
    """The headline counts of the latest chart day from theta sketches."""
    return reports.daily_kpis_approx(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_top_artists_global(spark, tables_dir, as_of: dt.date | None = None):
    """Top five artists of the latest chart day across markets, with labels."""
    return reports.top_artists(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_top_artists_market(spark, tables_dir, as_of: dt.date | None = None, market: str = DEFAULT_MARKET):
    """Top five artists of the latest chart day in the default market, with labels."""
    return reports.top_artists(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir), market)


def run_top_artists_per_market(spark, tables_dir, as_of: dt.date | None = None):
    """Top five artists of the latest chart day in every market."""
    return reports.top_artists_per_market(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_top_tracks_global(spark, tables_dir, as_of: dt.date | None = None):
    """Top ten tracks of the latest chart day, each at its best score in any market's top ten."""
    as_of = as_of or report_date(spark, tables_dir)
    return reports.top_tracks_global(reports.top_tracks_of_day(_raw(spark, tables_dir), as_of), as_of)


def run_top_tracks_market(spark, tables_dir, as_of: dt.date | None = None, market: str = DEFAULT_MARKET):
    """The default market's top-ten chart of the latest chart day, with labels."""
    as_of = as_of or report_date(spark, tables_dir)
    top = reports.top_tracks_of_day(_raw(spark, tables_dir), as_of)
    return reports.top_tracks_market(top, as_of, market)


def run_market_popularity(spark, tables_dir, as_of: dt.date | None = None):
    """Mean score per market on the latest chart day, with display names."""
    return reports.market_popularity(
        _raw(spark, tables_dir), tables.read_markets(spark, tables_dir), as_of or report_date(spark, tables_dir)
    )


def run_market_popularity_daily(spark, tables_dir):
    """Row count and mean score for every market and day, with display names."""
    return reports.market_popularity_daily(_raw(spark, tables_dir), tables.read_markets(spark, tables_dir))


def _momentum(spark, tables_dir, as_of):
    return models.artist_momentum_mart(models.staging_tracks(_raw(spark, tables_dir)), as_of)


def run_momentum_global(spark, tables_dir, as_of: dt.date | None = None):
    """Eight artists with the highest mean momentum across markets on the latest chart day."""
    as_of = as_of or report_date(spark, tables_dir)
    return reports.momentum_global(_momentum(spark, tables_dir, as_of))


def run_momentum_market(spark, tables_dir, as_of: dt.date | None = None, market: str = DEFAULT_MARKET):
    """Eight artists with the highest momentum in the default market on the latest chart day."""
    as_of = as_of or report_date(spark, tables_dir)
    return reports.momentum_market(_momentum(spark, tables_dir, as_of), market)


def run_momentum_leaders_per_market(spark, tables_dir, as_of: dt.date | None = None):
    """Eight highest-momentum artists in every market on the latest chart day."""
    as_of = as_of or report_date(spark, tables_dir)
    return reports.momentum_leaders_per_market(_momentum(spark, tables_dir, as_of))


def run_artist_market_presence(spark, tables_dir, as_of: dt.date | None = None):
    """For the day's ten best artists, their mean score in each market they charted."""
    return reports.artist_market_presence(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_artist_market_pivot(spark, tables_dir, as_of: dt.date | None = None):
    """Artist-by-market matrix of the day's ten best artists over the five dashboard markets."""
    presence = reports.artist_market_presence(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))
    return reports.artist_market_pivot(presence)


def run_artist_market_matrix_all(spark, tables_dir, as_of: dt.date | None = None):
    """The matrix of all artists charted that day, with a column for every market."""
    as_of = as_of or report_date(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    # The market codes of one day: a metadata-sized list.
    codes = sorted(
        r[0] for r in reports.day_slice(raw, as_of).select("country").distinct().collect()
    )
    return reports.artist_market_pivot(reports.artist_market_means(raw, as_of), codes)


def run_popularity_distribution(spark, tables_dir, as_of: dt.date | None = None):
    """Box-plot summary of scores per dashboard market on the latest chart day."""
    return reports.popularity_distribution(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_popularity_distribution_daily(spark, tables_dir):
    """Box-plot summary of scores for every market and day."""
    return reports.popularity_distribution_daily(_raw(spark, tables_dir))


def run_popularity_distribution_approx(spark, tables_dir):
    """Approximate quartiles of scores for every market and day."""
    return reports.popularity_distribution_approx(_raw(spark, tables_dir))


def run_distinct_tracks_daily_approx(spark, tables_dir):
    """Approximate distinct tracks per market and day from theta sketches."""
    return reports.distinct_tracks_daily_approx(_raw(spark, tables_dir))


def run_top_albums_global(spark, tables_dir, as_of: dt.date | None = None):
    """Top eight album titles of the latest chart day across markets."""
    return reports.top_albums(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_top_albums_market(spark, tables_dir, as_of: dt.date | None = None, market: str = DEFAULT_MARKET):
    """Top eight album titles of the latest chart day in the default market."""
    return reports.top_albums(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir), market)


def run_top_albums_per_market(spark, tables_dir, as_of: dt.date | None = None):
    """Top eight album titles of the latest chart day in every market."""
    return reports.top_albums_per_market(_raw(spark, tables_dir), as_of or report_date(spark, tables_dir))


def run_artist_concentration_daily(spark, tables_dir):
    """Share of each market's daily chart held by its five most-charted artists."""
    return reports.artist_concentration_daily(_raw(spark, tables_dir))


def run_artist_market_spread(spark, tables_dir):
    """Per artist and day: markets charted, rows and mean score."""
    return reports.artist_market_spread(_raw(spark, tables_dir))


def run_album_lifecycle(spark, tables_dir):
    """Chart life of every album title in every market: first and last day, days, tracks."""
    return reports.album_lifecycle(_raw(spark, tables_dir))


def run_artist_list(spark, tables_dir):
    """Every stored artist name, for the artist selector."""
    return reports.artist_list(_raw(spark, tables_dir))


def run_artist_timeline_global(spark, tables_dir, artist: str | None = None):
    """Daily mean score of the default artist in every market over all history."""
    return reports.artist_timeline(_raw(spark, tables_dir), artist or default_artist(spark, tables_dir))


def run_artist_timeline_market(spark, tables_dir, market: str = DEFAULT_MARKET, artist: str | None = None):
    """Daily mean score of the default artist in the default market over all history."""
    artist = artist or default_artist(spark, tables_dir)
    return reports.artist_timeline(_raw(spark, tables_dir), artist, market)


def run_artist_timelines(spark, tables_dir):
    """Daily mean score of every artist in every market over all history."""
    return reports.artist_timelines(_raw(spark, tables_dir))


def run_report_readiness(spark, tables_dir, as_of: dt.date | None = None, market: str = DEFAULT_MARKET, artist: str | None = None):
    """Readiness flags for the single-market view of the default market and artist."""
    as_of = as_of or report_date(spark, tables_dir)
    artist = artist or default_artist(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    movers = reports.momentum_market(_momentum(spark, tables_dir, as_of), market)
    return reports.report_readiness(movers, reports.artist_timeline(raw, artist, market))


def run_dashboard_render(
    spark,
    tables_dir,
    as_of: dt.date | None = None,
    market: str | None = None,
    artist: str | None = None,
):
    """Every panel of the dashboard page (default: all markets) as (panel, position, row_json) rows."""
    frames = dashboard.render(
        _raw(spark, tables_dir),
        tables.read_markets(spark, tables_dir),
        as_of or report_date(spark, tables_dir),
        market,
        artist or default_artist(spark, tables_dir),
        _consumed_feed(spark, tables_dir).read_feed(spark),
        run_dir(spark, "dashboard"),
    )
    return dashboard.render_long(frames)


# ------------------------------------------------------------- comparisons, audits


def _staging(spark, tables_dir):
    return models.staging_tracks(_raw(spark, tables_dir))


def run_current_chart_stream(spark, tables_dir, store: str | None = None):
    """Every market's current chart after streaming the topic; with a store, resumed from its last state."""
    work = store or run_dir(spark, "current-chart")
    chart = CurrentChart(spark, f"{work}/current_chart", f"{work}/current_chart_checkpoint")
    chart.start(tables.stream_track_messages(spark, tables_dir), available_now=True).awaitTermination()
    return chart.read()


def run_market_chart_overlap(spark, tables_dir):
    """For every day and pair of markets, how much of their charts they share."""
    return comparisons.market_chart_overlap(_staging(spark, tables_dir))


def run_market_first_movers(spark, tables_dir):
    """For every pair of markets, which one charts their common tracks first."""
    return comparisons.market_first_movers(_staging(spark, tables_dir))


def run_weekly_charts(spark, tables_dir):
    """The weekly top ten of every market, with each track's rank of the week before."""
    return comparisons.weekly_charts(_staging(spark, tables_dir))


def run_artist_market_debuts(spark, tables_dir):
    """First chart day and score of every artist in every market."""
    return comparisons.artist_market_debuts(models.artist_stats_mart(_staging(spark, tables_dir)))


def run_artist_score_forecast(spark, tables_dir, as_of: dt.date | None = None):
    """Expected mean score of every artist and market on the report date, from the days before it."""
    as_of = as_of or report_date(spark, tables_dir)
    return forecasts.artist_score_forecast(models.artist_stats_mart(_staging(spark, tables_dir)), as_of)


def run_unify_artist_names(spark, tables_dir):
    """One name for all spellings of an artist that differ in case, Unicode form or outer space."""
    return comparisons.unify_artist_names(_raw(spark, tables_dir))


def run_build_track_catalog(spark, tables_dir):
    """The catalog of all tracks with their newest known attributes, written as a table and read back."""
    path = f"{run_dir(spark, 'catalog')}/track_catalog"
    comparisons.track_catalog(_raw(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_artist_collaborations(spark, tables_dir):
    """Artists who appear together on tracks of landed responses."""
    return audits.artist_collaborations(tables.read_search_responses(spark, tables_dir))


def run_search_query_yield(spark, tables_dir):
    """How much each search text adds to the charts of each market."""
    return audits.search_query_yield(tables.read_search_responses(spark, tables_dir))


def run_feed_delivery_audit(spark, tables_dir):
    """Whether and how often every snapshot row reached the topic, per day and market."""
    return audits.feed_delivery_audit(_raw(spark, tables_dir), tables.read_track_messages(spark, tables_dir))


def run_snapshot_repair_plan(spark, tables_dir):
    """Every market and day whose stored chart is missing or differs from its landed responses."""
    return audits.snapshot_repair_plan(_raw(spark, tables_dir), tables.read_search_responses(spark, tables_dir))


def run_search_query_selection(spark, tables_dir):
    """Each market's search texts in the order that finds the most tracks with the fewest calls."""
    return audits.search_query_selection(tables.read_search_responses(spark, tables_dir), run_dir(spark, "query-selection"))


def run_publish_run_monitor(spark, tables_dir, store: str | None = None):
    """Every publish run of the streamed topic, and how many snapshot rows it missed; with a store, resumed."""
    work = store or run_dir(spark, "publish-runs")
    runs = PublishRuns(spark, f"{work}/publish_runs", f"{work}/publish_runs_checkpoint", _raw(spark, tables_dir))
    if tables.exists(spark, tables_dir, "track_messages"):
        runs.start(tables.stream_track_messages(spark, tables_dir), available_now=True).awaitTermination()
    return runs.read()


def run_unify_track_releases(spark, tables_dir):
    """One id for all catalog ids of the same song."""
    return comparisons.unify_track_releases(_staging(spark, tables_dir), run_dir(spark, "releases"))


def run_chart_stay_forecast(spark, tables_dir, as_of: dt.date | None = None):
    """How likely each track charted a week before the report date is still on the chart on that date."""
    return forecasts.chart_stay_forecast(_staging(spark, tables_dir), as_of or report_date(spark, tables_dir))
