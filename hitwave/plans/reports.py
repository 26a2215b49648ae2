"""Report queries of the chart dashboard.

Each report is a lazy DataFrame over the snapshot (``raw``) or a mart, for a report
date ``as_of`` and an optional market (``None`` means all markets).  Most reports
read the raw snapshot, so they see untrimmed names and rows without a track id;
the track charts and momentum read the marts.

Orderings spell out NULL placement: means sort descending with NULL first, names
ascending in binary order with NULL last.  Means are ordered by their exact value
and reported rounded to one decimal (halves away from zero).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.config import (
    DASHBOARD_MARKETS,
    TOP_ALBUMS,
    TOP_ARTISTS,
    TOP_MOMENTUM,
    TOP_PRESENCE_ARTISTS,
    TOP_TRACKS,
)
from hitwave.functions.numeric import mean_1dp, mean_1dp_from_parts, mean_of_tenths_1dp, whole_number_text
from hitwave.functions.text import pair_label, rank_label
from hitwave.operators.boxplot import box_summary
from hitwave.operators.topn import top_n, top_n_per_group
from hitwave.plans import models


def day_slice(df: DataFrame, as_of: dt.date, market: str | None = None) -> DataFrame:
    """Rows of one report date, optionally of one market (exact code)."""
    out = df.where(F.col("fetch_date") == F.lit(as_of).cast("date"))
    if market is not None:
        out = out.where(F.col("country") == F.lit(market))
    return out


def _sum_count(value: str = "popularity") -> list[Column]:
    v = F.col(value)
    return [F.sum(v.cast("long")).alias("_sum"), F.count(v).alias("_n")]


def _exact_mean() -> Column:
    """The unrounded mean from ``_sum`` and ``_n`` (NULL when there is no value)."""
    return F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n"))


# ----------------------------------------------------------------------------- KPIs


def daily_kpis(raw: DataFrame | None, as_of: dt.date, spark: SparkSession | None = None) -> DataFrame:
    """Distinct track names, artists and markets of the report date; zeros when empty.

    With no snapshot table at all (``raw`` is None) the result is one row of zeros.
    """
    if raw is None:
        session = spark or SparkSession.getActiveSession()
        return session.createDataFrame([(0, 0, 0)], "tracks bigint, artists bigint, countries bigint")
    day = day_slice(raw, as_of)
    return day.agg(
        F.countDistinct("track_name").cast("long").alias("tracks"),
        F.countDistinct("artist_name").cast("long").alias("artists"),
        F.countDistinct("country").cast("long").alias("countries"),
    )


def daily_kpis_approx(raw: DataFrame, as_of: dt.date, lg_entries: int = 14) -> DataFrame:
    """The KPIs of :func:`daily_kpis` from theta sketches, for very large snapshots.

    A theta sketch keeps every hash until it holds 2**lg_entries of them, so counts
    are exact below that and within about 1/sqrt(2**lg_entries) relative error above.
    Sketch buffers are bounded and merge across tasks.
    """
    day = day_slice(raw, as_of)

    def approx(c: str) -> Column:
        return F.coalesce(
            F.theta_sketch_estimate(F.theta_sketch_agg(F.col(c), lg_entries)), F.lit(0)
        ).cast("long")

    return day.agg(
        approx("track_name").alias("tracks"),
        approx("artist_name").alias("artists"),
        approx("country").alias("countries"),
    )


# -------------------------------------------------------------------------- artists


def _artist_order() -> list[Column]:
    return [F.col("_mean").desc_nulls_first(), F.col("artist_name").asc_nulls_last()]


def artist_means(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: exact mean (``_mean``), rounded mean (``avg_pop``), sum and count."""
    return (
        rows.groupBy(*keys)
        .agg(*_sum_count())
        .withColumn("_mean", _exact_mean())
        .withColumn("avg_pop", mean_1dp_from_parts(F.col("_sum"), F.col("_n")))
    )


def top_artists(
    raw: DataFrame, as_of: dt.date, market: str | None = None, n: int = TOP_ARTISTS
) -> DataFrame:
    """Top artists of the report date by mean raw score, with chart labels."""
    means = artist_means(day_slice(raw, as_of, market), ["artist_name"])
    ranked = top_n(means, _artist_order(), n)
    return ranked.select(
        "rank", "artist_name", "avg_pop", rank_label("rank", "artist_name", 22).alias("label")
    ).orderBy("rank")


def top_artists_per_market(raw: DataFrame, as_of: dt.date, n: int = TOP_ARTISTS) -> DataFrame:
    """Top artists of the report date in every market at once."""
    means = artist_means(day_slice(raw, as_of), ["country", "artist_name"])
    ranked = top_n_per_group(means, ["country"], _artist_order(), n)
    return ranked.select("country", "rank", "artist_name", "avg_pop")


# --------------------------------------------------------------------------- tracks


def top_tracks_of_day(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """The top-tracks mart rows of one date, computed from that date's rows only."""
    return models.top_tracks_mart(models.staging_tracks(day_slice(raw, as_of)))


def top_tracks_global(
    top_tracks: DataFrame, as_of: dt.date, n: int = TOP_TRACKS
) -> DataFrame:
    """Top tracks across markets, each scored by its best score in any market's top ten."""
    best = (
        day_slice(top_tracks, as_of)
        .groupBy("track_name", "artist_name")
        .agg(F.max("popularity").alias("popularity"))
    )
    order = [
        F.col("popularity").desc_nulls_first(),
        F.col("track_name").asc_nulls_last(),
        F.col("artist_name").asc_nulls_last(),
    ]
    ranked = top_n(best, order, n)
    return ranked.select(
        "rank",
        "track_name",
        "artist_name",
        "popularity",
        pair_label("rank", "track_name", 20, "artist_name", 16).alias("label"),
    ).orderBy("rank")


def top_tracks_market(top_tracks: DataFrame, as_of: dt.date, market: str) -> DataFrame:
    """The stored top-ten chart of one market on the report date, with labels."""
    return (
        day_slice(top_tracks, as_of, market)
        .select(
            "rank",
            "track_name",
            "artist_name",
            "popularity",
            pair_label("rank", "track_name", 20, "artist_name", 16).alias("label"),
        )
        .orderBy("rank")
    )


# -------------------------------------------------------------------------- markets


def market_popularity(raw: DataFrame, markets: DataFrame, as_of: dt.date) -> DataFrame:
    """Mean raw score per market on the report date, with the market's display name."""
    means = day_slice(raw, as_of).groupBy("country").agg(mean_1dp("popularity").alias("avg_pop"))
    # The market dictionary is a small dimension; the planner broadcasts it by size.
    return means.join(markets, "country", "left").select("country", "avg_pop", "country_name")


def market_popularity_daily(raw: DataFrame, markets: DataFrame) -> DataFrame:
    """Row count and mean raw score for every market and day, with display names."""
    daily = raw.groupBy("fetch_date", "country").agg(
        F.count(F.lit(1)).alias("n_rows"), mean_1dp("popularity").alias("avg_pop")
    )
    return daily.join(markets, "country", "left").select(
        "fetch_date", "country", "country_name", "n_rows", "avg_pop"
    )


def popularity_distribution(
    raw: DataFrame, as_of: dt.date, markets: Sequence[str] = DASHBOARD_MARKETS
) -> DataFrame:
    """Box-plot summary of raw scores per dashboard market on the report date."""
    rows = day_slice(raw, as_of).where(F.col("country").isin(list(markets)))
    return box_summary(rows, ["country"], "popularity")


def popularity_distribution_daily(raw: DataFrame) -> DataFrame:
    """Box-plot summary of raw scores for every market and day."""
    return box_summary(raw, ["fetch_date", "country"], "popularity")


def popularity_distribution_approx(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per market and day (bounded-memory quantile summaries).

    Each quartile is one of the group's values whose rank lies within n/accuracy of
    the exact rank; count and extremes are exact.
    """
    v = F.col("popularity")
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = raw.where(v.isNotNull()).groupBy("fetch_date", "country").agg(
        F.count(v).alias("n"),
        F.min(v).cast("int").alias("min_pop"),
        F.percentile_approx(v, probs, accuracy).alias("_q"),
        F.max(v).cast("int").alias("max_pop"),
    )
    return stats.select(
        "fetch_date",
        "country",
        "n",
        "min_pop",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max_pop",
    )


def distinct_tracks_daily_approx(raw: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct track ids per market and day (theta sketches).

    Exact below 2**lg_entries distinct ids per group; bounded memory per group.
    """
    return raw.groupBy("fetch_date", "country").agg(
        F.coalesce(
            F.theta_sketch_estimate(F.theta_sketch_agg(F.col("track_id"), lg_entries)), F.lit(0)
        )
        .cast("long")
        .alias("n_tracks")
    )


# ------------------------------------------------------------------------- momentum


def _direction() -> Column:
    return F.when(F.col("momentum_score") >= 0, F.lit("up")).otherwise(F.lit("down"))


def _momentum_order() -> list[Column]:
    return [F.col("momentum_score").desc_nulls_first(), F.col("artist_name").asc_nulls_last()]


def momentum_global(momentum: DataFrame, n: int = TOP_MOMENTUM) -> DataFrame:
    """Artists with the highest mean of their per-market momentum scores."""
    per_artist = momentum.groupBy("artist_name").agg(
        mean_of_tenths_1dp("momentum_score").alias("momentum_score")
    )
    ranked = top_n(per_artist, _momentum_order(), n)
    return ranked.orderBy("rank").select("artist_name", "momentum_score", _direction().alias("direction"))


def momentum_market(momentum: DataFrame, market: str, n: int = TOP_MOMENTUM) -> DataFrame:
    """Artists with the highest momentum in one market."""
    rows = momentum.where(F.col("country") == F.lit(market)).select("artist_name", "momentum_score")
    ranked = top_n(rows, _momentum_order(), n)
    return ranked.orderBy("rank").select("artist_name", "momentum_score", _direction().alias("direction"))


def momentum_leaders_per_market(momentum: DataFrame, n: int = TOP_MOMENTUM) -> DataFrame:
    """Highest-momentum artists in every market at once."""
    ranked = top_n_per_group(momentum, ["country"], _momentum_order(), n)
    return ranked.select(
        "country", "rank", "artist_name", "momentum_score", _direction().alias("direction")
    )


# ---------------------------------------------------------------- artist x market


def artist_market_presence(
    raw: DataFrame, as_of: dt.date, n: int = TOP_PRESENCE_ARTISTS
) -> DataFrame:
    """For the n best artists of the day, their rounded mean in each market they charted.

    The day is aggregated once per (artist, market); the artist totals and the top n
    are derived from that aggregate, and the n chosen names (a bounded, broadcast
    side) select its rows.
    """
    per_market = day_slice(raw, as_of).groupBy("artist_name", "country").agg(*_sum_count())
    totals = (
        per_market.groupBy("artist_name")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .withColumn("_mean", _exact_mean())
    )
    chosen = top_n(totals, _artist_order(), n).where(F.col("artist_name").isNotNull())
    kept = per_market.join(F.broadcast(chosen.select("artist_name")), "artist_name", "left_semi")
    return _market_means(kept)


def artist_market_means(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """The rounded mean of every named artist of the day in each market they charted."""
    day = day_slice(raw, as_of).where(F.col("artist_name").isNotNull())
    return _market_means(day.groupBy("artist_name", "country").agg(*_sum_count()))


def _market_means(per_market: DataFrame) -> DataFrame:
    avg_pop = mean_1dp_from_parts(F.col("_sum"), F.col("_n"))
    return per_market.select(
        "artist_name",
        "country",
        avg_pop.alias("avg_pop"),
        whole_number_text(avg_pop).alias("cell_text"),
    )


def artist_market_pivot(
    presence: DataFrame, markets: Sequence[str] = DASHBOARD_MARKETS
) -> DataFrame:
    """Artist-by-market matrix over the given market codes; absent cells are NULL."""
    markets = list(markets)
    return (
        presence.groupBy("artist_name")
        .pivot("country", markets)
        .agg(F.first("avg_pop"))
        .select("artist_name", *[F.col(m).cast("decimal(4,1)").alias(m) for m in markets])
    )


# ------------------------------------------------------------------------- albums


def _album_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(
            F.min("artist_name").alias("artist_name"),
            F.countDistinct("track_id").cast("long").alias("nb_tracks"),
            *_sum_count(),
        )
        .withColumn("_mean", _exact_mean())
        .withColumn("avg_pop", mean_1dp_from_parts(F.col("_sum"), F.col("_n")))
    )


def _album_order() -> list[Column]:
    return [F.col("_mean").desc_nulls_first(), F.col("album_name").asc_nulls_last()]


def top_albums(
    raw: DataFrame, as_of: dt.date, market: str | None = None, n: int = TOP_ALBUMS
) -> DataFrame:
    """Top album titles of the day by mean raw score, with an artist and track count."""
    stats = _album_stats(day_slice(raw, as_of, market), ["album_name"])
    ranked = top_n(stats, _album_order(), n)
    return ranked.select(
        "rank",
        "album_name",
        "artist_name",
        "avg_pop",
        "nb_tracks",
        pair_label("rank", "album_name", 18, "artist_name", 16).alias("label"),
    ).orderBy("rank")


def top_albums_per_market(raw: DataFrame, as_of: dt.date, n: int = TOP_ALBUMS) -> DataFrame:
    """Top album titles of the day in every market at once."""
    stats = _album_stats(day_slice(raw, as_of), ["country", "album_name"])
    ranked = top_n_per_group(stats, ["country"], _album_order(), n)
    return ranked.select("country", "rank", "album_name", "artist_name", "avg_pop", "nb_tracks")


# ------------------------------------------------------------------------ timelines


def artist_list(raw: DataFrame) -> DataFrame:
    """Every stored artist name, for the artist selector."""
    return raw.select("artist_name").distinct().orderBy(F.col("artist_name").asc_nulls_last())


def artist_timeline(raw: DataFrame, artist: str, market: str | None = None) -> DataFrame:
    """Daily rounded mean score of one artist, per market or in one market."""
    rows = raw.where(F.col("artist_name") == F.lit(artist))
    if market is None:
        keys = ["fetch_date", "country"]
    else:
        rows = rows.where(F.col("country") == F.lit(market))
        keys = ["fetch_date"]
    return rows.groupBy(*keys).agg(mean_1dp("popularity").alias("avg_pop")).orderBy(*keys)


def artist_timelines(raw: DataFrame) -> DataFrame:
    """Daily rounded mean score of every artist in every market."""
    return raw.groupBy("artist_name", "fetch_date", "country").agg(
        mean_1dp("popularity").alias("avg_pop")
    )


def report_readiness(momentum_chart: DataFrame, timeline: DataFrame) -> DataFrame:
    """One row: does the momentum chart carry a signal, has the timeline two points or more."""
    signal = momentum_chart.select(
        F.lit(1).alias("_kind"),
        (F.coalesce(F.col("momentum_score"), F.lit(0)) != 0).alias("_nonzero"),
    )
    points = timeline.select(F.lit(2).alias("_kind"), F.lit(None).cast("boolean").alias("_nonzero"))
    both = signal.unionByName(points)
    return both.agg(
        F.coalesce(F.max(F.when(F.col("_kind") == 1, F.col("_nonzero"))), F.lit(False)).alias(
            "has_momentum"
        ),
        (F.count(F.when(F.col("_kind") == 2, F.lit(1))) > 1).alias("has_timeline"),
    )


def artist_concentration_daily(raw: DataFrame, n: int = 5) -> DataFrame:
    """Share of each market's daily chart held by its n most-charted artists.

    Per (fetch_date, country): all rows, the rows of the n artists with the most rows
    that day (ties by name, binary order; a NULL artist is not ranked) and their share.
    Counts are partial aggregates; the per-day ranking sees one row per artist.
    """
    per_artist = raw.groupBy("fetch_date", "country", "artist_name").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    totals = per_artist.groupBy("fetch_date", "country").agg(F.sum("_rows").alias("n_rows"))
    order = [F.col("_rows").desc(), F.col("artist_name").asc()]
    leaders = top_n_per_group(
        per_artist.where(F.col("artist_name").isNotNull()), ["fetch_date", "country"], order, n
    )
    top_rows = leaders.groupBy("fetch_date", "country").agg(F.sum("_rows").alias("top_rows"))
    return totals.join(top_rows, ["fetch_date", "country"], "left").select(
        "fetch_date",
        "country",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.col("top_rows"), F.lit(0)).cast("long").alias("top5_rows"),
        (F.coalesce(F.col("top_rows"), F.lit(0)) / F.col("n_rows")).cast("double").alias("top5_share"),
    )


def artist_market_spread(raw: DataFrame) -> DataFrame:
    """Per artist and day: how many markets the artist charts in, its rows and mean score.

    Untrimmed names compared exactly; a NULL artist is one group.  Distinct markets use
    Spark's two-phase distinct aggregation, so a prolific artist is combined map-side.
    """
    return raw.groupBy("artist_name", "fetch_date").agg(
        F.countDistinct("country").cast("long").alias("n_markets"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        mean_1dp("popularity").alias("avg_pop"),
    )


def album_lifecycle(raw: DataFrame) -> DataFrame:
    """Chart life of every album title in every market over all history.

    Per (album_name, country), titles untrimmed and compared exactly (NULL is one
    title): first and last chart day, days charted, distinct tracks and best score.
    """
    return raw.groupBy("album_name", "country").agg(
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
        F.countDistinct("fetch_date").cast("long").alias("days_charted"),
        F.countDistinct("track_id").cast("long").alias("n_tracks"),
        F.max("popularity").alias("best_popularity"),
    )
