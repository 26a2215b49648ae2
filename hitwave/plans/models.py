"""The staging view and the three marts derived from the snapshot.

* staging: rows with a track id, names trimmed of spaces, duration in minutes;
* top tracks: the ten best-scored tracks per market and day;
* artist statistics: distinct tracks and mean score per artist, market and day;
* artist momentum: change of an artist's mean score against the previous calendar day.

All functions are lazy DataFrame transformations; the writers live in
:mod:`hitwave.plans.store`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitwave.config import TOP_TRACKS_PER_MARKET
from hitwave.functions.numeric import mean_1dp, minutes_2dp
from hitwave.functions.text import trim_spaces
from hitwave.operators.topn import top_n_per_group

TOP_TRACKS_COLUMNS = ["fetch_date", "country", "track_name", "artist_name", "popularity", "rank"]
ARTIST_STATS_COLUMNS = [
    "fetch_date",
    "country",
    "artist_name",
    "nb_tracks_in_top50",
    "avg_popularity",
]
MOMENTUM_COLUMNS = ["country", "artist_name", "pop_today", "pop_yesterday", "momentum_score"]


def staging_tracks(raw: DataFrame) -> DataFrame:
    """Rows with a track id; names trimmed of spaces; minutes to two decimals.

    Album, surrogate id and write time are dropped.
    """
    return raw.where(F.col("track_id").isNotNull()).select(
        "track_id",
        trim_spaces("track_name").alias("track_name"),
        trim_spaces("artist_name").alias("artist_name"),
        "country",
        F.col("popularity").cast("int").alias("popularity"),
        minutes_2dp("duration_ms").alias("duration_min"),
        "fetch_date",
    )


def top_tracks_order():
    """Best score first (NULL scores first), ties by track id."""
    return [F.col("popularity").desc_nulls_first(), F.col("track_id").asc_nulls_last()]


def top_tracks_mart(staging: DataFrame, n: int = TOP_TRACKS_PER_MARKET) -> DataFrame:
    """Ten best-scored staging rows per (fetch_date, country), numbered from 1."""
    ranked = top_n_per_group(staging, ["fetch_date", "country"], top_tracks_order(), n)
    return ranked.select(*TOP_TRACKS_COLUMNS)


def artist_stats_mart(staging: DataFrame) -> DataFrame:
    """Per (fetch_date, country, artist): distinct tracks and rounded mean score."""
    return staging.groupBy("fetch_date", "country", "artist_name").agg(
        F.countDistinct("track_id").cast("long").alias("nb_tracks_in_top50"),
        mean_1dp("popularity").alias("avg_popularity"),
    )


def _momentum(pop_today, pop_yesterday):
    return (pop_today - F.coalesce(pop_yesterday, pop_today)).cast("decimal(4,1)")


def artist_momentum_mart(staging: DataFrame, as_of: dt.date) -> DataFrame:
    """Day-over-day change of each (country, artist) mean score on ``as_of``.

    One aggregation over the two days: the day filter reaches the scan and the two
    means are conditional aggregates, so no join is needed.  Pairs seen only on the
    previous day are dropped; a missing previous day gives momentum 0.
    """
    today = F.lit(as_of).cast("date")
    yesterday = F.date_sub(today, 1)
    two_days = staging.where(F.col("fetch_date").isin(as_of, as_of - dt.timedelta(days=1)))
    is_today = F.col("fetch_date") == today
    stats = two_days.groupBy("country", "artist_name").agg(
        F.max(is_today.cast("int")).alias("_seen_today"),
        mean_1dp(F.when(is_today, F.col("popularity"))).alias("pop_today"),
        mean_1dp(F.when(F.col("fetch_date") == yesterday, F.col("popularity"))).alias(
            "pop_yesterday"
        ),
    )
    return stats.where(F.col("_seen_today") == 1).select(
        "country",
        "artist_name",
        "pop_today",
        "pop_yesterday",
        _momentum(F.col("pop_today"), F.col("pop_yesterday")).alias("momentum_score"),
    )


def momentum_history(staging: DataFrame) -> DataFrame:
    """The momentum mart for every chart day at once, tagged with its fetch_date.

    Daily means are aggregated once (partial aggregation before the shuffle); a
    window over each (country, artist) series, ordered by day, then looks one row
    back and keeps it only when it is the previous calendar day.  A window partition
    holds one row per chart day of one artist in one market, however many raw rows
    that artist has.
    """
    daily = staging.groupBy("fetch_date", "country", "artist_name").agg(
        mean_1dp("popularity").alias("pop_today")
    )
    w = Window.partitionBy("country", "artist_name").orderBy("fetch_date")
    previous_day = F.lag("fetch_date", 1).over(w)
    previous_pop = F.lag("pop_today", 1).over(w)
    with_previous = daily.select(
        "fetch_date",
        "country",
        "artist_name",
        "pop_today",
        F.when(previous_day == F.date_sub(F.col("fetch_date"), 1), previous_pop).alias(
            "pop_yesterday"
        ),
    )
    return with_previous.select(
        "fetch_date",
        "country",
        "artist_name",
        "pop_today",
        "pop_yesterday",
        _momentum(F.col("pop_today"), F.col("pop_yesterday")).alias("momentum_score"),
    )


def track_lifecycle(staging: DataFrame, n: int = TOP_TRACKS_PER_MARKET) -> DataFrame:
    """Chart life of every track in every market over all history.

    Per (track_id, country): first and last chart day, days charted, best score, days
    in the market's top ten and best top-ten rank (NULL when never in the top ten).
    Both sides of the final join are aggregates keyed by (track_id, country).
    """
    charted = staging.groupBy("track_id", "country").agg(
        F.min("fetch_date").alias("first_date"),
        F.max("fetch_date").alias("last_date"),
        F.countDistinct("fetch_date").cast("long").alias("days_charted"),
        F.max("popularity").alias("best_popularity"),
    )
    ranked = top_n_per_group(staging, ["fetch_date", "country"], top_tracks_order(), n)
    in_top = ranked.groupBy("track_id", "country").agg(
        F.countDistinct("fetch_date").cast("long").alias("days_in_top10"),
        F.min("rank").alias("best_rank"),
    )
    return charted.join(in_top, ["track_id", "country"], "left").select(
        "track_id",
        "country",
        "first_date",
        "last_date",
        "days_charted",
        "best_popularity",
        F.coalesce(F.col("days_in_top10"), F.lit(0)).cast("long").alias("days_in_top10"),
        "best_rank",
    )


def artist_rising_streaks(momentum: DataFrame) -> DataFrame:
    """Longest run of consecutive calendar days with positive momentum per (country, artist).

    ``momentum`` is :func:`momentum_history`.  Rising days of one series are numbered
    in date order; within an unbroken run, day minus number is constant, which labels
    the run.  A window partition holds one artist-market series (one row per day).
    Returns the longest run's length and last day (the latest of equally long runs).
    """
    rising = momentum.where(F.col("momentum_score") > 0)
    w = Window.partitionBy("country", "artist_name").orderBy("fetch_date")
    labelled = rising.withColumn(
        "_run", F.date_sub(F.col("fetch_date"), F.row_number().over(w).cast("int"))
    )
    runs = labelled.groupBy("country", "artist_name", "_run").agg(
        F.count(F.lit(1)).alias("streak_days"), F.max("fetch_date").alias("streak_end")
    )
    best = runs.groupBy("country", "artist_name").agg(
        F.max(F.struct("streak_days", "streak_end")).alias("_best")
    )
    return best.select(
        "country",
        "artist_name",
        F.col("_best.streak_days").cast("long").alias("longest_streak"),
        F.col("_best.streak_end").alias("streak_end"),
    )


def chart_new_entries(staging: DataFrame) -> DataFrame:
    """Tracks on a market's chart that were not on its chart the previous calendar day.

    Only days whose previous calendar day has a chart in that market count, so a gap
    in the data does not mark a whole chart as new.  A window over each (track,
    market) series looks one chart day back; the markets' chart days form a small
    (days x markets) side of the final semi-join.
    """
    w = Window.partitionBy("track_id", "country").orderBy("fetch_date")
    previous = F.lag("fetch_date", 1).over(w)
    entries = staging.select(
        "fetch_date",
        "country",
        "track_id",
        "track_name",
        "artist_name",
        "popularity",
        F.coalesce(previous == F.date_sub(F.col("fetch_date"), 1), F.lit(False)).alias("_was_on"),
    ).where(~F.col("_was_on"))
    charted_before = staging.select(
        F.date_add("fetch_date", 1).alias("fetch_date"), "country"
    ).distinct()
    return entries.join(charted_before, ["fetch_date", "country"], "left_semi").drop("_was_on")
