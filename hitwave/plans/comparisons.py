"""Comparisons over the whole chart history: markets with each other, weeks, artists.

Pairs of markets come from one list of markets per track, never from a join of the charts
with themselves: a list is at most as long as there are markets.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitwave.operators.components import connected_components
from hitwave.operators.topn import top_n_per_group

WEEKLY_TOP = 10
#: The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _pairs(rows: DataFrame, members: str) -> DataFrame:
    """One row for each two members of an array, smaller one first, as ``a`` and ``b``."""
    first = rows.withColumn("a", F.explode(members))
    return first.withColumn("b", F.explode(F.filter(members, lambda other: other > F.col("a")))).drop(members)


def market_chart_overlap(staging: DataFrame) -> DataFrame:
    """Per day and pair of markets: tracks on both charts and their share of all tracks on either.

    Tracks on the same set of markets are counted together before pairs are made, so the
    number of pairs depends on the sets that occur, not on the tracks.
    """
    on = staging.groupBy("fetch_date", "track_id").agg(F.sort_array(F.collect_set("country")).alias("markets"))
    sets = on.groupBy("fetch_date", "markets").agg(F.count("*").alias("n"))
    charts = sets.select("fetch_date", F.explode("markets").alias("country"), "n").groupBy("fetch_date", "country").agg(F.sum("n").alias("n"))
    of_day = charts.groupBy("fetch_date").agg(F.collect_list(F.struct("country", "n")).alias("charts"))
    shared = _pairs(sets, "markets").groupBy("fetch_date", F.col("a").alias("country_a"), F.col("b").alias("country_b")).agg(F.sum("n").alias("both"))
    pairs = _pairs(of_day, "charts").select(
        "fetch_date", F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), (F.col("a.n") + F.col("b.n")).alias("total")
    )
    both = F.coalesce("both", F.lit(0))
    return pairs.join(shared, ["fetch_date", "country_a", "country_b"], "left").select(
        "fetch_date", "country_a", "country_b", both.alias("shared_tracks"), (both / (F.col("total") - both)).alias("overlap")
    )


def market_first_movers(staging: DataFrame) -> DataFrame:
    """Per pair of markets with common tracks: which of them charts those tracks first."""
    debuts = staging.groupBy("track_id", "country").agg(F.min("fetch_date").alias("day"))
    of_track = debuts.groupBy("track_id").agg(F.collect_list(F.struct("country", "day")).alias("markets")).where(F.size("markets") > 1)
    pairs = _pairs(of_track, "markets").select(
        F.col("a.country").alias("country_a"), F.col("b.country").alias("country_b"), F.datediff("b.day", "a.day").alias("lead")
    )
    return pairs.groupBy("country_a", "country_b").agg(
        F.count("*").alias("common_tracks"),
        F.count_if(F.col("lead") > 0).alias("a_first"),
        F.count_if(F.col("lead") < 0).alias("b_first"),
        F.count_if(F.col("lead") == 0).alias("same_day"),
        F.avg("lead").alias("mean_lead_days"),
    )


def _before(own: Column, other: Column) -> Column:
    """Whether a track ranks before another: more points, then the smaller id."""
    return (own["points"] > other["points"]) | ((own["points"] == other["points"]) & (own["track_id"] < other["track_id"]))


def weekly_charts(staging: DataFrame, n: int = WEEKLY_TOP) -> DataFrame:
    """Top ten of every market and week by summed scores, with each track's rank a week earlier.

    Weeks begin on Monday.  A week has many more tracks than its top ten, and a track may
    have ranked anywhere in the week before.  No week is sorted for that: each of its tracks
    is counted under the number of next week's top tracks that rank before it, and these
    counts add up to exact ranks.
    """
    week = F.date_trunc("week", "fetch_date").cast("date")
    points = F.sum(F.coalesce("popularity", F.lit(0)).cast("long")).alias("points")
    weekday = F.call_function("shiftleft", F.lit(1), F.dayofweek("fetch_date"))
    days = F.bit_count(F.bit_or(weekday)).cast("long").alias("days_charted")
    latest = F.max(F.struct("fetch_date", "track_name", "artist_name")).alias("latest")
    weekly = staging.groupBy(week.alias("week_start"), "country", "track_id").agg(points, days, latest)
    order = [F.col("points").desc(), F.col("track_id").asc()]
    top = top_n_per_group(weekly, ["week_start", "country"], order, n)

    # The week before, seen by next week's top tracks.
    wanted = top.select(F.date_sub("week_start", 7).alias("week_start"), "country", "track_id")
    earlier = wanted.join(weekly.select("week_start", "country", "track_id", "points"), ["week_start", "country", "track_id"])
    targets = earlier.groupBy("week_start", "country").agg(F.collect_list(F.struct("points", "track_id")).alias("targets"))
    own = F.struct("points", "track_id")
    ahead = F.size(F.filter("targets", lambda target: ~_before(own, target)))
    tracks = weekly.select("week_start", "country", "points", "track_id").join(targets, ["week_start", "country"])
    steps = tracks.groupBy("week_start", "country", ahead.alias("ahead")).agg(F.count("*").alias("n"))
    counted = steps.groupBy("week_start", "country").agg(F.collect_list(F.struct("ahead", "n")).alias("steps"))
    placed = targets.join(counted, ["week_start", "country"]).select("week_start", "country", "steps", "targets", F.explode("targets").alias("target"))
    place = F.size(F.filter("targets", lambda other: _before(other, F.col("target"))))
    better = F.filter("steps", lambda step: step["ahead"] <= F.col("place"))
    ranked = placed.withColumn("place", place).select(
        F.date_add("week_start", 7).alias("week_start"), "country", F.col("target.track_id").alias("track_id"),
        (F.aggregate(better, F.lit(0).cast("long"), lambda total, step: total + step["n"]) + 1).alias("prev_rank"),
    )
    return top.join(ranked, ["week_start", "country", "track_id"], "left").select(
        "week_start", "country", "rank", "track_id", "latest.track_name", "latest.artist_name", "points", "days_charted", "prev_rank"
    )


def artist_market_debuts(stats: DataFrame) -> DataFrame:
    """First chart day of each artist in each market, and the mean score of that day."""
    first = stats.groupBy("artist_name", "country").agg(F.min(F.struct("fetch_date", "avg_popularity")).alias("first"))
    return first.select("artist_name", "country", F.col("first.fetch_date").alias("debut_date"), F.col("first.avg_popularity").alias("debut_score"))


def caseless(name: str) -> str:
    """What is equal for all spellings of a name that differ in case, Unicode form or outer space."""
    folded = unicodedata.normalize("NFD", name.strip(WHITE_SPACE)).casefold()
    return unicodedata.normalize("NFD", folded)


def unify_artist_names(raw: DataFrame) -> DataFrame:
    """Map each stored spelling of an artist to the most frequent one.

    Spark has no full case folding, so Python folds the names, each distinct one once.
    """

    @F.pandas_udf("string")
    def fold(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in names:
            yield batch.map(caseless)

    spelled = raw.where(F.col("artist_name").isNotNull()).groupBy("artist_name").agg(F.count("*").alias("n_rows"))
    folded = spelled.withColumn("artist", fold("artist_name"))
    usual = folded.groupBy("artist").agg(F.min(F.struct(-F.col("n_rows"), "artist_name")).alias("best"))
    return folded.join(usual, "artist").select("artist_name", F.col("best.artist_name").alias("unified_name"), "n_rows")


def track_catalog(raw: DataFrame) -> DataFrame:
    """Newest known names, album and length of every track.

    Each attribute comes from the newest row that has it, so a newer row without a value
    never hides an older one.  Ingestion stores 'Unknown' and 0 for what a source lacked.
    """
    newest = F.struct("fetch_date", "id")

    def known(value: Column, usable: Column) -> Column:
        return F.max_by(value, F.when(usable, newest))

    names = [F.trim(F.col(c)).alias(c) for c in ("track_name", "artist_name", "album_name")]
    rows = raw.where(F.col("track_id").isNotNull()).select("track_id", "fetch_date", "id", "duration_ms", *names)
    return rows.groupBy("track_id").agg(
        *(known(F.col(c), ~F.col(c).isin("", "Unknown")).alias(c) for c in ("track_name", "artist_name", "album_name")),
        known(F.col("duration_ms"), F.col("duration_ms") != 0).alias("duration_ms"),
    )


def unify_track_releases(staging: DataFrame, work_path: str) -> DataFrame:
    """One id for all catalog ids of a song: ids whose rows share track and artist name, and chains of them.

    Names compare exactly after trimming; missing and 'Unknown' names link nothing.  ``song_id``
    is the song's smallest track id, ``n_ids`` the number of its ids.
    """
    names = ["track_name", "artist_name"]
    known = [F.col(name).isNotNull() & ~F.col(name).isin("", "Unknown") for name in names]
    named = staging.where(known[0] & known[1]).select("track_id", *names).distinct()
    first = named.groupBy(*names).agg(F.min("track_id").alias("b"))
    links = named.join(first, names).select(F.col("track_id").alias("a"), "b")
    roots = connected_components(links, work_path).withColumnRenamed("node", "track_id")
    ids = staging.select("track_id").distinct()
    songs = ids.join(roots, "track_id", "left").select("track_id", F.coalesce("root", "track_id").alias("song_id"))
    return songs.join(songs.groupBy("song_id").agg(F.count("*").alias("n_ids")), "song_id").select("track_id", "song_id", "n_ids")
