"""Models and reports on the hand-built snapshot, with hand-derived answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fixtures import AS_OF, snapshot
from hitwave.plans import models, reports


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_drops_null_ids_and_rounds_minutes_half_away(spark):
    stg = models.staging_tracks(snapshot(spark))
    rows = {r["track_id"] + r["country"] + str(r["fetch_date"]): r for r in stg.collect()}
    assert stg.count() == 10
    assert rows["t2FR2024-01-30"]["duration_min"] == Decimal("3.34")
    assert rows["t3FR2024-01-30"]["duration_min"] == Decimal("1.01")
    assert rows["t2FR2024-01-30"]["artist_name"] == "Ana"
    assert rows["t2FR2024-01-30"]["track_name"] == "Beta"


def test_top_tracks_break_ties_by_track_id(spark):
    top = models.top_tracks_mart(models.staging_tracks(snapshot(spark)))
    day = top.where(f"fetch_date = '{AS_OF}'")
    assert _rows(day, "country", "rank", "track_name", "artist_name", "popularity") == [
        ("FR", 1, "Alpha", "Ana", 90),
        ("FR", 2, "Beta", "Ana", 85),
        ("FR", 3, "Gamma", "Bo", 85),
        ("US", 1, "Alpha", "Di", 75),
        ("US", 2, "Alpha", "Ana", 70),
    ]


def test_artist_stats_merge_trimmed_names(spark):
    stats = models.artist_stats_mart(models.staging_tracks(snapshot(spark)))
    day = stats.where(f"fetch_date = '{AS_OF}'")
    assert _rows(day, "country", "artist_name", "nb_tracks_in_top50", "avg_popularity") == [
        ("FR", "Ana", 2, Decimal("87.5")),
        ("FR", "Bo", 1, Decimal("85.0")),
        ("US", "Ana", 1, Decimal("70.0")),
        ("US", "Di", 1, Decimal("75.0")),
    ]


def test_momentum_uses_previous_calendar_day_only(spark):
    mom = models.artist_momentum_mart(models.staging_tracks(snapshot(spark)), AS_OF)
    assert _rows(mom, "country", "artist_name", "pop_today", "pop_yesterday", "momentum_score") == [
        ("FR", "Ana", Decimal("87.5"), Decimal("80.0"), Decimal("7.5")),
        ("FR", "Bo", Decimal("85.0"), Decimal("88.0"), Decimal("-3.0")),
        ("US", "Ana", Decimal("70.0"), Decimal("71.0"), Decimal("-1.0")),
        ("US", "Di", Decimal("75.0"), None, Decimal("0.0")),
    ]


def test_momentum_history_matches_single_day_mart(spark):
    stg = models.staging_tracks(snapshot(spark))
    history = models.momentum_history(stg)
    for day in (dt.date(2024, 1, 28), dt.date(2024, 1, 29), AS_OF):
        one = models.artist_momentum_mart(stg, day)
        cols = ("country", "artist_name", "pop_today", "pop_yesterday", "momentum_score")
        assert _rows(history.where(f"fetch_date = '{day}'"), *cols) == _rows(one, *cols)


def test_kpis_count_raw_names(spark):
    row = reports.daily_kpis(snapshot(spark), AS_OF).first()
    assert (row.tracks, row.artists, row.countries) == (4, 5, 2)


def test_kpis_are_zero_without_table_or_rows(spark):
    assert tuple(reports.daily_kpis(None, AS_OF, spark).first()) == (0, 0, 0)
    assert tuple(reports.daily_kpis(snapshot(spark), dt.date(2020, 1, 1)).first()) == (0, 0, 0)


def test_top_artists_global_keeps_raw_names(spark):
    top = reports.top_artists(snapshot(spark), AS_OF)
    assert [(r.rank, r.artist_name, r.avg_pop, r.label) for r in top.collect()] == [
        (1, "Cy", Decimal("99.0"), "1. Cy"),
        (2, " Ana", Decimal("85.0"), "2.  Ana"),
        (3, "Bo", Decimal("85.0"), "3. Bo"),
        (4, "Ana", Decimal("80.0"), "4. Ana"),
        (5, "Di", Decimal("75.0"), "5. Di"),
    ]


def test_top_tracks_global_uses_best_score_of_market_charts(spark):
    top = reports.top_tracks_global(reports.top_tracks_of_day(snapshot(spark), AS_OF), AS_OF)
    assert [(r.track_name, r.artist_name, r.popularity) for r in top.collect()] == [
        ("Alpha", "Ana", 90),
        ("Beta", "Ana", 85),
        ("Gamma", "Bo", 85),
        ("Alpha", "Di", 75),
    ]
    assert top.first().label == "1. Alpha · Ana"


def test_market_popularity_rounds_half_up(spark):
    markets = spark.createDataFrame([("FR", "France")], "country string, country_name string")
    rows = _rows(reports.market_popularity(snapshot(spark), markets, AS_OF), "country", "avg_pop", "country_name")
    assert rows == [("FR", Decimal("89.8"), "France"), ("US", Decimal("72.5"), None)]


def test_momentum_global_averages_rounded_market_scores(spark):
    mom = models.artist_momentum_mart(models.staging_tracks(snapshot(spark)), AS_OF)
    rows = [(r.artist_name, r.momentum_score, r.direction) for r in reports.momentum_global(mom).collect()]
    assert rows == [("Ana", Decimal("3.3"), "up"), ("Di", Decimal("0.0"), "up"), ("Bo", Decimal("-3.0"), "down")]


def test_pivot_leaves_absent_markets_null(spark):
    presence = reports.artist_market_presence(snapshot(spark), AS_OF)
    pivot = {r.artist_name: r for r in reports.artist_market_pivot(presence).collect()}
    ana = pivot["Ana"]
    assert (ana.FR, ana.US, ana.BR, ana.GB, ana.JP) == (Decimal("90.0"), Decimal("70.0"), None, None, None)


def test_cell_text_rounds_halves_to_even(spark):
    rows = [(Decimal("72.5"),), (Decimal("73.5"),), (None,)]
    df = spark.createDataFrame(rows, "v decimal(4,1)")
    from hitwave.functions.numeric import whole_number_text

    assert [r[0] for r in df.select(whole_number_text("v")).collect()] == ["72", "74", ""]


def test_distribution_quartiles_interpolate(spark):
    dist = {r.country: r for r in reports.popularity_distribution(snapshot(spark), AS_OF).collect()}
    fr = dist["FR"]
    assert (fr.n, fr.min_pop, fr.q1, fr.median, fr.q3, fr.max_pop, fr.mean_pop) == (
        4, 85, 85.0, 87.5, 92.25, 99, 89.75
    )
    assert (fr.whisker_low, fr.whisker_high, fr.n_outliers) == (85, 99, 0)


def test_top_albums_group_by_title(spark):
    top = reports.top_albums(snapshot(spark), AS_OF)
    assert [(r.album_name, r.artist_name, r.avg_pop, r.nb_tracks) for r in top.collect()] == [
        ("Two", "Bo", Decimal("92.0"), 1),
        ("One", " Ana", Decimal("80.0"), 3),
    ]


def test_artist_timeline_matches_name_exactly(spark):
    tl = reports.artist_timeline(snapshot(spark), "Ana")
    assert _rows(tl, "fetch_date", "country", "avg_pop") == [
        (dt.date(2024, 1, 29), "FR", Decimal("80.0")),
        (dt.date(2024, 1, 29), "US", Decimal("71.0")),
        (dt.date(2024, 1, 30), "FR", Decimal("90.0")),
        (dt.date(2024, 1, 30), "US", Decimal("70.0")),
    ]


def test_readiness_flags(spark):
    raw = snapshot(spark)
    mom = models.artist_momentum_mart(models.staging_tracks(raw), AS_OF)
    ready = reports.report_readiness(reports.momentum_global(mom), reports.artist_timeline(raw, "Ana"))
    assert tuple(ready.first()) == (True, True)
    flat = reports.report_readiness(reports.momentum_market(mom, "XX"), reports.artist_timeline(raw, "Ed"))
    assert tuple(flat.first()) == (False, False)
