"""Comparisons of markets, weeks and spellings on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import snapshot
from hitwave.plans import comparisons, models


def rows_of(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def charts(spark, entries, artist="Ana"):
    """Snapshot rows from (track, market, score, day)."""
    return snapshot(spark, [(k, t, t, artist, "One", c, p, 1000, d) for k, (t, c, p, d) in enumerate(entries)])


def test_overlap_lists_pairs_that_share_nothing(spark):
    day = "2024-03-01"
    raw = charts(spark, [("a", "FR", 60, day), ("b", "FR", 61, day), ("a", "US", 70, day), ("c", "US", 70, day), ("d", "DE", 70, day), ("a", "DE", 70, "2024-03-02")])
    found = {(d.day, a, b): (n, o) for d, a, b, n, o in rows_of(comparisons.market_chart_overlap(models.staging_tracks(raw)))}
    assert found == {(1, "DE", "FR"): (0, 0.0), (1, "DE", "US"): (0, 0.0), (1, "FR", "US"): (1, pytest.approx(1 / 3))}


def test_first_movers_add_up(spark):
    raw = charts(spark, [
        ("a", "FR", 60, "2024-03-01"), ("a", "US", 60, "2024-03-05"), ("a", "FR", 60, "2024-03-06"),
        ("b", "FR", 60, "2024-03-09"), ("b", "US", 60, "2024-03-08"),
        ("c", "FR", 60, "2024-03-02"), ("c", "US", 60, "2024-03-02"), ("d", "DE", 60, "2024-03-02"),
    ])
    assert rows_of(comparisons.market_first_movers(models.staging_tracks(raw))) == {("FR", "US", 3, 1, 1, 1, 1.0)}


def test_weekly_charts_rank_all_tracks_of_the_week_before(spark):
    first, second, fourth = "2024-03-04", "2024-03-11", "2024-03-25"  # Mondays; one week is missing
    entries = [(f"t{k:02}", "FR", 90 - k, first) for k in range(15)]
    entries += [("t14", "FR", 50, second), ("t14", "FR", 50, "2024-03-17"), ("t12", "FR", 99, second), ("new", "FR", 99, second)]
    entries += [("t14", "FR", 60, fourth), ("tie", "FR", 60, fourth)]
    found = comparisons.weekly_charts(models.staging_tracks(charts(spark, entries))).collect()
    assert len([r for r in found if r["week_start"] == dt.date(2024, 3, 4)]) == 10
    later = {(r["week_start"].day, r["rank"]): (r["track_id"], r["points"], r["days_charted"], r["prev_rank"]) for r in found if r["week_start"].day != 4}
    assert later == {
        (11, 1): ("t14", 100, 2, 15), (11, 2): ("new", 99, 1, None), (11, 3): ("t12", 99, 1, 13),
        (25, 1): ("t14", 60, 1, None), (25, 2): ("tie", 60, 1, None),
    }


def test_spellings_of_one_artist(spark):
    """Case folding beyond lower case, and composed against decomposed accents."""
    names = ["Straße", "STRASSE", "strasse ", "Beyoncé", "Beyonce\u0301", " BEYONCÉ", "Beyonce", "ΣΊΣΥΦΟΣ", "σίσυφος", "A B", "AB", "AB", None]
    raw = snapshot(spark, [(k, None, "n", name, "One", "FR", 60, 1000, "2024-03-01") for k, name in enumerate(names)])
    found = {r["artist_name"]: (r["unified_name"], r["n_rows"]) for r in comparisons.unify_artist_names(raw).collect()}
    assert found == {
        "Straße": ("STRASSE", 1), "STRASSE": ("STRASSE", 1), "strasse ": ("STRASSE", 1),
        "Beyoncé": ("Beyonce\u0301", 1), "Beyonce\u0301": ("Beyonce\u0301", 1), " BEYONCÉ": ("Beyonce\u0301", 1), "Beyonce": ("Beyonce", 1),
        "ΣΊΣΥΦΟΣ": ("ΣΊΣΥΦΟΣ", 1), "σίσυφος": ("ΣΊΣΥΦΟΣ", 1), "A B": ("A B", 1), "AB": ("AB", 2),
    }


def test_catalog_takes_each_attribute_from_its_newest_known_row(spark):
    raw = snapshot(spark, [
        (1, "a", "Old", "Ana", "One", "FR", 60, 900, "2024-03-01"),
        (3, "a", " New ", "Unknown", None, "US", 60, 0, "2024-03-02"),
        (2, "a", "Late", "  ", "Unknown", "FR", 60, None, "2024-03-02"),
        (4, "b", "Unknown", None, None, "FR", 60, 0, "2024-03-02"),
        (5, None, "x", "x", "x", "FR", 60, 5, "2024-03-02"),
    ])
    assert rows_of(comparisons.track_catalog(raw)) == {("a", "New", "Ana", "One", 900), ("b", None, None, None, None)}


def test_releases_of_a_song_are_joined_through_any_chain(spark, scratch):
    """Neighbours share a title; missing and unknown names join nothing."""
    chain = [(i, f"c{(i * 7) % 50:02}", f"Title {i // 2 + side}", "Ana") for i in range(50) for side in (0, i % 2)]
    alone = [(0, "x1", "Unknown", "Ana"), (0, "x2", " Unknown ", "Ana"), (0, "x3", None, "Ana"), (0, "x4", None, "Ana"), (0, "x5", "title 1", "Ana")]
    rows = [(i, t, name, artist, "One", "FR", 80, 1000, "2024-01-30") for i, t, name, artist in chain + alone]
    rows.append((0, None, "Title 1", "Ana", "One", "FR", 80, 1000, "2024-01-30"))
    found = comparisons.unify_track_releases(models.staging_tracks(snapshot(spark, rows)), f"{scratch}/songs").collect()
    expected = {f"c{i:02}": ("c00", 50) for i in range(50)} | {f"x{i}": (f"x{i}", 1) for i in range(1, 6)}
    assert {r["track_id"]: (r["song_id"], r["n_ids"]) for r in found} == expected and len(found) == 55
