"""Reports over several days and markets, with every expected row worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fixtures import responses, snapshot
from hitwave.plans import ingest, models, quality, reports

# Made up for the tests.  France has no chart on 3 March; track c has neither artist nor
# album; a and d tie on 5 March; one row has no track id.
ROWS = [
    (1, "a", "Air", "Ana", "One", "FR", 60, 1000, "2024-03-01"),
    (2, "b", "Bay", "Bo", "Two", "FR", 70, 1000, "2024-03-01"),
    (3, "a", "Air", "Ana", "One", "FR", 65, 1000, "2024-03-02"),
    (4, "b", "Bay", "Bo", "Two", "FR", 70, 1000, "2024-03-02"),
    (5, "c", "Cap", None, None, "FR", 80, 1000, "2024-03-02"),
    (6, "a", "Air", "Ana", "One", "FR", 66, 1000, "2024-03-04"),
    (7, "c", "Cap", None, None, "FR", 80, 1000, "2024-03-04"),
    (8, "a", "Air", "Ana", "One", "FR", 67, 1000, "2024-03-05"),
    (9, "c", "Cap", None, None, "FR", 80, 1000, "2024-03-05"),
    (10, "d", "Day", "Ana", "One", "FR", 67, 1000, "2024-03-05"),
    (11, "a", "Air", "Ana", "One", "FR", 68, 1000, "2024-03-06"),
    (12, "a", "Air", "Ana", "One", "US", 50, 1000, "2024-03-05"),
    (13, None, "Bay", "Bo", "Two", "US", 99, 1000, "2024-03-05"),
]


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


AS_OF = day(5)


def _sorted(rows):
    return sorted(rows, key=lambda row: [(v is None, str(v)) for v in row])


def _check(df, expected):
    assert _sorted(tuple(r) for r in df.collect()) == _sorted(expected)


@pytest.fixture(scope="module")
def raw(spark):
    return snapshot(spark, ROWS).cache()


@pytest.fixture(scope="module")
def staging(raw):
    return models.staging_tracks(raw)


def test_track_lifecycle(staging):
    _check(models.track_lifecycle(staging), [
        ("a", "FR", day(1), day(6), 5, 68, 5, 1),
        ("b", "FR", day(1), day(2), 2, 70, 2, 1),
        ("c", "FR", day(2), day(5), 3, 80, 3, 1),
        ("d", "FR", day(5), day(5), 1, 67, 1, 3),
        ("a", "US", day(5), day(5), 1, 50, 1, 1),
    ])


def test_new_entries_need_a_chart_on_the_day_before(staging):
    _check(models.chart_new_entries(staging), [
        (day(2), "FR", "c", "Cap", None, 80),
        (day(5), "FR", "d", "Day", "Ana", 67),
    ])


def test_rising_streaks_end_at_a_gap(staging):
    _check(models.artist_rising_streaks(models.momentum_history(staging)), [("FR", "Ana", 2, day(6))])


def test_momentum_leaders_per_market(staging):
    leaders = reports.momentum_leaders_per_market(models.artist_momentum_mart(staging, AS_OF))
    _check(leaders, [
        ("FR", 1, "Ana", Decimal("1.0"), "up"),
        ("FR", 2, None, Decimal("0.0"), "up"),
        ("US", 1, "Ana", Decimal("0.0"), "up"),
    ])


def test_artist_concentration(raw):
    _check(reports.artist_concentration_daily(raw, 1), [
        (day(1), "FR", 2, 1, 1 / 2),
        (day(2), "FR", 3, 1, 1 / 3),
        (day(4), "FR", 2, 1, 1 / 2),
        (day(5), "FR", 3, 2, 2 / 3),
        (day(6), "FR", 1, 1, 1.0),
        (day(5), "US", 2, 1, 1 / 2),
    ])


def test_artist_market_spread(raw):
    _check(reports.artist_market_spread(raw).where(F.col("fetch_date") == AS_OF), [
        ("Ana", AS_OF, 2, 3, Decimal("61.3")),
        ("Bo", AS_OF, 1, 1, Decimal("99.0")),
        (None, AS_OF, 1, 1, Decimal("80.0")),
    ])


def test_album_lifecycle(raw):
    _check(reports.album_lifecycle(raw), [
        ("One", "FR", day(1), day(6), 5, 2, 68),
        ("Two", "FR", day(1), day(2), 2, 1, 70),
        (None, "FR", day(2), day(5), 3, 1, 80),
        ("One", "US", day(5), day(5), 1, 1, 50),
        ("Two", "US", day(5), day(5), 1, 0, 99),
    ])


def test_top_artists_per_market(raw):
    _check(reports.top_artists_per_market(raw, AS_OF), [
        ("FR", 1, None, Decimal("80.0")),
        ("FR", 2, "Ana", Decimal("67.0")),
        ("US", 1, "Bo", Decimal("99.0")),
        ("US", 2, "Ana", Decimal("50.0")),
    ])


def test_top_albums_per_market(raw):
    _check(reports.top_albums_per_market(raw, AS_OF), [
        ("FR", 1, None, None, Decimal("80.0"), 1),
        ("FR", 2, "One", "Ana", Decimal("67.0"), 2),
        ("US", 1, "Two", "Bo", Decimal("99.0"), 0),
        ("US", 2, "One", "Ana", Decimal("50.0"), 1),
    ])


def test_market_popularity_daily(spark, raw):
    markets = spark.createDataFrame([("FR", "France")], "country string, country_name string")
    _check(reports.market_popularity_daily(raw, markets), [
        (day(1), "FR", "France", 2, Decimal("65.0")),
        (day(2), "FR", "France", 3, Decimal("71.7")),
        (day(4), "FR", "France", 2, Decimal("73.0")),
        (day(5), "FR", "France", 3, Decimal("71.3")),
        (day(6), "FR", "France", 1, Decimal("68.0")),
        (day(5), "US", None, 2, Decimal("74.5")),
    ])


def test_artist_timelines_and_list(raw):
    _check(reports.artist_timelines(raw), [
        *[("Ana", day(n), "FR", Decimal(pop)) for n, pop in [(1, "60.0"), (2, "65.0"), (4, "66.0"), (5, "67.0"), (6, "68.0")]],
        ("Ana", day(5), "US", Decimal("50.0")),
        ("Bo", day(1), "FR", Decimal("70.0")),
        ("Bo", day(2), "FR", Decimal("70.0")),
        ("Bo", day(5), "US", Decimal("99.0")),
        *[(None, day(n), "FR", Decimal("80.0")) for n in (2, 4, 5)],
    ])
    assert [r[0] for r in reports.artist_list(raw).collect()] == ["Ana", "Bo", None]


def test_latest_response_batch_keeps_the_last_run_and_one_copy(spark):
    early = responses(spark, ["{}", "{}"], run_at="2024-01-30T01:00:00")
    late = responses(spark, ["{}"], run_at="2024-01-30T05:00:00").withColumn("response_id", F.lit(9).cast("long"))
    other = responses(spark, ["{}"], country="US").withColumn("response_id", F.lit(10).cast("long"))
    landed = early.unionByName(late).unionByName(late).unionByName(other)
    batch = ingest.latest_response_batch(landed).select("response_id", "country", "query_idx")
    _check(batch, [(9, "FR", 0), (10, "US", 0)])


def test_key_violations_and_quality_profile(spark):
    rows = [
        (1, "a", "Air ", "Ana", "One", "FR", 60, 1000, "2024-03-01"),
        (2, "a", "Air", "Unknown", "One", "FR", None, 1000, "2024-03-01"),
        (3, None, "Bay", " Bo", "Two", "FR", 70, 1000, "2024-03-01"),
        (4, None, "Bay", None, "Two", "FR", 70, 1000, "2024-03-01"),
        (5, "a", "Air", "Ana", "One", "US", 60, 1000, "2024-03-01"),
    ]
    raw = snapshot(spark, rows)
    _check(quality.key_violations(raw), [("a", "FR", day(1), 2)])
    _check(quality.quality_profile(raw), [(day(1), "FR", 4, 2, 1, 2, 1), (day(1), "US", 1, 0, 0, 0, 0)])
