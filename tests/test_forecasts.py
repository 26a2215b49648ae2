"""Score forecasts: better than the last score, and blind to later days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixtures import snapshot
from hitwave.plans import forecasts, jobs, models
from hitwave.sources import tables


def _forecast(raw, as_of):
    found = forecasts.artist_score_forecast(models.artist_stats_mart(models.staging_tracks(raw)), as_of)
    return {(r["country"], r["artist_name"]): (r["last_score"], round(r["forecast"], 9)) for r in found.collect()}


def test_error_is_well_below_that_of_the_last_score(spark, data_root):
    folder = str(data_root / "sf0.1")
    raw = tables.read_raw_tracks(spark, folder)
    as_of = jobs.report_date(spark, folder)
    known = _forecast(raw, as_of)
    day = models.artist_stats_mart(models.staging_tracks(raw.where(F.col("fetch_date") == as_of))).where("avg_popularity IS NOT NULL")
    pairs = [(known[key], float(r["avg_popularity"])) for r in day.collect() if (key := (r["country"], r["artist_name"])) in known]
    assert len(pairs) >= 200
    error, naive = (sum(abs(float(f[k]) - score) for f, score in pairs) for k in (1, 0))
    assert error <= 0.9 * naive


def test_days_from_the_forecast_day_on_change_nothing(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.001"))
    as_of = dt.date(2025, 6, 28)
    assert _forecast(raw, as_of) == _forecast(raw.where(F.col("fetch_date") < as_of), as_of) != {}
    assert _forecast(raw, dt.date(2000, 1, 1)) == {}


def test_stay_chances_beat_the_mean_and_ignore_later_days(spark, data_root):
    folder = str(data_root / "sf0.1")
    staging = models.staging_tracks(tables.read_raw_tracks(spark, folder))
    as_of = jobs.report_date(spark, folder)
    start = as_of - dt.timedelta(days=7)
    found = forecasts.chart_stay_forecast(staging, as_of)
    blind = forecasts.chart_stay_forecast(staging.where(F.col("fetch_date") <= start), as_of)
    chances = {(r["country"], r["track_id"]): r["stay_chance"] for r in found.collect()}
    assert chances == {(r["country"], r["track_id"]): r["stay_chance"] for r in blind.collect()}
    assert len(chances) == staging.where(F.col("fetch_date") == start).count()
    later = {(r["country"], r["track_id"]) for r in staging.where(F.col("fetch_date") == as_of).select("country", "track_id").collect()}
    markets = {country for country, _ in later}
    judged = [(chance, float(key in later)) for key, chance in chances.items() if key[0] in markets]
    share = sum(stayed for _, stayed in judged) / len(judged)
    error, spread = (sum((guess - stayed) ** 2 for guess, stayed in pairs) for pairs in (judged, [(share, s) for _, s in judged]))
    assert len(judged) >= 200 and error <= 0.85 * spread


def test_stay_chance_without_history_is_within_bounds(spark):
    staging = models.staging_tracks(snapshot(spark))
    rows = forecasts.chart_stay_forecast(staging, dt.date(2024, 2, 6)).collect()
    assert len(rows) == 5 and all(0 <= r["stay_chance"] <= 1 for r in rows)
    assert forecasts.chart_stay_forecast(staging, dt.date(2000, 1, 1)).isEmpty()
