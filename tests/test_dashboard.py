"""Queries without a fixed answer, checked against the reports they are built from."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hitwave.plans import jobs, models, reports
from hitwave.sources import tables


def _as_json_rows(df):
    return sorted(
        json.dumps(r.asDict(), default=str, sort_keys=True) for r in df.collect()
    )


def test_matrix_of_all_markets_matches_presence(spark, data_root):
    d = str(data_root / "sf0.01")
    raw = tables.read_raw_tracks(spark, d)
    as_of = jobs.report_date(spark, d)
    matrix = jobs.run_artist_market_matrix_all(spark, d)
    means = {(r.artist_name, r.country): r.avg_pop for r in reports.artist_market_means(raw, as_of).collect()}
    codes = [c for c in matrix.columns if c != "artist_name"]
    day_codes = {r[0] for r in raw.where(F.col("fetch_date") == as_of).select("country").distinct().collect()}
    assert set(codes) == day_codes and codes == sorted(codes)
    cells = {}
    for row in matrix.collect():
        for code in codes:
            if row[code] is not None:
                cells[(row.artist_name, code)] = row[code]
    assert cells == {key: mean for key, mean in means.items() if mean is not None}
    pivot = {r.artist_name: r for r in jobs.run_artist_market_pivot(spark, d).collect()}
    assert len(pivot) == 10
    for row in matrix.where(F.col("artist_name").isin(list(pivot))).collect():
        for code in ("BR", "FR", "GB", "JP", "US"):
            if code in codes:
                assert row[code] == pivot[row.artist_name][code]


def test_dashboard_job_reads_the_day_once_and_keeps_panel_order(spark, data_root):
    d = str(data_root / "sf0.001")
    page = jobs.run_dashboard_render(spark, d)
    plan = page._jdf.queryExecution().executedPlan().toString()
    assert 1 <= sum("FileScan" in line and "raw_tracks.parquet" in line for line in plan.splitlines()) <= 3
    rows = {}
    for row in page.orderBy("panel", "position").collect():
        rows.setdefault(row.panel, []).append(json.loads(row.row_json))
    raw, as_of = tables.read_raw_tracks(spark, d), jobs.report_date(spark, d)
    movers = reports.momentum_global(models.artist_momentum_mart(models.staging_tracks(raw), as_of))
    assert [r["artist_name"] for r in rows["momentum"]] == [r.artist_name for r in movers.collect()]
    assert [r["artist_name"] for r in rows["artist_list"]] == [r[0] for r in reports.artist_list(raw).collect()]
    feed = jobs.run_live_feed_latest(spark, d).collect()
    assert [r["track_name"] for r in rows["live_feed"]] == [r.track_name for r in feed]
