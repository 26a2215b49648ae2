"""Physical plans: filters reach the scan, no Python runs per row, top-n is limited early."""

from __future__ import annotations

import datetime as dt

from hitwave.plans import ingest, models, reports
from hitwave.plans.store import TrackStore
from hitwave.sources import tables

AS_OF = dt.date(2025, 6, 30)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _assert_no_python(plan: str) -> None:
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_date_filter_reaches_parquet_scan(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    plan = _plan(reports.top_artists(raw, AS_OF, "US"))
    assert "EqualTo(fetch_date,2025-06-30)" in plan
    assert "EqualTo(country,US)" in plan
    assert "ReadSchema: struct<artist_name:string,country:string,popularity:int,fetch_date:date>" in plan


def test_store_reads_prune_partitions(spark, data_root, scratch):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.001"))
    store = TrackStore(spark, f"{scratch}/raw").create(raw)
    plan = _plan(reports.daily_kpis(store.read(), AS_OF))
    assert "PartitionFilters: [isnotnull(fetch_date" in plan


def test_no_python_in_any_plan(spark, data_root):
    d = str(data_root / "sf0.001")
    raw = tables.read_raw_tracks(spark, d)
    responses = tables.read_search_responses(spark, d)
    stg = models.staging_tracks(raw)
    for df in (
        ingest.ingest(responses, AS_OF),
        models.top_tracks_mart(stg),
        models.momentum_history(stg),
        reports.popularity_distribution_daily(raw),
        reports.artist_market_presence(raw, AS_OF),
    ):
        _assert_no_python(_plan(df))


def test_top_n_per_group_limits_before_the_shuffle(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    plan = models.top_tracks_mart(models.staging_tracks(raw))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_global_top_n_uses_take_ordered(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    plan = reports.top_albums(raw, AS_OF)._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_each_landed_body_is_parsed_once_after_the_latest_run_join(spark, data_root):
    responses = tables.read_search_responses(spark, str(data_root / "sf0.01"))
    plan = _plan(ingest.ingest(responses, AS_OF))
    assert plan.count("from_json(StructField(tracks") == 1
    # The parse sits above the semi-join that keeps only the latest runs.
    assert plan.index("from_json(StructField(tracks") < plan.index("LeftSemi")


def test_momentum_history_scans_the_snapshot_once(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    plan = _plan(models.momentum_history(models.staging_tracks(raw)))
    assert plan.count("FileScan parquet") == 1
