"""Tables stored as one file, a flat folder or a partitioned folder give the same streams."""

from __future__ import annotations

import glob
import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hitwave.plans import jobs
from hitwave.sources import tables


def _rows(df):
    columns = [c for c in df.columns if c not in ("received_at",)]
    return sorted(map(str, df.select(*columns).collect()))


@pytest.fixture(params=["file", "folder", "by_date"])
def stored(request, spark, data_root, scratch):
    """A copy of the smallest tables whose streamed tables have one of the three layouts."""
    source = data_root / "sf0.001"
    for name in ("raw_tracks", "markets"):
        shutil.copyfile(source / f"{name}.parquet", Path(scratch) / f"{name}.parquet")
    for name, day in (("search_responses", F.col("fetch_date")), ("track_messages", F.to_date("timestamp"))):
        target = f"{scratch}/{name}.parquet"
        table = spark.read.parquet(str(source / f"{name}.parquet"))
        if request.param == "file":
            shutil.copyfile(source / f"{name}.parquet", target)
        elif request.param == "folder":
            table.repartition(3).write.parquet(target)
            assert len(glob.glob(f"{target}/part-*")) > 1
        else:
            table.withColumn("fetch_date", day).write.partitionBy("fetch_date").parquet(target)
    return scratch


def test_feed_and_rejects_cover_every_message(spark, stored):
    decoded = jobs.run_decode_track_messages(spark, stored)
    distinct = decoded.dropDuplicates(["partition", "offset"]).groupBy("valid").count().collect()
    expected = {r["valid"]: r["count"] for r in distinct}
    assert jobs.run_consume_live_feed(spark, stored).count() == expected[True]
    assert jobs.run_live_feed_rejects(spark, stored).count() == expected.get(False, 0)


def test_streamed_responses_give_the_backfilled_snapshot(spark, stored):
    streamed = jobs.run_incremental_response_ingest(spark, stored)
    assert _rows(streamed) == _rows(jobs.run_backfill_raw_tracks(spark, stored))


def test_a_missing_table_is_an_error_for_a_stream(spark, scratch):
    with pytest.raises(AnalysisException):
        tables.stream_track_messages(spark, scratch)


def test_reports_on_a_missing_snapshot_have_columns_and_no_rows(spark, scratch):
    for job in (jobs.run_top_artists_global, jobs.run_momentum_global, jobs.run_top_albums_market, jobs.run_build_artist_momentum_mart):
        df = job(spark, scratch)
        assert df.columns and df.count() == 0
    assert jobs.run_report_readiness(spark, scratch).count() >= 0
    assert jobs.run_market_popularity(spark, scratch).count() == 0
    assert jobs.run_live_feed_latest(spark, scratch).count() == 0
    assert jobs.run_dashboard_render(spark, scratch).columns == ["panel", "position", "row_json"]


def test_matrix_of_all_markets_has_every_named_artist(spark, data_root):
    folder = str(data_root / "sf0.001")
    as_of = jobs.report_date(spark, folder)
    day = tables.read_raw_tracks(spark, folder).where((F.col("fetch_date") == as_of) & F.col("artist_name").isNotNull())
    assert jobs.run_artist_market_matrix_all(spark, folder).count() == day.select("artist_name").distinct().count()
