"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hitwave.plans import reports
from hitwave.sources import tables


def _within(approx: int, exact: int) -> bool:
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_kpis_approx_within_five_percent(spark, data_root, folder):
    raw = tables.read_raw_tracks(spark, str(data_root / folder))
    as_of = raw.agg(F.max("fetch_date")).first()[0]
    exact = reports.daily_kpis(raw, as_of).first()
    approx = reports.daily_kpis_approx(raw, as_of).first()
    assert all(_within(a, e) for a, e in zip(approx, exact))


def test_kpis_approx_large_counts(spark):
    df = spark.range(200_000).select(
        F.lit("2025-06-30").cast("date").alias("fetch_date"),
        F.concat(F.lit("n"), (F.col("id") % 150_000).cast("string")).alias("track_name"),
        F.concat(F.lit("a"), (F.col("id") % 5_000).cast("string")).alias("artist_name"),
        (F.col("id") % 40).cast("string").alias("country"),
    )
    approx = reports.daily_kpis_approx(df, __import__("datetime").date(2025, 6, 30)).first()
    assert _within(approx.tracks, 150_000) and _within(approx.artists, 5_000) and approx.countries == 40


def test_distinct_tracks_approx(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    exact = raw.groupBy("fetch_date", "country").agg(F.countDistinct("track_id").alias("e"))
    both = exact.join(reports.distinct_tracks_daily_approx(raw), ["fetch_date", "country"], "full")
    assert all(_within(r.n_tracks, r.e) for r in both.collect())


def test_quartiles_approx_within_rank_error(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    approx = {(r.fetch_date, r.country): r for r in reports.popularity_distribution_approx(raw).collect()}
    values = (
        raw.where(F.col("popularity").isNotNull())
        .groupBy("fetch_date", "country")
        .agg(F.sort_array(F.collect_list("popularity")).alias("v"))
        .collect()
    )
    import math

    for row in values:
        v = row.v
        n = len(v)
        got = approx[(row.fetch_date, row.country)]
        assert got.n == n and got.min_pop == v[0] and got.max_pop == v[-1]
        slack = max(1, math.floor(0.01 * n))
        for p, q in ((0.25, got.q1), (0.5, got.median), (0.75, got.q3)):
            target = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert any(abs(r - target) <= slack for r in ranks)
