"""Properties: results do not depend on partitioning; ranks are consecutive; codecs round-trip."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitwave.functions.messages import encode_message
from hitwave.functions.numeric import mean_1dp
from hitwave.plans import models, reports
from hitwave.sources import tables
from hitwave.streaming import feed as live

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=12)


def test_results_do_not_depend_on_partitioning(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.001"))
    as_of = raw.agg(F.max("fetch_date")).first()[0]
    def rows(df):
        return sorted(df.collect(), key=lambda r: tuple((v is None, str(v)) for v in r))

    outputs = []
    for n in (1, 7):
        shuffled = raw.repartition(n)
        stg = models.staging_tracks(shuffled)
        outputs.append(
            (
                rows(models.top_tracks_mart(stg)),
                rows(models.artist_stats_mart(stg)),
                rows(reports.top_albums_per_market(shuffled, as_of)),
                rows(reports.popularity_distribution_daily(shuffled)),
            )
        )
    assert outputs[0] == outputs[1]


def test_top_track_ranks_are_consecutive(spark, data_root):
    raw = tables.read_raw_tracks(spark, str(data_root / "sf0.01"))
    top = models.top_tracks_mart(models.staging_tracks(raw))
    bad = (
        top.groupBy("fetch_date", "country")
        .agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"))
        .where((F.col("m") != F.col("n")) | (F.col("lo") != 1) | (F.col("m") > 10))
    )
    assert bad.count() == 0


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, st.one_of(st.none(), TEXT), st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))), min_size=1, max_size=8))
def test_message_codec_round_trips(spark, rows):
    df = spark.createDataFrame(
        [(i, a, b, a, "FR", p) for i, (a, b, p) in enumerate(rows)],
        "offset long, track_id string, track_name string, artist_name string, country string, popularity int",
    )
    encoded = df.select(
        F.lit(0).alias("partition"),
        "offset",
        F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        encode_message(F.col("track_id"), F.col("track_name"), F.col("artist_name"), F.col("country"), F.col("popularity")).alias("value"),
    )
    for r in encoded.collect():
        assert set(json.loads(r.value)) == {"track_id", "track_name", "artist_name", "country", "popularity"}
    decoded = live.decode_track_messages(encoded).orderBy("offset").collect()
    assert all(r.valid for r in decoded)
    assert [(r.track_id, r.track_name, r.popularity) for r in decoded] == [(a, b, p) for a, b, p in rows]


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 999)), min_size=1, max_size=30))
def test_rounded_mean_is_exact(spark, values):
    """Any mean of values that fits decimal(4,1) rounds exactly, halves away from zero."""
    from decimal import ROUND_HALF_UP, Decimal

    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = df.agg(mean_1dp("v")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
    else:
        expected = (Decimal(sum(present)) / Decimal(len(present))).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert got == expected
