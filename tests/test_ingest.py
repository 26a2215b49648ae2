"""Ingestion of landed search responses: defaults, first sighting, ranks and scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fixtures import AS_OF, responses
from hitwave.functions.scoring import popularity_from_rank
from hitwave.plans import ingest

BODY_0 = (
    '{"tracks":{"items":[{"id":"a","name":"A","artists":[{"name":"X"},{"name":"Y"}],'
    '"album":{"name":"L"},"duration_ms":1000},null,{"id":"b"}]}}'
)
BODY_1 = (
    '{"tracks":{"items":[{"id":"a","name":"A2"},'
    '{"id":"c","name":null,"artists":[],"album":null,"duration_ms":null}]}}'
)


def test_defaults_dedup_and_rank_without_jitter(spark):
    batch = ingest.ingest(responses(spark, [BODY_0, BODY_1]), AS_OF, use_jitter=False)
    rows = [
        (r.track_id, r.track_name, r.artist_name, r.album_name, r.duration_ms, r.rank, r.popularity)
        for r in batch.orderBy("rank").collect()
    ]
    assert rows == [
        ("a", "A", "X", "L", 1000, 0, 95),
        ("b", "Unknown", "Unknown", "Unknown", 0, 1, 94),
        ("c", None, "Unknown", "Unknown", None, 2, 93),
    ]


def test_score_bounds(spark):
    df = spark.createDataFrame([(0, 3), (44, -3), (49, 3), (0, 0)], "rank int, j int")
    got = [r[0] for r in df.select(popularity_from_rank(F.col("rank"), F.col("j"))).collect()]
    assert got == [98, 50, 53, 95]


def test_jitter_is_repeatable_and_bounded(spark):
    bodies = ['{"tracks":{"items":[' + ",".join(f'{{"id":"id{i}"}}' for i in range(10)) + "]}}"] * 6
    once = ingest.ingest(responses(spark, bodies), AS_OF, seed=7)
    again = ingest.ingest(responses(spark, bodies), AS_OF, seed=7)
    assert sorted(once.collect()) == sorted(again.collect())
    assert all(50 <= r.popularity <= 98 for r in once.collect())


def test_null_ids_count_as_one_track(spark):
    body = '{"tracks":{"items":[{"id":null,"name":"x"},{"id":null,"name":"y"},{"id":"z"}]}}'
    batch = ingest.ingest(responses(spark, [body]), AS_OF, use_jitter=False)
    assert [(r.track_id, r.track_name, r.rank) for r in batch.orderBy("rank").collect()] == [
        (None, "x", 0),
        ("z", "Unknown", 1),
    ]


def test_only_latest_run_feeds_the_day(spark):
    early = responses(spark, ['{"tracks":{"items":[{"id":"old"}]}}'], run_at="2024-01-30T01:00:00")
    late = responses(spark, ['{"tracks":{"items":[{"id":"new"}]}}'], run_at="2024-01-30T05:00:00")
    late = late.withColumn("response_id", F.col("response_id") + 10)
    batch = ingest.ingest(early.unionByName(late), AS_OF)
    assert [r.track_id for r in batch.collect()] == ["new"]


def test_bad_bodies_are_classified_not_fatal(spark):
    # Made-up bodies: a truncated one, an API error, a body without items, an empty list.
    bodies = [
        '{"tracks":{"items":[{"id":"a","na',
        '{"error":{"status":429,"message":"rate limit exceeded"}}',
        '{"tracks":{"total":0}}',
        '{"tracks":{"items":[]}}',
        BODY_0,
    ]
    status = {r.response_id: (r.status, r.n_items) for r in ingest.validate_responses(responses(spark, bodies)).collect()}
    assert status == {
        1: ("invalid_json", None),
        2: ("api_error", None),
        3: ("no_items", None),
        4: ("ok", 0),
        5: ("ok", 3),
    }
    batch = ingest.ingest(responses(spark, bodies), AS_OF)
    assert sorted(r.track_id for r in batch.collect()) == ["a", "b"]


def test_escaped_and_raw_text_decode_alike(spark):
    escaped = '{"tracks":{"items":[{"id":"e","name":"Caf\\u00e9 \\uc0ac\\ub791"}]}}'
    raw = '{"tracks":{"items":[{"id":"r","name":"Café 사랑"}]}}'
    rows = ingest.search_flatten(responses(spark, [escaped, raw])).collect()
    assert {r.track_name for r in rows} == {"Café 사랑"}


def test_copies_of_a_response_count_once(spark):
    df = responses(spark, [BODY_0])
    flat = ingest.search_flatten(df.unionByName(df))
    assert flat.count() == 2
    assert ingest.validate_responses(df.unionByName(df)).count() == 1


def test_per_market_limit_and_per_query_limit(spark):
    items = ",".join(f'{{"id":"q{q}i{i}"}}' for i in range(15) for q in [0])
    bodies = ['{"tracks":{"items":[' + items.replace("q0", f"q{q}") + "]}}" for q in range(8)]
    batch = ingest.ingest(responses(spark, bodies), AS_OF)
    ranks = sorted(r.rank for r in batch.collect())
    assert ranks == list(range(50))
    assert batch.where(F.col("track_id").endswith("i10")).count() == 0


def test_summary_reports_zero_for_empty_markets(spark):
    ok = responses(spark, [BODY_0], country="FR")
    empty = responses(spark, ['{"tracks":{"items":[]}}'], country="JP").withColumn("response_id", F.lit(99).cast("long"))
    both = ok.unionByName(empty)
    rows = sorted(tuple(r) for r in ingest.summary(both, ingest.ingest(both, AS_OF), AS_OF).collect())
    assert rows[0][1:] == ("FR", 2, rows[0][3]) and rows[0][3] >= 90
    assert rows[1] == (dt.date(2024, 1, 30), "JP", 0, 0)


def test_conform_flags_first_failing_column(spark):
    long_name = "x" * 301
    df = spark.createDataFrame(
        [("t", long_name, "a", "b", "FR"), ("t" * 101, long_name, "a", "b", "FR"), ("t", "n", "a", "b", "FR")],
        "track_id string, track_name string, artist_name string, album_name string, country string",
    )
    got = [(r.valid, r.problem) for r in ingest.conform(df).collect()]
    assert got == [(False, "track_name"), (False, "track_id"), (True, None)]
