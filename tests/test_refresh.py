"""Refresh jobs end to end: rerun idempotence, backfill and the restartable stream ingest."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import functions as F

from fixtures import AS_OF, responses, snapshot
from hitwave.plans import jobs, refresh
from hitwave.plans.store import TrackStore
from hitwave.schemas import RAW_TRACK_FIELDS
from hitwave.sources import tables
from hitwave.streaming.responses import ResponseIngest, read_response_stream
from hitwave.streaming.topic import FileTopic

BODY_FR = '{"tracks":{"items":[{"id":"n1","name":"New","artists":[{"name":"Zed"}],"album":{"name":"Z"},"duration_ms":1}]}}'
BODY_US = '{"tracks":{"items":[{"id":"u1","name":"Up"},null,{"id":"u2","name":"Up2"}]}}'


def _landed(spark):
    fr = responses(spark, [BODY_FR], country="FR")
    us = responses(spark, [BODY_US], country="US").withColumn("response_id", F.lit(50).cast("long"))
    return fr.unionByName(us)


def _table_any(df):
    rows = [tuple(r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def _table(df):
    rows = [tuple(r) for r in df.select(*RAW_TRACK_FIELDS).collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_hourly_refresh_rerun_keeps_tables_and_republishes(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    marts = refresh.Marts(spark, f"{scratch}/marts")
    topic = FileTopic(spark, f"{scratch}/topic")
    landed = _landed(spark)
    refresh.hourly_refresh(spark, store, landed, marts, topic, f"{scratch}/run1", AS_OF)
    first = _table(store.read())
    first_top = sorted(marts.read_top_tracks().collect())
    assert len(first) == 11 - 6 + 1 + 2
    assert topic.read().count() == 3
    refresh.hourly_refresh(spark, store, landed, marts, topic, f"{scratch}/run2", AS_OF)
    assert _table(store.read()) == first
    assert sorted(marts.read_top_tracks().collect()) == first_top
    rebuilt = refresh.Marts(spark, f"{scratch}/marts_full")
    rebuilt.rebuild(store.read(), AS_OF)
    assert sorted(marts.read_top_tracks().collect()) == sorted(rebuilt.read_top_tracks().collect())
    assert _table_any(marts.read_artist_stats()) == _table_any(rebuilt.read_artist_stats())
    assert _table_any(marts.read_momentum()) == _table_any(rebuilt.read_momentum())
    assert topic.read().count() == 6
    assert spark.table("stg_tracks").count() == store.read().where("track_id IS NOT NULL").count()


def test_store_can_be_opened_again(spark, scratch):
    TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    again = TrackStore(spark, f"{scratch}/raw")
    requested = spark.createDataFrame([(AS_OF, "US")], "fetch_date date, country string")
    again.replace_batch(spark.createDataFrame([], again.read().drop("id", "fetched_at").withColumn("rank", F.lit(0)).schema), requested, f"{scratch}/w")
    assert again.read().count() == 9


def test_job_replaces_exactly_one_slice_in_place(spark, scratch):
    """A market's day follows its responses; without any it ends empty, other files stay."""
    TrackStore(spark, f"{scratch}/raw_tracks").create(snapshot(spark))
    _landed(spark).where("country = 'FR'").write.parquet(f"{scratch}/search_responses.parquet")
    before = _files(f"{scratch}/raw_tracks")
    for market, left in (("FR", ["n1"]), ("US", [])):
        rows = jobs.run_replace_day_slice(spark, scratch, AS_OF, market, store=scratch)
        replaced = rows.where((F.col("country") == market) & (F.col("fetch_date") == AS_OF))
        assert [r.track_id for r in replaced.collect()] == left
    after = _files(f"{scratch}/raw_tracks")
    others = {k for k in before if k.startswith("fetch_date") and f"fetch_date={AS_OF}" not in k}
    assert others and all(after.get(k) == before[k] for k in others)
    assert spark.sql("SHOW TABLES LIKE 'hitwave_*'").count() == 0


def test_hourly_job_works_in_place_for_a_past_date(spark, scratch):
    TrackStore(spark, f"{scratch}/raw_tracks").create(snapshot(spark))
    past = dt.date(2024, 1, 28)
    responses(spark, [BODY_US], country="US", day=past).write.parquet(f"{scratch}/search_responses.parquet")
    jobs.run_hourly_refresh(spark, scratch, as_of=past, store=scratch)
    stored = TrackStore(spark, f"{scratch}/raw_tracks").read()
    assert sorted(r.track_id for r in stored.where(F.col("fetch_date") == past).collect()) == ["u1", "u2"]
    assert stored.count() == 12
    assert FileTopic(spark, f"{scratch}/topic").read().count() == 2


def test_refused_slices_keep_their_rows(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    too_long = '{"tracks":{"items":[{"id":"x","name":"' + "n" * 301 + '"}]}}'
    landed = responses(spark, [too_long], country="FR")
    result = refresh.ingest_into_store(spark, store, landed, f"{scratch}/w", AS_OF)
    assert result.refused == [(AS_OF, "FR")]
    assert _table(store.read()) == _table(snapshot(spark))


def test_stream_ingest_resumes_and_ignores_older_runs(spark, scratch):
    landing = f"{scratch}/landing"
    late_run = responses(spark, [BODY_FR], country="FR", run_at="2024-01-30T09:00:00")
    early_run = responses(spark, ['{"tracks":{"items":[{"id":"old"}]}}'], country="FR", run_at="2024-01-30T02:00:00")
    early_run = early_run.withColumn("response_id", F.lit(70).cast("long"))

    stream_store = TrackStore(spark, f"{scratch}/stream_raw").create(snapshot(spark))
    job = ResponseIngest(spark, stream_store, f"{scratch}/stream")
    late_run.write.mode("append").parquet(landing)
    job.start(read_response_stream(spark, landing), available_now=True).awaitTermination()
    after_first = _table(stream_store.read())

    # A restart on the same checkpoint: nothing new, nothing repeated.
    restarted = ResponseIngest(spark, stream_store, f"{scratch}/stream")
    restarted.start(read_response_stream(spark, landing), available_now=True).awaitTermination()
    assert _table(stream_store.read()) == after_first

    # An older run lands after the later one: the slice keeps the later run.
    early_run.write.mode("append").parquet(landing)
    restarted.start(read_response_stream(spark, landing), available_now=True).awaitTermination()

    batch_store = TrackStore(spark, f"{scratch}/batch_raw").create(snapshot(spark))
    refresh.backfill(spark, batch_store, late_run.unionByName(early_run), f"{scratch}/bf")
    assert _table(stream_store.read()) == _table(batch_store.read())
    fr_today = stream_store.read().where((F.col("country") == "FR") & (F.col("fetch_date") == AS_OF))
    assert [r.track_id for r in fr_today.collect()] == ["n1"]


def test_backfill_only_touches_covered_slices(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    landed = responses(spark, [BODY_US], country="US", day=dt.date(2024, 1, 29))
    refresh.backfill(spark, store, landed, f"{scratch}/bf")
    rows = store.read()
    assert rows.where((F.col("country") == "US") & (F.col("fetch_date") == dt.date(2024, 1, 29))).count() == 2
    assert rows.where(F.col("fetch_date") != dt.date(2024, 1, 29)).count() == 7
    assert rows.where((F.col("country") == "FR") & (F.col("fetch_date") == dt.date(2024, 1, 29))).count() == 2


def _files(folder):
    import os

    out = {}
    for root, _dirs, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                out[os.path.relpath(path, folder)] = os.path.getmtime(path)
    return out


def test_one_day_refresh_leaves_other_dates_files_alone(spark, scratch):
    raw = snapshot(spark)
    marts = refresh.Marts(spark, f"{scratch}/marts")
    staging = marts.publish_staging(raw)
    marts.build_top_tracks(staging)
    marts.build_artist_stats(staging)
    before = _files(marts.top_tracks.path)
    changed = raw.where(F.col("fetch_date") != AS_OF).unionByName(
        raw.where(F.col("fetch_date") == AS_OF).withColumn("popularity", F.lit(60))
    )
    marts.refresh_days(changed, [AS_OF], f"{scratch}/refresh")
    after = _files(marts.top_tracks.path)
    others = {k: v for k, v in before.items() if f"fetch_date={AS_OF}" not in k}
    assert others and all(after.get(k) == v for k, v in others.items())
    assert any(f"fetch_date={AS_OF}" in k and k not in before for k in after)
    day = marts.read_top_tracks().where(F.col("fetch_date") == AS_OF).collect()
    assert {r.popularity for r in day} == {60}


def test_hourly_refresh_with_new_run_matches_full_rebuild(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    marts = refresh.Marts(spark, f"{scratch}/marts")
    topic = FileTopic(spark, f"{scratch}/topic")
    refresh.hourly_refresh(spark, store, _landed(spark), marts, topic, f"{scratch}/run1", AS_OF)
    later = responses(
        spark,
        ['{"tracks":{"items":[{"id":"z1","name":"Zeta","artists":[{"name":"Ana"}]},{"id":"t1","name":"Alpha"}]}}'],
        country="FR",
        run_at="2024-01-30T09:00:00",
    ).withColumn("response_id", F.lit(90).cast("long"))
    refresh.hourly_refresh(spark, store, _landed(spark).unionByName(later), marts, topic, f"{scratch}/run2", AS_OF)
    full = refresh.Marts(spark, f"{scratch}/marts_full")
    full.rebuild(store.read(), AS_OF)
    assert _table_any(marts.read_top_tracks()) == _table_any(full.read_top_tracks())
    assert _table_any(marts.read_artist_stats()) == _table_any(full.read_artist_stats())
    assert _table_any(marts.read_momentum()) == _table_any(full.read_momentum())
    fr = marts.read_top_tracks().where((F.col("country") == "FR") & (F.col("fetch_date") == AS_OF))
    assert sorted(r.track_name for r in fr.collect()) == ["Alpha", "Zeta"]


def test_marts_follow_days_written_by_other_jobs(spark, data_root, scratch):
    """Refresh, backfill of all landed days, refresh again: the marts equal a full build."""
    folder = str(data_root / "sf0.001")
    store = TrackStore(spark, f"{scratch}/tracks").create(tables.read_raw_tracks(spark, folder))
    marts, topic = refresh.Marts(spark, f"{scratch}/marts"), FileTopic(spark, f"{scratch}/topic")
    responses = tables.read_search_responses(spark, folder)
    truncated = responses.limit(1).withColumns({"response_id": F.lit(-1).cast("long"), "body": F.lit("{")})  # made up
    responses = responses.unionByName(truncated)
    as_of = responses.agg(F.max("fetch_date")).first()[0]
    refresh.hourly_refresh(spark, store, responses, marts, topic, f"{scratch}/run1", as_of)
    refresh.backfill(spark, store, responses, f"{scratch}/fill", seed=5, quarantine_path=f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad").count()
    refresh.backfill(spark, store, responses, f"{scratch}/again", seed=5, quarantine_path=f"{scratch}/bad")
    assert spark.read.parquet(f"{scratch}/bad").count() == bad
    refresh.hourly_refresh(spark, store, responses, marts, topic, f"{scratch}/run2", as_of, seed=5)
    full = refresh.Marts(spark, f"{scratch}/full", "full_staging")
    full.rebuild(store.read(), as_of)
    for read in ("read_top_tracks", "read_artist_stats", "read_momentum"):
        kept, built = getattr(marts, read)(), getattr(full, read)()
        assert kept.exceptAll(built).isEmpty() and built.exceptAll(kept).isEmpty(), read


def test_refresh_reports_what_happened_to_each_market(spark, scratch):
    """Markets with usable, refused, unusable and no responses; the report is kept with the snapshot."""
    TrackStore(spark, f"{scratch}/raw_tracks").create(snapshot(spark))
    too_long = '{"tracks":{"items":[{"id":"ok"},{"id":"x","name":"' + "n" * 301 + '"}]}}'
    landed = [("US", "{"), ("DE", BODY_US), ("DE", '{"error":{}}'), ("IT", too_long)]
    parts = [responses(spark, [body], country=c).withColumn("response_id", F.lit(i).cast("long")) for i, (c, body) in enumerate(landed)]
    reduce(lambda a, b: a.unionByName(b), parts).write.parquet(f"{scratch}/search_responses.parquet")
    report = jobs.run_refresh_market_report(spark, scratch, store=scratch)
    expected = [
        ("DE", "replaced", None, 1, 0, 2, 2), ("FR", "kept", None, 0, 4, 4, 4),
        ("IT", "refused", "track_name", 0, 0, 0, 0), ("US", "emptied", None, 1, 2, 0, 0),
    ]
    assert sorted(map(tuple, report.collect())) == expected
    kept = spark.read.parquet(f"{scratch}/refresh_reports")
    assert sorted(map(tuple, kept.where(F.col("fetch_date") == AS_OF).select(*report.columns).collect())) == expected


def test_marts_refreshed_during_another_write_catch_up(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))
    marts = refresh.Marts(spark, f"{scratch}/marts")
    marts.refresh(store, AS_OF, f"{scratch}/m1")
    day = dt.date(2024, 1, 29)

    class Interrupted(TrackStore):
        def _overwrite(self, staged, requested):
            marts.refresh(store, AS_OF, f"{scratch}/m2")
            super()._overwrite(staged, requested)

    landed = responses(spark, [BODY_US], country="US", day=day)
    refresh.ingest_into_store(spark, Interrupted(spark, f"{scratch}/raw"), landed, f"{scratch}/w", day)
    marts.refresh(store, AS_OF, f"{scratch}/m3")
    top = marts.read_top_tracks().where((F.col("country") == "US") & (F.col("fetch_date") == day))
    assert sorted(r.track_name for r in top.collect()) == ["Up", "Up2"]
