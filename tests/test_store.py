"""Writes to the snapshot store: slice replacement and insert-if-absent."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fixtures import AS_OF, snapshot
from hitwave.plans.store import TrackStore

BATCH_SCHEMA = (
    "fetch_date date, country string, rank int, track_id string, track_name string, "
    "artist_name string, album_name string, duration_ms int, popularity int"
)


def _batch(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA)


def _store(spark, scratch):
    return TrackStore(spark, f"{scratch}/raw").create(snapshot(spark))


def _requested(spark, country="FR"):
    return spark.createDataFrame([(AS_OF, country)], "fetch_date date, country string")


def test_replace_slice_is_idempotent(spark, scratch):
    store = _store(spark, scratch)
    batch = _batch(spark, [(AS_OF, "FR", 0, "t9", "New", "Zed", "Z", 1, 95)])
    store.replace_batch(batch, _requested(spark), f"{scratch}/w1")
    assert store.read().count() == 8
    store.replace_batch(batch, _requested(spark), f"{scratch}/w2")
    rows = store.read()
    assert rows.count() == 8
    assert rows.where((F.col("country") == "FR") & (F.col("fetch_date") == AS_OF)).count() == 1
    assert rows.where(F.col("country") == "US").count() == 5
    assert rows.select("id").distinct().count() == 8
    assert store.next_id() > rows.agg(F.max("id")).first()[0]


def test_empty_batch_clears_only_its_slice(spark, scratch):
    store = _store(spark, scratch)
    store.replace_batch(_batch(spark, []), _requested(spark), f"{scratch}/w")
    rows = store.read()
    assert rows.count() == 7
    assert rows.where(F.col("fetch_date") == AS_OF).select("country").distinct().collect()[0][0] == "US"


def test_clearing_every_slice_of_a_day_empties_the_day(spark, scratch):
    store = _store(spark, scratch)
    requested = spark.createDataFrame([(AS_OF, "FR"), (AS_OF, "US")], "fetch_date date, country string")
    store.replace_batch(_batch(spark, []), requested, f"{scratch}/w")
    assert store.read().where(F.col("fetch_date") == AS_OF).count() == 0
    assert store.read().count() == 5


def test_partitions_of_whole_days_keep_other_markets(spark, scratch):
    store = TrackStore(spark, f"{scratch}/raw", partition_by=["fetch_date"]).create(snapshot(spark))
    store.replace_batch(_batch(spark, []), _requested(spark), f"{scratch}/w")
    assert sorted(r.id for r in store.read().collect()) == [5, 6, 7, 8, 9, 10, 11]


def test_a_write_stopped_before_its_data_repeats_no_id(spark, scratch, monkeypatch):
    store = _store(spark, scratch)
    batch = _batch(spark, [(AS_OF, "FR", 0, "t9", "New", "Zed", "Z", 1, 95)])

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_overwrite", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            store.replace_batch(batch, _requested(spark), f"{scratch}/w1")
    stopped = {r.id for r in spark.read.parquet(f"{scratch}/w1").collect()}
    store.replace_batch(batch, _requested(spark), f"{scratch}/w2")
    new = store.read().where("track_id = 't9'").collect()
    assert len(new) == 1 and new[0].id > max(stopped)


def test_insert_if_absent_keeps_stored_rows(spark, scratch):
    store = _store(spark, scratch)
    store.insert_if_absent(_batch(spark, [(AS_OF, "FR", 0, "t1", "Alpha", "Ana", "One", 1, 55)]), f"{scratch}/i")
    rows = store.read()
    assert rows.count() == 11
    kept = rows.where((F.col("track_id") == "t1") & (F.col("country") == "FR") & (F.col("fetch_date") == AS_OF))
    assert [r.popularity for r in kept.collect()] == [90]


def test_insert_if_absent_always_adds_null_ids(spark, scratch):
    store = _store(spark, scratch)
    nulls = _batch(
        spark,
        [(AS_OF, "FR", 0, None, "x", "y", "z", 1, 60), (AS_OF, "FR", 1, None, "x", "y", "z", 1, 61)],
    )
    store.insert_if_absent(nulls, f"{scratch}/i1")
    assert store.read().count() == 13
    store.insert_if_absent(nulls, f"{scratch}/i2")
    assert store.read().count() == 15


def test_insert_if_absent_first_batch_row_wins(spark, scratch):
    store = _store(spark, scratch)
    batch = _batch(
        spark,
        [(AS_OF, "GB", 3, "t7", "late", "a", "b", 1, 60), (AS_OF, "GB", 1, "t7", "early", "a", "b", 1, 70)],
    )
    store.insert_if_absent(batch, f"{scratch}/i")
    added = store.read().where(F.col("track_id") == "t7").collect()
    assert [(r.track_name, r.popularity) for r in added] == [("early", 70)]


def test_replacing_a_slice_leaves_other_markets_files_alone(spark, scratch):
    import os

    store = _store(spark, scratch)
    us_folder = f"{scratch}/raw/fetch_date={AS_OF}/country=US"
    us_before = sorted(os.listdir(us_folder))
    batch = _batch(spark, [(AS_OF, "FR", 0, "t9", "New", "Zed", "Z", 1, 95)])
    store.replace_batch(batch, _requested(spark), f"{scratch}/w1")
    assert store.read().count() == 8
    assert sorted(os.listdir(us_folder)) == us_before
    store.replace_batch(_batch(spark, []), _requested(spark), f"{scratch}/w2")
    assert store.read().count() == 7
    assert not os.path.exists(f"{scratch}/raw/fetch_date={AS_OF}/country=FR") or not any(
        n.endswith(".parquet") for n in os.listdir(f"{scratch}/raw/fetch_date={AS_OF}/country=FR")
    )
