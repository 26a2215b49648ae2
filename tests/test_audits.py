"""Audits and the current chart on made-up responses, snapshot rows and messages."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
from pathlib import Path

import pytest
from fixtures import SNAPSHOT_ROWS, responses, snapshot
from hitwave import schemas
from hitwave.plans import audits
from hitwave.streaming.chart import CurrentChart, newest_messages, on_chart
from hitwave.streaming.runs import PublishRuns


def body(*items) -> str:
    return json.dumps({"tracks": {"items": list(items)}})


def item(track, *artists):
    return {"id": track, "name": track, "artists": [{"name": a} for a in artists]}


def message(number: int, day: int, second: int, track, country, score, partition=0, name="n"):
    value = {"track_id": track, "track_name": name, "artist_name": "Ana", "country": country, "popularity": score}
    return partition, number, dt.datetime(2024, 3, day, 12, 0, second), json.dumps(value)


@pytest.fixture
def unmerged(spark):
    """Small shuffle partitions stay apart, as large ones would."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_collaborations_of_a_crowded_item_and_repeated_responses(spark):
    crowd = [f"x{k:03}" for k in range(120)]
    bodies = [body(item("t1", "B", "A", "A"), item("t1", "A", "B"), None, item(None, "A", "B")), body(item("t2", "A", "B", "C"), item("t3", *crowd)), "{broken"]
    landed = responses(spark, bodies).unionByName(responses(spark, bodies)).unionByName(responses(spark, bodies[:1], country="US"))
    found = {(r[0], r[1]): (r[2], r[3]) for r in audits.artist_collaborations(landed).collect()}
    assert {k: v for k, v in found.items() if not k[0].startswith("x")} == {("A", "B"): (2, 2), ("A", "C"): (1, 1), ("B", "C"): (1, 1)}
    assert {k for k in found if k[0].startswith("x")} == set(itertools.combinations(crowd, 2))


def test_query_yield_counts_hits_charted_tracks_and_exclusive_finds(spark):
    bodies = [body(item("a"), item("b"), item("a")), body(item("b"), item("c"), item(None)), "{broken"]
    found = {r["query"]: tuple(r)[2:] for r in audits.search_query_yield(responses(spark, bodies)).collect()}
    # calls, hits, charted, exclusive: the hit without an id is charted but is no find.
    assert found == {"query 0": (1, 3, 2, 1), "query 1": (1, 3, 2, 1), "query 2": (1, 0, 0, 0)}


def test_repair_plan_has_days_without_any_data(spark):
    raw = snapshot(spark, [
        (1, "a", "a", "Ana", "One", "FR", 60, 1000, "2024-01-27"),
        (2, "a", "a", "Ana", "One", "FR", 60, 1000, "2024-01-29"),
        (3, "z", "z", "Ana", "One", "FR", 60, 1000, "2024-01-30"),
        (4, "a", "a", "Ana", "One", "DE", 60, 1000, "2024-01-30"),
    ])
    landed = responses(spark, [body(item("a", "Ana"))])
    landed = landed.unionByName(responses(spark, [body(item("b", "x" * 301))], country="US")).unionByName(responses(spark, ["{broken"], country="DE"))
    found = {(r["country"], r["fetch_date"].day): tuple(r)[2:] for r in audits.snapshot_repair_plan(raw, landed).collect()}
    assert found == {
        ("FR", 27): (1, 0, None, None, "none"), ("FR", 28): (0, 0, None, None, "lost"), ("FR", 29): (1, 0, None, None, "none"),
        ("FR", 30): (1, 1, 1, 1, "backfill"), ("US", 30): (0, 1, 1, 0, "refused"), ("DE", 30): (1, 0, None, None, "none"),
    }


def test_equal_rows_each_count_all_their_messages(spark):
    raw = snapshot(spark, [
        (1, None, "n", "Ana", "One", "FR", 60, 1000, "2024-03-01"), (2, None, "n", "Ana", "One", "FR", 60, 5, "2024-03-01"),
        (3, "a", "n", "Ana", "One", "FR", 60, 1000, "2024-03-01"), (4, "a", "n", "Ana", "One", "FR", 60, 1000, "2024-02-01"),
    ])
    sent = [message(1, 1, 0, None, "FR", 60), message(2, 1, 1, None, "FR", 60), message(3, 1, 2, "a", "FR", 61), message(4, 3, 0, "a", None, 60)]
    found = {(r["fetch_date"].day, r["country"]): tuple(r)[2:] for r in audits.feed_delivery_audit(raw, spark.createDataFrame(sent, schemas.TRACK_MESSAGES)).collect()}
    assert found == {(1, "FR"): (3, 1, 0, 2, 1), (3, None): (0, 0, None, None, 1)}


def test_current_chart_is_the_same_in_any_order_and_after_a_restart(spark, scratch):
    rng = random.Random(1)
    sent = [message(k, rng.choice([1, 2, 2, 3]), rng.randrange(60), f"t{rng.randrange(6)}", rng.choice(["FR", "US"]), rng.randrange(50, 99), rng.randrange(3), f"n{k}") for k in range(60)]
    sent += [message(100, 1, 5, "old", "DE", 60), message(101, 4, 5, None, "DE", 60), message(102, 2, 5, "new", "DE", 60)]
    expected = {}
    for partition, offset, sent_at, value in sorted(sent, key=lambda m: (m[2], m[0], m[1])):
        m = json.loads(value)
        if m["track_id"]:
            expected[m["country"], m["track_id"]] = (m["track_name"], m["artist_name"], m["popularity"], sent_at)
    last = {c: max(v[3].date() for (d, _), v in expected.items() if d == c) for c, _ in expected}
    expected = {(c, t, *v) for (c, t), v in expected.items() if v[3].date() == last[c]}

    for turn in range(2):
        rng.shuffle(sent)
        topic, chart = f"{scratch}/topic{turn}", CurrentChart(spark, f"{scratch}/chart{turn}", f"{scratch}/state{turn}")
        for at in range(0, len(sent), 13):
            spark.createDataFrame(sent[at : at + 13], schemas.TRACK_MESSAGES).coalesce(1).write.mode("append").parquet(topic)
            if at % 2 == turn:  # stop and resume between some of the files
                stream = spark.readStream.schema(schemas.TRACK_MESSAGES).option("maxFilesPerTrigger", 1).parquet(topic)
                CurrentChart(spark, chart.path, chart.checkpoint_path).start(stream, available_now=True).awaitTermination()
        stream = spark.readStream.schema(schemas.TRACK_MESSAGES).parquet(topic)
        chart.start(stream, available_now=True).awaitTermination()
        assert {tuple(r) for r in chart.read().collect()} == expected
    batch = on_chart(newest_messages(spark.createDataFrame(sent, schemas.TRACK_MESSAGES)))
    assert {tuple(r) for r in batch.collect()} == expected


def test_no_single_task_holds_the_whole_chart(spark, scratch, unmerged):
    sent = [message(k, 1, k % 60, f"t{k}", "FR", 60) for k in range(200)]
    spark.createDataFrame(sent, schemas.TRACK_MESSAGES).write.parquet(f"{scratch}/topic")
    chart = CurrentChart(spark, f"{scratch}/chart", f"{scratch}/state")
    chart.start(spark.readStream.schema(schemas.TRACK_MESSAGES).parquet(f"{scratch}/topic"), available_now=True).awaitTermination()
    assert chart.read().count() == 200
    assert len(list(Path(scratch, "chart").glob("version=*/*.parquet"))) > 1


def _greedy(finds):
    """Plain greedy cover: finds by text to (text, new finds) in order."""
    seen, picked = set(), []
    while new := {text: len(found - seen) for text, found in finds.items() if found - seen}:
        text = min(new, key=lambda t: (-new[t], t))
        picked.append((text, new[text]))
        seen |= finds[text]
    return picked


def test_search_texts_come_in_greedy_order(spark, scratch):
    """More texts than one round weighs, many ties, a text that adds nothing and one without tracks."""
    rng = random.Random(4)
    found = [sorted(rng.sample(range(60), rng.randint(1, 9))) for _ in range(40)] + [[], [1]]
    bodies = [json.dumps({"tracks": {"items": [{"id": f"t{t}"} for t in tracks] + [None, {"name": "no id"}]}}) for tracks in found]
    landed = responses(spark, bodies).unionByName(responses(spark, bodies[:1]))
    rows = audits.search_query_selection(landed, f"{scratch}/selection").orderBy("position").collect()
    expected = _greedy({f"query {i}": set(tracks) for i, tracks in enumerate(found)})
    assert [(r["query"], r["n_new"]) for r in rows] == expected
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1)) and rows[-1]["covered"] == 1
    assert audits.search_query_selection(landed.limit(0), f"{scratch}/none").isEmpty()


def test_publish_runs_in_any_order_and_with_restarts(spark, scratch):
    """A late message joins two runs; rejects, repeats and equal stored rows each count."""
    day = [r for r in SNAPSHOT_ROWS if r[8] == "2024-01-30"]
    raw = snapshot(spark, [*day, day[3]])  # the row without a track id is stored twice
    start = dt.datetime(2024, 1, 30, 10)
    value = [json.dumps(dict(zip(schemas.MESSAGE_FIELDS, (r[1], r[2], r[3], r[5], r[6])))) for r in day]
    #: Seconds after the start, and the message: one run up to 240 s, the next from 361 s on.
    sent = [(0, value[0]), (120, value[1]), (240, value[1]), (361, value[3]), (400, "{"), (401, value[0]), (1000, value[2])]
    rows = [(0, i, start + dt.timedelta(seconds=at), text) for i, (at, text) in enumerate(sent)]
    late = (0, 99, start + dt.timedelta(seconds=300), value[2])

    def after(monitor, part):
        spark.createDataFrame(part, schemas.TRACK_MESSAGES).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        stream = spark.readStream.schema(schemas.TRACK_MESSAGES).parquet(f"{scratch}/topic")
        monitor.start(stream, available_now=True).awaitTermination()
        found = monitor.read().orderBy("started_at").collect()
        return [((r[0] - start).seconds, (r[1] - start).seconds, *r[2:]) for r in found]

    def monitor():
        return PublishRuns(spark, f"{scratch}/runs", f"{scratch}/state", raw)

    after(monitor(), rows[1::2])
    assert after(monitor(), rows[::2]) == [(0, 240, 3, 0, 5), (361, 401, 3, 1, 4), (1000, 1000, 1, 0, 6)]
    assert after(monitor(), [late]) == [(0, 401, 7, 1, 2), (1000, 1000, 1, 0, 6)]


def test_no_single_task_gathers_all_publish_runs(spark, scratch, unmerged):
    sent = [(0, k, dt.datetime(2024, 1, 30, k // 3, k % 3 * 10), "{") for k in range(60)]
    spark.createDataFrame(sent, schemas.TRACK_MESSAGES).write.parquet(f"{scratch}/topic")
    monitor = PublishRuns(spark, f"{scratch}/runs", f"{scratch}/state", snapshot(spark, SNAPSHOT_ROWS))
    monitor.start(spark.readStream.schema(schemas.TRACK_MESSAGES).parquet(f"{scratch}/topic"), available_now=True).awaitTermination()
    assert monitor.read().count() == 60
    for table in ("minutes", "runs"):
        assert len(list(Path(scratch, "runs", table).glob("version=*/*.parquet"))) > 1
