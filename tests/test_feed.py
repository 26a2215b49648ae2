"""The track topic and the live feed: publish, consume, restart, rejects."""

from __future__ import annotations

import datetime as dt
import json

from fixtures import AS_OF, snapshot
from hitwave import schemas
from hitwave.streaming import feed as live
from hitwave.streaming.topic import FileTopic, message_values


def _feed(scratch):
    return live.LiveFeed(f"{scratch}/feed", f"{scratch}/rejects", f"{scratch}/checkpoint")


def test_publish_consume_restart_and_rejects(spark, scratch):
    topic = FileTopic(spark, f"{scratch}/topic")
    feed = _feed(scratch)
    topic.publish(message_values(snapshot(spark), AS_OF))
    values = [json.loads(r.value) for r in topic.read().collect()]
    assert len(values) == 6 and sum(v["track_id"] is None for v in values) == 1
    assert all(set(v) == set(schemas.MESSAGE_FIELDS) for v in values)

    feed.run_available(topic.read_stream())
    assert feed.read_feed(spark).count() == 6
    feed.run_available(topic.read_stream())  # restart on the same checkpoint
    assert feed.read_feed(spark).count() == 6

    topic.publish(message_values(snapshot(spark), AS_OF))
    topic.publish(message_values(snapshot(spark), AS_OF))
    feed.run_available(topic.read_stream())
    rows = feed.read_feed(spark)
    assert rows.count() == 18
    assert live.latest(rows).count() == 15

    # Made-up bad messages: truncated JSON and a message without a country.
    bad = spark.createDataFrame(
        [
            (0, 10_000, dt.datetime(2024, 1, 30, 12), '{"track_id": "x", "track_na'),
            (0, 10_001, dt.datetime(2024, 1, 30, 12), '{"track_id": "x", "track_name": "n", "artist_name": "a", "popularity": 5}'),
        ],
        schemas.TRACK_MESSAGES,
    )
    bad.write.mode("append").parquet(topic.path)
    feed.run_available(topic.read_stream())
    assert feed.read_feed(spark).count() == 18
    reasons = sorted(r.reason for r in feed.read_rejects(spark).collect())
    assert reasons == ["invalid_json", "missing_key"]


def test_decode_classifies_types(spark):
    # Made-up message values.
    values = [
        '{"track_id":"a","track_name":"n","artist_name":"x","country":"FR","popularity":7,"extra":1}',
        '{"track_id":null,"track_name":null,"artist_name":null,"country":null,"popularity":null}',
        '{"track_id":"a","track_name":"n","artist_name":"x","country":"FR","popularity":"7"}',
        '{"track_id":"a","track_name":"n","artist_name":"x","country":"FR","popularity":7.5}',
        "[1, 2]",
        '{"track_id":"caf\\u00e9","track_name":"n","artist_name":"x","country":"FR","popularity":1}',
    ]
    rows = [(0, i, dt.datetime(2024, 1, 30), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schemas.TRACK_MESSAGES)
    decoded = {r.offset: r for r in live.decode_track_messages(df).collect()}
    assert [decoded[i].valid for i in range(6)] == [True, True, False, False, False, True]
    assert decoded[0].popularity == 7 and decoded[5].track_id == "café"
    reasons = {r.offset: r.reason for r in live.reject_rows(df).collect()}
    assert reasons == {2: "bad_type", 3: "bad_type", 4: "invalid_json"}
