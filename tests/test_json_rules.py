"""What counts as JSON, for search bodies and for messages.  All bodies are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from hitwave.functions.messages import decode_messages
from hitwave.plans import ingest
from hitwave.schemas import SEARCH_RESPONSES

GOOD = '{"tracks":{"items":[{"id":"t1","name":"A"}]}}'


def _responses(spark, bodies):
    day, run = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 3)
    return spark.createDataFrame([(i, "US", day, i, "q", run, run, body) for i, body in enumerate(bodies)], SEARCH_RESPONSES)


STATUS = [
    (GOOD, "ok"),
    (f"  {GOOD}\n", "ok"),
    ('{"tracks":{"items":[]}}', "ok"),
    ('{"tracks":{"items":[]},"x":1,"x":2}', "ok"),
    ('{"tracks":{"items":[]},"x":{"y":[1,{"y":2,"y":3}]}}', "ok"),
    ("", "invalid_json"),
    (None, "invalid_json"),
    (GOOD + " trailing", "invalid_json"),
    (GOOD + GOOD, "invalid_json"),
    (GOOD + "]", "invalid_json"),
    (GOOD + "}", "invalid_json"),
    (GOOD.replace('"', "'"), "invalid_json"),
    ('{"tracks":NaN}', "invalid_json"),
    ('{"tracks":{"items":[]}},{}', "invalid_json"),
    ('{"tracks":{"items":[]}},"more":{}', "invalid_json"),
    ('{"tracks":{"items":[]},"x":+1}', "invalid_json"),
    ('{"tracks":{"items":[]},}', "invalid_json"),
    ('{"tracks":{"items":[]}', "invalid_json"),
    (GOOD[:-1] + ',"error":null}', "api_error"),
    ('{"error":{"status":429}}', "api_error"),
    ('{"tracks":{"items":{"id":"t1"}}}', "no_items"),
    ('{"tracks":[]}', "no_items"),
    ("[1]", "no_items"),
    ("null", "no_items"),
]


def test_status_of_bodies(spark):
    rows = ingest.validate_responses(_responses(spark, [b for b, _ in STATUS])).collect()
    found = {r["response_id"]: r["status"] for r in rows}
    assert [(b, found[i]) for i, (b, _) in enumerate(STATUS)] == STATUS


ITEMS = [
    ('{"id":"t","name":"N","artists":[{"name":"A"},{"name":"B"}],"album":{"name":"L"},"duration_ms":7}', ("t", "N", "A", "L", 7)),
    ('{"id":"t","name":null,"artists":[],"album":{},"duration_ms":null}', ("t", None, "Unknown", "Unknown", None)),
    ('{"id":"t","artists":{"name":"A"},"album":"L"}', ("t", "Unknown", "Unknown", "Unknown", 0)),
    ('{"id":"t","artists":null,"album":["L"]}', ("t", "Unknown", "Unknown", "Unknown", 0)),
    ('{"id":"t","album":{"name":null}}', ("t", "Unknown", "Unknown", None, 0)),
    ("5", (None, "Unknown", "Unknown", "Unknown", 0)),
]


def test_items_are_read_one_by_one(spark):
    body = '{"tracks":{"items":[null,' + ",".join(item for item, _ in ITEMS) + "]}}"
    rows = ingest.search_flatten(_responses(spark, [body])).orderBy("item_pos").collect()
    assert [r["item_pos"] for r in rows] == list(range(1, len(ITEMS) + 1))
    assert [tuple(r[c] for c in ingest.HIT_FIELDS) for r in rows] == [(t, n, a, l, d) for _, (t, n, a, l, d) in ITEMS]


@pytest.mark.parametrize(
    ("change", "valid"),
    [(lambda m: m, True), (lambda m: m + " x", False), (lambda m: m.replace('"', "'"), False), (lambda m: f"[{m}]", False), (lambda m: m + "}", False), (lambda m: m.replace("77", '"77"'), False), (lambda m: m.replace("77", "null"), True), (lambda m: m.replace("77", '1,"popularity":77,"extra":1,"extra":2'), True)],
)
def test_messages_must_be_one_object(spark, change, valid):
    message = '{"track_id":"t","track_name":"N","artist_name":"A","country":"US","popularity":77}'
    row = decode_messages(spark.createDataFrame([(change(message),)], "value string"), []).first()
    assert row["valid"] is valid and (row["track_id"] == "t") is valid
