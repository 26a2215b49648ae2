"""Ingestion against a plain-Python walk of the search client's rules, on random bodies."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fixtures import AS_OF, responses
from hitwave.plans import ingest

ABSENT = object()

names = st.sampled_from(["A", " B ", "Café", "光", "x" * 5])


def maybe(values):
    """A key that may be absent, JSON null or hold a value."""
    return st.one_of(st.just(ABSENT), st.none(), values)


item = st.fixed_dictionaries(
    {
        "id": st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d", "e", "f"])),
        "name": maybe(names),
        "artists": maybe(st.lists(st.fixed_dictionaries({"name": names}), max_size=2)),
        "album": maybe(st.fixed_dictionaries({"name": names})),
        "duration_ms": maybe(st.integers(0, 600000)),
    }
)
bodies = st.lists(st.lists(st.one_of(st.none(), item), max_size=13), min_size=1, max_size=4)


def _clean(it):
    return None if it is None else {k: v for k, v in it.items() if v is not ABSENT}


def expected_rows(queries):
    """The search client's walk: ordered queries, ten hits each, first sighting, rank, defaults."""
    seen, out = set(), []
    for items in queries:
        for it in items[:10]:
            if it is None or it.get("id") in seen:
                continue
            seen.add(it.get("id"))
            rank = len(out)
            artists = it.get("artists")
            album = it.get("album")
            out.append(
                (
                    it.get("id"),
                    it.get("name", "Unknown") if "name" in it else "Unknown",
                    artists[0]["name"] if artists else "Unknown",
                    album["name"] if album is not None and "album" in it else "Unknown",
                    it.get("duration_ms") if "duration_ms" in it else 0,
                    rank,
                    min(99, max(50, max(50, 95 - rank))),
                )
            )
    return out[:50]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(queries=bodies)
def test_ingest_matches_the_client_walk(spark, queries):
    cleaned = [[_clean(it) for it in items] for items in queries]
    texts = [json.dumps({"tracks": {"items": items}}) for items in cleaned]
    batch = ingest.ingest(responses(spark, texts), AS_OF, use_jitter=False)
    got = [
        (r.track_id, r.track_name, r.artist_name, r.album_name, r.duration_ms, r.rank, r.popularity)
        for r in batch.orderBy("rank").collect()
    ]
    assert got == expected_rows(cleaned)
