"""Readers and writers: the stored tables, landed responses and the track topic."""

from hitwave.sources.tables import (
    read_markets,
    read_raw_tracks,
    read_raw_tracks_or_none,
    read_search_responses,
    read_track_messages,
)

__all__ = [
    "read_markets",
    "read_raw_tracks",
    "read_raw_tracks_or_none",
    "read_search_responses",
    "read_track_messages",
]
