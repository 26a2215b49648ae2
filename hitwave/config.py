"""Defaults shared by the jobs and reports."""

from __future__ import annotations

# The five markets the chart dashboard shows in its matrix and box plot.
DASHBOARD_MARKETS = ("BR", "FR", "GB", "JP", "US")

# Ingestion limits: hits kept per search query and chart rows kept per market and day.
PER_QUERY = 10
PER_MARKET = 50

# Popularity bounds and the score given to the first-ranked hit.
POPULARITY_FLOOR = 50
POPULARITY_CEILING = 99
POPULARITY_TOP = 95

# Column length limits of the raw_tracks table, in Unicode characters, in check order.
COLUMN_LIMITS = (
    ("track_id", 100),
    ("track_name", 300),
    ("artist_name", 300),
    ("album_name", 300),
    ("country", 10),
)

# Report sizes.
TOP_TRACKS_PER_MARKET = 10
TOP_ARTISTS = 5
TOP_TRACKS = 10
TOP_MOMENTUM = 8
TOP_PRESENCE_ARTISTS = 10
TOP_ALBUMS = 8
FEED_TAIL = 15

# Default market for single-market reports.
DEFAULT_MARKET = "US"
