"""Small hand-built inputs with known answers.

All rows are made up for the tests.  The snapshot below has padded names, a NULL
track id, a day gap (2024-01-28 to 2024-01-30 for one artist) and ties.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hitwave import schemas

AS_OF = dt.date(2024, 1, 30)

# id, track_id, track_name, artist_name, album_name, country, popularity, duration_ms, fetch_date
SNAPSHOT_ROWS = [
    (1, "t1", "Alpha", "Ana", "One", "FR", 90, 180000, "2024-01-30"),
    (2, "t2", "Beta ", " Ana", "One", "FR", 85, 200100, "2024-01-30"),
    (3, "t3", "Gamma", "Bo", "Two", "FR", 85, 60300, "2024-01-30"),
    (4, None, "Ghost", "Cy", "Two", "FR", 99, 0, "2024-01-30"),
    (5, "t1", "Alpha", "Ana", "One", "US", 70, 180000, "2024-01-30"),
    (6, "t4", "Alpha", "Di", "One", "US", 75, 240000, "2024-01-30"),
    (7, "t1", "Alpha", "Ana", "One", "FR", 80, 180000, "2024-01-29"),
    (8, "t3", "Gamma", "Bo", "Two", "FR", 88, 60300, "2024-01-29"),
    (9, "t1", "Alpha", "Ana", "One", "US", 71, 180000, "2024-01-29"),
    (10, "t5", "Delta", "Ed", "Three", "US", 60, 150000, "2024-01-29"),
    (11, "t4", "Alpha", "Di", "One", "US", 50, 240000, "2024-01-28"),
]


def snapshot(spark: SparkSession, rows=SNAPSHOT_ROWS) -> DataFrame:
    full = [
        (*r[:8], dt.date.fromisoformat(r[8]), dt.datetime.fromisoformat(r[8] + "T01:00:00"))
        for r in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_TRACKS)


def responses(spark: SparkSession, bodies, country="FR", day=AS_OF, run_at="2024-01-30T01:00:00"):
    """Landed responses of one run: one body per query, in query order."""
    run = dt.datetime.fromisoformat(run_at)
    rows = [
        (i + 1, country, day, i, f"query {i}", run, run, body) for i, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, schemas.SEARCH_RESPONSES)
