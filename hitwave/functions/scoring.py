"""Popularity scoring of ranked search hits.

The score falls by one point per arrival rank from 95, never below 50, plus a
jitter of -3..3 that is repeatable: it comes from an MD5 digest of the seed and the
row's key, so task retries and reruns give the same scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hitwave.config import POPULARITY_CEILING, POPULARITY_FLOOR, POPULARITY_TOP


def jitter(seed: int, track_id: Column, country: Column, fetch_date: Column) -> Column:
    """h mod 7 - 3, h being the first 8 hex digits of md5('seed|track_id|country|yyyy-MM-dd').

    NULL parts are left out of the joined text.
    """
    key = F.concat_ws(
        "|",
        F.lit(str(seed)),
        track_id,
        country,
        F.date_format(fetch_date, "yyyy-MM-dd"),
    )
    h = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return (h % 7 - 3).cast("int")


def popularity_from_rank(rank: Column, jitter_value: Column | None = None) -> Column:
    """min(99, max(50, max(50, 95 - rank) + jitter)) as an int."""
    base = F.greatest(F.lit(POPULARITY_FLOOR), F.lit(POPULARITY_TOP) - rank)
    if jitter_value is not None:
        base = base + jitter_value
    return F.least(F.lit(POPULARITY_CEILING), F.greatest(F.lit(POPULARITY_FLOOR), base)).cast("int")
