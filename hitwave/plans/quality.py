"""Data-quality checks of the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["track_id", "country", "fetch_date"]


def key_violations(raw: DataFrame) -> DataFrame:
    """(track_id, country, fetch_date) keys with a track id stored more than once.

    An empty result means the business key holds.  Counting is a partial aggregate,
    so a hot market or day is combined map-side before the shuffle.
    """
    return (
        raw.where(F.col("track_id").isNotNull())
        .groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def quality_profile(raw: DataFrame) -> DataFrame:
    """Per (fetch_date, country): rows, and the defects the models must cope with."""

    def padded(c: str):
        v = F.col(c)
        return v.startswith(" ") | v.endswith(" ")

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("long")

    return raw.groupBy("fetch_date", "country").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("track_id").isNull()).alias("null_track_id"),
        count_if(F.col("popularity").isNull()).alias("null_popularity"),
        count_if(F.coalesce(padded("track_name"), F.lit(False)) | F.coalesce(padded("artist_name"), F.lit(False))).alias(
            "padded_names"
        ),
        count_if(F.col("artist_name") == F.lit("Unknown")).alias("unknown_artist"),
    )
