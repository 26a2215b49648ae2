"""Small result tables that a stream writes anew with every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.sources.tables import read_or_none


def write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch; repeating a stopped micro-batch adds equal rows."""
    rows.write.mode("append").parquet(f"{path}/version={batch_id}")


def latest_version(
    spark: SparkSession, path: str, schema: str, key: list[str], before: int | None = None
) -> DataFrame:
    """The rows of the latest version, or of the latest one before a micro-batch.

    ``key`` is unique within a version; rows that a repeated micro-batch wrote again are dropped.
    """
    stored = read_or_none(spark, path, f"{schema}, version long")
    if stored is not None and before is not None:
        stored = stored.where(F.col("version") < before)
    last = None if stored is None else stored.agg(F.max("version")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema)
    return stored.where(F.col("version") == last).drop("version").dropDuplicates(key)
