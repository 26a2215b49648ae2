"""Intermediate tables and joins shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave.session import run_dir

#: Largest number of (id, small values) rows that a join sends to every executor.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class WorkFolder:
    """A new folder on shared storage for the intermediate tables of one run.

    A written table cuts the lineage and survives lost executors.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.path, self._count = spark, run_dir(spark, label), 0

    def saved(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self._count += 1
        path = f"{self.path}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a materialised table of ids for broadcast if its counted rows are few."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    """A column cast to a type, or NULLs of the type if the table lacks it."""
    return F.col(f"`{name}`").cast(kind) if name in df.columns else F.lit(None).cast(kind)
