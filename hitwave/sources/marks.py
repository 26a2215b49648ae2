"""High-water marks: the greatest id a table has handed out.

Surrogate ids of the snapshot only grow.  Finding the next free value by scanning
the whole id column would read a column of the entire table on every write; instead
each writer appends the greatest value it wrote to a
tiny side table.  The side table lives in a folder whose name starts with an
underscore, which Spark's file listing skips, so it never shows up as data.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

MARK_FOLDER = "_high_water_mark"


class HighWaterMark:
    """The greatest value of one id column of the table at ``table_path``."""

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.spark = spark
        self.path = f"{table_path.rstrip('/')}/{MARK_FOLDER}"

    def recorded(self) -> int | None:
        try:
            return self.spark.read.schema("mark long").parquet(self.path).agg(F.max("mark")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def record(self, value: int | None) -> None:
        if value is not None:
            self.spark.createDataFrame([(int(value),)], "mark long").coalesce(1).write.mode(
                "append"
            ).parquet(self.path)


class ChangedDays:
    """Which chart days of the table at ``table_path`` were written, in order of writing.

    A writer records its days before it touches the data, so a stopped write is listed too,
    and again afterwards, for readers that took the days as applied while it wrote.
    """

    def __init__(self, spark: SparkSession, table_path: str) -> None:
        self.spark = spark
        self.path = f"{table_path.rstrip('/')}/_changed_days"

    def record(self, days: list[dt.date]) -> None:
        if days:
            rows = [(time.time_ns(), day) for day in days]
            written = self.spark.createDataFrame(rows, "change long, fetch_date date")
            written.coalesce(1).write.mode("append").parquet(self.path)

    @contextmanager
    def writing(self, days: list[dt.date]) -> Iterator[None]:
        """Record the days before and after the write inside the ``with`` block."""
        self.record(days)
        yield
        self.record(days)

    def since(self, change: int | None) -> tuple[int | None, list[dt.date]]:
        """The latest change, and the distinct days written after ``change``."""
        try:
            changes = self.spark.read.schema("change long, fetch_date date").parquet(self.path)
            latest = changes.agg(F.max("change")).first()[0]
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return change, []
            raise
        later = changes.where(F.col("change") > (change or 0)).select("fetch_date").distinct()
        return latest, [r[0] for r in later.collect()]
