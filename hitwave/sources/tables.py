"""Reading the input tables with their explicit schemas.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder of tables:
a single file or a folder of files (partitioned or not).  Filters on the returned
DataFrames reach the Parquet scan, so date filters prune row groups or partitions.
A table that does not exist yet has its columns and no rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from hitwave import schemas
from hitwave.session import table_path


def read_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet table, or None when its path does not exist yet; other errors propagate."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet table; it has no rows before its first write."""
    found = read_or_none(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write an intermediate table and return it as read back, which cuts its lineage."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, tables_dir: str, name: str) -> bool:
    """Whether a table is in a folder of tables."""
    return read_or_none(spark, table_path(tables_dir, name), "any string") is not None


def _read(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return read_or_empty(spark, table_path(tables_dir, name), schema)


def _stream(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    """A whole table as a stream, be it a single file or a folder, partitioned or not.

    Spark streams folders; a table that is one file is reached through a glob pattern.
    A missing table raises an error instead of giving an empty stream.
    """
    path = table_path(tables_dir, name)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        path = table_path(tables_dir, f"{{{name}}}")
    return spark.readStream.schema(schema).parquet(path)


def read_raw_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily snapshot, one row per (track, market, day)."""
    return _read(spark, tables_dir, "raw_tracks", schemas.RAW_TRACKS)


def read_raw_tracks_or_none(spark: SparkSession, tables_dir: str) -> DataFrame | None:
    """The snapshot, or None when the table does not exist yet."""
    return read_or_none(spark, table_path(tables_dir, "raw_tracks"), schemas.RAW_TRACKS)


def read_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search calls: one raw JSON body per market, day, run and query."""
    return _read(spark, tables_dir, "search_responses", schemas.SEARCH_RESPONSES)


def stream_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed search calls as a streaming source."""
    return _stream(spark, tables_dir, "search_responses", schemas.SEARCH_RESPONSES)


def stream_track_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track topic as a streaming source."""
    return _stream(spark, tables_dir, "track_messages", schemas.TRACK_MESSAGES)


def read_track_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The track topic as a batch: partition, offset, timestamp and JSON value."""
    return _read(spark, tables_dir, "track_messages", schemas.TRACK_MESSAGES)


def read_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market dictionary: code and display name."""
    return _read(spark, tables_dir, "markets", schemas.MARKETS)
