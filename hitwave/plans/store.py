"""Stored tables: the raw_tracks snapshot and the marts, as partitioned Parquet tables.

A :class:`PartitionedTable` is a Parquet folder partitioned by its slice columns, so
a job can replace whole slices the way the snapshot semantics require:

* ``replace_slices`` overwrites exactly the requested partitions (dynamic partition
  overwrite) and empties those left without rows (a static ``INSERT OVERWRITE ...
  PARTITION`` with no rows, through a short-lived catalog entry).
  Other partitions are never touched, and rerunning with the same batch gives the
  same table.
* ``append`` adds rows; ``insert_if_absent`` on :class:`TrackStore` appends only
  rows whose (track_id, country, fetch_date) key is new.

Writes use a ``rebalance`` hint on the slice columns: adaptive execution splits a
large slice over several tasks and merges small ones, so file sizes stay even when
one market holds a large share of the rows.  Reads go through the folder with an
explicit schema, so filters on the slice columns prune partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hitwave import schemas
from hitwave.sources.marks import ChangedDays, HighWaterMark


def _sql_literal(value, data_type: T.DataType) -> str:
    if value is None:
        return "NULL"
    if isinstance(data_type, T.DateType):
        return f"DATE '{value.isoformat()}'"
    if isinstance(data_type, T.StringType):
        escaped = str(value).replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_by``, with a fixed schema."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.sort_by = list(sort_by)
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self.data_columns = [f.name for f in schema.fields if f.name not in self.partition_by]

    # -------------------------------------------------------------- creation

    def _ordered(self, df: DataFrame) -> DataFrame:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        return df.select(*cols)

    def _rebalanced(self, df: DataFrame) -> DataFrame:
        out = self._ordered(df).hint("rebalance", *self.partition_by)
        if self.sort_by:
            # Clustered files give tight row-group statistics, so filters on the sort
            # columns skip row groups inside a partition.
            out = out.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return out

    def create(self, rows: DataFrame) -> PartitionedTable:
        """Write ``rows`` as the whole table, replacing any previous build."""
        (
            self._rebalanced(rows)
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )
        return self

    def exists(self) -> bool:
        """Whether the table folder already holds a build."""
        try:
            self.spark.read.schema(self.schema).parquet(self.path).schema
            return True
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return False
            raise

    def ensure(self) -> PartitionedTable:
        """Use the table folder as it is, creating it empty when it does not exist yet."""
        if self.exists():
            return self
        return self.create(self.spark.createDataFrame([], self.schema))

    # ------------------------------------------------------------------ reads

    def read(self) -> DataFrame:
        """The table's current rows, columns in schema order."""
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(self.path)
        return df.select(*[f.name for f in self.schema.fields])

    # ----------------------------------------------------------------- writes

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        """Append rows, or replace exactly the partitions they hold (dynamic overwrite)."""
        writer = self._rebalanced(rows).write.partitionBy(*self.partition_by)
        if overwrite:
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("append")
        writer.parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Add rows to their slices."""
        self._insert(rows, overwrite=False)

    def _clear(self, partitions: list[tuple]) -> None:
        """Empty partitions by static overwrites with no rows; only these need the catalog."""
        if not partitions:
            return
        name = f"hitwave_{uuid.uuid4().hex[:16]}"
        types = {f.name: f.dataType for f in self.schema.fields}
        cols = ", ".join(f"`{c}` {t.simpleString()}" for c, t in types.items())
        parts = ", ".join(f"`{c}`" for c in self.partition_by)
        self.spark.sql(
            f"CREATE TABLE `{name}` ({cols}) USING parquet PARTITIONED BY ({parts}) LOCATION '{self.path}'"
        )
        nothing = ", ".join(f"CAST(NULL AS {types[c].simpleString()}) AS `{c}`" for c in self.data_columns)
        for values in partitions:
            spec = ", ".join(f"`{c}` = {_sql_literal(v, types[c])}" for c, v in zip(self.partition_by, values))
            self.spark.sql(f"ALTER TABLE `{name}` ADD IF NOT EXISTS PARTITION ({spec})")
            self.spark.sql(f"INSERT OVERWRITE TABLE `{name}` PARTITION ({spec}) SELECT {nothing} WHERE 1 = 0")
        self.spark.sql(f"DROP TABLE `{name}`")  # the entry only: the table has its own location

    def _stage(self, rows: DataFrame, requested: DataFrame, work_path: str) -> DataFrame:
        """Write the new contents of all partitions that ``requested`` touches to ``work_path``.

        Where slices are finer than partitions, that includes the stored rows of the
        partitions' other slices.
        """
        if set(requested.columns) != set(self.partition_by):
            touched = requested.select(*self.partition_by).distinct()
            stored = self.read().join(touched, self.partition_by, "left_semi")
            kept = stored.join(requested, requested.columns, "left_anti")
            rows = kept.unionByName(self._ordered(rows))
        self._ordered(rows).write.mode("overwrite").parquet(work_path)
        return self.spark.read.schema(self.schema).parquet(work_path)

    def _overwrite(self, staged: DataFrame, requested: DataFrame) -> None:
        """Replace the touched partitions by their staged rows; empty those without any."""
        self._insert(staged, overwrite=True)
        # One row per touched partition left without rows: a metadata-sized list.
        touched = requested.select(*self.partition_by).distinct()
        self._clear([tuple(r) for r in touched.exceptAll(staged.select(*self.partition_by).distinct()).collect()])

    def replace_slices(self, rows: DataFrame, requested: DataFrame, work_path: str) -> None:
        """Make every requested slice hold exactly its ``rows``, possibly none.

        ``requested`` lists slices by their key columns, which include the partition
        columns and may be finer.  Rows are staged under ``work_path`` first, so they may
        be derived from the table itself.  Other partitions are never touched.
        """
        self._overwrite(self._stage(rows, requested, work_path), requested)


class TrackStore(PartitionedTable):
    """The raw_tracks snapshot, with one partition per day and market.

    A job that replaces one market's day never reads or writes another market's files.
    Jobs that write should still run one after another: two that start at the same moment
    can give out the same surrogate ids.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ("fetch_date", "country")
    ) -> None:
        super().__init__(spark, path, schemas.RAW_TRACKS, partition_by)

    def create(self, rows: DataFrame) -> TrackStore:
        """Write ``rows`` as the whole snapshot, and record their greatest id for later writes."""
        super().create(rows)
        HighWaterMark(self.spark, self.path).record(rows.agg(F.max("id")).first()[0])
        return self

    def next_id(self) -> int:
        """The first unused surrogate id (ids only grow); scans the snapshot if none was recorded."""
        mark = HighWaterMark(self.spark, self.path)
        top = mark.recorded()
        if top is None:
            top = self.read().agg(F.max("id")).first()[0]
        return 1 if top is None else top + 1

    def conform(self, batch: DataFrame, base: int) -> DataFrame:
        """Batch rows in table shape: surrogate ids from ``base`` on and the write time."""
        return batch.select(
            (F.lit(base) + F.monotonically_increasing_id()).alias("id"),
            *[c for c in schemas.RAW_TRACK_FIELDS],
            F.localtimestamp().alias("fetched_at"),
        )

    def _reserve_ids(self, staged: DataFrame, base: int) -> None:
        """Record the greatest new id before any row is written, so a stopped write repeats none."""
        top = staged.where(F.col("id") >= base).agg(F.max("id")).first()[0]
        HighWaterMark(self.spark, self.path).record(top)

    def replace_batch(self, batch: DataFrame, requested: DataFrame, work_path: str) -> None:
        """Make each requested (fetch_date, country) slice hold exactly its batch rows.

        ``requested`` lists the slices to rebuild; those without batch rows end empty.
        """
        slices = requested.select("fetch_date", "country").distinct()
        days = slices.select("fetch_date").distinct().collect()
        if not days:
            return
        base = self.next_id()
        staged = self._stage(self.conform(batch, base), slices, work_path)
        self._reserve_ids(staged, base)
        with ChangedDays(self.spark, self.path).writing([r[0] for r in days]):
            self._overwrite(staged, slices)

    def insert_if_absent(self, batch: DataFrame, work_path: str) -> None:
        """Append batch rows whose key is new; existing rows and earlier batch rows win.

        Rows with a NULL track_id never match a key and are always added.  Batch order
        is (country, rank).  The stored side is limited to the batch's dates, which
        prunes its partitions.
        """
        key = ["track_id", "country", "fetch_date"]
        first = batch.withColumn("_order", F.struct("country", "rank"))
        keyed = first.where(F.col("track_id").isNotNull())
        winners = keyed.groupBy(*key).agg(F.min(F.struct("_order", *[c for c in batch.columns if c not in key])).alias("_w"))
        winners = winners.select(*key, *[F.col(f"_w.{c}").alias(c) for c in batch.columns if c not in key])
        dates = [r[0] for r in batch.select("fetch_date").distinct().collect()]
        stored = self.read().where(F.col("fetch_date").isin(dates)).select(*key)
        new_keyed = winners.join(stored, key, "left_anti")
        nulls = batch.where(F.col("track_id").isNull())
        additions = new_keyed.unionByName(nulls.select(*new_keyed.columns))
        base = self.next_id()
        self.conform(additions, base).write.mode("overwrite").parquet(work_path)
        staged = self.spark.read.schema(self.schema).parquet(work_path)
        self._reserve_ids(staged, base)
        with ChangedDays(self.spark, self.path).writing(dates):
            self.append(staged)
