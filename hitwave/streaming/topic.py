"""The track topic: publishing snapshot rows as unkeyed JSON messages and reading them.

Two transports share one message layout (partition, offset, timestamp, value):

* a *file topic*, a folder of Parquet files that the publisher appends to and that
  Structured Streaming reads as a file source (this is what the tests use).  Published
  files have no partition and offset, which are a broker's; they read as NULL;
* Kafka, through Spark's built-in ``kafka`` format (needs the Kafka connector on the
  classpath; not exercised in this repository's tests).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitwave import schemas
from hitwave.functions.messages import encode_message


def message_values(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """One JSON message per snapshot row of ``as_of`` (NULL ids included), untrimmed."""
    day = raw.where(F.col("fetch_date") == F.lit(as_of).cast("date"))
    value = encode_message(
        F.col("track_id"), F.col("track_name"), F.col("artist_name"), F.col("country"), F.col("popularity")
    )
    return day.select(value.alias("value"))


class FileTopic:
    """A topic kept as Parquet files in ``path``.

    ``file_glob`` narrows which files of the folder belong to the topic, so a topic
    can also be a single Parquet file inside a folder of other tables.
    """

    def __init__(self, spark: SparkSession, path: str, file_glob: str = "*.parquet") -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_glob = file_glob

    def read(self) -> DataFrame:
        """All messages as a batch."""
        try:
            return (
                self.spark.read.schema(schemas.TRACK_MESSAGES)
                .option("pathGlobFilter", self.file_glob)
                .parquet(self.path)
            )
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], schemas.TRACK_MESSAGES)
            raise

    def read_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The messages as a streaming source, from the earliest file on."""
        reader = (
            self.spark.readStream.schema(schemas.TRACK_MESSAGES)
            .option("pathGlobFilter", self.file_glob)
        )
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(self.path)

    def publish(self, values: DataFrame) -> None:
        """Append one message per row of ``values`` (a ``value`` column), unkeyed."""
        values.select(F.localtimestamp().alias("timestamp"), "value").write.mode("append").parquet(self.path)


def publish_to_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Send one unkeyed message per row of ``values`` to a Kafka topic."""
    (
        values.select(F.col("value").cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream in the file-topic layout, from the earliest offset."""
    stream = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return stream.select(
        F.col("partition").cast("int"),
        F.col("offset").cast("long"),
        F.col("timestamp").cast("timestamp_ntz"),
        F.col("value").cast("string"),
    )
