"""Session helpers: where jobs keep the tables they write.

Jobs that write tables (the snapshot store, marts, the topic, streaming sinks and
their checkpoints) place them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
fresh temporary folder, one per Python process.
"""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


@functools.cache
def _local_dir() -> str:
    """The temporary folder of this process for local sessions that name none."""
    return tempfile.mkdtemp(prefix="hitwave-")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session; a temporary one only in local mode."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; a cluster session must name a shared folder"
        )
    return _local_dir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique path under the shared folder for one job run; writers create it."""
    return f"{shared_dir(spark)}/hitwave/{label}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
