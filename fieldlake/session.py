"""Session settings and shared scratch space for jobs.

Jobs call :func:`configure` before building plans: times are handled in UTC,
adaptive execution re-plans joins and shuffle sizes at run time, and skewed
join partitions are split.

Outputs that a job writes for itself (stage tables, published copies read
back by a report) live under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, unlike a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Stage outputs replace only the partitions (batches) a write touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Folders of a partitioned dataset are listed in one job, a task for all that lies
    # below some of them, and not in a job for each date with a task for each sensor.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job relies on (idempotent)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.checkpoint.dir`` of the session.

    When the setting is absent (a local session, as in tests) a fresh local
    folder is created and registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="fieldlake-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared work folder."""
    return f"{work_dir(spark)}/fieldlake/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


_scopes = threading.local()


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` for several uses within the open :func:`cache_scope`.

    Without an open scope ``df`` stays as it is: nobody could tell when a lazy
    result is no longer needed, and later queries over the same path would get
    the old rows.
    """
    stack = getattr(_scopes, "stack", None)
    if not stack:
        return df
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    stack[-1].append(kept)
    return kept


@contextmanager
def cache_scope():
    """Release every table persisted through :func:`keep` within the block.

    Jobs that finish their work inside the block (writes, stream micro-batches)
    use it so that a long-running process does not accumulate cached data.
    """
    stack = getattr(_scopes, "stack", None)
    if stack is None:
        stack = _scopes.stack = []
    stack.append([])
    try:
        yield
    finally:
        for df in stack.pop():
            df.unpersist()
