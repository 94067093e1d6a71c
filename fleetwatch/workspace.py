"""Shared storage for intermediate tables.

Intermediate tables go below the folder that the session names in
``spark.checkpoint.dir``: on a cluster that is a shared file system, so a
written table survives the loss of any executor, and reading it back cuts the
lineage. A session without that setting gets a fresh local folder only when it
runs in local mode; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import itertools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_DIRS: dict[str, str] = {}
_COUNTER = itertools.count()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up for ``DataFrame.checkpoint`` too."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="fleetwatch-checkpoints-")
        sc.setCheckpointDir(local)
        return sc.getCheckpointDir() or local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_dir(spark: SparkSession) -> str:
    """A folder of this application's own below the shared folder."""
    app = spark.sparkContext.applicationId
    if app not in _RUN_DIRS:
        _RUN_DIRS[app] = f"{shared_dir(spark).rstrip('/')}/fleetwatch-{uuid.uuid4().hex[:12]}"
    return _RUN_DIRS[app]


def state_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job over ``tables_dir`` keeps its progress: the same place in every process."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/fleetwatch-state/{job}-{tag}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for a table called ``name``."""
    return f"{run_dir(spark)}/{name}-{next(_COUNTER)}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared location and read it back.

    The read-back plan starts at files: later stages do not recompute the
    lineage, and the planner sees the real size of the table (so a small
    result can be broadcast on its measured size).
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
