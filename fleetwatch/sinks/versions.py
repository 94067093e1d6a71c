"""Stores of several tables that change together.

A store is a folder of versions, and a version is a folder with all of the
store's tables. A new version is written aside and appears by one rename, so
readers see all of its tables or none, and a stop at any point leaves the
version before it in place. Older versions stay for those who still read them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.sinks import folders

_PREFIX = "version-"


def current_version(spark: SparkSession, store: str) -> int:
    """The number of the newest version, 0 for a store without any."""
    names = folders.list_names(spark, store)
    return max((int(n.removeprefix(_PREFIX)) for n in names if n.startswith(_PREFIX)), default=0)


def _path(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/{_PREFIX}{version:08d}"


def read_version(spark: SparkSession, store: str, version: int) -> dict[str, DataFrame]:
    """All tables of one version, by name."""
    path = _path(store, version)
    return {name: spark.read.parquet(f"{path}/{name}") for name in folders.list_names(spark, path)}


def publish_version(spark: SparkSession, store: str, tables: dict[str, DataFrame], after: int) -> int:
    """Publishes ``tables`` as the version that follows ``after``, and returns its number.

    ``after`` is the version that the tables were made from, or 0. If another
    writer has published since, nothing changes and an error is raised.
    """
    staging = f"{store.rstrip('/')}/_staging-{uuid.uuid4().hex[:12]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{staging}/{name}")
    target = _path(store, after + 1)
    if folders.exists(spark, target) or not folders.rename(spark, staging, target):
        raise RuntimeError(f"{store} has a newer version than {after}")
    return after + 1
