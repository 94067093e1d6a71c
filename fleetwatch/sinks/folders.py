"""Table folders with all-or-nothing appends.

A stored table is a folder; every append is one sub-folder ``batch-<id>``.
Spark writes the batch into a hidden staging folder (names starting with an
underscore are skipped by readers) and a single directory rename publishes it,
so readers see a batch completely or not at all, and an append with an id that
is already published is skipped. That makes a rerun after a stop safe: work
that was published is not repeated and work that was not is redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def write_marker(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def read_folder(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All published batches of a table folder; empty with ``schema`` if there are none."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def batch_path(table_dir: str, batch_id: str) -> str:
    return f"{table_dir.rstrip('/')}/batch-{batch_id}"


def is_published(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    return exists(spark, batch_path(table_dir, batch_id))


def publish(df: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Append ``df`` to ``table_dir`` as batch ``batch_id``, all or nothing.

    Returns False (and writes nothing visible) when that batch is already
    published.
    """
    spark = df.sparkSession
    final = batch_path(table_dir, batch_id)
    if exists(spark, final):
        return False
    staging = f"{table_dir.rstrip('/')}/_staging-{batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(staging)
    if not rename(spark, staging, final):
        if exists(spark, final):
            return False
        raise RuntimeError(f"could not publish {staging} as {final}")
    return True
