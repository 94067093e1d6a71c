"""Stored tables, read by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("readings", "log_lines", "engines", "sensor_catalog")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that matches this table alone, stored as one file or as a folder of files.

    A file stream takes a folder or a pattern as its source, but not one file.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Changes when files of the table are added, removed or replaced; constant otherwise."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return "none"
    whole = fs.getContentSummary(path)
    return f"{whole.getLength()}-{whole.getFileCount()}-{fs.getFileStatus(path).getModificationTime()}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))
