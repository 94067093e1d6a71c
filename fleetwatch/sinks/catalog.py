"""Stored-table definitions in Spark's catalog.

The three tables are created as Parquet tables below a location the caller
names (a shared file system on a cluster). Spark's file tables enforce the
``VARCHAR(n)`` limits but no keys and no ``NOT NULL``; those constraints are
checked by the data-quality jobs (``operators.quality``) before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENGINES_DDL = "unit_id BIGINT, dataset VARCHAR(10), fault_mode VARCHAR(50), condition VARCHAR(50)"
READINGS_DDL = (
    "unit_id BIGINT, cycle INT, "
    + ", ".join(f"setting_{i} DOUBLE" for i in range(1, 4))
    + ", "
    + ", ".join(f"sensor_{i} DOUBLE" for i in range(1, 22))
    + ", rul INT"
)
ALERTS_DDL = "alert_id BIGINT, unit_id BIGINT, cycle INT, sensor_name VARCHAR(20), severity VARCHAR(10)"


def create_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create ``engines``, ``sensor_readings`` and ``alerts`` if absent; list their columns."""
    root = location.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    for name, ddl in (("engines", ENGINES_DDL), ("sensor_readings", READINGS_DDL), ("alerts", ALERTS_DDL)):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet LOCATION '{root}/{name}'")
    rows = []
    for name in ("engines", "sensor_readings", "alerts"):
        for i, f in enumerate(spark.table(f"{database}.{name}").schema.fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name STRING, position INT, column_name STRING, data_type STRING")
