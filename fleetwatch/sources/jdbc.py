"""Reading and writing the stored tables over JDBC (for a relational store).

Reads are split into ``num_partitions`` parallel range queries on an integer
column (the unit), with bounds taken from one pushed-down ``MIN``/``MAX``
query, so no task fetches the whole table. Writes append in statement
batches; validate first (``operators.quality``), since a JDBC append commits
per task, not all at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str = "unit_id",
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    quote: str = '"',
) -> DataFrame:
    """Scan ``table`` as ``num_partitions`` range queries on ``partition_column``.

    ``quote`` quotes the column in the bounds query (Spark creates tables with
    quoted, case-preserving names; use a backtick for MySQL).
    """
    props = dict(properties or {})
    col = f"{quote}{partition_column}{quote}"
    bounds_query = f"(SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=num_partitions,
        properties=props,
    )


def append_jdbc_table(
    df: DataFrame, url: str, table: str, batch_size: int = 1000, properties: dict[str, str] | None = None
) -> None:
    """Append ``df`` to ``table`` with ``batch_size`` rows per insert batch."""
    props = {**(properties or {}), "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode="append", properties=props)
