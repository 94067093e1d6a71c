"""Small reshaping helpers used by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_constant_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast: its size is one row by construction. Spark
    may plan this as a nested loop, which here visits every row once.
    """
    return with_constant_key(df).join(F.broadcast(with_constant_key(one_row)), "_one").drop("_one")


def long_rows(df: DataFrame, ids: list[str], fields: dict[str, dict[str, Column]]) -> DataFrame:
    """Wide to long with several value columns per name.

    ``fields`` maps each name (for example ``sensor_2``) to the output
    columns of its row. One row per name is emitted by ``inline`` of an array
    of structs, which stays inside code generation.
    """
    structs = [
        F.struct(F.lit(name).alias("sensor_name"), *[c.alias(k) for k, c in cols.items()])
        for name, cols in fields.items()
    ]
    return df.select(*ids, F.inline(F.array(*structs)))


def column_stats(
    df: DataFrame, keys: list[str], columns: list[str], stats: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """The same aggregates of many numeric columns: one row per key with ``<column>__<stat>``.

    The columns are aggregated as rows. Side by side, their aggregates make one
    method that is too large for the JVM to compile, which takes several times as long.
    """
    values = df.select(*keys, F.posexplode(F.array(*columns)).alias("_column", "_value"))
    per_column = values.groupBy(*keys, "_column").agg(*[stat("_value").alias(name) for name, stat in stats.items()])
    rows = F.array_sort(F.collect_list(F.struct("_column", *stats))).alias("_rows")
    wide = [F.get("_rows", F.lit(i))[name].alias(f"{c}__{name}") for i, c in enumerate(columns) for name in stats]
    return per_column.groupBy(*keys).agg(rows).select(*keys, *wide)
