"""Data-quality jobs over the raw feed, the registry and the alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import quality
from fleetwatch.plans.context import fleet
from fleetwatch.workspace import fresh_path


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.duplicate_keys(f.engines, f.raw_readings)


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.orphan_rows(f.raw_readings, f.engines)


def column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.column_violations(f.raw_readings, f.engines)


def readings_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.readings_quality_report(f.raw_readings, f.engines)


def alerts_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.alerts_integrity_report(f.alerts, f.clean)


def engine_metadata_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.engine_metadata_conflicts(fleet(spark, tables_dir).engines)


def current_engine_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the current registry table to a fresh location and returns it."""
    path = fresh_path(spark, "current_engine_registry")
    quality.current_engine_registry(fleet(spark, tables_dir).engines).write.parquet(path)
    return spark.read.parquet(path)


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings(fleet(spark, tables_dir).raw_readings)


def cycle_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.cycle_gaps(fleet(spark, tables_dir).clean)


def registration_at_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return quality.registration_at_reading(f.clean, f.engines)
