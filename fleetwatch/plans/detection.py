"""Jobs of the cleaning, profiling and detection stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch import schema
from fleetwatch.operators import detect, profile
from fleetwatch.operators.clean import remaining_useful_life as rul_of
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import folders
from fleetwatch.sinks.loaders import write_alerts_if_empty as guarded_write
from fleetwatch.workspace import fresh_path


def upsert_corrected_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged current readings table: latest delivery per (unit, cycle).

    The table is written once per session below the shared folder and read
    back; detection and reports start from the same stored table.
    """
    return fleet(spark, tables_dir).clean


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.dataset_summary(fleet(spark, tables_dir).clean)


def sensor_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sensor_stddev(fleet(spark, tables_dir).clean)


def informative_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.informative_sensors(fleet(spark, tables_dir).clean)


def remaining_useful_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rul_of(fleet(spark, tables_dir).clean)


def unit_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unit_sensor_stats(fleet(spark, tables_dir).clean)


def readings_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.readings_long(fleet(spark, tables_dir).clean)


def sensor_rul_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.sensor_rul_correlation(fleet(spark, tables_dir).labelled)


def approx_sensor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_sensor_quantiles(fleet(spark, tables_dir).clean)


def approx_unit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_unit_count(fleet(spark, tables_dir).raw_readings)


def approx_heavy_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_heavy_units(fleet(spark, tables_dir).raw_readings)


def unit_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.unit_lifecycle(fleet(spark, tables_dir).clean)


def unit_z_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.unit_z_scores(f.scored(), f.kept())


def sensor_flags(spark: SparkSession, tables_dir: str, threshold: float = schema.THRESHOLD) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.sensor_flags(f.scored(), f.kept(), threshold)


def row_anomaly_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.row_anomaly_flag(f.scored(), f.kept())


def anomalous_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.anomalous_readings(f.scored(), f.kept())


def anomaly_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.anomaly_rate(detect.row_anomaly_flag(f.scored(), f.kept()))


def unpivot_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.unpivot_anomalies(f.scored(), f.kept())


def grade_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.grade_severity(detect.unpivot_anomalies(f.scored(), f.kept()))


def assign_alert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.assign_alert_ids(detect.grade_severity(detect.unpivot_anomalies(f.scored(), f.kept())))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return detect.threshold_sweep(f.scored(), f.kept())


def detect_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect alerts and store them in a fresh alerts table guarded by emptiness.

    Returns the stored alert rows; the number written is reported by
    ``write_alerts_if_empty``.
    """
    f = fleet(spark, tables_dir)
    target = fresh_path(spark, "alerts_table")
    guarded_write(f.alerts, target, "detect")
    return folders.read_folder(spark, target, schema.ALERTS_SCHEMA)


