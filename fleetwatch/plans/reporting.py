"""Report and dashboard jobs over the stored alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.operators import drilldown, reports
from fleetwatch.plans.context import fleet


def severity_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_breakdown(fleet(spark, tables_dir).alerts)


def riskiest_units(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.riskiest_units(fleet(spark, tables_dir).alerts, k)


def top_units_by_alerts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_units_by_alerts(fleet(spark, tables_dir).alerts, k)


def alerts_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alerts_per_sensor(fleet(spark, tables_dir).alerts)


def sensor_alert_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sensor_alert_share(fleet(spark, tables_dir).alerts)


def severity_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.severity_by_sensor(fleet(spark, tables_dir).alerts)


def first_alert_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.first_alert_cycle(fleet(spark, tables_dir).alerts)


def first_alert_rul(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.first_alert_rul(f.alerts, f.clean)


def first_alert_rul_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.first_alert_rul_stats(reports.first_alert_rul(f.alerts, f.clean))


def earliest_warnings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.earliest_warnings(reports.first_alert_rul(f.alerts, f.clean), k)


def approx_rul_at_first_alert_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.approx_rul_at_first_alert_quantiles(reports.first_alert_rul(f.alerts, f.clean))


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.fleet_kpis(f.clean, f.alerts)


def alerts_by_rul_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.alerts_by_rul_band(f.alerts, f.clean)


def sensor_first_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.sensor_first_alert(f.alerts, f.clean)


def daily_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.daily_alert_counts(f.alerts, f.clean)


def alert_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_runs(fleet(spark, tables_dir).alerts)


def dataset_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.dataset_alert_summary(f.clean, f.alerts, f.engines)


def unit_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drilldown.unit_list(fleet(spark, tables_dir).clean)


def sensor_trend(spark: SparkSession, tables_dir: str, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    return drilldown.sensor_trend(fleet(spark, tables_dir).clean, unit, sensor)


def unit_sensor_alerts(spark: SparkSession, tables_dir: str, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    return drilldown.unit_sensor_alerts(fleet(spark, tables_dir).alerts, unit, sensor)


def anomaly_points(spark: SparkSession, tables_dir: str, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    f = fleet(spark, tables_dir)
    return drilldown.anomaly_points(f.clean, f.alerts, unit, sensor)


def unit_alert_detail(spark: SparkSession, tables_dir: str, unit: int = 1) -> DataFrame:
    return drilldown.unit_alert_detail(fleet(spark, tables_dir).alerts, unit)


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return drilldown.preview_readings(fleet(spark, tables_dir).clean, n)


def unit_drilldown(spark: SparkSession, tables_dir: str, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    f = fleet(spark, tables_dir)
    return drilldown.unit_drilldown(f.clean, f.alerts, f.kept(), unit, sensor)


def alert_horizon_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return reports.alert_horizon_precision(f.alerts, f.clean)
