"""Dashboard data sets for one unit and one sensor.

Every function filters on the unit first; the filter reaches the Parquet scan
(row-group skipping on ``unit_id``) and all later work touches one unit only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.functions import sample_stddev, zero_safe_z
from fleetwatch.operators.clean import unit_last_cycle, with_rul


def _check_sensor(sensor: str) -> None:
    if sensor not in schema.SENSORS:
        raise ValueError(f"unknown sensor {sensor!r}; expected one of sensor_1 .. sensor_21")


def unit_list(clean: DataFrame) -> DataFrame:
    """Distinct monitored units, ascending."""
    return clean.select("unit_id").distinct().orderBy("unit_id")


def sensor_trend(clean: DataFrame, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    """``cycle, value`` of one sensor over one unit's life, NULL kept, by cycle."""
    _check_sensor(sensor)
    return (
        clean.where(F.col("unit_id") == F.lit(unit))
        .select("cycle", F.col(sensor).alias("value"))
        .orderBy("cycle")
    )


def unit_sensor_alerts(alerts: DataFrame, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    """The alerts of one unit on one sensor (exact, case-sensitive match)."""
    return alerts.where((F.col("unit_id") == F.lit(unit)) & (F.col("sensor_name") == F.lit(sensor))).select(
        "alert_id", "unit_id", "cycle", "sensor_name", "severity"
    )


def anomaly_points(clean: DataFrame, alerts: DataFrame, unit: int = 1, sensor: str = "sensor_2") -> DataFrame:
    """Trend points whose cycle carries an alert for the unit and sensor (a semi join)."""
    cycles = unit_sensor_alerts(alerts, unit, sensor).select("cycle")
    return sensor_trend(clean, unit, sensor).join(cycles, "cycle", "left_semi").orderBy("cycle")


def unit_alert_detail(alerts: DataFrame, unit: int = 1) -> DataFrame:
    """One unit's alerts by cycle, then sensor number."""
    return (
        alerts.where(F.col("unit_id") == F.lit(unit))
        .select("cycle", "sensor_name", "severity")
        .orderBy("cycle", F.substring_index("sensor_name", "_", -1).cast("int"), "sensor_name")
    )


def preview_readings(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` clean readings by unit and cycle, with ``rul`` (a top-k).

    The rows are taken first, so remaining life is worked out for their units only.
    """
    first = clean.select("unit_id", "cycle", *schema.MEASURES).orderBy("unit_id", "cycle").limit(n)
    # Both broadcast sides hold at most n rows.
    last = unit_last_cycle(clean.join(F.broadcast(first.select("unit_id")), "unit_id", "left_semi"))
    rul = (F.col("last_cycle") - F.col("cycle")).cast("int").alias("rul")
    return first.join(F.broadcast(last), "unit_id").select(*first.columns, rul).orderBy("unit_id", "cycle")


def unit_drilldown(
    clean: DataFrame,
    alerts: DataFrame,
    kept: list[str],
    unit: int = 1,
    sensor: str = "sensor_2",
) -> DataFrame:
    """Value, RUL, z-score and alert severity at every cycle of one unit.

    ``z_score`` is NULL when ``sensor`` is not among the ``kept`` sensors.
    """
    _check_sensor(sensor)
    one = clean.where(F.col("unit_id") == F.lit(unit)).select("unit_id", "cycle", F.col(sensor).alias("value"))
    labelled = with_rul(one)
    if sensor in kept:
        moments = one.groupBy("unit_id").agg(F.avg("value").alias("_mean"), sample_stddev("value").alias("_sd"))
        labelled = labelled.join(moments, "unit_id").withColumn(
            "z_score", zero_safe_z(F.col("value"), F.col("_mean"), F.col("_sd"))
        )
    else:
        labelled = labelled.withColumn("z_score", F.lit(None).cast("double"))
    marks = unit_sensor_alerts(alerts, unit, sensor).select("cycle", "severity")
    return (
        labelled.join(marks, "cycle", "left")
        .select("cycle", "value", "rul", "z_score", "severity")
        .orderBy("cycle")
    )
