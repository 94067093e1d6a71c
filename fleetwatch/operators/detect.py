"""Per-unit z-score detection and severity-graded alerts.

Scoring needs each unit's mean and sample standard deviation over its whole
life. Those are computed with a ``groupBy`` on the unit (partial aggregation
absorbs a hot unit) and joined back to the readings, which keeps the readings
spread over all tasks; a window over the unit would funnel a hot unit into a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.functions import beyond, exact_ratio_2dp, sample_stddev, severity_of, zero_safe_z
from fleetwatch.operators.frames import column_stats, long_rows
from fleetwatch.operators.ordering import number_rows
from fleetwatch.workspace import materialize

Z_LONG_SCHEMA = "unit_id BIGINT, cycle INT, sensor_name STRING, z_score DOUBLE"
FLAGS_SCHEMA = "unit_id BIGINT, cycle INT, sensor_name STRING, z_score DOUBLE, flagged BOOLEAN"
GRADED_SCHEMA = "unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING"
ALERTS_DDL = "alert_id BIGINT, unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING"


def z_col(sensor: str) -> str:
    return f"{sensor}__z"


def unit_moments(clean: DataFrame, sensors: list[str]) -> DataFrame:
    """Per unit and sensor: mean and sample stddev of the non-NULL values (wide)."""
    return column_stats(clean, ["unit_id"], sensors, {"mean": F.avg, "sd": sample_stddev})


def score(clean: DataFrame, sensors: list[str], moments: DataFrame | None = None) -> DataFrame:
    """The clean readings plus one ``<sensor>__z`` column per kept sensor.

    ``z = (value - mean) / sd`` over the unit's whole life; 0.0 on every row
    when ``sd`` is 0 (also where the value is NULL); NULL when the unit has
    fewer than two values or the value is NULL.
    """
    if not sensors:
        return clean
    moments = unit_moments(clean, sensors) if moments is None else moments
    joined = clean.join(moments, "unit_id")
    z = [
        zero_safe_z(F.col(s), F.col(f"{s}__mean"), F.col(f"{s}__sd")).alias(z_col(s)) for s in sensors
    ]
    return joined.select(*clean.columns, *z)


def _empty(df: DataFrame, ddl: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], ddl)


def unit_z_scores(scored: DataFrame, sensors: list[str]) -> DataFrame:
    """One row per clean reading and kept sensor: ``unit_id, cycle, sensor_name, z_score``."""
    if not sensors:
        return _empty(scored, Z_LONG_SCHEMA)
    return long_rows(scored, ["unit_id", "cycle"], {s: {"z_score": F.col(z_col(s))} for s in sensors})


def _flag(z, threshold: float):
    return F.coalesce(beyond(z, threshold), F.lit(False))


def sensor_flags(scored: DataFrame, sensors: list[str], threshold: float = schema.THRESHOLD) -> DataFrame:
    """Adds ``flagged``: ``abs(z_score) > threshold``, false for a NULL score."""
    if not sensors:
        return _empty(scored, FLAGS_SCHEMA)
    return long_rows(
        scored,
        ["unit_id", "cycle"],
        {s: {"z_score": F.col(z_col(s)), "flagged": _flag(F.col(z_col(s)), threshold)} for s in sensors},
    )


def flagged_count(sensors: list[str], threshold: float = schema.THRESHOLD):
    """Number of kept sensors flagged on a row, as an INT expression."""
    total = F.lit(0)
    for s in sensors:
        total = total + _flag(F.col(z_col(s)), threshold).cast("int")
    return total.cast("int")


def row_anomaly_flag(scored: DataFrame, sensors: list[str], threshold: float = schema.THRESHOLD) -> DataFrame:
    """``unit_id, cycle, anomaly, flagged_sensors`` for every clean reading."""
    n = flagged_count(sensors, threshold)
    return scored.select("unit_id", "cycle", (n > 0).alias("anomaly"), n.alias("flagged_sensors"))


def anomalous_readings(scored: DataFrame, sensors: list[str], threshold: float = schema.THRESHOLD) -> DataFrame:
    """The clean readings with at least one flagged kept sensor, measured columns only."""
    return scored.where(flagged_count(sensors, threshold) > 0).select("unit_id", "cycle", *schema.MEASURES)


def anomaly_rate(flags: DataFrame) -> DataFrame:
    """Anomalous readings, all readings and the exact percentage."""
    agg = flags.agg(
        F.count_if(F.col("anomaly")).cast("long").alias("anomaly_count"),
        F.count(F.lit(1)).alias("reading_count"),
    )
    return agg.select(
        "anomaly_count",
        "reading_count",
        exact_ratio_2dp(F.lit(100) * F.col("anomaly_count"), F.col("reading_count")).alias("anomaly_pct"),
    )


def unpivot_anomalies(scored: DataFrame, sensors: list[str], threshold: float = schema.THRESHOLD) -> DataFrame:
    """One row per flagged sensor value: ``unit_id, cycle, sensor_name, z_score``.

    The scores are turned into rows first and then judged by one short
    condition, which is much faster than one long condition over all sensors.
    """
    if not sensors:
        return _empty(scored, Z_LONG_SCHEMA)
    scores = F.array(*[z_col(s) for s in sensors])
    names = F.array(*[F.lit(s) for s in sensors])
    flagged = scored.select("unit_id", "cycle", F.posexplode(scores).alias("_sensor", "z_score")).where(
        _flag(F.col("z_score"), threshold)
    )
    return flagged.select("unit_id", "cycle", F.get(names, F.col("_sensor")).alias("sensor_name"), "z_score")


def grade_severity(
    anomalies: DataFrame, medium: float = schema.MEDIUM_CUTOFF, high: float = schema.HIGH_CUTOFF
) -> DataFrame:
    """Adds ``severity``: HIGH above ``high``, MEDIUM above ``medium``, else LOW."""
    return anomalies.select(
        "unit_id", "cycle", "sensor_name", severity_of(F.col("z_score"), medium, high).alias("severity")
    )


def assign_alert_ids(graded: DataFrame) -> DataFrame:
    """Numbers alerts 1..N in order of unit, cycle and sensor number.

    The numbering is a distributed dense row number (range-partitioned sort
    plus per-partition offsets), so no single task holds all alerts and a
    repartitioned input gets the same ids. The alerts are stored before that:
    finding the ranges reads them once more, and would repeat the detection.
    """
    keyed = materialize(graded, "graded_alerts").withColumn("_pos", F.substring_index("sensor_name", "_", -1).cast("int"))
    numbered = number_rows(keyed, ["unit_id", "cycle", "_pos", "sensor_name"], "alert_id")
    return numbered.select("alert_id", "unit_id", "cycle", "sensor_name", "severity")


def detect_alerts(
    clean: DataFrame,
    sensors: list[str],
    threshold: float = schema.THRESHOLD,
    medium: float = schema.MEDIUM_CUTOFF,
    high: float = schema.HIGH_CUTOFF,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Alert rows for the clean readings, given the kept sensors (and optionally their unit moments)."""
    if not sensors:
        return _empty(clean, ALERTS_DDL)
    graded = grade_severity(unpivot_anomalies(score(clean, sensors, moments), sensors, threshold), medium, high)
    return assign_alert_ids(graded)


SWEEP_THRESHOLDS = (2.5, 3.0, 3.5, 4.0, 4.5, 5.0)


def threshold_sweep(scored: DataFrame, sensors: list[str], thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Flagged values, anomalous readings and alerted units at each threshold.

    Counted per unit first (a partial aggregate), then over the units, so the
    distinct-unit counts need no distinct aggregation. The grouping key is the
    unit as text: grouped by the very key that the scores were joined on, the
    join's partitions would be kept, and a hot unit could not be split.
    """
    per_unit = []
    for i, t in enumerate(thresholds):
        n = flagged_count(sensors, t) if sensors else F.lit(0)
        per_unit += [F.sum(n).cast("long").alias(f"v{i}"), F.count_if(n > 0).cast("long").alias(f"r{i}")]
    units = scored.groupBy(F.col("unit_id").cast("string").alias("unit")).agg(*per_unit)
    totals = []
    for i, _ in enumerate(thresholds):
        totals += [
            F.coalesce(F.sum(f"v{i}"), F.lit(0)).cast("long").alias(f"v{i}"),
            F.coalesce(F.sum(f"r{i}"), F.lit(0)).cast("long").alias(f"r{i}"),
            F.count_if(F.col(f"r{i}") > 0).cast("long").alias(f"u{i}"),
        ]
    wide = units.agg(*totals)
    rows = [
        F.struct(
            F.lit(float(t)).cast("double").alias("threshold"),
            F.col(f"v{i}").alias("flagged_values"),
            F.col(f"r{i}").alias("anomalous_readings"),
            F.col(f"u{i}").alias("alerted_units"),
        )
        for i, t in enumerate(thresholds)
    ]
    return wide.select(F.inline(F.array(*rows)))


__all__ = [
    "unit_moments",
    "score",
    "unit_z_scores",
    "sensor_flags",
    "row_anomaly_flag",
    "anomalous_readings",
    "anomaly_rate",
    "unpivot_anomalies",
    "grade_severity",
    "assign_alert_ids",
    "detect_alerts",
    "threshold_sweep",
]
