"""Reports over the alerts table: risk rankings, shares and warning lead times.

Reports start from the alerts, so units and sensors without alerts are
absent. Where a report needs the remaining useful life at an alerted cycle it
uses the unit's last cycle (a per-unit aggregate) rather than joining the
whole readings table back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions import exact_ratio_2dp
from fleetwatch.functions.columns import severity_from_rank, severity_rank
from fleetwatch.operators.clean import unit_last_cycle
from fleetwatch.operators.frames import attach_row
from fleetwatch.operators.ordering import number_rows


def _is(severity: str):
    return F.col("severity") == F.lit(severity)


def severity_breakdown(alerts: DataFrame) -> DataFrame:
    """Per alerted unit: total alerts and HIGH, MEDIUM and LOW counts (0 when none)."""
    return alerts.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(_is("HIGH")).cast("long").alias("high_alerts"),
        F.count_if(_is("MEDIUM")).cast("long").alias("medium_alerts"),
        F.count_if(_is("LOW")).cast("long").alias("low_alerts"),
    )


def riskiest_units(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the most alerts; ties by ascending unit id.

    A ``limit`` after ``orderBy`` plans as a top-k (``TakeOrderedAndProject``):
    each task keeps only k rows.
    """
    return severity_breakdown(alerts).orderBy(F.desc("total_alerts"), F.asc("unit_id")).limit(k)


def top_units_by_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The dashboard ranking: ``riskiest_units`` without severity columns."""
    return riskiest_units(alerts, k).select("unit_id", "total_alerts")


def alerts_per_sensor(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, most first, ties by sensor name."""
    return (
        alerts.groupBy("sensor_name")
        .agg(F.count(F.lit(1)).alias("alerts_count"))
        .orderBy(F.desc("alerts_count"), F.asc("sensor_name"))
    )


def sensor_alert_share(alerts: DataFrame) -> DataFrame:
    """Each sensor's alerts and exact percentage of all alerts, most first."""
    per_sensor = alerts.groupBy("sensor_name").agg(F.count(F.lit(1)).alias("alerts_count"))
    total = alerts.agg(F.count(F.lit(1)).alias("_total"))
    return (
        attach_row(per_sensor, total)
        .select(
            "sensor_name",
            "alerts_count",
            exact_ratio_2dp(F.lit(100) * F.col("alerts_count"), F.col("_total")).alias("percentage"),
        )
        .orderBy(F.desc("alerts_count"), F.asc("sensor_name"))
    )


def severity_by_sensor(alerts: DataFrame) -> DataFrame:
    """Alerts per (sensor, severity) pair that occurs."""
    return alerts.groupBy("sensor_name", "severity").agg(F.count(F.lit(1)).alias("alerts"))


def first_alert_cycle(alerts: DataFrame) -> DataFrame:
    """Earliest alerted cycle per unit, of any sensor or severity."""
    return alerts.groupBy("unit_id").agg(F.min("cycle").alias("first_alert_cycle"))


def first_alert_rul(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Remaining useful life at each alerted unit's first alert.

    Every alert sits on a clean reading, so the RUL there is the unit's last
    clean cycle minus the first alerted cycle: two per-unit tables are joined,
    never the readings themselves.
    """
    return (
        first_alert_cycle(alerts)
        .join(unit_last_cycle(clean), "unit_id")
        .select(
            "unit_id",
            "first_alert_cycle",
            (F.col("last_cycle") - F.col("first_alert_cycle")).cast("int").alias("rul_at_first_alert"),
        )
    )


def first_alert_rul_stats(first_rul: DataFrame) -> DataFrame:
    """Exact mean (2 places), minimum and maximum RUL at first alert; NULLs with no alerts."""
    return first_rul.agg(
        exact_ratio_2dp(F.sum("rul_at_first_alert"), F.count("rul_at_first_alert")).alias(
            "avg_rul_at_first_alert"
        ),
        F.min("rul_at_first_alert").cast("int").alias("min_rul_at_first_alert"),
        F.max("rul_at_first_alert").cast("int").alias("max_rul_at_first_alert"),
    )


def earliest_warnings(first_rul: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with the most life left at their first alert."""
    return first_rul.orderBy(F.desc("rul_at_first_alert"), F.asc("unit_id")).limit(k)


def approx_rul_at_first_alert_quantiles(first_rul: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count of alerted units with sketch-based median and 90th percentile."""
    q = F.percentile_approx("rul_at_first_alert", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return first_rul.agg(F.count(F.lit(1)).alias("alerted_units"), q.alias("_q")).select(
        "alerted_units", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def fleet_kpis(clean: DataFrame, alerts: DataFrame) -> DataFrame:
    """Monitored units (from readings), total alerts and HIGH alerts."""
    units = clean.agg(F.count_distinct("unit_id").alias("unit_count"))
    counts = alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"), F.count_if(_is("HIGH")).cast("long").alias("high_alerts")
    )
    return attach_row(units, counts).select(
        "unit_count",
        F.coalesce("total_alerts", F.lit(0)).cast("long").alias("total_alerts"),
        F.coalesce("high_alerts", F.lit(0)).cast("long").alias("high_alerts"),
    )


def _alerts_with_rul(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    return alerts.join(unit_last_cycle(clean), "unit_id").withColumn(
        "rul", (F.col("last_cycle") - F.col("cycle")).cast("int")
    )


def alerts_by_rul_band(alerts: DataFrame, clean: DataFrame, width: int = 25) -> DataFrame:
    """Alerts, HIGH alerts and distinct units per band of ``width`` RUL cycles."""
    banded = _alerts_with_rul(alerts, clean).withColumn(
        "rul_band", (F.floor(F.col("rul") / F.lit(width)) * F.lit(width)).cast("int")
    )
    per_unit = banded.groupBy("rul_band", "unit_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(_is("HIGH")).alias("h")
    )
    return per_unit.groupBy("rul_band").agg(
        F.sum("n").cast("long").alias("alerts"),
        F.sum("h").cast("long").alias("high_alerts"),
        F.count(F.lit(1)).alias("units"),
    )


def sensor_first_alert(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Per unit and sensor: first alerted cycle, RUL there, and alert count."""
    per = alerts.groupBy("unit_id", "sensor_name").agg(
        F.min("cycle").alias("first_alert_cycle"), F.count(F.lit(1)).alias("alerts")
    )
    return per.join(unit_last_cycle(clean), "unit_id").select(
        "unit_id",
        "sensor_name",
        "first_alert_cycle",
        (F.col("last_cycle") - F.col("first_alert_cycle")).cast("int").alias("rul_at_first_alert"),
        "alerts",
    )


def daily_alert_counts(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Alerts, HIGH alerts and distinct units per calendar day of recording.

    The join to the readings is on (unit, cycle), a high-cardinality key, so a
    hot unit spreads over all partitions.
    """
    dated = alerts.join(clean.select("unit_id", "cycle", "recorded_at"), ["unit_id", "cycle"]).withColumn(
        "day", F.to_date("recorded_at")
    )
    per_unit = dated.groupBy("day", "unit_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(_is("HIGH")).alias("h"))
    return per_unit.groupBy("day").agg(
        F.sum("n").cast("long").alias("alerts"),
        F.sum("h").cast("long").alias("high_alerts"),
        F.count(F.lit(1)).alias("units"),
    )


def alert_runs(alerts: DataFrame) -> DataFrame:
    """Runs of consecutive alerted cycles per unit and sensor.

    Alerts are numbered in (unit, sensor, cycle) order with a distributed row
    number; within a run ``cycle - number`` is constant, so each run is one
    group of an ordinary aggregate (gaps and islands), with no window per unit.
    """
    numbered = number_rows(alerts.select("unit_id", "sensor_name", "cycle", "severity"), ["unit_id", "sensor_name", "cycle"], "_seq")
    return (
        numbered.groupBy("unit_id", "sensor_name", (F.col("cycle") - F.col("_seq")).alias("_island"))
        .agg(
            F.min("cycle").alias("start_cycle"),
            F.max("cycle").alias("end_cycle"),
            F.max(severity_rank(F.col("severity"))).alias("_rank"),
        )
        .select(
            "unit_id",
            "sensor_name",
            "start_cycle",
            "end_cycle",
            (F.col("end_cycle") - F.col("start_cycle") + F.lit(1)).cast("int").alias("length"),
            severity_from_rank(F.col("_rank")).alias("max_severity"),
        )
    )


def current_dataset(engines: DataFrame) -> DataFrame:
    """Each registered unit's dataset: latest registration, ties to the smallest value.

    Returns ``unit_id, dataset`` with the value trimmed and upper-cased,
    'UNKNOWN' when it is NULL.
    """
    latest = engines.groupBy("unit_id").agg(F.max("registered_at").alias("registered_at"))
    chosen = (
        engines.join(latest, ["unit_id", "registered_at"])
        .groupBy("unit_id")
        .agg(F.min("dataset").alias("dataset"))
    )
    return chosen.select(
        "unit_id", F.coalesce(F.upper(F.trim(F.col("dataset"))), F.lit("UNKNOWN")).alias("dataset")
    )


def dataset_alert_summary(clean: DataFrame, alerts: DataFrame, engines: DataFrame) -> DataFrame:
    """Units, alerted units, alerts, HIGH alerts and mean lead time per dataset."""
    units = clean.select("unit_id").distinct()
    per_unit_alerts = alerts.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(_is("HIGH")).alias("high_alerts")
    )
    lead = first_alert_rul(alerts, clean).select("unit_id", "rul_at_first_alert")
    per_unit = (
        units.join(current_dataset(engines), "unit_id", "left")
        .join(per_unit_alerts, "unit_id", "left")
        .join(lead, "unit_id", "left")
        .select(
            F.coalesce("dataset", F.lit("UNREGISTERED")).alias("dataset"),
            F.coalesce("alerts", F.lit(0)).alias("alerts"),
            F.coalesce("high_alerts", F.lit(0)).alias("high_alerts"),
            "rul_at_first_alert",
        )
    )
    return per_unit.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("alerts") > 0).cast("long").alias("alerted_units"),
        F.sum("alerts").cast("long").alias("alerts"),
        F.sum("high_alerts").cast("long").alias("high_alerts"),
        exact_ratio_2dp(F.sum("rul_at_first_alert"), F.count("rul_at_first_alert")).alias(
            "avg_rul_at_first_alert"
        ),
    )


def alert_horizon_precision(alerts: DataFrame, clean: DataFrame, horizon: int = 30) -> DataFrame:
    """Per sensor: how many alerts fall within ``horizon`` cycles of failure.

    ``precision_pct`` is the exact share of the sensor's alerts with
    ``rul <= horizon``; ``base_rate_pct`` the share of all clean readings that
    close to failure; ``lift`` their ratio. A lift well above 1 marks a sensor
    whose alerts foreshadow failure rather than fire at random.
    """
    within = F.col("rul") <= F.lit(horizon)
    per_sensor = _alerts_with_rul(alerts, clean).groupBy("sensor_name").agg(
        F.count(F.lit(1)).alias("alerts"), F.count_if(within).cast("long").alias("alerts_within_horizon")
    )
    labelled = clean.select("unit_id", "cycle").join(unit_last_cycle(clean), "unit_id").withColumn(
        "rul", F.col("last_cycle") - F.col("cycle")
    )
    base = labelled.agg(F.count(F.lit(1)).alias("_readings"), F.count_if(within).cast("long").alias("_near"))
    out = attach_row(per_sensor, base)
    return out.select(
        "sensor_name",
        "alerts",
        "alerts_within_horizon",
        exact_ratio_2dp(F.lit(100) * F.col("alerts_within_horizon"), F.col("alerts")).alias("precision_pct"),
        exact_ratio_2dp(F.lit(100) * F.col("_near"), F.col("_readings")).alias("base_rate_pct"),
        F.try_divide(
            F.col("alerts_within_horizon") / F.col("alerts"), F.col("_near") / F.col("_readings")
        ).alias("lift"),
    )
