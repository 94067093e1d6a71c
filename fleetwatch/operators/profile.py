"""Profiles of the clean readings: counts, spreads, correlations, quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.functions import sample_stddev
from fleetwatch.operators.frames import attach_row, column_stats, long_rows


def dataset_summary(clean: DataFrame) -> DataFrame:
    """One row: clean readings and exact distinct units."""
    return clean.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("unit_id").alias("unit_count"),
    )


def sensor_stddev(clean: DataFrame, sensors: list[str] = schema.SENSORS) -> DataFrame:
    """Fleet-wide sample standard deviation per sensor, one row per sensor.

    Each task reduces its readings to one row per sensor before the merge.
    """
    wide = column_stats(clean, [], sensors, {"sd": sample_stddev}).select(*[F.col(f"{s}__sd").alias(s) for s in sensors])
    return wide.unpivot([], sensors, "sensor_name", "stddev").select(
        "sensor_name", F.col("stddev").cast("double").alias("stddev")
    )


def informative_sensors(clean: DataFrame, min_stddev: float = schema.MIN_STDDEV) -> DataFrame:
    """Sensors whose fleet-wide stddev is strictly above ``min_stddev``, with their number."""
    return (
        sensor_stddev(clean)
        .where(F.col("stddev") > F.lit(min_stddev))
        .select("sensor_name", F.substring_index("sensor_name", "_", -1).cast("int").alias("position"))
    )


def kept_sensors(clean: DataFrame, min_stddev: float = schema.MIN_STDDEV) -> list[str]:
    """Names of the informative sensors in sensor order.

    Gathers at most one short row per sensor (21), never readings.
    """
    rows = informative_sensors(clean, min_stddev).collect()
    return sorted((r["sensor_name"] for r in rows), key=schema.sensor_number)


def unit_sensor_stats(clean: DataFrame, sensors: list[str] = schema.SENSORS) -> DataFrame:
    """Count, mean, stddev, min and max of every sensor within every unit.

    A ``groupBy`` on the unit combines partial aggregates map-side, so a hot
    unit costs one row per task before the shuffle.
    """
    aggs = []
    for s in sensors:
        aggs += [
            F.count(s).alias(f"{s}__n"),
            F.avg(s).alias(f"{s}__mean"),
            sample_stddev(s).alias(f"{s}__sd"),
            F.min(s).alias(f"{s}__min"),
            F.max(s).alias(f"{s}__max"),
        ]
    wide = clean.groupBy("unit_id").agg(*aggs)
    fields = {
        s: {
            "value_count": F.col(f"{s}__n").cast("long"),
            "mean_value": F.col(f"{s}__mean").cast("double"),
            "stddev": F.col(f"{s}__sd").cast("double"),
            "min_value": F.col(f"{s}__min").cast("double"),
            "max_value": F.col(f"{s}__max").cast("double"),
        }
        for s in sensors
    }
    return long_rows(wide, ["unit_id"], fields)


def readings_long(clean: DataFrame) -> DataFrame:
    """One row per clean reading and non-NULL setting or sensor value."""
    return (
        clean.select("unit_id", "cycle", *schema.MEASURES)
        .unpivot(["unit_id", "cycle"], schema.MEASURES, "sensor_name", "value")
        .where(F.col("value").isNotNull())
    )


def sensor_rul_correlation(labelled: DataFrame, sensors: list[str] = schema.SENSORS) -> DataFrame:
    """Pearson correlation of each sensor with ``rul`` over rows where it is not NULL.

    NULL when fewer than two pairs or either side is constant.
    """
    aggs = []
    for s in sensors:
        rul_where = F.when(F.col(s).isNotNull(), F.col("rul").cast("double"))
        aggs += [
            F.count(s).alias(f"{s}__n"),
            F.covar_samp(F.col(s), F.col("rul").cast("double")).alias(f"{s}__cov"),
            sample_stddev(s).alias(f"{s}__sx"),
            sample_stddev(rul_where).alias(f"{s}__sy"),
        ]
    wide = labelled.agg(*aggs)
    fields = {}
    for s in sensors:
        sx, sy = F.col(f"{s}__sx"), F.col(f"{s}__sy")
        corr = F.when(
            (F.col(f"{s}__n") >= 2) & (sx > 0) & (sy > 0),
            F.try_divide(F.col(f"{s}__cov"), sx * sy),
        )
        fields[s] = {"pairs": F.col(f"{s}__n").cast("long"), "correlation": corr.cast("double")}
    return long_rows(wide, [], fields)


def approx_sensor_quantiles(
    clean: DataFrame, sensors: list[str] = schema.SENSORS, accuracy: int = 10_000
) -> DataFrame:
    """1st, 50th and 99th percentile of each sensor from a mergeable sketch.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task;
    ``accuracy`` 10,000 bounds the rank error by n / 10,000, well inside 1%.
    """
    probs = F.array(F.lit(0.01), F.lit(0.5), F.lit(0.99))
    aggs = []
    for s in sensors:
        aggs += [F.count(s).alias(f"{s}__n"), F.percentile_approx(s, probs, accuracy).alias(f"{s}__q")]
    wide = clean.agg(*aggs)
    fields = {
        s: {
            "value_count": F.col(f"{s}__n").cast("long"),
            "p01": F.col(f"{s}__q")[0].cast("double"),
            "p50": F.col(f"{s}__q")[1].cast("double"),
            "p99": F.col(f"{s}__q")[2].cast("double"),
        }
        for s in sensors
    }
    return long_rows(wide, [], fields).where(F.col("value_count") > 0)


def approx_unit_count(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct units (1% standard error) and the exact row count."""
    return raw.agg(
        F.approx_count_distinct("unit_id", rsd).cast("long").alias("approx_units"),
        F.count(F.lit(1)).alias("raw_rows"),
    )


def approx_heavy_units(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Units holding at least ``min_share`` of all rows, with their row counts.

    Counting per unit is a partial aggregate (a hot unit is pre-counted in
    every task), so the counts are exact at no extra cost.
    """
    counts = raw.groupBy("unit_id").agg(F.count(F.lit(1)).alias("approx_rows"))
    total = raw.agg(F.count(F.lit(1)).alias("_total"))
    return (
        attach_row(counts, total)
        .where(F.col("approx_rows") >= F.lit(min_share) * F.col("_total"))
        .select("unit_id", "approx_rows")
    )


def unit_lifecycle(clean: DataFrame) -> DataFrame:
    """First and last cycle, readings, missing cycles and recording period per unit."""
    return clean.groupBy("unit_id").agg(
        F.min("cycle").alias("first_cycle"),
        F.max("cycle").alias("last_cycle"),
        F.count(F.lit(1)).alias("readings"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
    ).select(
        "unit_id",
        "first_cycle",
        "last_cycle",
        "readings",
        (F.col("last_cycle") - F.col("first_cycle") + F.lit(1) - F.col("readings")).cast("long").alias("missing_cycles"),
        "first_recorded_at",
        "last_recorded_at",
    )
