"""The clean readings table and the remaining-useful-life label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.functions import clean_double

STRETCH = 10_000  # cycles of a unit that are kept together


def upsert_corrected_readings(raw: DataFrame) -> DataFrame:
    """One current row per (unit_id, cycle): the latest delivery wins.

    Rows without a cycle are left out. Exact repeats collapse; among differing
    rows tied on the greatest ``ingested_at`` the one with the greatest values
    in column order is kept (NULL lowest), a deterministic choice. NaN and
    infinities become NULL in the kept row.

    Rows are dealt out by unit and stretch of cycles, so the readings of a unit
    stay together: later aggregates per unit then get about one row per unit,
    not one per unit and task. A hot unit is still spread over many partitions,
    one stretch at a time.
    """
    payload = schema.MEASURES + ["recorded_at"]
    latest = (
        raw.where(F.col("cycle").isNotNull())
        .withColumn("_stretch", F.floor(F.col("cycle") / STRETCH))
        .repartition("unit_id", "_stretch")
        .groupBy("unit_id", "_stretch", "cycle")
        .agg(F.max(F.struct("ingested_at", *payload)).alias("r"))
    )
    return latest.select(
        "unit_id",
        "cycle",
        *[clean_double(F.col(f"r.{c}")).alias(c) for c in schema.MEASURES],
        F.col("r.recorded_at").alias("recorded_at"),
        F.col("r.ingested_at").alias("ingested_at"),
    )


def unit_last_cycle(readings: DataFrame) -> DataFrame:
    """Greatest cycle per unit: a partial aggregate, safe for a hot unit."""
    return readings.groupBy("unit_id").agg(F.max("cycle").alias("last_cycle"))


def with_rul(readings: DataFrame) -> DataFrame:
    """Adds ``rul`` = the unit's greatest cycle minus this cycle.

    The per-unit maximum is aggregated first and joined back, rather than a
    window over ``unit_id``: a window would put all rows of a hot unit into one
    task, while the aggregate is combined map-side and the join is small on
    one side (broadcast when its measured size allows, otherwise a sort-merge
    join whose skewed partitions adaptive execution splits).
    """
    last = unit_last_cycle(readings)
    return readings.join(last, "unit_id").withColumn(
        "rul", (F.col("last_cycle") - F.col("cycle")).cast("int")
    ).drop("last_cycle")


def remaining_useful_life(clean: DataFrame) -> DataFrame:
    """``unit_id, cycle, rul`` for each clean reading; 0 on a unit's last cycle."""
    return with_rul(clean.select("unit_id", "cycle")).select("unit_id", "cycle", "rul")
