"""Trend charts: each sensor's course over a unit's life, thinned to what a screen can show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.operators.frames import long_rows

KEY = ["unit_id", "sensor_name", "cycle"]


def trend_charts(clean: DataFrame, alerts: DataFrame, sensors: list[str], width: int = 400) -> DataFrame:
    """The points of every unit's chart of each sensor.

    A unit's cycles are divided into ``width`` intervals. Of each, the first,
    last, smallest and greatest value are kept (the earliest of equal ones), and
    so is every value with an alert, whose ``severity`` comes with it. NULLs
    are no points.
    """
    # As BIGINT: the product with the width exceeds an INT for cycles beyond some five million.
    ends = [F.min("cycle").cast("long").alias("first"), F.max("cycle").cast("long").alias("last")]
    life = clean.groupBy("unit_id").agg(*ends)
    place = F.floor((F.col("cycle") - F.col("first")) * width / (F.col("last") - F.col("first") + 1))
    placed = clean.select("unit_id", "cycle", *sensors).join(life, "unit_id").withColumn("place", place)
    corners = []
    for s in sensors:
        by_cycle = F.when(F.col(s).isNotNull(), F.struct("cycle", F.col(s).alias("value")))
        by_value = F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("value"), F.col("cycle")))
        latest_least = F.when(F.col(s).isNotNull(), F.struct(F.col(s).alias("value"), (-F.col("cycle")).alias("cycle")))
        high = F.max(latest_least)
        ends = [F.min(by_cycle), F.max(by_cycle), F.min(by_value)]
        points = [F.struct(e["cycle"].alias("cycle"), e["value"].alias("value")) for e in ends]
        points.append(F.struct((-high["cycle"]).alias("cycle"), high["value"].alias("value")))
        corners.append(F.array_distinct(F.array(*points)).alias(s))
    charts = placed.groupBy("unit_id", "place").agg(*corners)
    points = long_rows(charts, ["unit_id"], {s: {"points": F.col(s)} for s in sensors})
    points = points.select("unit_id", "sensor_name", F.inline("points")).where("value is not null")

    graded = alerts.where(F.col("sensor_name").isin(sensors)).groupBy("unit_id", "cycle")
    graded = graded.agg(F.map_from_entries(F.collect_list(F.struct("sensor_name", "severity"))).alias("grades"))
    alerted = long_rows(
        clean.join(graded, ["unit_id", "cycle"]),
        ["unit_id", "cycle"],
        {s: {"value": F.col(s), "severity": F.try_element_at("grades", F.lit(s))} for s in sensors},
    ).where("severity is not null")
    unmarked = points.select(*KEY, "value", F.lit(None).cast("string").alias("severity"))
    # Each point once, with the severity if it is known.
    both = unmarked.unionByName(alerted.select(unmarked.columns))
    return both.groupBy(*KEY).agg(F.max("value").alias("value"), F.max("severity").alias("severity"))
