"""Groups of sensors that alert together as units near failure."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.functions.columns import sensor_position
from fleetwatch.operators.clean import unit_last_cycle
from fleetwatch.workspace import materialize

GROUP_DDL = "sensors STRING, sensor_count INT, units BIGINT, share DOUBLE, lift DOUBLE"


def co_alerting_sensors(
    alerts: DataFrame, clean: DataFrame, horizon: int = 30, min_share: float = 0.05, min_units: int = 2
) -> DataFrame:
    """Frequent groups of two or more sensors that alert within ``horizon`` cycles of a unit's end.

    A unit counts once for each group, however often its sensors alert. A
    group is left out if a larger one holds for the same units. ``lift`` tells
    how much more often the sensors meet than they would by chance.
    """
    late = alerts.join(unit_last_cycle(clean), "unit_id").where(F.col("last_cycle") - F.col("cycle") <= horizon)
    baskets = materialize(late.groupBy("unit_id").agg(F.collect_set("sensor_name").alias("items")), "late_sensors")
    n = baskets.count()
    if not n:
        return alerts.sparkSession.createDataFrame([], GROUP_DDL)
    # Half a unit less, so that rounding never leaves out a group on the limit.
    support = max(0.0, (max(min_units, min_share * n) - 0.5) / n)
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
    found = found.where((F.col("freq") >= min_units) & (F.col("freq") >= min_share * n - 1e-9))
    found = materialize(found.select(F.array_sort("items").alias("items"), "freq"), "sensor_groups")

    # A group is covered by one with a further sensor and as many units.
    smaller = found.select(F.explode("items").alias("left_out"), "items", "freq")
    covered = smaller.select(F.array_remove("items", F.col("left_out")).alias("items"), "freq").distinct()
    groups = found.where(F.size("items") > 1).join(covered, ["items", "freq"], "left_anti")
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("sensor"), (F.col("freq") / n).alias("usual"))
    parts = groups.select("items", "freq", F.explode("items").alias("sensor")).join(single, "sensor")
    named = F.array_sort(F.collect_list(F.struct(sensor_position(F.col("sensor")).alias("n"), "sensor")))
    lifted = parts.groupBy("items", "freq").agg(named.alias("named"), F.product("usual").alias("chance"))
    share = F.col("freq") / n
    return lifted.select(
        F.array_join(F.transform("named", lambda x: x["sensor"]), ",").alias("sensors"),
        F.size("items").alias("sensor_count"),
        F.col("freq").alias("units"),
        share.alias("share"),
        (share / F.col("chance")).alias("lift"),
    )
