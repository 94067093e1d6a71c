"""Lasting drift of a sensor away from its early level, found by cumulative sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.operators.clean import unit_last_cycle
from fleetwatch.operators.frames import long_rows
from fleetwatch.operators.ordering import unit_blocks
from fleetwatch.workspace import materialize

DRIFT_DDL = "unit_id BIGINT, sensor_name STRING, direction STRING, onset_cycle INT, detected_cycle INT, rul_at_detection INT"
#: Sums are whole multiples of 1 / STEPS: exact, so blocks of a sum add up in any way.
STEPS = 1 << 26
SIGNS = {"up": 1.0, "down": -1.0}


def drift_onsets(
    clean: DataFrame,
    sensors: list[str],
    baseline: int = 30,
    slack: float = 0.5,
    limit: float = 10.0,
    cap: float = 3.0,
    block_rows: int = 250_000,
) -> DataFrame:
    """The first lasting drift of each unit and sensor.

    A sensor's first ``baseline`` values give its level and spread. Each later
    value, as a score cut to ``cap``, adds its excess over ``slack`` to a sum
    that never falls below 0, one sum for rising and one for falling values.
    Drift is detected where a sum first exceeds ``limit``; it began with the
    first value after that sum was last 0. NULLs are left out. Sensors without
    a later value, or with a constant baseline, have no row.

    Such a sum is the plain total so far, less the lowest total before it. Both
    are running aggregates, and those of a unit's earlier blocks are carried
    into the next one, so a long history is spread over many tasks.
    """
    if not sensors:
        return clean.sparkSession.createDataFrame([], DRIFT_DDL)
    seq = unit_blocks(clean.select("unit_id", "cycle", *sensors), block_rows=block_rows)
    seq = seq.select("unit_id", "cycle", "_block", *sensors)
    levels = materialize(_early_levels(seq, sensors, baseline), "early_levels")
    bounds = seq.groupBy("unit_id").agg(F.min("_block").alias("first"), F.max("_block").alias("last"))
    long_units = materialize(bounds.where("first < last").select("unit_id"), "long_units")

    # Spark leaves a constant block out of the windows' keys; rows dealt out by it would be shuffled again.
    spread = ["unit_id"] if long_units.isEmpty() else ["_block", "unit_id"]

    carried = _carried(_steps(seq.join(long_units, "unit_id", "left_semi"), levels, sensors, slack, cap, spread))
    # Few rows, one per sensor and later block of a long unit: broadcast, so the running sums stay in place.
    sums = _running(_steps(seq, levels, sensors, slack, cap, spread)).join(
        F.broadcast(carried), ["unit_id", "sensor_name", "_block"], "left"
    )
    found = []
    for name in SIGNS:
        offset = F.coalesce(f"{name}_offset", F.lit(0))
        low = F.least(_moved(F.col(f"{name}_low"), offset), f"{name}_before")
        exceeds = offset + F.col(f"{name}_total") - low["total"] > limit * STEPS
        found.append(F.when(exceeds, F.struct("cycle", F.lit(name).alias("direction"), (-low["later"]).alias("onset"))))
    first = sums.groupBy("unit_id", "sensor_name").agg(F.min(F.coalesce(*found)).alias("d")).where("d is not null")
    return first.join(unit_last_cycle(clean), "unit_id").select(
        "unit_id",
        "sensor_name",
        "d.direction",
        F.col("d.onset").alias("onset_cycle"),
        F.col("d.cycle").alias("detected_cycle"),
        (F.col("last_cycle") - F.col("d.cycle")).alias("rul_at_detection"),
    )


def _early_levels(seq: DataFrame, sensors: list[str], baseline: int) -> DataFrame:
    """Per unit, ``levels``: each usable sensor's mean and spread at first, and the cycle where they end.

    Only the rows that can hold one of the first values are reshaped.
    """
    upto = Window.partitionBy("_block", "unit_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    counted = seq.select("*", *[F.count(s).over(upto).alias(f"{s}_n") for s in sensors])
    fewest = counted.where(" or ".join(f"{s}_n <= {baseline + 1}" for s in sensors))
    early = {s: {"value": F.when(F.col(f"{s}_n") <= baseline + 1, F.col(s))} for s in sensors}
    place = F.row_number().over(Window.partitionBy("unit_id", "sensor_name").orderBy("cycle"))
    values = long_rows(fewest, ["unit_id", "cycle"], early).where("value is not null").withColumn("place", place)
    own = F.when(F.col("place") <= baseline, F.col("value"))
    levels = (
        values.where(F.col("place") <= baseline + 1)
        .groupBy("unit_id", "sensor_name")
        .agg(
            F.avg(own).alias("mean"),
            F.stddev_samp(own).alias("sd"),
            F.max(F.when(F.col("place") > baseline, F.col("cycle"))).alias("start"),
            (F.min(own) < F.max(own)).alias("varies"),
        )
        .where("varies and start is not null")
    )
    entry = F.struct("sensor_name", F.struct("mean", "sd", "start"))
    return levels.groupBy("unit_id").agg(F.map_from_entries(F.collect_list(entry)).alias("levels"))


def _steps(
    seq: DataFrame, levels: DataFrame, sensors: list[str], slack: float, cap: float, spread: list[str]
) -> DataFrame:
    """What each later value adds to the two sums, one row per value."""
    # Dealt out while still wide; the windows over each sensor then find their rows in place.
    placed = seq.join(levels, "unit_id").repartition(*spread)
    fields = {s: {"value": F.col(s), "level": F.try_element_at("levels", F.lit(s))} for s in sensors}
    later = long_rows(placed, ["_block", "unit_id", "cycle"], fields).where("value is not null and cycle >= level.start")
    score = F.greatest(F.least((F.col("value") - F.col("level.mean")) / F.col("level.sd"), F.lit(cap)), F.lit(-cap))
    steps = [F.rint((F.col("score") * sign - slack) * STEPS).cast("long").alias(name) for name, sign in SIGNS.items()]
    return later.withColumn("score", score).select("_block", "unit_id", "cycle", "sensor_name", *steps)


def _moved(low: Column, offset: Column) -> Column:
    return F.struct((low["total"] + offset).alias("total"), low["later"].alias("later"))


def _running(steps: DataFrame) -> DataFrame:
    """Within each block: the total so far, and the lowest total before a value with that value's cycle.

    Of equally low totals the latest counts, so cycles are kept negative.
    """
    upto = Window.partitionBy("_block", "unit_id", "sensor_name").orderBy("cycle").rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select("*", *[F.sum(name).over(upto).alias(f"{name}_total") for name in SIGNS])
    lows = []
    for name in SIGNS:
        before = F.struct((F.col(f"{name}_total") - F.col(name)).alias("total"), (-F.col("cycle")).alias("later"))
        lows.append(F.min(before).over(upto).alias(f"{name}_low"))
    return totals.select("*", *lows)


def _carried(steps: DataFrame) -> DataFrame:
    """Per later block of a unit and sensor: the total of its earlier blocks, and the lowest one in them.

    ``steps`` need only hold the units that fill more than one block.
    """
    keys = ["unit_id", "sensor_name", "_block"]
    ends = [c for name in SIGNS for c in (F.sum(name).alias(f"{name}_sum"), F.min(f"{name}_low").alias(f"{name}_low"))]
    blocks = _running(steps).groupBy(*keys).agg(*ends)
    before = Window.partitionBy("unit_id", "sensor_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("*", *[F.coalesce(F.sum(f"{n}_sum").over(before), F.lit(0)).alias(f"{n}_offset") for n in SIGNS])
    lowest = [F.min(_moved(F.col(f"{n}_low"), F.col(f"{n}_offset"))).over(before).alias(f"{n}_before") for n in SIGNS]
    return materialize(offsets.select(*keys, *[f"{n}_offset" for n in SIGNS], *lowest), "drift_carried")
