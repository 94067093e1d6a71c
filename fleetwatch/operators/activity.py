"""Active units over any range of days, estimated from one small sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch has 2 ** 14 registers at most, for a standard error of 0.8 percent.
REGISTER_BITS = 14


def daily_sketches(readings: DataFrame) -> DataFrame:
    """``day`` and ``sketch``, a mergeable summary of the distinct units with a reading on that day."""
    day = F.to_date("recorded_at").alias("day")
    return readings.groupBy(day).agg(F.hll_sketch_agg("unit_id", REGISTER_BITS).alias("sketch"))


def merged_sketches(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The stored sketches after more readings; those that were counted before change nothing."""
    return stored.unionByName(added).groupBy("day").agg(F.hll_union_agg("sketch").alias("sketch"))


def active_units(sketches: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with a sketch: the units active in the last ``spans`` calendar days up to it."""
    ago = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("ago")
    spread = sketches.select("day", "sketch", ago).select(F.date_add("day", F.col("ago")).alias("day"), "ago", "sketch")
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("sketch")))).cast("double").alias(f"units_{n}d")
        for n in spans
    ]
    return spread.join(sketches.select("day"), "day", "left_semi").groupBy("day").agg(*counts)
