"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetwatch import schema


def clean_double(c: Column | str) -> Column:
    """NaN, +Infinity and -Infinity become NULL; other values pass unchanged.

    Spark orders NaN above every number and ``NaN > 3`` is true, so a single
    NaN would otherwise poison a unit's mean and flag every reading.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def exact_ratio_2dp(num: Column, den: Column) -> Column:
    """``num / den`` rounded to 2 decimals, halves away from zero, as a double.

    Works in exact integer arithmetic for non-negative integer inputs, where
    binary floating point gives 14.37 for 23/160*100 (14.38 is right) and a
    decimal average rounds twice. NULL when ``den`` is 0 or NULL.
    """
    num = num.cast("long")
    den = F.nullif(den.cast("long"), F.lit(0))
    a = F.lit(200) * num + den
    b = F.lit(2) * den
    # (a - a mod b) is a multiple of b, so this double division is exact.
    hundredths = (a - F.pmod(a, b)) / b
    return hundredths / F.lit(100.0)


def beyond(z: Column, cutoff: float) -> Column:
    """``abs(z) > cutoff``, strictly, with scores within rounding noise of the cut-off counted as on it."""
    return F.abs(z) > F.lit(cutoff * (1.0 + schema.CUTOFF_TOLERANCE))


def severity_of(z: Column, medium: float = schema.MEDIUM_CUTOFF, high: float = schema.HIGH_CUTOFF) -> Column:
    """HIGH above ``high``, MEDIUM above ``medium``, else LOW; strict, sign ignored."""
    return F.when(beyond(z, high), F.lit("HIGH")).when(beyond(z, medium), F.lit("MEDIUM")).otherwise(F.lit("LOW"))


def severity_rank(severity: Column) -> Column:
    """LOW 1, MEDIUM 2, HIGH 3; NULL for anything else."""
    return (
        F.when(severity == F.lit("HIGH"), F.lit(3))
        .when(severity == F.lit("MEDIUM"), F.lit(2))
        .when(severity == F.lit("LOW"), F.lit(1))
    )


def severity_from_rank(rank: Column) -> Column:
    return F.when(rank == 3, F.lit("HIGH")).when(rank == 2, F.lit("MEDIUM")).when(rank == 1, F.lit("LOW"))


def sensor_position(name: Column) -> Column:
    """The number after the last underscore of a measured column name (sensor_11 -> 11)."""
    return F.substring_index(name, "_", -1).try_cast("int")


def zero_safe_z(value: Column, mean: Column, sd: Column) -> Column:
    """``(value - mean) / sd``; 0.0 when ``sd`` is 0, NULL when ``sd`` or ``value`` is NULL."""
    return F.when(sd == F.lit(0.0), F.lit(0.0)).otherwise(F.try_divide(value - mean, sd) + F.lit(0.0))


def sample_stddev(c: Column | str) -> Column:
    """Sample standard deviation as an aggregate, exactly 0 for a constant group.

    Spark's streaming moment update can leave a residue of about 1e-16 for a
    column of identical values (14.62 repeated), which would turn a flat
    sensor into enormous z-scores. Identical minimum and maximum mean a spread
    of exactly 0. NULL with fewer than two values.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(F.count(c) < 2, F.lit(None).cast("double"))
        .when(F.min(c) == F.max(c), F.lit(0.0))
        .otherwise(F.stddev_samp(c))
    )
