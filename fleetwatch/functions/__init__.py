"""Column expressions shared by the operators; all run JVM-side."""

from fleetwatch.functions.columns import (
    beyond,
    clean_double,
    sample_stddev,
    exact_ratio_2dp,
    severity_of,
    sensor_position,
    zero_safe_z,
)

__all__ = ["beyond", "clean_double", "sample_stddev", "exact_ratio_2dp", "severity_of", "sensor_position", "zero_safe_z"]
