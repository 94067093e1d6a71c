"""Column names, types and constants shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

SETTINGS = [f"setting_{i}" for i in range(1, 4)]
SENSORS = [f"sensor_{i}" for i in range(1, 22)]
MEASURES = SETTINGS + SENSORS
# Field order of one line of the headerless text log.
LOG_FIELDS = ["unit_id", "cycle"] + MEASURES

SEVERITIES = ["LOW", "MEDIUM", "HIGH"]

# Defaults for registering units found in a log (the intended meaning of the
# metadata: the failure mode is HPC degradation, the condition sea level).
DEFAULT_DATASET = "FD001"
DEFAULT_FAULT_MODE = "HPC Degradation"
DEFAULT_CONDITION = "Sea level"
# Fault modes and operating conditions of the four public data sets.
DATASET_TRAITS = {
    "FD001": ("HPC Degradation", "Sea level"),
    "FD002": ("HPC Degradation", "Six conditions"),
    "FD003": ("HPC and fan degradation", "Sea level"),
    "FD004": ("HPC and fan degradation", "Six conditions"),
}

# Detection parameters.
MIN_STDDEV = 0.01
THRESHOLD = 3.0
MEDIUM_CUTOFF = 4.0
HIGH_CUTOFF = 5.0
# Cut-offs are strict. A score within this relative distance of a cut-off
# counts as on it: double rounding cannot tell 3.000000000000003 from an exact
# 3 (which integer-valued sensors do produce), and on it means not beyond it.
CUTOFF_TOLERANCE = 1e-12

# Stored-table limits: engines.dataset VARCHAR(10), fault_mode and condition
# VARCHAR(50), alerts.sensor_name VARCHAR(20), alerts.severity VARCHAR(10).
ENGINE_MAX_LENGTHS = {"dataset": 10, "fault_mode": 50, "condition": 50}
ALERT_SENSOR_MAX_LENGTH = 20


def sensor_number(name: str) -> int:
    """Numeric position of a measured column within its kind (sensor_11 -> 11)."""
    return int(name.rsplit("_", 1)[1])


def _measure_fields() -> list[T.StructField]:
    return [T.StructField(c, T.DoubleType(), True) for c in MEASURES]


PARSED_LOG_SCHEMA = T.StructType(
    [T.StructField("unit_id", T.LongType(), True), T.StructField("cycle", T.IntegerType(), True)]
    + _measure_fields()
)

READINGS_SCHEMA = T.StructType(
    PARSED_LOG_SCHEMA.fields
    + [
        T.StructField("recorded_at", T.TimestampNTZType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
    ]
)

STORED_READINGS_SCHEMA = T.StructType(
    PARSED_LOG_SCHEMA.fields + [T.StructField("rul", T.IntegerType(), True)]
)

ENGINES_SCHEMA = T.StructType(
    [
        T.StructField("unit_id", T.LongType(), True),
        T.StructField("dataset", T.StringType(), True),
        T.StructField("fault_mode", T.StringType(), True),
        T.StructField("condition", T.StringType(), True),
    ]
)

ALERTS_SCHEMA = T.StructType(
    [
        T.StructField("alert_id", T.LongType(), True),
        T.StructField("unit_id", T.LongType(), True),
        T.StructField("cycle", T.IntegerType(), True),
        T.StructField("sensor_name", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("received_at", T.TimestampNTZType(), True),
    ]
)
