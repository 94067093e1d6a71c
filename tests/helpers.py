"""Builders of small input tables for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from fleetwatch import schema

BASE_TIME = datetime(2026, 1, 1)


def reading(unit, cycle, values=None, ingested_delay=0, recorded=None, fill=100.0):
    """One raw readings row; every sensor is ``fill`` unless given in ``values``."""
    values = values or {}
    rec = recorded or BASE_TIME + timedelta(hours=cycle or 0)
    row = [unit, cycle]
    for c in schema.MEASURES:
        default = 0.0 if c.startswith("setting") else fill
        row.append(values.get(c, default))
    row += [rec, rec + timedelta(seconds=60 + ingested_delay)]
    return tuple(row)


def readings_df(spark, rows):
    return spark.createDataFrame(rows, schema.READINGS_SCHEMA)


def log_lines_df(spark, lines, source="landing/fd001/a.txt", start=BASE_TIME):
    rows = [
        (i + 1, source, i + 1, line, start + timedelta(seconds=i)) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, schema.LOG_LINES_SCHEMA)


def golden_rows():
    """Five units with closed-form z-scores (every value 100 except the listed cells).

    A single outlier among n otherwise equal values has |z| = (n - 1) / sqrt(n).
    """
    lives = {1: 30, 2: 20, 3: 12, 4: 10, 5: 1}
    cells = {
        (1, 28): {"sensor_2": 110.0, "sensor_3": 90.0},
        (1, 3): {"sensor_5": 100.001},
        (2, 5): {"sensor_2": 110.0},
        (2, 20): {"sensor_4": 110.0},
        (3, 12): {"sensor_2": 110.0},
        (4, 10): {"sensor_2": 110.0},
    }
    rows = []
    for unit, n in lives.items():
        for cycle in range(1, n + 1):
            rows.append(reading(unit, cycle, cells.get((unit, cycle))))
    return rows


def golden_log_lines():
    """The golden readings written as whitespace-separated text lines."""
    lines = []
    for r in golden_rows():
        fields = [str(r[0]), str(r[1])] + [repr(float(v)) for v in r[2:26]]
        lines.append(" ".join(fields))
    return lines
