"""Order-dependent operators against brute-force versions on small made-up series.

Blocks are cut very small here (a few rows) so that every block boundary and
its overlap rows are exercised.
"""

import math
import random

import pandas as pd
import pytest

from fleetwatch import schema
from fleetwatch.operators import quality, reports
from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.ordering import blocked_sequence, number_rows
from tests.helpers import reading, readings_df


def _series(seed=3, units=(1, 2, 3), length=60, gaps=True):
    rnd = random.Random(seed)
    rows = []
    for u in units:
        n = length * (3 if u == 1 else 1)  # unit 1 is the hot unit
        cycle = 0
        for _ in range(n):
            cycle += rnd.choice([1, 1, 1, 2, 4]) if gaps else 1
            v2 = 500 + rnd.gauss(0, 1) + (25 if rnd.random() < 0.03 else 0)
            v3 = None if rnd.random() < 0.05 else 100 + rnd.gauss(0, 2)
            rows.append(reading(u, cycle, {"sensor_2": v2, "sensor_3": v3, "sensor_4": 7.0}))
    return rows


@pytest.fixture(scope="module")
def clean(spark):
    return upsert_corrected_readings(readings_df(spark, _series())).cache()


@pytest.fixture(scope="module")
def frame(clean):
    return clean.select("unit_id", "cycle", "sensor_2", "sensor_3", "sensor_4").toPandas()


def test_number_rows_dense(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(200)], "k INT, v INT").repartition(9)
    rows = number_rows(df, ["k", "v"], "rid").orderBy("rid").collect()
    assert [r.rid for r in rows] == list(range(1, 201))
    assert [(r.k, r.v) for r in rows] == sorted((i % 5, i) for i in range(200))


def test_blocked_sequence_halo(spark):
    df = spark.createDataFrame([(1, c) for c in range(1, 21)], "unit_id BIGINT, cycle INT")
    seq = blocked_sequence(df, ["unit_id"], "cycle", halo=2, block_rows=6).collect()
    own = sorted(r.cycle for r in seq if not r._halo)
    assert own == list(range(1, 21))
    carried = sorted((r._block, r.cycle) for r in seq if r._halo)
    assert carried == [(1, 5), (1, 6), (2, 11), (2, 12), (3, 17), (3, 18)]


def test_cycle_gaps(clean, frame):
    got = sorted(tuple(r) for r in quality.cycle_gaps(clean, block_rows=7).collect())
    want = []
    for u, g in frame.groupby("unit_id"):
        prev = 0
        for c in sorted(g.cycle):
            if c - prev > 1:
                want.append((u, prev, c, c - prev - 1))
            prev = c
    assert got == sorted(want)


def _brute_rolling(frame, sensor, window, min_n):
    out = {}
    for u, g in frame.groupby("unit_id"):
        vals = g.sort_values("cycle")[["cycle", sensor]].dropna()
        hist = []
        for c, v in zip(vals.cycle, vals[sensor]):
            base = hist[-window:] if window else hist
            if len(base) >= min_n:
                s = pd.Series(base).std()
                if s > 0 and abs((v - sum(base) / len(base)) / s) > 3:
                    out[(u, c, sensor)] = (v - sum(base) / len(base)) / s
            hist.append(v)
    return out


def test_alert_runs(spark):
    cycles = [1, 2, 3, 5, 6, 9]
    sev = ["LOW", "HIGH", "LOW", "MEDIUM", "LOW", "LOW"]
    alerts = spark.createDataFrame(
        [(i, 1, c, "sensor_2", s) for i, (c, s) in enumerate(zip(cycles, sev))] + [(99, 2, 2, "sensor_2", "LOW")],
        "alert_id BIGINT, unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING",
    )
    got = sorted(tuple(r) for r in reports.alert_runs(alerts).collect())
    assert got == [
        (1, "sensor_2", 1, 3, 3, "HIGH"),
        (1, "sensor_2", 5, 6, 2, "MEDIUM"),
        (1, "sensor_2", 9, 9, 1, "LOW"),
        (2, "sensor_2", 2, 2, 1, "LOW"),
    ]
