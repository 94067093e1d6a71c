"""Similar histories against a comparison of every pair of stretches."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.histories import _Stretches, nearest_histories, similar_unit_histories
from tests.helpers import reading, readings_df

LIVES_DDL = "unit_id BIGINT, last_cycle INT, running BOOLEAN"


def plain(series, lives, k, length=30):
    want = set()
    for unit, (_, running) in lives.items():
        if not running or len(series[unit]) < length:
            continue
        now = np.array([v for _, v in series[unit][-length:]])
        near = []
        for past, (end, runs) in lives.items():
            values = np.array([v for _, v in series[past]])
            tries = [
                (np.sqrt(((values[i : i + length] - now) ** 2).mean()), series[past][i + length - 1][0])
                for i in range(0 if runs else len(values) - length + 1)
            ]
            if tries:
                near.append((*min(tries), past, end))
        for rank, (distance, cycle, past, end) in enumerate(sorted(near, key=lambda t: (t[0], t[2]))[:k], 1):
            want.add((unit, rank, past, cycle, round(distance, 9), end - cycle))
    return want


@pytest.mark.parametrize("block_rows, block_units", [(50_000, 1_000), (40, 2)])
def test_equals_comparison_of_all_pairs(spark, block_rows, block_units):
    rng = np.random.default_rng(5)
    series, lives = {}, {}
    for unit, n in enumerate((300, 30, 29, 80, 31, 120, 60, 45, 30, 200, 12, 90), 1):
        cycles = np.sort(rng.choice(3 * n, n, replace=False)).tolist()
        series[unit] = list(zip(cycles, (np.cumsum(rng.normal(size=n)) * 0.3).tolist()))
        lives[unit] = (cycles[-1] + unit % 3, unit % 2 == 0 or unit == 11)
    series[13], lives[13] = series[1], lives[1]  # equally near units rank by id
    series[14], lives[14] = [(c, 1.0) for c in range(100)], (99, False)  # equally near stretches: the earliest
    series[15], lives[15] = [(c, 1.0) for c in range(40)], (50, True)
    rows = [(u, c, v) for u, s in series.items() for c, v in s] + [(4, 1000, None), (14, 1000, None)]
    health = spark.createDataFrame(rows, "unit_id BIGINT, cycle INT, health_index DOUBLE")
    stored = spark.createDataFrame([(u, *life) for u, life in lives.items()], LIVES_DDL)
    got = nearest_histories(health, stored, k=3, block_rows=block_rows, block_units=block_units).collect()
    want = plain(series, lives, k=3)
    assert {(*r[:4], round(r["distance"], 9), r["rul"]) for r in got} == want and len(got) == len(want) == 21
    assert (15, 1, 14, 29, 0.0, 70) in want


def test_only_readings_known_at_the_time_count(spark):
    rng = np.random.default_rng(2)
    start, rows = datetime(2026, 6, 1), []
    for unit, first_day in ((1, -40), (2, -20), (3, 0), (4, 40)):  # past, past, running, not begun
        for cycle in range(1, 51):
            values = {"sensor_2": cycle + rng.normal(), "sensor_3": cycle * 2 + rng.normal()}
            rows.append(reading(unit, cycle, values, recorded=start + timedelta(days=first_day + cycle)))
    clean = upsert_corrected_readings(readings_df(spark, rows))
    got = similar_unit_histories(clean, "2026-07-06 00:00:00").orderBy("unit_id", "rank").collect()
    assert [(r["unit_id"], r["rank"]) for r in got] == [(3, 1), (3, 2)]
    assert {r["past_unit_id"] for r in got} == {1, 2} and all(r["rul"] == 50 - r["matched_cycle"] for r in got)
    assert all(abs(r["matched_cycle"] - 35) <= 3 for r in got)
    assert similar_unit_histories(clean, "2020-01-01 00:00:00").collect() == []
    assert similar_unit_histories(clean, "2030-01-01 00:00:00").collect() == []


@pytest.mark.parametrize("level", [0.0, 1e5, 1e25])
def test_many_running_units_are_compared_at_once_and_exactly(level):
    rng = np.random.default_rng(9)
    past = {unit: level + rng.normal(size=n) for unit, n in ((1, 700), (2, 40), (3, 30), (4, 300))}
    rows = [(unit, cycle, value, False) for unit, values in past.items() for cycle, value in enumerate(values)]
    stretches = _Stretches(pd.DataFrame(rows, columns=["unit_id", "cycle", "health_index", "_halo"]), 30)
    latest = level + rng.normal(size=(50, 30))
    got = stretches.nearest(np.arange(50), latest, 2)
    for i, now in enumerate(latest):
        near = []
        for unit, values in past.items():
            windows = np.lib.stride_tricks.sliding_window_view(values, 30)
            distances = np.sqrt(((windows - now) ** 2).mean(axis=1))
            near.append((distances.min(), unit, int(distances.argmin()) + 29))
        found = got[got["unit_id"] == i][["distance", "past_unit_id", "matched_cycle"]]
        assert [tuple(r) for r in found.itertuples(index=False)] == sorted(near)[:2]
