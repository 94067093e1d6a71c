"""Drift detection against a plain loop over each sensor's values."""

import numpy as np
import pytest

from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.drift import drift_onsets
from tests.helpers import reading, readings_df

SENSORS = ["sensor_2", "sensor_3", "sensor_11"]


def plain(unit, cycles, values, last_cycle):
    known = [(c, v) for c, v in zip(cycles, values) if v is not None]
    first = [v for _, v in known[:30]]
    if len(known) < 31 or len(set(first)) == 1:
        return []
    mean, sd = np.mean(first), np.std(first, ddof=1)
    sums, onset = {"up": 0.0, "down": 0.0}, {}
    for cycle, value in known[30:]:
        u = min(3, max(-3, (value - mean) / sd))
        for name, x in (("up", u), ("down", -u)):
            if sums[name] == 0:
                onset[name] = cycle
            sums[name] = max(0.0, sums[name] + x - 0.5)
            if sums[name] > 10:
                return [(unit, name, onset[name], cycle, last_cycle - cycle)]
    return []


def fleet(spark, shift=0.0):
    rng = np.random.default_rng(7)
    rows, want = [], set()
    for unit, n in enumerate((900, 31, 30, 200, 200, 120, 45, 1), 1):
        cycles = sorted(rng.choice(2 * n, n, replace=False).tolist())
        table = {}
        for i, s in enumerate(SENSORS):
            drift = np.maximum(0, np.arange(n) - n / 2) * (-1) ** (unit + i) * 0.05
            values = (shift + np.round(rng.normal(size=n) + drift, 3)).tolist()
            if unit == 4:
                values[:35] = [shift + 5.0] * 35
            if unit == 5:  # four cut values after a reset reach the limit, but do not exceed it
                values = [shift + (-1.0) ** k for k in range(n)]
                values[100:104] = [shift + 50.0] * 4
                values[99] = values[104] = shift - 1.0
            values = [None if rng.random() < 0.1 and unit != 5 else v for v in values]
            table[s] = values
            want |= {(u, s, *rest) for u, *rest in plain(unit, cycles, values, cycles[-1])}
        rows += [reading(unit, c, {s: table[s][k] for s in SENSORS}) for k, c in enumerate(cycles)]
    return upsert_corrected_readings(readings_df(spark, rows)), want


@pytest.mark.parametrize("block_rows", [250_000, 64, 3])
def test_equals_plain_loop_in_blocks_of_any_size(spark, block_rows):
    clean, want = fleet(spark)
    got = drift_onsets(clean, SENSORS, block_rows=block_rows).collect()
    assert len(got) == len(want) >= 6 and {tuple(r) for r in got} == want
    assert {r["direction"] for r in got} == {"up", "down"}


def test_a_constant_added_to_all_values_changes_nothing(spark):
    one, other = (sorted(map(tuple, drift_onsets(fleet(spark, shift)[0], SENSORS).collect())) for shift in (0.0, 512.0))
    assert one == other


def test_nothing_to_detect(spark):
    clean, _ = fleet(spark)
    assert drift_onsets(clean, []).count() == drift_onsets(clean.limit(0), SENSORS).count() == 0
