from itertools import combinations
from math import isclose, prod

import numpy as np

from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.signatures import co_alerting_sensors
from tests.helpers import reading, readings_df


def test_equals_plain_counting(spark):
    rng = np.random.default_rng(2)
    names = [f"sensor_{i}" for i in (2, 3, 4, 11, 12, 21)]
    units, alerts = {}, []
    for unit in range(1, 61):
        late = set(rng.choice(names, rng.integers(0, 5), replace=False)) | ({"sensor_2", "sensor_11"} if unit % 3 == 0 else set())
        units[unit] = late
        alerts += [(unit, int(c), s, "LOW") for s in late for c in rng.integers(70, 101, 1 + 40 * (unit == 3))]
        alerts.append((unit, 69, "sensor_7", "HIGH"))  # too early to count
    clean = upsert_corrected_readings(readings_df(spark, [reading(u, c) for u in units for c in (1, 100)]))
    table = spark.createDataFrame(alerts, "unit_id long, cycle int, sensor_name string, severity string")

    baskets = [s for s in units.values() if s]
    count = {g: sum(set(g) <= b for b in baskets) for k in range(1, 7) for g in combinations(names, k)}
    want = {}
    for group, n in count.items():
        larger = [n == m for g, m in count.items() if len(g) == len(group) + 1 and set(group) < set(g)]
        if len(group) > 1 and n >= 2 and n >= 0.05 * len(baskets) and not any(larger):
            share = n / len(baskets)
            want[",".join(group)] = (len(group), n, share, share / prod(count[s,] / len(baskets) for s in group))
    got = {r["sensors"]: tuple(r)[1:] for r in co_alerting_sensors(table, clean).collect()}
    assert got.keys() == want.keys() and len(want) > 10
    assert all(isclose(a, b) for g in want for a, b in zip(got[g], want[g]))
    assert co_alerting_sensors(table.limit(0), clean).isEmpty()
