"""Properties of detection over generated fleets (hypothesis, few examples: each runs Spark)."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetwatch.operators import detect, profile, reports
from fleetwatch.operators.clean import remaining_useful_life, upsert_corrected_readings
from tests.helpers import reading, readings_df

values = st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False).map(lambda v: round(v, 2)))
unit_series = st.lists(st.tuples(st.integers(1, 60), values, values), min_size=1, max_size=40)
fleets = st.dictionaries(st.integers(1, 6), unit_series, min_size=1, max_size=4)


def _rows(fleet):
    rows = []
    for unit, series in fleet.items():
        for cycle, a, b in series:
            rows.append(reading(unit, cycle, {"sensor_2": a, "sensor_3": b}))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fleets)
def test_detection_properties(spark, fleet):
    clean = upsert_corrected_readings(readings_df(spark, _rows(fleet))).cache()
    rul = remaining_useful_life(clean)
    assert {r.unit_id: r.m for r in rul.groupBy("unit_id").agg(F.min("rul").alias("m")).collect()} == {u: 0 for u in fleet}
    kept = [s for s in profile.kept_sensors(clean) if s in ("sensor_2", "sensor_3")]
    if not kept:
        return
    z = detect.unit_z_scores(detect.score(clean, kept), kept).toPandas()
    for (unit, sensor), g in z.groupby(["unit_id", "sensor_name"]):
        vals = g.z_score.dropna().tolist()
        if len(vals) >= 2 and any(abs(v) > 0 for v in vals):
            assert abs(statistics.fmean(vals)) < 1e-9
            assert abs(statistics.stdev(vals) - 1.0) < 1e-9
    alerts = detect.detect_alerts(clean, kept)
    breakdown = reports.severity_breakdown(alerts).collect()
    assert all(r.high_alerts + r.medium_alerts + r.low_alerts == r.total_alerts for r in breakdown)
    assert alerts.join(clean, ["unit_id", "cycle"], "left_anti").count() == 0
    again = detect.detect_alerts(clean.repartition(5), kept)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, alerts.collect()))
