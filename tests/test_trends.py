from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.trends import trend_charts
from tests.helpers import BASE_TIME, reading, readings_df


def test_charts_of_units_with_very_large_cycle_numbers(spark):
    cycles = [1, 2, 18_000_000, 2_000_000_000, 2_147_483_647]
    rows = [reading(1, c, {"sensor_2": float(i)}, recorded=BASE_TIME) for i, c in enumerate(cycles)]
    clean = upsert_corrected_readings(readings_df(spark, rows))
    alerts = spark.createDataFrame([], "unit_id long, cycle int, sensor_name string, severity string")
    points = trend_charts(clean, alerts, ["sensor_2"], width=400).collect()
    assert sorted((p["cycle"], p["value"]) for p in points) == [(c, float(i)) for i, c in enumerate(cycles)]
