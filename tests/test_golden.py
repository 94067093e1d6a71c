"""End-to-end detection on a 73-row log whose answers have a closed form."""

import math

import pytest
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators import detect, drilldown, profile, reports
from fleetwatch.operators.clean import upsert_corrected_readings, with_rul
from fleetwatch.sources.sensor_log import parse_sensor_log
from tests.helpers import golden_log_lines, golden_rows, log_lines_df, readings_df


@pytest.fixture(scope="module")
def golden(spark):
    clean = upsert_corrected_readings(readings_df(spark, golden_rows())).cache()
    kept = profile.kept_sensors(clean)
    alerts = detect.detect_alerts(clean, kept).cache()
    return clean, kept, alerts


def test_summary_and_selection(golden):
    clean, kept, _ = golden
    assert tuple(profile.dataset_summary(clean).first()) == (73, 5)
    sd = {r.sensor_name: r.stddev for r in profile.sensor_stddev(clean).collect()}
    assert sd["sensor_2"] == pytest.approx(2.291537, abs=1e-6)
    assert sd["sensor_3"] == pytest.approx(1.170411, abs=1e-6)
    assert sd["sensor_4"] == pytest.approx(1.170411, abs=1e-6)
    assert sd["sensor_5"] == pytest.approx(0.000117, abs=1e-6)
    assert sd["sensor_1"] == 0.0
    assert kept == ["sensor_2", "sensor_3", "sensor_4"]


def test_alerts(golden):
    _, _, alerts = golden
    rows = [tuple(r) for r in alerts.orderBy("alert_id").collect()]
    assert rows == [
        (1, 1, 28, "sensor_2", "HIGH"),
        (2, 1, 28, "sensor_3", "HIGH"),
        (3, 2, 5, "sensor_2", "MEDIUM"),
        (4, 2, 20, "sensor_4", "MEDIUM"),
        (5, 3, 12, "sensor_2", "LOW"),
    ]


def test_z_closed_form(golden):
    clean, kept, _ = golden
    z = detect.unit_z_scores(detect.score(clean, kept), kept)
    got = {(r.unit_id, r.cycle, r.sensor_name): r.z_score for r in z.collect()}
    assert got[(1, 28, "sensor_2")] == pytest.approx(29 / math.sqrt(30))
    assert got[(1, 28, "sensor_3")] == pytest.approx(-29 / math.sqrt(30))
    assert got[(4, 10, "sensor_2")] == pytest.approx(9 / math.sqrt(10))
    assert got[(5, 1, "sensor_2")] is None
    assert got[(1, 1, "sensor_4")] == 0.0


def test_reports(golden):
    clean, kept, alerts = golden
    flags = detect.row_anomaly_flag(detect.score(clean, kept), kept)
    assert tuple(detect.anomaly_rate(flags).first()) == (4, 73, 5.48)
    assert tuple(reports.fleet_kpis(clean, alerts).first()) == (5, 5, 2)
    assert [tuple(r) for r in reports.riskiest_units(alerts).collect()] == [
        (1, 2, 2, 0, 0),
        (2, 2, 0, 2, 0),
        (3, 1, 0, 0, 1),
    ]
    assert [tuple(r) for r in reports.sensor_alert_share(alerts).collect()] == [
        ("sensor_2", 3, 60.0),
        ("sensor_3", 1, 20.0),
        ("sensor_4", 1, 20.0),
    ]
    first = reports.first_alert_rul(alerts, clean)
    assert [tuple(r) for r in reports.earliest_warnings(first).collect()] == [(2, 5, 15), (1, 28, 2), (3, 12, 0)]
    assert tuple(reports.first_alert_rul_stats(first).first()) == (5.67, 0, 15)


def test_drilldown(golden):
    clean, kept, alerts = golden
    assert [tuple(r) for r in drilldown.anomaly_points(clean, alerts, 2, "sensor_2").collect()] == [(5, 110.0)]
    assert [tuple(r) for r in drilldown.unit_alert_detail(alerts, 2).collect()] == [
        (5, "sensor_2", "MEDIUM"),
        (20, "sensor_4", "MEDIUM"),
    ]
    dd = drilldown.unit_drilldown(clean, alerts, kept, 2, "sensor_2").collect()
    assert len(dd) == 20 and dd[4].severity == "MEDIUM" and dd[4].rul == 15
    assert drilldown.unit_drilldown(clean, alerts, kept, 2, "sensor_9").first().z_score is None


def test_same_result_from_text_log(spark, golden):
    clean, kept, alerts = golden
    parsed = parse_sensor_log(log_lines_df(spark, golden_log_lines()))
    assert parsed.count() == 73
    again = parsed.drop("line_id").withColumn("recorded_at", F.lit(None).cast("timestamp_ntz")).withColumn(
        "ingested_at", F.lit(None).cast("timestamp_ntz")
    )
    cols = ["unit_id", "cycle", *schema.MEASURES]
    assert sorted(tuple(r) for r in again.select(*cols).collect()) == sorted(
        tuple(r) for r in clean.select(*cols).collect()
    )
    labelled = with_rul(parsed)
    assert labelled.where("rul = 0").count() == 5
