"""Laws of the jobs that have no single exact answer, on the stored tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from fleetwatch.plans import detection, loading, reporting
from fleetwatch.plans.context import fleet


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    lo, hi = exact - tol * n, exact + tol * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and ranks[0] <= hi and ranks[-1] >= lo


def test_approx_unit_count(spark, folder):
    row = detection.approx_unit_count(spark, folder).first()
    raw = fleet(spark, folder).raw_readings
    exact = raw.select("unit_id").distinct().count()
    assert abs(row.approx_units - exact) <= 0.05 * exact
    assert row.raw_rows == raw.count()


def test_approx_heavy_units(spark, folder):
    raw = fleet(spark, folder).raw_readings
    n = raw.count()
    counts = {r.unit_id: r["count"] for r in raw.groupBy("unit_id").count().collect()}
    got = {r.unit_id: r.approx_rows for r in detection.approx_heavy_units(spark, folder).collect()}
    assert {u for u, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[u] >= 0.005 * n and abs(got[u] - counts[u]) <= 0.001 * n for u in got)


def test_approx_sensor_quantiles(spark, folder):
    clean = fleet(spark, folder).clean
    for r in detection.approx_sensor_quantiles(spark, folder).collect():
        values = [x[0] for x in clean.select(r.sensor_name).where(F.col(r.sensor_name).isNotNull()).collect()]
        assert r.value_count == len(values)
        assert r.p01 <= r.p50 <= r.p99
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert _rank_ok(values, q, got)


def test_approx_rul_quantiles(spark, folder):
    firsts = [r.rul_at_first_alert for r in reporting.first_alert_rul(spark, folder).collect()]
    row = reporting.approx_rul_at_first_alert_quantiles(spark, folder).first()
    assert row.alerted_units == len(firsts)
    assert _rank_ok(firsts, 0.5, row.p50) and _rank_ok(firsts, 0.9, row.p90)


def test_log_lines_are_accounted_for(spark, folder):
    f = fleet(spark, folder)
    total = f.log_lines.count()
    s = loading.preprocess_log_summary(spark, folder).first()
    assert s.row_count + s.rejected_count + s.blank_count == total
    written = loading.load_sensor_log(spark, folder).count()
    quarantined = loading.quarantine_bad_lines(spark, folder).count()
    assert written + quarantined + s.blank_count == total


def test_insert_new_engines_disjoint(spark, folder):
    f = fleet(spark, folder)
    new = loading.insert_new_engines(spark, folder)
    assert new.join(f.engines, "unit_id", "left_semi").count() == 0
    assert new.count() == new.select("unit_id").distinct().count()


def test_quality_report_counts(spark, folder):
    row = __import__("fleetwatch.plans.quality", fromlist=["x"]).readings_quality_report(spark, folder).first()
    raw = fleet(spark, folder).raw_readings
    assert row.total_rows == raw.count()
    assert row.null_cycle_rows == raw.where("cycle IS NULL").count()
    assert row.duplicate_rows == raw.count() - raw.distinct().count()
    assert row.late_rows == raw.where("ingested_at > recorded_at + INTERVAL 1 HOUR").count()
