"""Physical plans: no Python in the hot path, pushed-down filters, partial aggregation."""

import os

from fleetwatch.operators import detect, drilldown, profile
from fleetwatch.plans.context import fleet


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_detection_runs_in_the_jvm(spark, data_dir):
    f = fleet(spark, os.path.join(data_dir, "sf0.001"))
    kept = f.kept()
    plan = _plan(detect.unpivot_anomalies(detect.score(f.clean, kept), kept))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan  # per-unit moments are aggregated and joined, not windowed


def test_unit_filter_reaches_the_scan(spark, data_dir):
    f = fleet(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(drilldown.sensor_trend(f.clean, 4, "sensor_2"))
    assert "PushedFilters: [IsNotNull(unit_id), EqualTo(unit_id,4)]" in plan


def test_stats_are_partially_aggregated(spark, data_dir):
    f = fleet(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(profile.unit_sensor_stats(f.clean))
    assert plan.count("HashAggregate") >= 2 and "partial_" in plan


def test_sweep_splits_a_hot_unit(spark, data_dir):
    f = fleet(spark, os.path.join(data_dir, "sf0.001"))
    kept = f.kept()
    forced = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.0",
    }
    before = {k: spark.conf.get(k, None) for k in forced}
    try:
        for k, v in forced.items():
            spark.conf.set(k, v)
        swept = detect.threshold_sweep(detect.score(f.clean.repartition(6), kept, f.moments), kept)
        swept.collect()
        assert "skew=true" in _plan(swept)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
