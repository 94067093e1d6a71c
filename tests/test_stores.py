"""Versioned stores: what readers see, what a stop leaves behind, and what refreshing and retiring change."""

import math
import os
from datetime import datetime

import pytest

from fleetwatch.operators import activity
from fleetwatch.operators.quality import duplicate_keys, orphan_rows
from fleetwatch.plans import stores
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import fleet_store
from fleetwatch.sinks.versions import current_version, publish_version, read_version
from tests.helpers import golden_rows, readings_df

ENGINES = "unit_id long, dataset string, fault_mode string, condition string, registered_at timestamp_ntz"


def test_a_version_appears_whole_or_not_at_all(spark, scratch):
    one = {"a": spark.range(3), "b": spark.range(4)}
    assert publish_version(spark, scratch, one, after=0) == 1
    stops = spark.range(1).selectExpr("assert_true(id > 5) as x")
    with pytest.raises(Exception):
        publish_version(spark, scratch, {"a": spark.range(9), "b": stops}, after=1)
    assert current_version(spark, scratch) == 1
    assert {n: t.count() for n, t in read_version(spark, scratch, 1).items()} == {"a": 3, "b": 4}
    assert publish_version(spark, scratch, {"a": spark.range(1)}, after=1) == 2
    with pytest.raises(RuntimeError):  # made from a version that is no longer the newest
        publish_version(spark, scratch, one, after=1)
    assert current_version(spark, scratch) == 2


def fleet_tables(spark):
    day = datetime(2026, 1, 1)
    engines = [
        (1, "FD001", "a", "b", day),
        (1, "FD001", "a", "b", day),
        (2, "\tfd003 ", None, None, day),
        (3, "FD003-rerun-07", "a", "b", day),
        (4, None, "a", "b", day),
        (9, "FD003", "a", "b" * 50, day),
    ]
    no_cycle = list(golden_rows()[0])
    no_cycle[1] = None
    return readings_df(spark, [*golden_rows(), golden_rows()[0], tuple(no_cycle)]), spark.createDataFrame(engines, ENGINES)


def test_constrained_tables_by_hand(spark, scratch):
    raw, engines = fleet_tables(spark)
    counts = {tuple(r) for r in fleet_store.publish_constrained_tables(raw, engines, scratch).collect()}
    assert counts == {
        ("engines", "stored", 3),
        ("engines", "invalid", 2),
        ("engines", "superseded", 1),
        ("sensor_readings", "stored", 50),
        ("sensor_readings", "orphan", 23),
        ("sensor_readings", "invalid", 1),
        ("sensor_readings", "superseded", 1),
        ("alerts", "stored", 4),
    }
    tables = read_version(spark, scratch, 1)
    assert tables["rejected_engines"].count() == 2 and tables["rejected_readings"].where("reason is null").isEmpty()
    assert duplicate_keys(tables["engines"], tables["sensor_readings"]).isEmpty()
    assert orphan_rows(tables["sensor_readings"], tables["engines"]).isEmpty()


def test_retired_units_leave_with_all_their_rows(spark, scratch):
    assert fleet_store.retire_dataset(spark, scratch, "FD003").isEmpty()
    fleet_store.publish_constrained_tables(*fleet_tables(spark), scratch)
    before = read_version(spark, scratch, 1)
    gone = {tuple(r) for r in fleet_store.retire_dataset(spark, scratch, " fd003").collect()}
    assert gone == {(2, "\tfd003 ", 20, 2), (9, "FD003", 0, 0)}
    after = read_version(spark, scratch, 2)
    for name in ("engines", "sensor_readings", "alerts"):
        want = before[name].where("unit_id not in (2, 9)").collect()
        assert sorted(after[name].collect()) == sorted(want)
    assert fleet_store.retire_dataset(spark, scratch, "FD003").isEmpty() and current_version(spark, scratch) == 2


def test_refresh_starts_from_the_stored_alerts(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    first = stores.refresh_alerts(spark, tables, "2026-06-01 00:00:00", scratch)
    assert not first.isEmpty() and current_version(spark, scratch) == 2
    stored = read_version(spark, scratch, 2)["alerts"]
    assert sorted(stored.collect()) == sorted(fleet(spark, tables).alerts.collect())
    # What a later run finds changed is measured against the store, whatever its last run was.
    fewer = stored.where("alert_id > 3")
    publish_version(spark, scratch, {"alerts": fewer}, after=2)
    again = stores.refresh_alerts(spark, tables, "2026-06-01 00:00:00", scratch)
    assert [r["change"] for r in again.collect()] == ["added"] * 3
    assert stores.refresh_alerts(spark, tables, store=scratch).isEmpty() and current_version(spark, scratch) == 4


def test_sketches_count_units_in_any_range_of_days(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    got = {r["day"]: tuple(r)[1:] for r in stores.daily_unit_sketches(spark, tables, scratch).collect()}
    seen = {}
    readings = spark.read.parquet(os.path.join(tables, "readings.parquet"))
    for r in readings.selectExpr("to_date(recorded_at) as day", "unit_id").distinct().collect():
        seen.setdefault(r["day"], set()).add(r["unit_id"])
    assert got.keys() == seen.keys()
    for day, counts in got.items():
        for n, count in zip((1, 7, 30), counts):
            units = set().union(*(u for d, u in seen.items() if 0 <= (day - d).days < n))
            assert math.isclose(count, len(units), rel_tol=0.05)
    again = {r["day"]: tuple(r)[1:] for r in stores.daily_unit_sketches(spark, tables, scratch).collect()}
    assert again == got and current_version(spark, scratch) == 2


def test_late_rows_change_their_own_day_only(spark):
    rows = spark.createDataFrame([(i, datetime(2026, 1, 1 + i % 5)) for i in range(20)], "unit_id long, recorded_at timestamp_ntz")
    late = rows.where("unit_id = 0").selectExpr("unit_id + 100 as unit_id", "recorded_at")
    before = activity.daily_sketches(rows)
    after = activity.merged_sketches(before, activity.daily_sketches(late))
    count = {r["day"].day: r["units_1d"] for r in activity.active_units(after).collect()}
    assert {d: round(n) for d, n in count.items()} == {1: 5, 2: 4, 3: 4, 4: 4, 5: 4}
