"""Loads of several data sets whose unit numbers collide."""

from functools import reduce

import pytest

from fleetwatch.sinks.dataset_loads import load_dataset_logs
from fleetwatch.sinks.versions import current_version, read_version
from tests.helpers import BASE_TIME, log_lines_df


def landed(spark, files, **more):
    return reduce(lambda a, b: a.unionByName(b), [log_lines_df(spark, lines, source=f, **more) for f, lines in files.items()])


@pytest.fixture()
def taken(spark):
    return spark.createDataFrame([(7,), (1,), (40,)], "unit_id BIGINT")


def report(df):
    return {(r["dataset"], r["unit_number"]): (r["unit_id"], r["readings"], r["last_cycle"]) for r in df.collect()}


def test_units_of_different_data_sets_stay_apart(spark, taken, scratch):
    files = {
        "landing/fd001/a.txt": ["1 1 0.5", "1 2 0.5", "1 2 0.7", "2 9", "  ", "1 x", "3"],
        "landing/FD002/a.txt": ["1 1 9.5", "1 5"],
        "loose.txt": ["1 3"],
    }
    got = report(load_dataset_logs(landed(spark, files), taken, scratch))
    assert {k: v[1:] for k, v in got.items()} == {("FD001", 1): (2, 2), ("FD001", 2): (1, 9), ("FD002", 1): (2, 5), ("", 1): (1, 3)}
    ids = {v[0] for v in got.values()}
    assert len(ids) == 4 and min(ids) > 40

    store = read_version(spark, scratch, 1)
    first = got["FD001", 1][0]
    rows = {(r["cycle"], r["setting_1"], r["rul"]) for r in store["readings"].where(f"unit_id = {first}").collect()}
    assert rows == {(1, 0.5, 1), (2, 0.7, 0)}
    reasons = {(r["line_no"], r["reason"]) for r in store["quarantine"].collect()}
    assert reasons == {(2, "superseded"), (6, "bad_value"), (7, "too_few_fields")}
    engines = {r["unit_id"]: (r["dataset"], r["condition"]) for r in store["engines"].collect()}
    assert engines.keys() == ids and engines[got["FD002", 1][0]] == ("FD002", "Six conditions")


def test_later_loads_keep_ids_and_add_only_what_is_new(spark, taken, scratch):
    start = {"x/fd001/a.txt": ["5 1 1.0", "5 2 1.0", "bad"], "x/fd003/a.txt": ["5 1 3.0"]}
    first = report(load_dataset_logs(landed(spark, start), taken, scratch))
    assert report(load_dataset_logs(landed(spark, start), taken, scratch)) == first
    assert current_version(spark, scratch) == 1

    later = landed(spark, {"x/fd001/b.txt": ["4 1 2.0", "5 2 8.0", "5 3 1.0"]}, start=BASE_TIME.replace(year=2027))
    older = landed(spark, {"x/fd003/b.txt": ["5 1 7.0"]}, start=BASE_TIME.replace(year=2020))
    second = report(load_dataset_logs(later.unionByName(older), taken, scratch))
    assert second["FD001", 5] == (first["FD001", 5][0], 3, 3) and second["FD003", 5] == first["FD003", 5]
    assert len({v[0] for v in second.values()}) == 3
    store = read_version(spark, scratch, 2)
    values = {(r["dataset"], r["cycle"], r["setting_1"]) for r in store["readings"].where("unit_number = 5").collect()}
    assert values == {("FD001", 1, 1.0), ("FD001", 2, 8.0), ("FD001", 3, 1.0), ("FD003", 1, 3.0)}
    assert store["quarantine"].count() == 3 and store["engines"].count() == 3


def test_no_lines_give_no_units(spark, taken, scratch):
    assert load_dataset_logs(log_lines_df(spark, []), taken, scratch).collect() == []
    assert report(load_dataset_logs(log_lines_df(spark, [" ", "x y"]), taken, scratch)) == {}
