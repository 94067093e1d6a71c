"""Edge cases of parsing, labelling, scoring, grading, rounding and ordering."""

import math

import pytest
from pyspark.sql import functions as F

from fleetwatch.functions import exact_ratio_2dp
from fleetwatch.operators import detect, profile, reports
from fleetwatch.operators.clean import remaining_useful_life, upsert_corrected_readings
from fleetwatch.sinks.loaders import preprocess_log_summary, quarantine_bad_lines
from fleetwatch.sources.sensor_log import parse_sensor_log
from tests.helpers import log_lines_df, reading, readings_df

CLEAN_LINE = "7 3 0.1 0.2 100.0 " + " ".join(str(500.0 + i) for i in range(21))


def test_parse_whitespace_variants(spark):
    messy = [
        CLEAN_LINE.replace(" ", "\t", 3),
        "   " + CLEAN_LINE.replace(" ", "   ") + "  \r",
        "",
        " \t ",
    ]
    rows = parse_sensor_log(log_lines_df(spark, [CLEAN_LINE] + messy)).drop("line_id").collect()
    assert len(rows) == 3
    assert len({tuple(r) for r in rows}) == 1


def test_parse_short_and_bad_lines(spark):
    lines = [
        "8 1 0.5",  # short: trailing fields NULL
        "8 2 NA NaN nan",
        CLEAN_LINE + " 99",  # 27 tokens
        "8 3 abc",
        "8 4 1,234.5",
        "NA 5 1.0",
        "8",
        "8 6 1e3 -2.5E-2 .5 +7.",
        "8\u00a0 7 1.0",  # made up: a no-break space belongs to the token
    ]
    parsed = {r.cycle: r for r in parse_sensor_log(log_lines_df(spark, lines)).collect()}
    assert sorted(parsed) == [1, 2, 6]
    assert parsed[1].setting_1 == 0.5 and parsed[1].setting_2 is None and parsed[1].sensor_21 is None
    assert parsed[2].setting_1 is None and parsed[2].setting_2 is None
    assert (parsed[6].setting_1, parsed[6].setting_2, parsed[6].setting_3, parsed[6].sensor_1) == (1000.0, -0.025, 0.5, 7.0)
    ll = log_lines_df(spark, lines + [""])
    reasons = {r.line_no: r.reason for r in quarantine_bad_lines(ll, readings_df(spark, [])).collect()}
    assert reasons == {3: "too_many_fields", 4: "bad_value", 5: "bad_value", 6: "bad_value", 7: "too_few_fields", 9: "bad_value"}
    assert tuple(preprocess_log_summary(ll).first()) == (3, 1, 6, 1)


def test_text_round_trip(spark):
    rows = parse_sensor_log(log_lines_df(spark, [CLEAN_LINE, "9 1 0.1 NaN 3.141592653589793"])).collect()
    text = [" ".join("NaN" if v is None else repr(v) for v in list(r)[1:]) for r in rows]
    again = parse_sensor_log(log_lines_df(spark, text)).collect()
    assert [tuple(r)[1:] for r in rows] == [tuple(r)[1:] for r in again]


def test_rul_ignores_input_order(spark):
    raw = readings_df(spark, [reading(1, 7), reading(1, 1), reading(1, 3)])
    got = {r.cycle: r.rul for r in remaining_useful_life(upsert_corrected_readings(raw)).collect()}
    assert got == {7: 0, 1: 6, 3: 4}


def test_upsert_latest_wins_and_nan_is_null(spark):
    raw = readings_df(
        spark,
        [
            reading(1, 1, {"sensor_2": 1.0}),
            reading(1, 1, {"sensor_2": 2.0}, ingested_delay=30),
            reading(1, 1, {"sensor_2": 2.0}, ingested_delay=30),
            reading(1, 2, {"sensor_3": float("nan"), "sensor_4": float("inf")}),
            reading(1, None),
        ],
    )
    out = {r.cycle: r for r in upsert_corrected_readings(raw).collect()}
    assert sorted(out) == [1, 2]
    assert out[1].sensor_2 == 2.0
    assert out[2].sensor_3 is None and out[2].sensor_4 is None
    again = upsert_corrected_readings(upsert_corrected_readings(raw))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, upsert_corrected_readings(raw).collect()))


def _z(spark, values, sensor="sensor_2"):
    rows = [reading(1, i + 1, {sensor: v}) for i, v in enumerate(values)]
    clean = upsert_corrected_readings(readings_df(spark, rows))
    z = detect.unit_z_scores(detect.score(clean, [sensor]), [sensor])
    return [r.z_score for r in z.orderBy("cycle").collect()]


def test_degenerate_groups(spark):
    assert _z(spark, [5.0, 5.0, None]) == [0.0, 0.0, 0.0]
    assert _z(spark, [5.0]) == [None]
    assert _z(spark, [None, None]) == [None, None]
    # 14.62 repeated: a constant sensor must have a spread of exactly 0
    assert _z(spark, [14.62] * 170) == [0.0] * 170


def test_nan_behaves_like_null(spark):
    base = [1.0, 2.0, 3.0, 4.0]
    assert _z(spark, base + [float("nan")]) == _z(spark, base + [None])


def test_infinity_drops_sensor(spark):
    rows = [reading(1, i + 1, {"sensor_2": float(i), "sensor_3": float("inf") if i == 2 else float(i)}) for i in range(5)]
    clean = upsert_corrected_readings(readings_df(spark, rows))
    kept = profile.kept_sensors(clean)
    assert "sensor_2" in kept and "sensor_3" in kept  # infinity becomes NULL on load, the rest still varies
    only_inf = [reading(1, i + 1, {"sensor_2": float("inf")}) for i in range(5)]
    assert "sensor_2" not in profile.kept_sensors(upsert_corrected_readings(readings_df(spark, only_inf)))


def test_strict_cutoffs(spark):
    df = spark.createDataFrame(
        [(1, 1, "sensor_2", 3.0), (1, 2, "sensor_2", 4.0), (1, 3, "sensor_2", 5.0), (1, 4, "sensor_2", -5.1)],
        "unit_id BIGINT, cycle INT, sensor_name STRING, z_score DOUBLE",
    )
    flagged = df.where(F.abs("z_score") > 3.0)
    got = [r.severity for r in detect.grade_severity(flagged).orderBy("cycle").collect()]
    assert got == ["LOW", "MEDIUM", "HIGH"]


def test_no_kept_sensor_gives_empty_alerts(spark):
    clean = upsert_corrected_readings(readings_df(spark, [reading(1, i) for i in range(1, 30)]))
    kept = profile.kept_sensors(clean)
    assert kept == []
    alerts = detect.detect_alerts(clean, kept)
    assert alerts.count() == 0
    assert alerts.columns == ["alert_id", "unit_id", "cycle", "sensor_name", "severity"]


@pytest.mark.parametrize("num,den,expected", [(2300, 160, 14.38), (201, 200, 1.01), (1, 201, 0.0), (1, 0, None), (5, 8, 0.63)])
def test_exact_rounding(spark, num, den, expected):
    got = spark.range(1).select(exact_ratio_2dp(F.lit(num), F.lit(den)).alias("v")).first().v
    assert got == expected


def test_exact_rounding_matches_decimal(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(n, d) for d in range(1, 60) for n in range(0, 3 * d)]
    df = spark.createDataFrame(pairs, "n LONG, d LONG").select("n", "d", exact_ratio_2dp(F.col("n"), F.col("d")).alias("v"))
    for r in df.collect():
        want = float((Decimal(r.n) / Decimal(r.d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert r.v == want, (r.n, r.d)


def test_ties_broken_by_unit(spark):
    alerts = spark.createDataFrame(
        [(i, u, 1, "sensor_2", "LOW") for i, u in enumerate(range(1, 13), start=1)],
        "alert_id BIGINT, unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING",
    )
    assert [r.unit_id for r in reports.riskiest_units(alerts).collect()] == list(range(1, 11))


def test_no_alerts(spark):
    empty = spark.createDataFrame([], "alert_id BIGINT, unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING")
    clean = upsert_corrected_readings(readings_df(spark, [reading(1, 1)]))
    assert reports.riskiest_units(empty).count() == 0
    assert reports.sensor_alert_share(empty).count() == 0
    first = reports.first_alert_rul(empty, clean)
    assert reports.earliest_warnings(first).count() == 0
    assert tuple(reports.first_alert_rul_stats(first).first()) == (None, None, None)
    assert tuple(reports.fleet_kpis(clean, empty).first()) == (1, 0, 0)


def test_alert_ids_follow_sensor_number(spark):
    rows = [reading(1, c, {"sensor_2": 110.0, "sensor_11": 90.0} if c == 28 else {"sensor_2": 100.0 + (c % 2) * 1e-3, "sensor_11": 100.0 - (c % 2) * 1e-3}) for c in range(1, 31)]
    clean = upsert_corrected_readings(readings_df(spark, rows))
    alerts = detect.detect_alerts(clean, ["sensor_2", "sensor_11"]).orderBy("alert_id").collect()
    assert [(a.alert_id, a.sensor_name) for a in alerts] == [(1, "sensor_2"), (2, "sensor_11")]


def test_alert_ids_stable_under_repartition(spark):
    graded = spark.createDataFrame(
        [(u, c, f"sensor_{s}", "LOW") for u in range(1, 6) for c in range(1, 40) for s in (2, 11, 3)],
        "unit_id BIGINT, cycle INT, sensor_name STRING, severity STRING",
    )
    a = {(r.unit_id, r.cycle, r.sensor_name): r.alert_id for r in detect.assign_alert_ids(graded).collect()}
    b = {(r.unit_id, r.cycle, r.sensor_name): r.alert_id for r in detect.assign_alert_ids(graded.repartition(7)).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))
    assert a[(1, 1, "sensor_2")] == 1 and a[(1, 1, "sensor_3")] == 2 and a[(1, 1, "sensor_11")] == 3
    assert not math.isnan(len(a))
