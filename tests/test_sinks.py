"""Writers: reruns, all-or-nothing appends and restarts after a stop."""

from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.plans import loading
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import folders, loaders
from fleetwatch.sources.sensor_log import parse_sensor_log
from tests.helpers import log_lines_df, reading, readings_df

LINE = "{u} {c} 0.0 0.0 100.0 " + " ".join(["100.0"] * 21)


def _engines(spark, rows):
    return spark.createDataFrame(rows, schema.ENGINES_SCHEMA)


def test_insert_new_engines_rerun(spark, scratch):
    stored = _engines(spark, [(1, "FD002", "x", "y")])
    incoming = loaders.engine_dimension(readings_df(spark, [reading(1, 1), reading(2, 1), reading(2, 2), reading(3, None)]))
    target = f"{scratch}/engines"
    first = loaders.insert_new_engines(incoming, stored, target, "a")
    assert sorted(r.unit_id for r in first.collect()) == [2, 3]
    assert first.first().fault_mode == "HPC Degradation"
    now = stored.unionByName(folders.read_folder(spark, target, schema.ENGINES_SCHEMA))
    assert loaders.insert_new_engines(incoming, now, target, "b").count() == 0
    assert folders.read_folder(spark, target, schema.ENGINES_SCHEMA).count() == 2


def test_append_readings_all_or_nothing(spark, scratch):
    stored = readings_df(spark, [reading(1, 1)])
    target = f"{scratch}/readings"
    clash = parse_sensor_log(log_lines_df(spark, [LINE.format(u=1, c=1), LINE.format(u=1, c=2)]))
    status = loaders.append_readings(clash, stored, target, "x")
    assert [tuple(r) for r in status.collect()] == [(1, 1, "conflict")]
    assert folders.read_folder(spark, target, schema.STORED_READINGS_SCHEMA).count() == 0
    repeated = parse_sensor_log(log_lines_df(spark, [LINE.format(u=2, c=1), LINE.format(u=2, c=1)]))
    assert [r.status for r in loaders.append_readings(repeated, stored, target, "y").collect()] == ["conflict"]
    good = parse_sensor_log(log_lines_df(spark, [LINE.format(u=2, c=1), LINE.format(u=2, c=4)]))
    status = loaders.append_readings(good, stored, target, "z")
    assert sorted(tuple(r) for r in status.collect()) == [(2, 1, "written"), (2, 4, "written")]
    written = {r.cycle: r.rul for r in folders.read_folder(spark, target, schema.STORED_READINGS_SCHEMA).collect()}
    assert written == {1: 3, 4: 0}


def test_write_alerts_if_empty(spark, scratch):
    alerts = spark.createDataFrame([(1, 1, 5, "sensor_2", "LOW"), (2, 1, 6, "sensor_2", "HIGH")], schema.ALERTS_SCHEMA)
    target = f"{scratch}/alerts"
    assert tuple(loaders.write_alerts_if_empty(alerts, target, "r1").first()) == (2, 2)
    assert tuple(loaders.write_alerts_if_empty(alerts, target, "r2").first()) == (0, 2)
    empty_target = f"{scratch}/alerts_empty"
    spark.createDataFrame([], schema.ALERTS_SCHEMA).write.parquet(f"{empty_target}/batch-seed")
    assert tuple(loaders.write_alerts_if_empty(alerts, empty_target, "r1").first()) == (2, 2)


def _log(spark):
    lines = [
        LINE.format(u=5, c=1),
        LINE.format(u=5, c=2),
        LINE.format(u=5, c=2).replace("100.0", "101.0", 1),  # later delivery of the same key wins
        LINE.format(u=1, c=1),  # already stored
        "5 3 abc",
        "",
        LINE.format(u=6, c=1),
    ]
    return log_lines_df(spark, lines)


def _snapshot(spark, targets):
    r = folders.read_folder(spark, targets.readings_dir, schema.STORED_READINGS_SCHEMA)
    e = folders.read_folder(spark, targets.engines_dir, schema.ENGINES_SCHEMA)
    q = folders.read_folder(spark, targets.quarantine_dir, loaders.QUARANTINE_DDL)
    return sorted(map(tuple, r.collect())), sorted(map(tuple, e.collect())), sorted(map(tuple, q.collect()))


def test_load_and_restart(spark, scratch):
    stored = readings_df(spark, [reading(1, 1)])
    engines = _engines(spark, [(6, "FD001", None, None)])
    ll = _log(spark)

    def targets(name):
        root = f"{scratch}/{name}"
        return loaders.LoadTargets(f"{root}/r", f"{root}/e", f"{root}/q", f"{root}/s")

    whole = targets("whole")
    out = loaders.load_sensor_log(ll, stored, engines, whole, "run")
    rows = {(r.unit_id, r.cycle): r for r in out.collect()}
    assert sorted(rows) == [(5, 1), (5, 2), (6, 1)]
    assert rows[(5, 2)].setting_3 == 101.0 and rows[(5, 1)].rul == 1
    expected = _snapshot(spark, whole)
    assert [e[0] for e in expected[1]] == [5]
    assert sorted(q[3] for q in expected[2]) == ["bad_value", "existing_key", "superseded"]
    for stop in ("plan", "engines", "readings", "quarantine"):
        t = targets(f"stop_{stop}")
        loaders.load_sensor_log(ll, stored, engines, t, "run", stop_after=stop)
        again = loaders.load_sensor_log(ll, stored, engines, t, "run")
        loaders.load_sensor_log(ll, stored, engines, t, "run")
        assert _snapshot(spark, t) == expected
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_hidden_staging_is_invisible(spark, scratch):
    alerts = spark.createDataFrame([(1, 1, 5, "sensor_2", "LOW")], schema.ALERTS_SCHEMA)
    target = f"{scratch}/alerts"
    # A stop in the middle of a write leaves only a staging folder behind.
    alerts.write.parquet(f"{target}/_staging-run-deadbeef")
    assert folders.read_folder(spark, target, schema.ALERTS_SCHEMA).count() == 0
    done = loaders.restart_detection_run(alerts, target, f"{scratch}/state", "run")
    assert done.count() == 1
    assert loaders.restart_detection_run(alerts.withColumn("severity", F.lit("HIGH")), target, f"{scratch}/state", "run").first().severity == "LOW"


def test_create_tables(spark, scratch):
    from fleetwatch.sinks.catalog import create_tables

    cols = create_tables(spark, "fleet_test_db", f"{scratch}/db").collect()
    by_table = {}
    for r in cols:
        by_table.setdefault(r.table_name, []).append(r.column_name)
    assert by_table["engines"] == ["unit_id", "dataset", "fault_mode", "condition"]
    assert by_table["sensor_readings"][-1] == "rul" and len(by_table["sensor_readings"]) == 27
    assert len(create_tables(spark, "fleet_test_db", f"{scratch}/db").collect()) == len(cols)


def test_read_text_log_files(spark, scratch):
    from fleetwatch.sources.sensor_log import read_sensor_log
    from tests.helpers import golden_log_lines

    lines = golden_log_lines()
    with open(f"{scratch}/a.txt", "w") as fh:
        fh.write("\n".join(lines[:40]) + "\n")
    with open(f"{scratch}/b.txt", "w") as fh:
        fh.write("\r\n".join(lines[40:]) + "\r\n\n")
    ll = read_sensor_log(spark, f"{scratch}/*.txt")
    rows = ll.collect()
    assert sorted(r.line_id for r in rows) == list(range(1, len(rows) + 1))
    assert max(r.line_no for r in rows if r.source_file.endswith("a.txt")) == 40
    assert parse_sensor_log(ll).count() == 73


def test_jdbc_round_trip(spark):
    from fleetwatch.operators.clean import upsert_corrected_readings, with_rul
    from fleetwatch.sources.jdbc import append_jdbc_table, read_jdbc_table
    from tests.helpers import golden_rows

    # An in-memory embedded database: it lives inside this process only.
    url = "jdbc:derby:memory:fleetwatch_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stored = with_rul(upsert_corrected_readings(readings_df(spark, golden_rows()))).drop("recorded_at", "ingested_at")
    append_jdbc_table(stored, url, "sensor_readings", properties=props)
    back = read_jdbc_table(spark, url, "sensor_readings", num_partitions=3, properties=props)
    assert back.rdd.getNumPartitions() == 3
    cols = stored.columns
    assert sorted(map(tuple, back.select(*cols).collect())) == sorted(map(tuple, stored.collect()))


def test_detection_run_completes_what_the_table_holds(spark, scratch):
    detected = [(1, 1, 5, "sensor_2", "LOW"), (2, 1, 6, "sensor_2", "HIGH")]
    alerts = spark.createDataFrame(detected, schema.ALERTS_SCHEMA)
    for held in ([], detected[:1], detected):
        target = f"{scratch}/held-{len(held)}"
        if held:
            folders.publish(spark.createDataFrame(held, schema.ALERTS_SCHEMA), target, "earlier")
        for run in ("first", "first", "second"):
            out = loaders.restart_detection_run(alerts, target, f"{scratch}/state-{len(held)}", run)
            assert sorted(map(tuple, out.collect())) == detected


def test_writers_check_their_own_target(spark, scratch):
    stored = readings_df(spark, [reading(1, 1)])
    engines = _engines(spark, [(6, "FD001", None, None)])
    targets = loaders.LoadTargets(*(f"{scratch}/{part}" for part in "reqs"))
    assert loaders.load_sensor_log(_log(spark), stored, engines, targets, "one").count() == 3
    before = _snapshot(spark, targets)
    assert loaders.load_sensor_log(_log(spark), stored, engines, targets, "two").count() == 0
    assert _snapshot(spark, targets)[:2] == before[:2]

    incoming = loaders.engine_dimension(stored)
    assert loaders.insert_new_engines(incoming, engines, f"{scratch}/e2", "one").count() == 1
    assert loaders.insert_new_engines(incoming, engines, f"{scratch}/e2", "two").count() == 0

    batch = spark.createDataFrame([tuple(reading(7, 1))[:26]], schema.PARSED_LOG_SCHEMA)
    statuses = [loaders.append_readings(batch, stored, f"{scratch}/r2", run).first().status for run in ("one", "two")]
    assert statuses == ["written", "conflict"]


def test_log_load_resumes_and_takes_new_files(spark, data_dir, scratch):
    tables = f"{scratch}/tables"
    for name in ("readings", "engines", "log_lines"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    loading.restart_log_load(spark, tables, stop_after="engines", root=f"{scratch}/a")
    resumed = loading.restart_log_load(spark, tables, root=f"{scratch}/a").count()
    assert resumed == loading.restart_log_load(spark, tables, root=f"{scratch}/b").count() > 0
    line = " ".join(["987654", "1", *["1.0"] * 24])
    log_lines_df(spark, [line]).write.mode("append").parquet(f"{tables}/log_lines.parquet")
    new = loading.restart_log_load(spark, tables, root=f"{scratch}/a")
    assert [(r.unit_id, r.cycle) for r in new.collect()] == [(987654, 1)]
    assert loading.stored_folder(spark, f"{scratch}/a/readings", "readings").count() == resumed + 1


def test_derived_tables_follow_new_deliveries(spark, scratch):
    readings_df(spark, [reading(1, 1)]).write.parquet(f"{scratch}/readings.parquet")
    assert fleet(spark, scratch).clean.count() == 1
    readings_df(spark, [reading(1, 2)]).write.mode("append").parquet(f"{scratch}/readings.parquet")
    assert fleet(spark, scratch).clean.count() == 2


def test_line_terminators_are_not_white_space(spark):
    lines = [" ".join(["1", "1", *["1.0"] * 23, "1.0" + end]) for end in ("\u0085", "\u2028", "\u2029", "", "\r")]
    rejected = loaders.quarantine_bad_lines(log_lines_df(spark, lines), readings_df(spark, [reading(5, 5)])).collect()
    assert sorted(r.line_id for r in rejected if r.reason == "bad_value") == [1, 2, 3]
