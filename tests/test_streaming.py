"""Streaming jobs: any split into micro-batches and any restart give the batch result."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.sinks import folders
from fleetwatch.streaming import feeds, jobs
from tests.helpers import log_lines_df, reading, readings_df


def _feed_rows():
    rows = []
    for u in (1, 2, 3):
        for c in range(1, 25):
            rows.append(reading(u, c, {"sensor_2": 100.0 + c, "sensor_7": float("nan") if c == 5 else 1.0}))
    # a corrected re-send arriving a day late, a repeat, and a row without cycle
    rows.append(reading(1, 3, {"sensor_2": 555.0}, ingested_delay=86_400))
    rows.append(reading(2, 4))
    rows.append(reading(3, None))
    return rows


def _land(spark, rows, folder, files):
    """Write rows as ``files`` Parquet files in ingestion order, one per landing."""
    ordered = sorted(rows, key=lambda r: r[-1])
    size = -(-len(ordered) // files)
    for i in range(files):
        part = ordered[i * size : (i + 1) * size]
        readings_df(spark, part).coalesce(1).write.parquet(f"{folder}/land-{i:03d}")
    return [f"{folder}/land-{i:03d}" for i in range(files)]


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_stream_matches_batch_and_restart(spark, scratch):
    rows = _feed_rows()
    land = f"{scratch}/land"
    _land(spark, rows, land, 5)
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"

    def run():
        src = spark.readStream.schema(schema.READINGS_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
        feeds.run_available(src, feeds.upsert_readings_batch(target), ckpt)

    run()
    run()  # a restart with nothing new changes nothing
    expected = _sorted(upsert_corrected_readings(readings_df(spark, rows)))
    assert _sorted(feeds.current_readings(spark, target)) == expected
    # a replayed micro-batch finds its output published and adds nothing
    feeds.upsert_readings_batch(target)(readings_df(spark, rows), 0)
    assert _sorted(feeds.current_readings(spark, target)) == expected


def test_hourly_stats_drop_late_rows(spark, scratch):
    rows = _feed_rows()
    land = f"{scratch}/land"
    _land(spark, rows, land, 3)
    src = spark.readStream.schema(schema.READINGS_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
    feeds.run_available(src, feeds.hourly_stats_batch(f"{scratch}/p", f"{scratch}/late"), f"{scratch}/ckpt")
    got = {(r.window_start, r.sensor_name): (r.value_count, r.mean_value, r.max_value) for r in feeds.hourly_stats(spark, f"{scratch}/p").collect()}
    late = folders.read_folder(spark, f"{scratch}/late", "late_rows BIGINT, batch_id BIGINT").agg(F.sum("late_rows")).first()[0]
    assert late == 1
    # brute force
    want = {}
    for r in rows:
        start = r[-2].replace(minute=0, second=0, microsecond=0)
        if r[-1] > start + timedelta(hours=4):
            continue
        for name, v in zip(schema.MEASURES, r[2:26]):
            if not name.startswith("sensor"):
                continue
            n, s, m = want.get((start, name), (0, 0.0, None))
            if v is None or v != v:
                want[(start, name)] = (n, s, m)
            else:
                want[(start, name)] = (n + 1, s + v, v if m is None else max(m, v))
    assert got.keys() == want.keys()
    for k, (n, s, m) in want.items():
        assert got[k][0] == n and got[k][2] == m
        assert (got[k][1] is None) if n == 0 else got[k][1] == pytest.approx(s / n)


def test_last_seen_stateful(spark, scratch):
    rows = _feed_rows()
    land = f"{scratch}/land"
    _land(spark, rows, land, 4)
    src = spark.readStream.schema(schema.READINGS_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
    feeds.run_available(feeds.last_seen_state(src), feeds.last_seen_batch(f"{scratch}/u"), f"{scratch}/ckpt", "update")
    got = _sorted(feeds.latest_updates(spark, f"{scratch}/u", ["unit_id"], feeds.LAST_SEEN_DDL))
    want = _sorted(
        readings_df(spark, rows).groupBy("unit_id").agg(
            F.max("cycle"), F.max("recorded_at"), F.max("ingested_at"), F.count(F.lit(1))
        )
    )
    assert got == want


@pytest.mark.parametrize("backwards", [False, True])
def test_ingest_first_received_line_wins(spark, scratch, backwards):
    line = "{u} {c} 0.0 0.0 {v} " + " ".join(["1.0"] * 21)
    lines = [line.format(u=9, c=1, v=1.0), line.format(u=9, c=2, v=1.0), "bad", line.format(u=9, c=1, v=2.0), line.format(u=1, c=1, v=3.0)]
    rows = log_lines_df(spark, lines).collect()
    stored_keys = spark.createDataFrame([(1, 1)], "unit_id BIGINT, cycle INT")
    handler = feeds.ingest_log_lines_batch(stored_keys, f"{scratch}/r", f"{scratch}/q")
    for i, row in enumerate(reversed(rows) if backwards else rows):
        spark.createDataFrame([tuple(row)], schema.LOG_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log_lines.parquet")
        if i % 2:
            feeds.run_available(feeds.stream_source(spark, scratch, "log_lines", schema.LOG_LINES_SCHEMA), handler, f"{scratch}/ckpt")
    feeds.run_available(feeds.stream_source(spark, scratch, "log_lines", schema.LOG_LINES_SCHEMA), handler, f"{scratch}/ckpt")
    got = {(r.unit_id, r.cycle): r.setting_3 for r in feeds.ingested_readings(spark, f"{scratch}/r").collect()}
    assert got == {(9, 1): 1.0, (9, 2): 1.0}
    assert [(r.line_id, r.reason) for r in feeds.superseded_lines(spark, f"{scratch}/r").collect()] == [(4, "superseded")]
    reasons = sorted(r.reason for r in folders.read_folder(spark, f"{scratch}/q", "line_id BIGINT, source_file STRING, line_no INT, reason STRING").collect())
    assert reasons == ["existing_key", "too_few_fields"]


JOBS = ["stream_ingest_log_lines", "stream_upsert_readings", "stream_hourly_sensor_stats", "stream_late_rows", "stream_causal_alerts", "stream_unit_last_seen", "stream_alert_counts"]


def test_jobs_read_whole_tables(spark, data_dir, scratch):
    """The same rows whether a table is one file or a folder of files beside a table of a similar name."""
    single = f"{data_dir}/sf0.001"
    for name in ("readings", "log_lines"):
        table = spark.read.parquet(f"{single}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
        table.limit(5).write.parquet(f"{scratch}/{name}.parquet_old")
    for job in JOBS:
        rows = [sorted(str([round(x, 6) if isinstance(x, float) else x for x in r]) for r in getattr(jobs, job)(spark, d).collect()) for d in (single, scratch)]
        assert rows[0] and rows[0] == rows[1], job


def test_hours_do_not_depend_on_the_time_zone(spark, scratch):
    # The clocks of New York skip 02:15 on this day.
    skipped = datetime(2026, 3, 8, 2, 15, 30, 250_000)
    rows = [reading(1, 1, recorded=skipped)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        feeds.hourly_stats_batch(f"{scratch}/p", f"{scratch}/late")(readings_df(spark, rows), 0)
        starts = {r.window_start for r in feeds.hourly_stats(spark, f"{scratch}/p").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert starts == {datetime(2026, 3, 8, 2)}


def test_compaction_keeps_the_result(spark, scratch):
    rows = _feed_rows()
    land = f"{scratch}/land"
    ordered = sorted(rows, key=lambda r: r[-1])
    first, second = ordered[: len(ordered) // 2], ordered[len(ordered) // 2 :]
    for i, part in enumerate((first[: len(first) // 2], first[len(first) // 2 :])):
        readings_df(spark, part).coalesce(1).write.parquet(f"{land}/a-{i}")
    target, ckpt = f"{scratch}/target", f"{scratch}/ckpt"

    def run():
        src = spark.readStream.schema(schema.READINGS_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(land)
        feeds.run_available(src, feeds.upsert_readings_batch(target), ckpt)

    run()
    upto = feeds.compact_current_readings(spark, target)
    assert upto >= 0
    assert _sorted(feeds.current_readings(spark, target)) == _sorted(upsert_corrected_readings(readings_df(spark, first)))
    readings_df(spark, second).coalesce(1).write.parquet(f"{land}/b-0")
    run()
    assert _sorted(feeds.current_readings(spark, target)) == _sorted(upsert_corrected_readings(readings_df(spark, rows)))
    assert feeds.compact_current_readings(spark, target) > upto
    assert _sorted(feeds.current_readings(spark, target)) == _sorted(upsert_corrected_readings(readings_df(spark, rows)))


def test_merged_readings_are_not_merged_again(spark, scratch):
    """A delivery or a snapshot alone is read without a shuffle; several are merged."""
    rows, target = _feed_rows(), f"{scratch}/target"

    def plan():
        return feeds.current_readings(spark, target)._jdf.queryExecution().executedPlan().toString()

    odd = [reading(None, 1), reading(1, None), reading(900, 1, {"sensor_2": float("nan")})]
    assert feeds.current_readings(spark, target).count() == 0
    for i, part in enumerate((rows[::2] + odd, rows[1::2] + odd)):
        feeds.upsert_readings_batch(target)(readings_df(spark, part), i)
        assert ("Exchange" in plan()) == (i > 0)
        feeds.compact_current_readings(spark, target)
        assert "Exchange" not in plan()
    merged = upsert_corrected_readings(readings_df(spark, rows + odd))
    assert sorted(map(str, feeds.current_readings(spark, target).collect())) == sorted(map(str, merged.collect()))
