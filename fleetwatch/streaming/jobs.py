"""Streaming jobs over a folder of stored tables, each run until caught up.

Each job streams its source table with a checkpoint of its own, stops when
everything available is processed (``availableNow``), and returns the final
state of its target. Running it again with the same checkpoint resumes
without loss or repeats.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.sequences import causal_z_alerts
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import folders
from fleetwatch.streaming import feeds
from fleetwatch.workspace import fresh_path, materialize, run_dir, state_dir

_SCORED: dict[tuple, DataFrame] = {}


def _stream_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The session's folder for one streaming job over ``tables_dir``.

    The same folder (target and checkpoint) is used by every call in the
    session, so a second call resumes the stream: it processes only files
    that landed since, and the derived jobs share one target.
    """
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{run_dir(spark)}/{job}-{tag}"


def _stream_upsert(spark: SparkSession, tables_dir: str) -> str:
    root = _stream_root(spark, tables_dir, "stream_upsert")
    source = feeds.stream_source(spark, tables_dir, "readings", schema.READINGS_SCHEMA)
    feeds.run_available(source, feeds.upsert_readings_batch(f"{root}/target"), f"{root}/_checkpoint")
    # Caught up: store the merged state so readers start from one snapshot.
    feeds.compact_current_readings(spark, f"{root}/target")
    return f"{root}/target"


def stream_upsert_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed into a target of deliveries; return the merged current table."""
    return feeds.current_readings(spark, _stream_upsert(spark, tables_dir))


def stream_ingest_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed lines into a readings target; return the written rows.

    Target and checkpoint stay in the shared folder, so a later call, also
    from another process, resumes the stream and reads only what landed since.
    """
    f = fleet(spark, tables_dir)
    root = state_dir(spark, tables_dir, "stream_ingest")
    stored_keys = f.raw_readings.where(F.col("cycle").isNotNull()).select("unit_id", "cycle").distinct()
    source = feeds.stream_source(spark, tables_dir, "log_lines", schema.LOG_LINES_SCHEMA)
    handler = feeds.ingest_log_lines_batch(stored_keys, f"{root}/readings", f"{root}/quarantine")
    feeds.run_available(source, handler, f"{root}/_checkpoint")
    return feeds.ingested_readings(spark, f"{root}/readings")


def stream_hourly_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly per-sensor statistics of on-time rows; ``stream_late_rows`` counts the others."""
    return feeds.hourly_stats(spark, f"{_stream_hourly(spark, tables_dir)}/partials")


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rows the hourly statistics leave out because they came too late."""
    return feeds.late_row_count(spark, f"{_stream_hourly(spark, tables_dir)}/late")


def _stream_hourly(spark: SparkSession, tables_dir: str) -> str:
    root = _stream_root(spark, tables_dir, "stream_hourly")
    source = feeds.stream_source(spark, tables_dir, "readings", schema.READINGS_SCHEMA)
    feeds.run_available(source, feeds.hourly_stats_batch(f"{root}/partials", f"{root}/late"), f"{root}/_checkpoint")
    return root


def stream_unit_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's latest cycle, timestamps and raw row count from a stateful stream."""
    root = fresh_path(spark, "stream_last_seen")
    source = feeds.stream_source(spark, tables_dir, "readings", schema.READINGS_SCHEMA)
    feeds.run_available(
        feeds.last_seen_state(source), feeds.last_seen_batch(f"{root}/updates"), f"{root}/_checkpoint", "update"
    )
    return feeds.latest_updates(spark, f"{root}/updates", ["unit_id"], feeds.LAST_SEEN_DDL)


def stream_causal_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts scored only against each unit's earlier cycles, over the streamed current table.

    The alerts are stored per state of the streamed target: when no new
    delivery landed since the last scoring, the stored alerts are reused.
    """
    target = _stream_upsert(spark, tables_dir)
    batches = tuple(sorted(p.rstrip("/").rsplit("/", 1)[-1] for p in feeds.current_readings(spark, target).inputFiles()))
    key = (spark.sparkContext.applicationId, target, batches)
    if key not in _SCORED:
        _SCORED[key] = materialize(causal_z_alerts(feeds.current_readings(spark, target)), "stream_causal_alerts")
    return _SCORED[key]


def stream_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-unit counts of the streaming detector's alerts."""
    alerts = stream_causal_alerts(spark, tables_dir)
    return alerts.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == "HIGH").cast("long").alias("high_alerts"),
        F.min("cycle").alias("first_alert_cycle"),
        F.max("cycle").alias("last_alert_cycle"),
    )
