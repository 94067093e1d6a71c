"""Loading jobs: parse landed logs, register units, append readings and alerts.

The stored tables given in ``tables_dir`` are the base; everything a job
appends goes to table folders of its own below the session's shared folder,
so the given tables are never modified. Keys already stored are read from the
base table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from fleetwatch import schema
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import dataset_loads, folders, loaders
from fleetwatch.sources.sensor_log import parse_sensor_log as parse_lines
from fleetwatch.sources.tables import table_version
from fleetwatch.workspace import fresh_path, state_dir


def _run_id(spark: SparkSession, tables_dir: str, table: str) -> str:
    """Names a run by the files it reads: new files make a new run, in any process."""
    version = table_version(spark, tables_dir, table)
    return hashlib.sha1(f"{table}:{tables_dir.rstrip('/')}:{version}".encode()).hexdigest()[:16]


def parse_sensor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_lines(fleet(spark, tables_dir).log_lines)


def engine_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.engine_dimension(fleet(spark, tables_dir).raw_readings)


def preprocess_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.preprocess_log_summary(fleet(spark, tables_dir).log_lines)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = fleet(spark, tables_dir)
    return loaders.quarantine_bad_lines(f.log_lines, f.raw_readings)


def insert_new_engines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the units of the readings that the engines table lacks."""
    f = fleet(spark, tables_dir)
    incoming = loaders.engine_dimension(f.raw_readings)
    target = fresh_path(spark, "engines_appended")
    return loaders.insert_new_engines(incoming, f.engines, target, "insert")


def append_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the parsed log as one batch, or report its conflicting keys."""
    f = fleet(spark, tables_dir)
    batch = parse_lines(f.log_lines)
    target = fresh_path(spark, "readings_appended")
    return loaders.append_readings(batch, f.raw_readings, target, "append")


def write_alerts_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the detected alerts to a fresh alerts table; report rows written."""
    f = fleet(spark, tables_dir)
    return loaders.write_alerts_if_empty(f.alerts, fresh_path(spark, "alerts_table"), "alerts")


def _load_targets(spark: SparkSession, root: str) -> loaders.LoadTargets:
    return loaders.LoadTargets(
        readings_dir=f"{root}/readings",
        engines_dir=f"{root}/engines",
        quarantine_dir=f"{root}/quarantine",
        state_dir=f"{root}/_state",
    )


def load_sensor_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed lines into fresh table folders and return the written rows."""
    f = fleet(spark, tables_dir)
    targets = _load_targets(spark, fresh_path(spark, "log_load"))
    return loaders.load_sensor_log(f.log_lines, f.raw_readings, f.engines, targets, "load")


def restart_log_load(
    spark: SparkSession, tables_dir: str, stop_after: str | None = None, root: str | None = None
) -> DataFrame:
    """The log load under a run id fixed by its input files: rerunning resumes it.

    Targets and progress live below ``root``, by default a fixed place in the
    shared folder, so a call after a stop (``stop_after`` simulates one)
    finishes the remaining steps from the stored plan, also in another
    process, and never writes a row twice. New log files make a new run, which
    appends to the same targets.
    """
    f = fleet(spark, tables_dir)
    run_id = _run_id(spark, tables_dir, "log_lines")
    targets = _load_targets(spark, root or state_dir(spark, tables_dir, "log_load"))
    return loaders.load_sensor_log(
        f.log_lines, f.raw_readings, f.engines, targets, run_id, stop_after=stop_after
    )


def load_dataset_logs(spark: SparkSession, tables_dir: str, log_lines: DataFrame, store: str | None = None) -> DataFrame:
    """Loads logs whose data sets each number their units from 1, clear of all units stored in ``tables_dir``."""
    f = fleet(spark, tables_dir)
    taken = f.raw_readings.select("unit_id").unionByName(f.engines.select("unit_id"))
    return dataset_loads.load_dataset_logs(log_lines, taken, store or fresh_path(spark, "dataset_store"))


def restart_detection_run(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Detection under a run id fixed by its input files; a rerun completes the same table."""
    f = fleet(spark, tables_dir)
    run_id = _run_id(spark, tables_dir, "readings")
    root = root or f"{state_dir(spark, tables_dir, 'detection')}/{run_id}"
    return loaders.restart_detection_run(f.alerts, f"{root}/alerts", f"{root}/_state", run_id)


def stored_folder(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a table folder written by these jobs."""
    ddl = {
        "readings": schema.STORED_READINGS_SCHEMA,
        "engines": schema.ENGINES_SCHEMA,
        "alerts": schema.ALERTS_SCHEMA,
        "quarantine": loaders.QUARANTINE_DDL,
    }[kind]
    return folders.read_folder(spark, path, ddl)
