"""Loading landed logs and detected alerts into the stored tables.

Each writer validates before its first write and publishes through
``folders.publish``. The restartable jobs first store their complete plan
(rows to write, units to register, lines to quarantine) under a state folder
named by the caller's run id, then publish each part with that id: a restart
reuses the stored plan, skips published parts and finishes the rest, so the
end state equals one uninterrupted run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.clean import with_rul
from fleetwatch.sinks import folders
from fleetwatch.sources.sensor_log import parsed_fields, tokenize
from fleetwatch.workspace import materialize

QUARANTINE_DDL = "line_id BIGINT, source_file STRING, line_no INT, reason STRING"
STATUS_DDL = "unit_id BIGINT, cycle INT, status STRING"


def engine_dimension(
    readings: DataFrame,
    dataset: str = schema.DEFAULT_DATASET,
    fault_mode: str = schema.DEFAULT_FAULT_MODE,
    condition: str = schema.DEFAULT_CONDITION,
) -> DataFrame:
    """One registration row per distinct unit of ``readings`` with constant metadata."""
    return readings.select("unit_id").distinct().select(
        "unit_id",
        F.lit(dataset).cast("string").alias("dataset"),
        F.lit(fault_mode).cast("string").alias("fault_mode"),
        F.lit(condition).cast("string").alias("condition"),
    )


def new_engines(incoming: DataFrame, stored_engines: DataFrame) -> DataFrame:
    """Incoming registrations whose unit is not stored yet, one per unit."""
    return (
        incoming.dropDuplicates(["unit_id"])
        .join(stored_engines.select("unit_id").distinct(), "unit_id", "left_anti")
        .select("unit_id", "dataset", "fault_mode", "condition")
    )


def insert_new_engines(incoming: DataFrame, stored_engines: DataFrame, engines_dir: str, batch_id: str) -> DataFrame:
    """Append registrations of unseen units to ``engines_dir``; stored rows always win.

    Units that ``engines_dir`` already holds count as stored. Returns the rows
    appended by this call (empty when nothing was new).
    """
    spark = incoming.sparkSession
    own = folders.read_folder(spark, engines_dir, schema.ENGINES_SCHEMA).select("unit_id")
    known = stored_engines.select("unit_id").unionByName(own)
    fresh = materialize(new_engines(incoming, known), "new_engines")
    if fresh.isEmpty():
        return fresh
    return fresh if folders.publish(fresh, engines_dir, batch_id) else fresh.limit(0)


def _known_keys(stored: DataFrame, readings_dir: str) -> DataFrame:
    """Keys of the stored readings and of what ``readings_dir`` has received since."""
    own = folders.read_folder(stored.sparkSession, readings_dir, schema.STORED_READINGS_SCHEMA)
    keys = [df.where(F.col("cycle").isNotNull()).select("unit_id", "cycle") for df in (stored, own)]
    return keys[0].unionByName(keys[1]).distinct()


def append_readings(batch: DataFrame, stored_keys: DataFrame, readings_dir: str, batch_id: str) -> DataFrame:
    """Append a parsed batch with ``rul``, or nothing when any key conflicts.

    A key conflicts when it is already stored, there or in ``readings_dir``, or
    occurs on more than one batch row. Returns ``unit_id, cycle, status``: the conflicting keys with
    'conflict', or every batch key with 'written'.
    """
    rows = batch.select(*[f.name for f in schema.PARSED_LOG_SCHEMA.fields])
    repeated = rows.groupBy("unit_id", "cycle").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    stored = _known_keys(stored_keys, readings_dir)
    clash = rows.select("unit_id", "cycle").join(stored, ["unit_id", "cycle"], "left_semi")
    conflicts = materialize(
        repeated.select("unit_id", "cycle").unionByName(clash).distinct(), "conflicts"
    )
    if not conflicts.isEmpty():
        return conflicts.select("unit_id", "cycle", F.lit("conflict").alias("status"))
    labelled = with_rul(rows).select(*[f.name for f in schema.STORED_READINGS_SCHEMA.fields])
    folders.publish(labelled, readings_dir, batch_id)
    return rows.select("unit_id", "cycle", F.lit("written").alias("status"))


def write_alerts_if_empty(alerts: DataFrame, alerts_dir: str, batch_id: str) -> DataFrame:
    """Append ``alerts`` only when the target holds no row; report what was written.

    A missing target counts as empty, and so does an existing empty one.
    Returns one row ``rows_written, target_rows``.
    """
    spark = alerts.sparkSession
    target = folders.read_folder(spark, alerts_dir, schema.ALERTS_SCHEMA)
    written = 0
    if target.isEmpty():
        staged = materialize(alerts.select(*schema.ALERTS_SCHEMA.fieldNames()), "alerts")
        if folders.publish(staged, alerts_dir, batch_id):
            written = staged.count()
    total = folders.read_folder(spark, alerts_dir, schema.ALERTS_SCHEMA).count()
    return spark.createDataFrame([(written, total)], "rows_written BIGINT, target_rows BIGINT")


def _line_outcomes(log_lines: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Every line with its parsed fields and ``reason`` (NULL when written, 'blank' when blank)."""
    tk = tokenize(log_lines)
    parsed = tk.select(*parsed_fields(["line_id", "source_file", "line_no", "received_at", "reject_reason", "_n_tokens"]))
    keys = stored_keys.where(F.col("cycle").isNotNull()).select("unit_id", "cycle").distinct().withColumn(
        "_stored", F.lit(True)
    )
    ok = F.col("reject_reason").isNull() & (F.col("_n_tokens") > 0)
    candidates = parsed.where(ok).join(keys, ["unit_id", "cycle"], "left")
    fresh = candidates.where(F.col("_stored").isNull())
    # One winner per new key: latest received_at, then largest line_id. The
    # key is (unit, cycle), so the winners' aggregate spreads a hot unit.
    winners = fresh.groupBy("unit_id", "cycle").agg(
        F.max(F.struct("received_at", "line_id")).alias("_w")
    ).select("unit_id", "cycle", F.col("_w.line_id").alias("_winner"))
    decided = candidates.join(winners, ["unit_id", "cycle"], "left").select(
        *parsed.columns,
        F.when(F.col("_stored").isNotNull(), F.lit("existing_key"))
        .when(F.col("line_id") != F.col("_winner"), F.lit("superseded"))
        .alias("reason"),
    )
    rejected = parsed.where(~ok).select(
        *parsed.columns,
        F.when(F.col("_n_tokens") == 0, F.lit("blank")).otherwise(F.col("reject_reason")).alias("reason"),
    )
    return decided.unionByName(rejected)


def quarantine_bad_lines(log_lines: DataFrame, stored_readings: DataFrame) -> DataFrame:
    """Non-blank lines that a load does not write, with the first applicable reason."""
    out = _line_outcomes(log_lines, stored_readings)
    return out.where(F.col("reason").isNotNull() & (F.col("reason") != F.lit("blank"))).select(
        "line_id", "source_file", "line_no", "reason"
    )


def preprocess_log_summary(log_lines: DataFrame) -> DataFrame:
    """Accepted rows, their distinct units, rejected non-blank lines and blank lines."""
    tk = tokenize(log_lines)
    accepted = (F.col("_n_tokens") > 0) & F.col("reject_reason").isNull()
    unit = F.get(F.col("_tokens"), 0).try_cast("long")
    return tk.agg(
        F.count_if(accepted).cast("long").alias("row_count"),
        F.count_distinct(F.when(accepted, unit)).alias("unit_count"),
        F.count_if(F.col("reject_reason").isNotNull()).cast("long").alias("rejected_count"),
        F.count_if(F.col("_n_tokens") == 0).cast("long").alias("blank_count"),
    )


@dataclass
class LoadTargets:
    """Where a log load writes: stored readings, engines, quarantine and its state."""

    readings_dir: str
    engines_dir: str
    quarantine_dir: str
    state_dir: str


def plan_log_load(
    log_lines: DataFrame,
    stored_readings: DataFrame,
    stored_engines: DataFrame,
    dataset: str = schema.DEFAULT_DATASET,
    fault_mode: str = schema.DEFAULT_FAULT_MODE,
    condition: str = schema.DEFAULT_CONDITION,
) -> dict[str, DataFrame]:
    """The three outputs of a log load, computed against the stored tables."""
    # Stored once: the three outputs below all derive from these outcomes.
    outcomes = materialize(_line_outcomes(log_lines, stored_readings), "line_outcomes")
    written = outcomes.where(F.col("reason").isNull()).select(*schema.PARSED_LOG_SCHEMA.fieldNames())
    labelled = with_rul(written).select(*schema.STORED_READINGS_SCHEMA.fieldNames())
    quarantine = outcomes.where(F.col("reason").isNotNull() & (F.col("reason") != F.lit("blank"))).select(
        "line_id", "source_file", "line_no", "reason"
    )
    engines = new_engines(engine_dimension(written, dataset, fault_mode, condition), stored_engines)
    return {"readings": labelled, "engines": engines, "quarantine": quarantine}


def load_sensor_log(
    log_lines: DataFrame,
    stored_readings: DataFrame,
    stored_engines: DataFrame,
    targets: LoadTargets,
    run_id: str,
    dataset: str = schema.DEFAULT_DATASET,
    fault_mode: str = schema.DEFAULT_FAULT_MODE,
    condition: str = schema.DEFAULT_CONDITION,
    stop_after: str | None = None,
) -> DataFrame:
    """Load landed lines; safe to stop at any point and rerun with the same ``run_id``.

    Step 1 stores the whole plan under ``state_dir/run_id`` (published only
    when complete). Steps 2 to 4 publish engines (parents first), readings and
    quarantine as batch ``run_id``. ``stop_after`` names a step after which to
    return early, to exercise a restart. Returns the readings written by the
    run, with ``rul``.
    """
    spark = log_lines.sparkSession
    plan_dir = f"{targets.state_dir.rstrip('/')}/{run_id}"
    parts = ("engines", "readings", "quarantine")
    if not all(folders.is_published(spark, f"{plan_dir}/{p}", "plan") for p in parts):
        own_engines = folders.read_folder(spark, targets.engines_dir, schema.ENGINES_SCHEMA).select("unit_id")
        plan = plan_log_load(
            log_lines,
            _known_keys(stored_readings, targets.readings_dir),
            stored_engines.select("unit_id").unionByName(own_engines),
            dataset,
            fault_mode,
            condition,
        )
        for p in parts:
            folders.publish(plan[p], f"{plan_dir}/{p}", "plan")
    stored_plan = {
        p: spark.read.parquet(folders.batch_path(f"{plan_dir}/{p}", "plan")) for p in parts
    }
    if stop_after == "plan":
        return stored_plan["readings"]
    dirs = {"engines": targets.engines_dir, "readings": targets.readings_dir, "quarantine": targets.quarantine_dir}
    for p in parts:
        folders.publish(stored_plan[p], dirs[p], run_id)
        if stop_after == p:
            break
    return stored_plan["readings"]


def restart_detection_run(alerts: DataFrame, alerts_dir: str, state_dir: str, run_id: str) -> DataFrame:
    """Complete the alerts table exactly once for detection run ``run_id``.

    The detected alerts are first stored as the run's plan, so a restart
    writes the same ids; the table then gets the alerts of the plan that it
    lacks, whoever wrote the others. A complete table is left as it is. A stop
    during a write leaves only a hidden staging folder, which readers never see.
    """
    spark = alerts.sparkSession
    plan_dir = f"{state_dir.rstrip('/')}/{run_id}/alerts"
    if not folders.is_published(spark, plan_dir, "plan"):
        folders.publish(alerts.select(*schema.ALERTS_SCHEMA.fieldNames()), plan_dir, "plan")
    plan = spark.read.parquet(folders.batch_path(plan_dir, "plan"))
    held = folders.read_folder(spark, alerts_dir, schema.ALERTS_SCHEMA)
    missing = materialize(plan.join(held, ["unit_id", "cycle", "sensor_name"], "left_anti"), "missing_alerts")
    if not missing.isEmpty():
        # A batch of this name exists if the table has lost rows since; these come as a batch of their own.
        name = f"{run_id}-{uuid.uuid4().hex[:8]}" if folders.is_published(spark, alerts_dir, run_id) else run_id
        folders.publish(missing.select(*schema.ALERTS_SCHEMA.fieldNames()), alerts_dir, name)
    return folders.read_folder(spark, alerts_dir, schema.ALERTS_SCHEMA)


