"""The fleet's stored tables: units, readings and alerts that always fit together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.clean import upsert_corrected_readings, with_rul
from fleetwatch.operators.detect import detect_alerts
from fleetwatch.operators.maintenance import alert_changes
from fleetwatch.operators.profile import kept_sensors
from fleetwatch.operators.quality import current_engine_registry
from fleetwatch.sinks.versions import current_version, publish_version, read_version
from fleetwatch.workspace import materialize

#: Most characters of each text column of a unit's registration.
LENGTHS = {"dataset": 10, "fault_mode": 50, "condition": 50}
RETIRED_DDL = "unit_id BIGINT, dataset STRING, deleted_readings BIGINT, deleted_alerts BIGINT"


def _fault() -> Column:
    """Why a registration can't be stored; NULL if it can."""
    long = [F.when(F.length(c) > n, f"{c} longer than {n}") for c, n in LENGTHS.items()]
    return F.coalesce(F.when(F.col("dataset").isNull(), "no dataset"), *long)


def publish_constrained_tables(raw: DataFrame, engines: DataFrame, store: str) -> DataFrame:
    """Stores units, readings and alerts so that all keys, references and limits hold.

    A unit is stored by its current registration if that keeps the limits.
    Stored are the clean readings of stored units, and the alerts that they
    alone raise. Invalid registrations and readings, and readings without a
    stored unit, go with their ``reason`` to the tables ``rejected_engines``
    and ``rejected_readings``. All five appear together, as the next version
    of ``store``.

    Returns ``table_name``, ``outcome`` and ``row_count`` of what became of the
    input rows, for the outcomes that occur.
    """
    spark = raw.sparkSession
    before = current_version(spark, store)
    registry = materialize(current_engine_registry(engines).withColumn("reason", _fault()), "judged_registry")
    units = registry.where("reason is null").select(*schema.ENGINES_SCHEMA.fieldNames())
    clean = upsert_corrected_readings(raw).join(units.select("unit_id", F.lit(True).alias("known")), "unit_id", "left")
    clean = materialize(clean, "judged_readings")
    stored = clean.where("known").drop("known")
    orphans = clean.where("known is null").drop("known").withColumn("reason", F.lit("unit not stored"))
    invalid = raw.where("cycle is null").withColumn("reason", F.lit("no cycle"))
    tables = {
        "engines": units,
        "sensor_readings": with_rul(stored).select(*schema.STORED_READINGS_SCHEMA.fieldNames()),
        "alerts": detect_alerts(stored, kept_sensors(stored)),
        "rejected_engines": registry.where("reason is not null"),
        "rejected_readings": invalid.unionByName(orphans),
    }
    written = read_version(spark, store, publish_version(spark, store, tables, before))

    n = {name: table.count() for name, table in written.items()}
    n_invalid = written["rejected_readings"].where("cycle is null").count()
    n_orphans = n["rejected_readings"] - n_invalid
    outcomes = [
        ("engines", "stored", n["engines"]),
        ("engines", "invalid", n["rejected_engines"]),
        ("engines", "superseded", engines.count() - n["engines"] - n["rejected_engines"]),
        ("sensor_readings", "stored", n["sensor_readings"]),
        ("sensor_readings", "invalid", n_invalid),
        ("sensor_readings", "orphan", n_orphans),
        ("sensor_readings", "superseded", raw.count() - n["sensor_readings"] - n["rejected_readings"]),
        ("alerts", "stored", n["alerts"]),
    ]
    return spark.createDataFrame([o for o in outcomes if o[2]], "table_name STRING, outcome STRING, row_count BIGINT")


def _dataset_name(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def retire_dataset(spark: SparkSession, store: str, dataset: str) -> DataFrame:
    """Withdraws the units of ``dataset`` with all their readings and alerts from ``store``.

    Names are compared without surrounding white space and in upper case. The
    smaller tables appear together as the next version, so a run that was
    stopped has changed nothing and is simply repeated. Without such units
    there is no new version. Remaining alerts keep their grades and numbers.

    Returns ``unit_id``, ``dataset`` as stored, ``deleted_readings`` and
    ``deleted_alerts`` of every removed unit.
    """
    version = current_version(spark, store)
    if not version:
        return spark.createDataFrame([], RETIRED_DDL)
    tables = read_version(spark, store, version)
    leaving = tables["engines"].where(_dataset_name(F.col("dataset")) == _dataset_name(F.lit(dataset)))
    removed = leaving.select("unit_id", "dataset")
    for name, column in (("sensor_readings", "deleted_readings"), ("alerts", "deleted_alerts")):
        counts = tables[name].groupBy("unit_id").agg(F.count(F.lit(1)).alias(column))
        removed = removed.join(counts, "unit_id", "left").fillna(0, column)
    removed = materialize(removed, "retired_units")
    if removed.isEmpty():
        return removed
    gone = removed.select("unit_id")
    for name in ("engines", "sensor_readings", "alerts"):
        tables[name] = tables[name].join(gone, "unit_id", "left_anti").select(*tables[name].columns)
    publish_version(spark, store, tables, version)
    return removed


def refresh_alerts(alerts: DataFrame, store: str) -> DataFrame:
    """Brings the alerts in ``store`` to ``alerts`` and returns what changed.

    The store may be empty. It gets a new version only if something changed.
    """
    spark = alerts.sparkSession
    version = current_version(spark, store)
    stored = read_version(spark, store, version)["alerts"] if version else alerts.limit(0)
    changes = materialize(alert_changes(stored, alerts), "alert_changes")
    if not version or not changes.isEmpty():
        publish_version(spark, store, {"alerts": alerts}, version)
    return changes
