"""Data-quality checks: the intended keys and constraints, returned as violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.frames import attach_row
from fleetwatch.operators.ordering import blocked_sequence


def duplicate_keys(engines: DataFrame, readings: DataFrame) -> DataFrame:
    """Key values on more than one row of engines (unit_id) or readings (unit_id, cycle)."""
    eng = (
        engines.groupBy("unit_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit("engines").alias("table_name"), "unit_id", F.lit(None).cast("int").alias("cycle"), "row_count")
    )
    rd = (
        readings.where(F.col("cycle").isNotNull())
        .groupBy("unit_id", "cycle")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(F.lit("readings").alias("table_name"), "unit_id", "cycle", "row_count")
    )
    return eng.unionByName(rd)


def orphan_rows(readings: DataFrame, engines: DataFrame) -> DataFrame:
    """Reading units never registered in engines, with their raw row counts."""
    counts = readings.groupBy("unit_id").agg(F.count(F.lit(1)).alias("reading_rows"))
    return counts.join(engines.select("unit_id").distinct(), "unit_id", "left_anti")


def column_violations(readings: DataFrame, engines: DataFrame) -> DataFrame:
    """Rows breaking the NOT NULL and length rules, one row per broken rule."""
    r = readings.agg(
        F.count_if(F.col("unit_id").isNull()).alias("unit_id"),
        F.count_if(F.col("cycle").isNull()).alias("cycle"),
    )
    rules = [("readings", "unit_id", "not_null"), ("readings", "cycle", "not_null")]
    e_aggs = [
        F.count_if(F.col("unit_id").isNull()).alias("e_unit_id"),
        F.count_if(F.col("dataset").isNull()).alias("e_dataset"),
    ]
    e_rules = [("engines", "unit_id", "not_null", "e_unit_id"), ("engines", "dataset", "not_null", "e_dataset")]
    for col_name, limit in schema.ENGINE_MAX_LENGTHS.items():
        alias = f"e_len_{col_name}"
        e_aggs.append(F.count_if(F.char_length(col_name) > F.lit(limit)).alias(alias))
        e_rules.append(("engines", col_name, "max_length", alias))
    e = engines.agg(*e_aggs)
    both = attach_row(r, e)
    rows = [
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(c).cast("long").alias("row_count"))
        for t, c, rule in rules
    ] + [
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), F.col(a).cast("long").alias("row_count"))
        for t, c, rule, a in e_rules
    ]
    return both.select(F.inline(F.array(*rows))).where(F.col("row_count") > 0)


def _is_nan(c):
    return F.isnan(F.col(c))


def _is_inf(c):
    return F.abs(F.col(c)) == F.lit(float("inf"))


def readings_quality_report(readings: DataFrame, engines: DataFrame) -> DataFrame:
    """One row of feed health counts.

    Everything is derived from one grouping of the raw rows by all their
    columns (NULLs and NaNs compare equal there), which collapses exact
    repeats map-side; key, conflict and orphan counts then work on the
    distinct rows.
    """
    cols = readings.columns
    distinct = readings.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    nulls = sum((F.col(c).isNull().cast("long") for c in schema.MEASURES), F.lit(0))
    nans = sum((F.coalesce(_is_nan(c), F.lit(False)).cast("long") for c in schema.MEASURES), F.lit(0))
    infs = sum((F.coalesce(_is_inf(c), F.lit(False)).cast("long") for c in schema.MEASURES), F.lit(0))
    late = F.col("ingested_at") > F.col("recorded_at") + F.expr("INTERVAL 1 HOUR")
    rows = distinct.agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.sum(F.when(F.col("cycle").isNull(), F.col("_n")).otherwise(0)).cast("long").alias("null_cycle_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        F.sum(nulls * F.col("_n")).cast("long").alias("null_cells"),
        F.sum(nans * F.col("_n")).cast("long").alias("nan_cells"),
        F.sum(infs * F.col("_n")).cast("long").alias("infinite_cells"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("long").alias("late_rows"),
    )
    keyed = distinct.where(F.col("cycle").isNotNull())
    variants = keyed.groupBy("unit_id", "cycle", *schema.MEASURES).agg(F.sum("_n").alias("_n"))
    keys = variants.groupBy("unit_id", "cycle").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants")
    )
    key_counts = keys.agg(
        F.count_if(F.col("_rows") > 1).cast("long").alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).cast("long").alias("conflicting_keys"),
    )
    orphans = (
        distinct.select("unit_id")
        .distinct()
        .join(engines.select("unit_id").distinct(), "unit_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_units"))
    )
    out = attach_row(attach_row(rows, key_counts), orphans)
    return out.select(
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce("null_cycle_rows", F.lit(0)).cast("long").alias("null_cycle_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        "repeated_keys",
        "conflicting_keys",
        "orphan_units",
        F.coalesce("null_cells", F.lit(0)).cast("long").alias("null_cells"),
        F.coalesce("nan_cells", F.lit(0)).cast("long").alias("nan_cells"),
        F.coalesce("infinite_cells", F.lit(0)).cast("long").alias("infinite_cells"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )


def alerts_integrity_report(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Counts of broken alert constraints; all but ``alert_rows`` are 0 for correct detection."""
    base = alerts.agg(
        F.count(F.lit(1)).alias("alert_rows"),
        F.count_if(~F.coalesce(F.col("severity").isin("HIGH", "MEDIUM", "LOW"), F.lit(False))).cast("long").alias("bad_severity"),
        F.count_if(F.char_length("sensor_name") > F.lit(schema.ALERT_SENSOR_MAX_LENGTH)).cast("long").alias("long_sensor_names"),
    )
    ids = alerts.groupBy("alert_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_alert_ids")
    )
    keys = alerts.groupBy("unit_id", "cycle", "sensor_name").agg(F.count(F.lit(1)).alias("n")).agg(
        F.count_if(F.col("n") > 1).cast("long").alias("repeated_alert_keys")
    )
    orphans = alerts.join(clean.select("unit_id", "cycle"), ["unit_id", "cycle"], "left_anti").agg(
        F.count(F.lit(1)).alias("orphan_alerts")
    )
    out = attach_row(attach_row(attach_row(base, ids), keys), orphans)
    return out.select(
        "alert_rows", "repeated_alert_ids", "repeated_alert_keys", "orphan_alerts", "bad_severity", "long_sensor_names"
    )


_LOWER = "abcdefghijklmnopqrstuvwxyz"


def normalised_dataset(c: str = "dataset"):
    """Trim white space and upper-case ASCII letters only."""
    trimmed = F.regexp_replace(F.col(c), r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$", "")
    return F.translate(trimmed, _LOWER, _LOWER.upper())


def engine_metadata_conflicts(engines: DataFrame) -> DataFrame:
    """Units registered with two or more distinct normalised datasets."""
    return (
        engines.groupBy("unit_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.array_sort(F.collect_set(normalised_dataset())).alias("datasets"),
        )
        .where(F.size("datasets") >= 2)
    )


def registrations(engines: DataFrame) -> DataFrame:
    """One registration per unit and ``registered_at``; of several, the smallest values (NULL last)."""
    pick = F.min(
        F.struct(
            F.col("dataset").isNull().alias("d0"),
            F.col("dataset").alias("dataset"),
            F.col("fault_mode").isNull().alias("f0"),
            F.col("fault_mode").alias("fault_mode"),
            F.col("condition").isNull().alias("c0"),
            F.col("condition").alias("condition"),
        )
    )
    return engines.groupBy("unit_id", "registered_at").agg(pick.alias("p")).select(
        "unit_id", "p.dataset", "p.fault_mode", "p.condition", "registered_at"
    )


def current_engine_registry(engines: DataFrame) -> DataFrame:
    """One registration per unit: latest ``registered_at``, then smallest values (NULL last)."""
    latest = engines.groupBy("unit_id").agg(F.max("registered_at").alias("registered_at"))
    return registrations(engines.join(latest, ["unit_id", "registered_at"]))


def registration_at_reading(clean: DataFrame, engines: DataFrame) -> DataFrame:
    """Every reading with the registration that its unit had when it was recorded.

    That is the latest one up to ``recorded_at``; without any, its columns are
    NULL. A registration holds until the unit's next one. Both sides meet by
    unit and calendar month, so the readings of a unit with a long history are
    spread out, and each is compared only with the registrations that hold in
    its month.
    """

    def month(c: Column) -> Column:
        return F.year(c) * 12 + F.month(c)

    following = F.lead("registered_at").over(Window.partitionBy("unit_id").orderBy("registered_at"))
    held = attach_row(
        registrations(engines).withColumn("until", following), clean.agg(F.max("recorded_at").alias("last"))
    ).where("registered_at <= last")
    held = held.withColumn("month", F.explode(F.sequence(month(F.col("registered_at")), month(F.least("until", "last")))))
    r, h = clean.alias("r"), held.alias("h")
    in_force = (
        (F.col("r.unit_id") == F.col("h.unit_id"))
        & (month(F.col("r.recorded_at")) == F.col("h.month"))
        & (F.col("r.recorded_at") >= F.col("h.registered_at"))
        & (F.col("h.until").isNull() | (F.col("r.recorded_at") < F.col("h.until")))
    )
    return r.join(h, in_force, "left").select(
        "r.unit_id", "r.cycle", "h.dataset", "h.fault_mode", "h.condition", "h.registered_at"
    )


def late_readings(readings: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Raw rows that reached the store more than ``max_delay_seconds`` after recording."""
    delay = F.expr("timestampdiff(MICROSECOND, recorded_at, ingested_at)")
    return readings.where(delay > F.lit(max_delay_seconds * 1_000_000)).select(
        "unit_id",
        "cycle",
        "recorded_at",
        "ingested_at",
        F.floor(delay / F.lit(1_000_000)).cast("long").alias("delay_seconds"),
    )


def cycle_gaps(clean: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """Missing stretches of cycles within each unit (0 counts as the cycle before the first).

    Each cycle is compared with the previous one of its unit. Rows are cut into
    bounded blocks in (unit, cycle) order with one row of overlap, so a unit of
    any length is handled by many tasks.
    """
    seq = blocked_sequence(clean.select("unit_id", "cycle"), ["unit_id"], "cycle", halo=1, block_rows=block_rows)
    w = Window.partitionBy("_block", "unit_id").orderBy("cycle")
    prev = F.coalesce(F.lag("cycle").over(w), F.lit(0))
    return (
        seq.select("unit_id", "cycle", "_halo", prev.alias("gap_start"))
        .where(~F.col("_halo") & (F.col("cycle") - F.col("gap_start") > 1))
        .select(
            "unit_id",
            F.col("gap_start").cast("int").alias("gap_start"),
            F.col("cycle").alias("gap_end"),
            (F.col("cycle") - F.col("gap_start") - F.lit(1)).cast("int").alias("missing_cycles"),
        )
    )
