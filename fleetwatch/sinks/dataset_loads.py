"""Loading the logs of several data sets, each with its own unit numbers, into one fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch import schema
from fleetwatch.operators.clean import with_rul
from fleetwatch.operators.frames import attach_row
from fleetwatch.operators.ordering import number_rows
from fleetwatch.sinks.versions import current_version, publish_version, read_version
from fleetwatch.sources.sensor_log import parsed_fields, tokenize
from fleetwatch.workspace import materialize

#: What tells a landed line from all others, also when another read numbers its lines anew.
LINE = ["source_file", "line_no", "line_id"]
UNIT = ["dataset", "unit_number"]
TABLES = {
    "unit_ids": "dataset STRING, unit_number BIGINT, unit_id BIGINT",
    "engines": schema.ENGINES_SCHEMA,
    "readings": "dataset STRING, unit_number BIGINT, received_at TIMESTAMP_NTZ, source_file STRING, line_no INT, line_id BIGINT, "
    + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.STORED_READINGS_SCHEMA),
    "quarantine": "source_file STRING, line_no INT, line_id BIGINT, reason STRING",
}


def dataset_of(source_file: str = "source_file"):
    """The folder just before the file name, in upper case; empty without a folder."""
    return F.upper(F.regexp_extract(F.coalesce(source_file, F.lit("")), r"([^/]*)/[^/]*$", 1))


def load_dataset_logs(log_lines: DataFrame, taken: DataFrame, store: str) -> DataFrame:
    """Loads landed lines into ``store`` and reports each data set's units.

    Every data set and unit number gets one ``unit_id`` of the whole fleet, above
    all ids in ``taken`` and in the store, and keeps it in later loads. Of the
    lines for one unit and cycle that with the latest ``received_at`` is stored,
    then the largest ``line_id``, no matter which load brought it; the others go
    to quarantine as superseded, beside those that cannot be parsed. Blank lines
    are left out.

    The store's tables ``unit_ids``, ``engines``, ``readings`` (with remaining
    life) and ``quarantine`` appear together as one version. Lines that the
    store already knows are skipped, and without others no version is written.
    """
    spark = log_lines.sparkSession
    version = current_version(spark, store)
    stored = read_version(spark, store, version) if version else {n: spark.createDataFrame([], ddl) for n, ddl in TABLES.items()}
    known = stored["readings"].select(*LINE).unionByName(stored["quarantine"].select(*LINE))
    lines = tokenize(log_lines.select("line", "received_at", *LINE).fillna("", "source_file")).where("_n_tokens > 0")
    fields = parsed_fields(["received_at", *LINE, "reject_reason"])
    fresh = materialize(lines.join(known, LINE, "left_anti").select(*fields), "fresh_lines")
    if not fresh.isEmpty():
        version = publish_version(spark, store, _merged(fresh, taken, stored), after=version)
        stored = read_version(spark, store, version)
    loaded = stored["readings"].groupBy("unit_id").agg(F.count(F.lit(1)).alias("readings"), F.max("cycle").alias("last_cycle"))
    return stored["unit_ids"].join(loaded, "unit_id").select(*UNIT, "unit_id", "readings", "last_cycle")


def _merged(fresh: DataFrame, taken: DataFrame, stored: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The store's tables with the fresh lines in them."""
    accepted = fresh.where("reject_reason is null").withColumnRenamed("unit_id", "unit_number").withColumn("dataset", dataset_of())
    content = ["received_at", "line_id", "source_file", "line_no", *schema.MEASURES]
    key = [*UNIT, "cycle"]
    lines = accepted.select(*key, *content).unionByName(stored["readings"].select(*key, *content))
    # The cycle is in the key, so a unit with very many readings is spread over all tasks.
    latest = lines.groupBy(*key).agg(F.max(F.struct(*content)).alias("r"))
    winners = materialize(latest.select(*key, "r.*"), "latest_lines")

    unit_ids = materialize(_with_new_ids(accepted.select(*UNIT).distinct(), taken, stored["unit_ids"]), "unit_ids")
    readings = with_rul(winners.join(unit_ids, UNIT))
    new_units = unit_ids.join(stored["unit_ids"], "unit_id", "left_anti")
    registered = new_units.select(
        "unit_id",
        "dataset",
        *[F.element_at(F.create_map(*_traits(i)), F.col("dataset")).alias(name) for i, name in enumerate(("fault_mode", "condition"))],
    )
    superseded = lines.join(winners, LINE, "left_anti").select(*LINE, F.lit("superseded").alias("reason"))
    unparsed = fresh.where("reject_reason is not null").select(*LINE, F.col("reject_reason").alias("reason"))
    return {
        "unit_ids": unit_ids,
        "engines": stored["engines"].unionByName(registered),
        "readings": readings.select(*stored["readings"].columns),
        "quarantine": stored["quarantine"].unionByName(unparsed).unionByName(superseded),
    }


def _traits(position: int) -> list:
    return [F.lit(x) for name, traits in schema.DATASET_TRAITS.items() for x in (name, traits[position])]


def _with_new_ids(units: DataFrame, taken: DataFrame, unit_ids: DataFrame) -> DataFrame:
    """``unit_ids`` and, above every id in use, new ids for the units that it lacks."""
    used = taken.select("unit_id").unionByName(unit_ids.select("unit_id"))
    top = used.agg(F.greatest(F.coalesce(F.max("unit_id"), F.lit(0)), F.lit(0)).alias("top"))
    numbered = number_rows(units.join(unit_ids, UNIT, "left_anti"), UNIT, "place")
    return unit_ids.unionByName(attach_row(numbered, top).select(*UNIT, (F.col("top") + F.col("place")).alias("unit_id")))
