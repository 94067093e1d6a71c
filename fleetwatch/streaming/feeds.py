"""Streaming jobs: every micro-batch is published exactly once.

Each job reads its source with ``readStream`` and a fixed schema and handles
micro-batches in ``foreachBatch``. A micro-batch's output is published as the
table-folder batch ``b<batch id>``: if the job stops after publishing but
before the checkpoint commits, the replayed batch finds its output already
published and skips it, so restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetwatch import schema
from fleetwatch.functions import clean_double
from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.sinks import folders
from fleetwatch.sources.sensor_log import parsed_fields, tokenize
from fleetwatch.sources.tables import table_pattern


def stream_source(
    spark: SparkSession, tables_dir: str, name: str, struct: T.StructType, max_files: int = 100
) -> DataFrame:
    """A file stream of the stored table ``name``, whether it is one file or a folder of files.

    The schema is fixed, never inferred; each micro-batch takes at most
    ``max_files`` new files, in the order they land.
    """
    stream = spark.readStream.schema(struct).option("maxFilesPerTrigger", max_files)
    return stream.parquet(table_pattern(tables_dir, name))


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest_log_lines_batch(stored_keys: DataFrame, target: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler for landed lines: parse, quarantine, append lines with new keys.

    All lines of a new key are appended. Which one counts is decided on
    reading, by ``received_at``, so it does not depend on the order of arrival.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bid = f"b{batch_id}"
        if folders.is_published(spark, target, bid):
            return
        tk = tokenize(batch)
        rejected = tk.where(F.col("reject_reason").isNotNull()).select(
            "line_id", "source_file", "line_no", F.col("reject_reason").alias("reason")
        )
        parsed = tk.where((F.col("_n_tokens") > 0) & F.col("reject_reason").isNull()).select(
            *parsed_fields(["line_id", "source_file", "line_no", "received_at"])
        )
        existing = parsed.join(stored_keys, ["unit_id", "cycle"], "left_semi").select(
            "line_id", "source_file", "line_no", F.lit("existing_key").alias("reason")
        )
        fresh = parsed.join(stored_keys, ["unit_id", "cycle"], "left_anti")
        folders.publish(rejected.unionByName(existing), quarantine, bid)
        folders.publish(fresh.select(*INGESTED_SCHEMA.fieldNames()), target, bid)

    return handle


INGESTED_SCHEMA = T.StructType(
    [
        *schema.PARSED_LOG_SCHEMA.fields,
        T.StructField("received_at", T.TimestampNTZType(), True),
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)


def ingested_readings(spark: SparkSession, target: str) -> DataFrame:
    """The first line of each key: the smallest ``received_at``, then the smallest ``line_id``."""
    lines = folders.read_folder(spark, target, INGESTED_SCHEMA)
    values = [c for c in schema.PARSED_LOG_SCHEMA.fieldNames() if c not in ("unit_id", "cycle")]
    first = lines.groupBy("unit_id", "cycle").agg(
        F.min_by(F.struct(*values), F.struct("received_at", "line_id")).alias("_first")
    )
    return first.select("unit_id", "cycle", "_first.*")


def superseded_lines(spark: SparkSession, target: str) -> DataFrame:
    """Appended lines that an earlier line of the same key replaces."""
    lines = folders.read_folder(spark, target, INGESTED_SCHEMA)
    first = lines.groupBy("unit_id", "cycle").agg(F.min_by("line_id", F.struct("received_at", "line_id")).alias("_first"))
    return lines.join(first, ["unit_id", "cycle"]).where("line_id <> _first").select(
        "line_id", "source_file", "line_no", F.lit("superseded").alias("reason")
    )


def upsert_readings_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: the batch's latest row per key becomes a delivery of the target."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        folders.publish(upsert_corrected_readings(batch), target, f"b{batch_id}")

    return handle


def _delivery_id(name: str) -> int | None:
    return int(name[len("batch-b"):]) if name.startswith("batch-b") and name[len("batch-b"):].isdigit() else None


def current_readings(spark: SparkSession, target: str) -> DataFrame:
    """The merged target: per key the delivery with the greatest ``ingested_at``.

    When a compacted snapshot exists, only it and the deliveries published
    after it are read. A snapshot, like a delivery, holds one row per key: one
    alone is read as stored, and only several are merged.
    """
    snapshots = sorted(
        (int(n[len("batch-upto-"):]), n) for n in folders.list_names(spark, f"{target}/_snapshots") if n.startswith("batch-upto-")
    )
    upto, parts = -1, []
    if snapshots:
        upto, name = snapshots[-1]
        parts = [f"{target}/_snapshots/{name}"]
    ids = [(_delivery_id(n), n) for n in folders.list_names(spark, target)]
    parts += [f"{target}/{n}" for i, n in ids if i is not None and i > upto]
    if not parts:
        return spark.createDataFrame([], schema.READINGS_SCHEMA)
    stored = spark.read.schema(schema.READINGS_SCHEMA).parquet(*parts)
    return stored if len(parts) == 1 else upsert_corrected_readings(stored)


def compact_current_readings(spark: SparkSession, target: str) -> int:
    """Store the merged target as a snapshot covering every published delivery.

    Later reads start from the snapshot, so readers' work no longer grows with
    the number of micro-batches. Returns the last delivery id covered (-1 when
    there is none). Deliveries are kept; nothing is deleted.
    """
    ids = [i for i in (_delivery_id(n) for n in folders.list_names(spark, target)) if i is not None]
    if not ids:
        return -1
    upto = max(ids)
    if not folders.is_published(spark, f"{target}/_snapshots", f"upto-{upto}"):
        current = current_readings(spark, target)
        folders.publish(current, f"{target}/_snapshots", f"upto-{upto}")
    return upto


HOURLY_PARTIAL_DDL = "window_start TIMESTAMP_NTZ, sensor_name STRING, n BIGINT, total DOUBLE, top DOUBLE"


def hourly_stats_batch(target: str, late_target: str, allowed_lateness_hours: int = 3) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler: drop late rows, pre-aggregate per hour and sensor."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bid = f"b{batch_id}"
        # The clock hour as recorded; truncation as such would pass through the session's time zone.
        into_hour = F.make_dt_interval(
            mins=F.minute("recorded_at"), secs=F.expr("extract(SECOND FROM recorded_at)")
        )
        start = F.col("recorded_at") - into_hour
        closes = start + F.expr(f"INTERVAL {1 + allowed_lateness_hours} HOURS")
        marked = batch.withColumn("window_start", start).withColumn("_on_time", F.col("ingested_at") <= closes)
        late = marked.agg(F.count_if(~F.col("_on_time")).cast("long").alias("late_rows"))
        on_time = marked.where("_on_time")
        values = on_time.select(
            "window_start",
            F.inline(F.array(*[F.struct(F.lit(s).alias("sensor_name"), clean_double(s).alias("value")) for s in schema.SENSORS])),
        )
        partial = values.groupBy("window_start", "sensor_name").agg(
            F.count("value").alias("n"), F.sum("value").alias("total"), F.max("value").alias("top")
        )
        folders.publish(partial, target, bid)
        folders.publish(late.withColumn("batch_id", F.lit(batch_id).cast("long")), late_target, bid)

    return handle


def hourly_stats(spark: SparkSession, target: str) -> DataFrame:
    """Merge the per-batch partial aggregates into one row per hour and sensor."""
    partials = folders.read_folder(spark, target, HOURLY_PARTIAL_DDL)
    return partials.groupBy("window_start", "sensor_name").agg(
        F.sum("n").cast("long").alias("value_count"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_value"),
        F.max("top").alias("max_value"),
    )


def late_row_count(spark: SparkSession, late_target: str) -> DataFrame:
    """One row ``late_rows``: raw rows that came after their window had closed."""
    late = folders.read_folder(spark, late_target, "late_rows BIGINT, batch_id BIGINT")
    return late.agg(F.coalesce(F.sum("late_rows"), F.lit(0)).alias("late_rows"))


LAST_SEEN_DDL = "unit_id BIGINT, last_cycle INT, last_recorded_at TIMESTAMP_NTZ, last_ingested_at TIMESTAMP_NTZ, raw_rows BIGINT, batch_id BIGINT"


def last_seen_batch(target: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler for the stateful per-unit aggregate in update mode."""

    def handle(updates: DataFrame, batch_id: int) -> None:
        folders.publish(updates.withColumn("batch_id", F.lit(batch_id).cast("long")), target, f"b{batch_id}")

    return handle


def last_seen_state(stream: DataFrame) -> DataFrame:
    """Per-unit running aggregate: the state holds one row per unit."""
    return stream.groupBy("unit_id").agg(
        F.max("cycle").alias("last_cycle"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.count(F.lit(1)).alias("raw_rows"),
    )


def latest_updates(spark: SparkSession, target: str, keys: list[str], ddl: str) -> DataFrame:
    """The row of the greatest batch id per key, from update-mode output batches."""
    updates = folders.read_folder(spark, target, ddl)
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max(F.struct("batch_id", *cols)).alias("_u"))
    return latest.select(*keys, *[F.col(f"_u.{c}").alias(c) for c in cols])
