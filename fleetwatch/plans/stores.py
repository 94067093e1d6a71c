"""Jobs that publish tables which belong together as one version of a store.

Each job takes the folder of its store. Without one it starts a new store in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.operators import activity, drilldown, maintenance, reports, survival, trends
from fleetwatch.operators.clean import upsert_corrected_readings
from fleetwatch.operators.detect import detect_alerts
from fleetwatch.operators.profile import kept_sensors
from fleetwatch.plans.context import fleet
from fleetwatch.sinks import fleet_store
from fleetwatch.sinks.versions import current_version, publish_version, read_version
from fleetwatch.sources.tables import read_table
from fleetwatch.workspace import fresh_path, materialize

LAST_RUN = "2026-12-01 00:00:00"
RETIRED = "FD003"
AS_OF = "2026-07-01 00:00:00"


def publish_constrained_tables(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stores units, readings and alerts that keep the schema's constraints, and counts what became of the input."""
    raw, engines = (read_table(spark, tables_dir, t) for t in ("readings", "engines"))
    return fleet_store.publish_constrained_tables(raw, engines, store or fresh_path(spark, "fleet_store"))


def retire_dataset(spark: SparkSession, tables_dir: str, dataset: str = RETIRED, store: str | None = None) -> DataFrame:
    """Withdraws a data set from the stored tables, which are published first if the store is empty."""
    store = store or fresh_path(spark, "fleet_store")
    if not current_version(spark, store):
        publish_constrained_tables(spark, tables_dir, store)
    return fleet_store.retire_dataset(spark, store, dataset)


def refresh_alerts(spark: SparkSession, tables_dir: str, last_run: str = LAST_RUN, store: str | None = None) -> DataFrame:
    """Brings the stored alerts up to date with all deliveries and returns what changed.

    An empty store first gets the alerts that a run at ``last_run`` found.
    """
    f = fleet(spark, tables_dir)
    store = store or fresh_path(spark, "alerts_store")
    if not current_version(spark, store):
        seen = f.raw_readings.where(F.col("ingested_at") <= F.lit(last_run).cast("timestamp_ntz"))
        clean = materialize(upsert_corrected_readings(seen), "clean_readings_before")
        publish_version(spark, store, {"alerts": detect_alerts(clean, kept_sensors(clean))}, after=0)
    return fleet_store.refresh_alerts(f.alerts, store)


def publish_dashboard_store(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stores everything that the dashboard shows as one version, and returns the trend charts."""
    f = fleet(spark, tables_dir)
    clean, alerts = f.clean, f.alerts
    store = store or fresh_path(spark, "dashboard_store")
    parts = {
        "trend_charts": trends.trend_charts(clean, alerts, maintenance.WEAR_SENSORS),
        "fleet_kpis": reports.fleet_kpis(clean, alerts),
        "sensor_alert_share": reports.sensor_alert_share(alerts),
        "top_units_by_alerts": reports.top_units_by_alerts(alerts),
        "unit_list": drilldown.unit_list(clean),
        "alert_details": alerts.select("unit_id", "cycle", "sensor_name", "severity"),
    }
    version = publish_version(spark, store, parts, after=current_version(spark, store))
    return read_version(spark, store, version)["trend_charts"]


def daily_unit_sketches(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Adds all readings to the stored daily sketches, and returns the active units that these tell of."""
    store = store or fresh_path(spark, "activity_store")
    version = current_version(spark, store)
    sketches = activity.daily_sketches(read_table(spark, tables_dir, "readings"))
    if version:
        sketches = activity.merged_sketches(read_version(spark, store, version)["sketches"], sketches)
    version = publish_version(spark, store, {"sketches": sketches}, after=version)
    return activity.active_units(read_version(spark, store, version)["sketches"])


def censored_life_model(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, store: str | None = None) -> DataFrame:
    """Predicts how long the units that run at ``as_of`` will last.

    The store gets the model in ``model`` and the errors of its predictions,
    beside those of a simple guess, in ``errors``.
    """
    store = store or fresh_path(spark, "life_model")
    predicted, errors = survival.censored_life_model(fleet(spark, tables_dir).clean, as_of, f"{store}/model")
    if errors is not None:
        errors.write.mode("errorifexists").parquet(f"{store}/errors")
    return predicted
