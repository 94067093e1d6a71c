"""Derived tables shared by the jobs of one session.

Clean readings and alerts are the base of almost every report. They are
computed once per session and tables folder, written below the shared
checkpoint folder and read back, exactly as a data team would store them as
tables: later jobs start from files rather than recomputing the merge and the
detection, and the planner knows their real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch import schema
from fleetwatch.operators.clean import upsert_corrected_readings, with_rul
from fleetwatch.operators.detect import detect_alerts, score, unit_moments
from fleetwatch.operators.profile import kept_sensors
from fleetwatch.sources.tables import read_table, table_version
from fleetwatch.workspace import materialize

_CACHE: dict[tuple[str, str], tuple[str, "FleetData"]] = {}


class FleetData:
    """Lazily derived tables for one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._clean: DataFrame | None = None
        self._kept: list[str] | None = None
        self._alerts: DataFrame | None = None
        self._moments: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def raw_readings(self) -> DataFrame:
        return self.table("readings")

    @property
    def engines(self) -> DataFrame:
        return self.table("engines")

    @property
    def log_lines(self) -> DataFrame:
        return self.table("log_lines")

    @property
    def clean(self) -> DataFrame:
        """The merged current readings (one row per unit and cycle), stored once."""
        if self._clean is None:
            self._clean = materialize(upsert_corrected_readings(self.raw_readings), "clean_readings")
        return self._clean

    @property
    def labelled(self) -> DataFrame:
        """Clean readings with ``rul``."""
        return with_rul(self.clean)

    def kept(self, min_stddev: float = schema.MIN_STDDEV) -> list[str]:
        if min_stddev != schema.MIN_STDDEV:
            return kept_sensors(self.clean, min_stddev)
        if self._kept is None:
            self._kept = kept_sensors(self.clean, min_stddev)
        return self._kept

    @property
    def moments(self) -> DataFrame:
        """Per-unit mean and stddev of the kept sensors, stored once.

        Stored, the table's true (small) size is known to the planner, which
        then broadcasts it to the readings instead of shuffling them; when it
        is large the join falls back to a sort-merge join.
        """
        if self._moments is None:
            self._moments = materialize(unit_moments(self.clean, self.kept()), "unit_moments")
        return self._moments

    def scored(self) -> DataFrame:
        kept = self.kept()
        return score(self.clean, kept, self.moments if kept else None)

    @property
    def alerts(self) -> DataFrame:
        """Detected alerts with ids, stored once."""
        if self._alerts is None:
            kept = self.kept()
            self._alerts = materialize(
                detect_alerts(self.clean, kept, moments=self.moments if kept else None), "alerts"
            )
        return self._alerts


def fleet(spark: SparkSession, tables_dir: str) -> FleetData:
    """The session's shared derived tables for ``tables_dir``.

    They are derived anew when the files of the readings have changed.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    version = table_version(spark, tables_dir, "readings")
    if key not in _CACHE or _CACHE[key][0] != version:
        _CACHE[key] = version, FleetData(spark, tables_dir)
    return _CACHE[key][1]
