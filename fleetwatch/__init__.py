"""fleetwatch: equipment health analytics on Apache Spark.

Run-to-failure sensor readings of a fleet of units are cleaned, labelled with
remaining useful life, scored per unit with z-scores and turned into
severity-graded alerts. Reports, drill-downs, data-quality checks, loaders and
streaming jobs are plain functions from DataFrames to DataFrames.
"""

__all__ = ["schema"]
