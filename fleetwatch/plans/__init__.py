"""Jobs over a folder of stored tables: each takes ``(spark, tables_dir)``.

The operators in ``fleetwatch.operators`` are pure DataFrame functions; the
jobs here read the stored tables, share the derived tables of a session
(clean readings, kept sensors, alerts) and return a DataFrame.
"""
