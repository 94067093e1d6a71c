"""DuckDB SQL stating what several jobs return, used by the tests as an oracle.

Each constant is a complete query over views named after the stored tables
(``readings``, ``engines``, ``log_lines``). They share the common table
expressions below: the clean readings, the kept sensors, the z-scores and the
alerts, written once in plain SQL.
"""

# Clean readings: latest delivery per (unit_id, cycle), NaN and infinities as NULL.
# Differing rows tied on ingested_at are broken by the greatest values, NULL lowest.
CLEAN_READINGS_CTE = """
clean AS (
  SELECT unit_id, cycle,
      CASE WHEN isnan(setting_1) OR isinf(setting_1) THEN NULL ELSE setting_1 END AS setting_1,
      CASE WHEN isnan(setting_2) OR isinf(setting_2) THEN NULL ELSE setting_2 END AS setting_2,
      CASE WHEN isnan(setting_3) OR isinf(setting_3) THEN NULL ELSE setting_3 END AS setting_3,
      CASE WHEN isnan(sensor_1) OR isinf(sensor_1) THEN NULL ELSE sensor_1 END AS sensor_1,
      CASE WHEN isnan(sensor_2) OR isinf(sensor_2) THEN NULL ELSE sensor_2 END AS sensor_2,
      CASE WHEN isnan(sensor_3) OR isinf(sensor_3) THEN NULL ELSE sensor_3 END AS sensor_3,
      CASE WHEN isnan(sensor_4) OR isinf(sensor_4) THEN NULL ELSE sensor_4 END AS sensor_4,
      CASE WHEN isnan(sensor_5) OR isinf(sensor_5) THEN NULL ELSE sensor_5 END AS sensor_5,
      CASE WHEN isnan(sensor_6) OR isinf(sensor_6) THEN NULL ELSE sensor_6 END AS sensor_6,
      CASE WHEN isnan(sensor_7) OR isinf(sensor_7) THEN NULL ELSE sensor_7 END AS sensor_7,
      CASE WHEN isnan(sensor_8) OR isinf(sensor_8) THEN NULL ELSE sensor_8 END AS sensor_8,
      CASE WHEN isnan(sensor_9) OR isinf(sensor_9) THEN NULL ELSE sensor_9 END AS sensor_9,
      CASE WHEN isnan(sensor_10) OR isinf(sensor_10) THEN NULL ELSE sensor_10 END AS sensor_10,
      CASE WHEN isnan(sensor_11) OR isinf(sensor_11) THEN NULL ELSE sensor_11 END AS sensor_11,
      CASE WHEN isnan(sensor_12) OR isinf(sensor_12) THEN NULL ELSE sensor_12 END AS sensor_12,
      CASE WHEN isnan(sensor_13) OR isinf(sensor_13) THEN NULL ELSE sensor_13 END AS sensor_13,
      CASE WHEN isnan(sensor_14) OR isinf(sensor_14) THEN NULL ELSE sensor_14 END AS sensor_14,
      CASE WHEN isnan(sensor_15) OR isinf(sensor_15) THEN NULL ELSE sensor_15 END AS sensor_15,
      CASE WHEN isnan(sensor_16) OR isinf(sensor_16) THEN NULL ELSE sensor_16 END AS sensor_16,
      CASE WHEN isnan(sensor_17) OR isinf(sensor_17) THEN NULL ELSE sensor_17 END AS sensor_17,
      CASE WHEN isnan(sensor_18) OR isinf(sensor_18) THEN NULL ELSE sensor_18 END AS sensor_18,
      CASE WHEN isnan(sensor_19) OR isinf(sensor_19) THEN NULL ELSE sensor_19 END AS sensor_19,
      CASE WHEN isnan(sensor_20) OR isinf(sensor_20) THEN NULL ELSE sensor_20 END AS sensor_20,
      CASE WHEN isnan(sensor_21) OR isinf(sensor_21) THEN NULL ELSE sensor_21 END AS sensor_21,
      recorded_at, ingested_at
  FROM (
    SELECT *, row_number() OVER (
        PARTITION BY unit_id, cycle
        ORDER BY ingested_at DESC, setting_1 DESC NULLS LAST, setting_2 DESC NULLS LAST, setting_3 DESC NULLS LAST, sensor_1 DESC NULLS LAST, sensor_2 DESC NULLS LAST, sensor_3 DESC NULLS LAST, sensor_4 DESC NULLS LAST, sensor_5 DESC NULLS LAST, sensor_6 DESC NULLS LAST, sensor_7 DESC NULLS LAST, sensor_8 DESC NULLS LAST, sensor_9 DESC NULLS LAST, sensor_10 DESC NULLS LAST, sensor_11 DESC NULLS LAST, sensor_12 DESC NULLS LAST, sensor_13 DESC NULLS LAST, sensor_14 DESC NULLS LAST, sensor_15 DESC NULLS LAST, sensor_16 DESC NULLS LAST, sensor_17 DESC NULLS LAST, sensor_18 DESC NULLS LAST, sensor_19 DESC NULLS LAST, sensor_20 DESC NULLS LAST, sensor_21 DESC NULLS LAST, recorded_at DESC) AS rn
    FROM readings WHERE cycle IS NOT NULL
  ) WHERE rn = 1
)"""

# Long sensor values (NULLs kept), kept sensors, per-unit z-scores and alerts.
# Cut-offs are strict; a score within 1e-12 relative of a cut-off counts as on it.
DETECTION_CTES = CLEAN_READINGS_CTE + """,
long_values AS (
  SELECT unit_id, cycle, sensor_name, value
  FROM (SELECT unit_id, cycle, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM clean)
  UNPIVOT INCLUDE NULLS (value FOR sensor_name IN (sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))
),
kept AS (
  SELECT sensor_name FROM long_values GROUP BY sensor_name HAVING stddev_samp(value) > 0.01
),
unit_stats AS (
  SELECT unit_id, sensor_name, avg(value) AS mean_value, stddev_samp(value) AS sd
  FROM long_values WHERE sensor_name IN (SELECT sensor_name FROM kept)
  GROUP BY unit_id, sensor_name
),
z AS (
  SELECT l.unit_id, l.cycle, l.sensor_name, l.value,
         CASE WHEN s.sd = 0 THEN 0.0 ELSE (l.value - s.mean_value) / s.sd END AS z_score
  FROM long_values l JOIN unit_stats s USING (unit_id, sensor_name)
),
alerts AS (
  SELECT CAST(row_number() OVER (ORDER BY unit_id, cycle, CAST(split_part(sensor_name, '_', 2) AS INT)) AS BIGINT) AS alert_id,
         unit_id, cycle, sensor_name,
         CASE WHEN abs(z_score) > 5.000000000005 THEN 'HIGH' WHEN abs(z_score) > 4.000000000004 THEN 'MEDIUM' ELSE 'LOW' END AS severity
  FROM z WHERE abs(z_score) > 3.000000000003
),
rul AS (
  SELECT unit_id, cycle, CAST(max(cycle) OVER (PARTITION BY unit_id) - cycle AS INT) AS rul FROM clean
),
first_rul AS (
  SELECT a.unit_id, a.first_alert_cycle, r.rul AS rul_at_first_alert
  FROM (SELECT unit_id, min(cycle) AS first_alert_cycle FROM alerts GROUP BY unit_id) a
  JOIN rul r ON r.unit_id = a.unit_id AND r.cycle = a.first_alert_cycle
)"""


def with_detection(body: str) -> str:
    return "WITH " + DETECTION_CTES + "\n" + body


def with_clean(body: str) -> str:
    return "WITH " + CLEAN_READINGS_CTE + "\n" + body


def round2_exact(num: str, den: str) -> str:
    """Exact half-away-from-zero rounding to 2 places for non-negative integers."""
    return f"CAST(((200 * ({num}) + ({den})) // (2 * NULLIF({den}, 0))) AS DOUBLE) / 100"


DATASET_SUMMARY_SQL = with_clean(
    "SELECT count(*) AS row_count, count(DISTINCT unit_id) AS unit_count FROM clean"
)

SENSOR_STDDEV_SQL = with_detection(
    "SELECT sensor_name, stddev_samp(value) AS stddev FROM long_values GROUP BY sensor_name"
)

INFORMATIVE_SENSORS_SQL = with_detection(
    "SELECT sensor_name, CAST(split_part(sensor_name, '_', 2) AS INT) AS position FROM kept"
)

REMAINING_USEFUL_LIFE_SQL = with_detection("SELECT unit_id, cycle, rul FROM rul")

UNIT_Z_SCORES_SQL = with_detection("SELECT unit_id, cycle, sensor_name, z_score FROM z")

SENSOR_FLAGS_SQL = with_detection(
    "SELECT unit_id, cycle, sensor_name, z_score, coalesce(abs(z_score) > 3.000000000003, false) AS flagged FROM z"
)

ROW_ANOMALY_FLAG_SQL = with_detection(
    """SELECT c.unit_id, c.cycle,
       coalesce(sum(CASE WHEN abs(z.z_score) > 3.000000000003 THEN 1 ELSE 0 END), 0) > 0 AS anomaly,
       CAST(coalesce(sum(CASE WHEN abs(z.z_score) > 3.000000000003 THEN 1 ELSE 0 END), 0) AS INT) AS flagged_sensors
FROM clean c LEFT JOIN z ON z.unit_id = c.unit_id AND z.cycle = c.cycle
GROUP BY c.unit_id, c.cycle"""
)

ANOMALOUS_READINGS_SQL = with_detection(
    """SELECT * EXCLUDE (recorded_at, ingested_at) FROM clean c
WHERE EXISTS (SELECT 1 FROM z WHERE z.unit_id = c.unit_id AND z.cycle = c.cycle AND abs(z.z_score) > 3.000000000003)"""
)

ANOMALY_RATE_SQL = with_detection(
    """SELECT CAST(a AS BIGINT) AS anomaly_count, CAST(n AS BIGINT) AS reading_count,
       """ + round2_exact("100 * a", "n") + """ AS anomaly_pct
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM z WHERE z.unit_id = c.unit_id AND z.cycle = c.cycle AND abs(z.z_score) > 3.000000000003)) AS a
      FROM clean c)"""
)

UNPIVOT_ANOMALIES_SQL = with_detection(
    "SELECT unit_id, cycle, sensor_name, z_score FROM z WHERE abs(z_score) > 3.000000000003"
)

GRADE_SEVERITY_SQL = with_detection("SELECT unit_id, cycle, sensor_name, severity FROM alerts")

ASSIGN_ALERT_IDS_SQL = with_detection("SELECT alert_id, unit_id, cycle, sensor_name, severity FROM alerts")

DETECT_ALERTS_SQL = ASSIGN_ALERT_IDS_SQL

SEVERITY_BREAKDOWN_SQL = with_detection(
    """SELECT unit_id, count(*) AS total_alerts,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_alerts,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (WHERE severity = 'LOW') AS low_alerts
FROM alerts GROUP BY unit_id"""
)

RISKIEST_UNITS_SQL = with_detection(
    """SELECT unit_id, count(*) AS total_alerts,
       count(*) FILTER (WHERE severity = 'HIGH') AS high_alerts,
       count(*) FILTER (WHERE severity = 'MEDIUM') AS medium_alerts,
       count(*) FILTER (WHERE severity = 'LOW') AS low_alerts
FROM alerts GROUP BY unit_id ORDER BY total_alerts DESC, unit_id LIMIT 10"""
)

TOP_UNITS_BY_ALERTS_SQL = with_detection(
    "SELECT unit_id, count(*) AS total_alerts FROM alerts GROUP BY unit_id ORDER BY total_alerts DESC, unit_id LIMIT 10"
)

ALERTS_PER_SENSOR_SQL = with_detection(
    "SELECT sensor_name, count(*) AS alerts_count FROM alerts GROUP BY sensor_name ORDER BY alerts_count DESC, sensor_name"
)

SENSOR_ALERT_SHARE_SQL = with_detection(
    """SELECT sensor_name, alerts_count, """ + round2_exact("100 * alerts_count", "total") + """ AS percentage
FROM (SELECT sensor_name, count(*) AS alerts_count, sum(count(*)) OVER () AS total FROM alerts GROUP BY sensor_name)
ORDER BY alerts_count DESC, sensor_name"""
)

SEVERITY_BY_SENSOR_SQL = with_detection(
    "SELECT sensor_name, severity, count(*) AS alerts FROM alerts GROUP BY sensor_name, severity"
)

FIRST_ALERT_CYCLE_SQL = with_detection(
    "SELECT unit_id, min(cycle) AS first_alert_cycle FROM alerts GROUP BY unit_id"
)

FIRST_ALERT_RUL_SQL = with_detection("SELECT unit_id, first_alert_cycle, rul_at_first_alert FROM first_rul")

FIRST_ALERT_RUL_STATS_SQL = with_detection(
    """SELECT """ + round2_exact("sum(rul_at_first_alert)", "count(rul_at_first_alert)") + """ AS avg_rul_at_first_alert,
       min(rul_at_first_alert) AS min_rul_at_first_alert, max(rul_at_first_alert) AS max_rul_at_first_alert
FROM first_rul"""
)

EARLIEST_WARNINGS_SQL = with_detection(
    "SELECT * FROM first_rul ORDER BY rul_at_first_alert DESC, unit_id LIMIT 10"
)

FLEET_KPIS_SQL = with_detection(
    """SELECT (SELECT count(DISTINCT unit_id) FROM clean) AS unit_count,
       (SELECT count(*) FROM alerts) AS total_alerts,
       (SELECT count(*) FROM alerts WHERE severity = 'HIGH') AS high_alerts"""
)

UNIT_LIST_SQL = with_clean("SELECT DISTINCT unit_id FROM clean ORDER BY unit_id")

DATASET_ALERT_SUMMARY_SQL = with_detection(
    """, reg AS (
  SELECT unit_id, min(dataset) AS dataset FROM (
    SELECT e.* FROM engines e
    JOIN (SELECT unit_id, max(registered_at) AS m FROM engines GROUP BY unit_id) l
      ON e.unit_id = l.unit_id AND e.registered_at = l.m) GROUP BY unit_id
), per_unit AS (
  SELECT u.unit_id,
         CASE WHEN r.unit_id IS NULL THEN 'UNREGISTERED' ELSE coalesce(upper(trim(r.dataset)), 'UNKNOWN') END AS dataset,
         (SELECT count(*) FROM alerts a WHERE a.unit_id = u.unit_id) AS alerts,
         (SELECT count(*) FROM alerts a WHERE a.unit_id = u.unit_id AND severity = 'HIGH') AS high_alerts,
         f.rul_at_first_alert
  FROM (SELECT DISTINCT unit_id FROM clean) u
  LEFT JOIN reg r ON r.unit_id = u.unit_id
  LEFT JOIN first_rul f ON f.unit_id = u.unit_id
)
SELECT dataset, count(*) AS units, count(*) FILTER (WHERE alerts > 0) AS alerted_units,
       CAST(sum(alerts) AS BIGINT) AS alerts, CAST(sum(high_alerts) AS BIGINT) AS high_alerts,
       """ + round2_exact("sum(rul_at_first_alert)", "count(rul_at_first_alert)") + """ AS avg_rul_at_first_alert
FROM per_unit GROUP BY dataset"""
)

UNIT_SENSOR_STATS_SQL = with_detection(
    """SELECT unit_id, sensor_name, count(value) AS value_count, avg(value) AS mean_value,
       stddev_samp(value) AS stddev, min(value) AS min_value, max(value) AS max_value
FROM long_values GROUP BY unit_id, sensor_name"""
)

ALERTS_BY_RUL_BAND_SQL = with_detection(
    """SELECT CAST(floor(r.rul / 25) * 25 AS INT) AS rul_band, count(*) AS alerts,
       count(*) FILTER (WHERE a.severity = 'HIGH') AS high_alerts, count(DISTINCT a.unit_id) AS units
FROM alerts a JOIN rul r USING (unit_id, cycle) GROUP BY 1"""
)

SENSOR_FIRST_ALERT_SQL = with_detection(
    """SELECT a.unit_id, a.sensor_name, a.first_alert_cycle, r.rul AS rul_at_first_alert, a.alerts
FROM (SELECT unit_id, sensor_name, min(cycle) AS first_alert_cycle, count(*) AS alerts FROM alerts GROUP BY 1, 2) a
JOIN rul r ON r.unit_id = a.unit_id AND r.cycle = a.first_alert_cycle"""
)

ALERT_RUNS_SQL = with_detection(
    """SELECT unit_id, sensor_name, min(cycle) AS start_cycle, max(cycle) AS end_cycle,
       CAST(max(cycle) - min(cycle) + 1 AS INT) AS length,
       CASE max(CASE severity WHEN 'HIGH' THEN 3 WHEN 'MEDIUM' THEN 2 ELSE 1 END)
            WHEN 3 THEN 'HIGH' WHEN 2 THEN 'MEDIUM' ELSE 'LOW' END AS max_severity
FROM (SELECT *, cycle - row_number() OVER (PARTITION BY unit_id, sensor_name ORDER BY cycle) AS island FROM alerts)
GROUP BY unit_id, sensor_name, island"""
)

READINGS_LONG_SQL = with_clean(
    """SELECT unit_id, cycle, sensor_name, value FROM (SELECT unit_id, cycle, setting_1, setting_2, setting_3,
       sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11,
       sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM clean)
UNPIVOT (value FOR sensor_name IN (setting_1, setting_2, setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5,
       sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16,
       sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))"""
)

SENSOR_RUL_CORRELATION_SQL = with_detection(
    """SELECT l.sensor_name, count(l.value) AS pairs,
       CASE WHEN count(l.value) >= 2 AND stddev_samp(l.value) > 0
                 AND stddev_samp(CASE WHEN l.value IS NOT NULL THEN r.rul END) > 0
            THEN corr(l.value, r.rul) END AS correlation
FROM long_values l JOIN rul r USING (unit_id, cycle) GROUP BY l.sensor_name"""
)

DAILY_ALERT_COUNTS_SQL = with_detection(
    """SELECT CAST(c.recorded_at AS DATE) AS day, count(*) AS alerts,
       count(*) FILTER (WHERE a.severity = 'HIGH') AS high_alerts, count(DISTINCT a.unit_id) AS units
FROM alerts a JOIN clean c USING (unit_id, cycle) GROUP BY 1"""
)

THRESHOLD_SWEEP_SQL = with_detection(
    """SELECT CAST(t AS DOUBLE) AS threshold,
       count(*) FILTER (WHERE abs(z_score) > t * (1 + 1e-12)) AS flagged_values,
       count(DISTINCT CASE WHEN abs(z_score) > t * (1 + 1e-12) THEN (unit_id, cycle) END) AS anomalous_readings,
       count(DISTINCT CASE WHEN abs(z_score) > t * (1 + 1e-12) THEN unit_id END) AS alerted_units
FROM z, (SELECT unnest([2.5, 3.0, 3.5, 4.0, 4.5, 5.0]) AS t) GROUP BY t"""
)

DUPLICATE_KEYS_SQL = """
SELECT 'engines' AS table_name, unit_id, CAST(NULL AS INT) AS cycle, count(*) AS row_count
FROM engines GROUP BY unit_id HAVING count(*) > 1
UNION ALL
SELECT 'readings', unit_id, cycle, count(*) FROM readings WHERE cycle IS NOT NULL
GROUP BY unit_id, cycle HAVING count(*) > 1"""

ORPHAN_ROWS_SQL = """
SELECT unit_id, count(*) AS reading_rows FROM readings
WHERE unit_id NOT IN (SELECT unit_id FROM engines) GROUP BY unit_id"""

COLUMN_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT 'readings' AS table_name, 'unit_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unit_id IS NULL) AS row_count FROM readings
  UNION ALL SELECT 'readings', 'cycle', 'not_null', count(*) FILTER (WHERE cycle IS NULL) FROM readings
  UNION ALL SELECT 'engines', 'unit_id', 'not_null', count(*) FILTER (WHERE unit_id IS NULL) FROM engines
  UNION ALL SELECT 'engines', 'dataset', 'not_null', count(*) FILTER (WHERE dataset IS NULL) FROM engines
  UNION ALL SELECT 'engines', 'dataset', 'max_length', count(*) FILTER (WHERE length(dataset) > 10) FROM engines
  UNION ALL SELECT 'engines', 'fault_mode', 'max_length', count(*) FILTER (WHERE length(fault_mode) > 50) FROM engines
  UNION ALL SELECT 'engines', 'condition', 'max_length', count(*) FILTER (WHERE length(condition) > 50) FROM engines
) WHERE row_count > 0"""

ENGINE_METADATA_CONFLICTS_SQL = """
SELECT unit_id, count(*) AS registrations,
       list_sort(list_distinct(list(upper(trim(dataset, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))))) AS datasets
FROM engines GROUP BY unit_id
HAVING count(DISTINCT upper(trim(dataset, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)))) >= 2"""

CURRENT_ENGINE_REGISTRY_SQL = """
SELECT unit_id, dataset, fault_mode, condition, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY registered_at DESC,
         dataset ASC NULLS LAST, fault_mode ASC NULLS LAST, condition ASC NULLS LAST) AS rn
  FROM engines) WHERE rn = 1"""

LATE_READINGS_SQL = """
SELECT unit_id, cycle, recorded_at, ingested_at,
       (epoch_us(ingested_at) - epoch_us(recorded_at)) // 1000000 AS delay_seconds
FROM readings WHERE ingested_at > recorded_at + INTERVAL 1 HOUR"""

UNIT_LIFECYCLE_SQL = with_clean(
    """SELECT unit_id, min(cycle) AS first_cycle, max(cycle) AS last_cycle, count(*) AS readings,
       CAST(max(cycle) - min(cycle) + 1 - count(*) AS BIGINT) AS missing_cycles,
       min(recorded_at) AS first_recorded_at, max(recorded_at) AS last_recorded_at
FROM clean GROUP BY unit_id"""
)

CYCLE_GAPS_SQL = with_clean(
    """SELECT unit_id, gap_start, gap_end, CAST(gap_end - gap_start - 1 AS INT) AS missing_cycles FROM (
  SELECT unit_id, CAST(coalesce(lag(cycle) OVER (PARTITION BY unit_id ORDER BY cycle), 0) AS INT) AS gap_start,
         cycle AS gap_end FROM clean) WHERE gap_end - gap_start > 1"""
)

ALERTS_INTEGRITY_REPORT_SQL = with_detection(
    """SELECT (SELECT count(*) FROM alerts) AS alert_rows,
       (SELECT count(*) FROM (SELECT alert_id FROM alerts GROUP BY 1 HAVING count(*) > 1)) AS repeated_alert_ids,
       (SELECT count(*) FROM (SELECT 1 FROM alerts GROUP BY unit_id, cycle, sensor_name HAVING count(*) > 1)) AS repeated_alert_keys,
       (SELECT count(*) FROM alerts a WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.unit_id = a.unit_id AND c.cycle = a.cycle)) AS orphan_alerts,
       (SELECT count(*) FROM alerts WHERE severity NOT IN ('HIGH', 'MEDIUM', 'LOW')) AS bad_severity,
       (SELECT count(*) FROM alerts WHERE length(sensor_name) > 20) AS long_sensor_names"""
)

UNIT_ALERT_DETAIL_SQL = with_detection(
    """SELECT cycle, sensor_name, severity FROM alerts WHERE unit_id = 1
ORDER BY cycle, CAST(split_part(sensor_name, '_', 2) AS INT)"""
)

SENSOR_TREND_SQL = with_clean("SELECT cycle, sensor_2 AS value FROM clean WHERE unit_id = 1 ORDER BY cycle")

UNIT_SENSOR_ALERTS_SQL = with_detection(
    "SELECT alert_id, unit_id, cycle, sensor_name, severity FROM alerts WHERE unit_id = 1 AND sensor_name = 'sensor_2'"
)

ANOMALY_POINTS_SQL = with_detection(
    """SELECT cycle, sensor_2 AS value FROM clean WHERE unit_id = 1
AND cycle IN (SELECT cycle FROM alerts WHERE unit_id = 1 AND sensor_name = 'sensor_2') ORDER BY cycle"""
)

PREVIEW_READINGS_SQL = with_detection(
    """SELECT c.* EXCLUDE (recorded_at, ingested_at), r.rul FROM clean c JOIN rul r USING (unit_id, cycle)
ORDER BY unit_id, cycle LIMIT 5"""
)

UNIT_DRILLDOWN_SQL = with_detection(
    """SELECT c.cycle, c.sensor_2 AS value, r.rul, z.z_score, a.severity
FROM clean c JOIN rul r USING (unit_id, cycle)
LEFT JOIN (SELECT * FROM z WHERE sensor_name = 'sensor_2') z ON z.unit_id = c.unit_id AND z.cycle = c.cycle
LEFT JOIN (SELECT * FROM alerts WHERE sensor_name = 'sensor_2') a ON a.unit_id = c.unit_id AND a.cycle = c.cycle
WHERE c.unit_id = 1 ORDER BY c.cycle"""
)

UPSERT_CORRECTED_READINGS_SQL = with_clean("SELECT * FROM clean")


# Landed log lines split into tokens and judged; ``parsed`` holds the accepted lines.
LOG_CTES = """
lines AS (
  SELECT line_id, source_file, line_no, received_at,
         regexp_extract_all(line, '[^ \\t\\n\\r\\x0B\\f]+') AS tok
  FROM log_lines
),
judged AS (
  SELECT *, len(tok) AS n_tokens,
         CASE WHEN len(tok) = 0 THEN NULL
              WHEN len(tok) > 26 THEN 'too_many_fields'
              WHEN len(tok) < 2 THEN 'too_few_fields'
              WHEN NOT (regexp_full_match(tok[1], '[+-]?[0-9]+') AND TRY_CAST(tok[1] AS BIGINT) IS NOT NULL
                        AND regexp_full_match(tok[2], '[+-]?[0-9]+') AND TRY_CAST(tok[2] AS INTEGER) IS NOT NULL
                        AND len(list_filter(tok[3:], lambda t: NOT regexp_full_match(t,
                              '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NA|NaN|nan'))) = 0)
              THEN 'bad_value' END AS reason
  FROM lines
),
parsed AS (
  SELECT line_id, source_file, line_no, received_at,
         TRY_CAST(tok[1] AS BIGINT) AS unit_id, TRY_CAST(tok[2] AS INTEGER) AS cycle,
           CASE WHEN tok[3] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[3] AS DOUBLE) END AS setting_1,
           CASE WHEN tok[4] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[4] AS DOUBLE) END AS setting_2,
           CASE WHEN tok[5] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[5] AS DOUBLE) END AS setting_3,
           CASE WHEN tok[6] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[6] AS DOUBLE) END AS sensor_1,
           CASE WHEN tok[7] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[7] AS DOUBLE) END AS sensor_2,
           CASE WHEN tok[8] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[8] AS DOUBLE) END AS sensor_3,
           CASE WHEN tok[9] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[9] AS DOUBLE) END AS sensor_4,
           CASE WHEN tok[10] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[10] AS DOUBLE) END AS sensor_5,
           CASE WHEN tok[11] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[11] AS DOUBLE) END AS sensor_6,
           CASE WHEN tok[12] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[12] AS DOUBLE) END AS sensor_7,
           CASE WHEN tok[13] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[13] AS DOUBLE) END AS sensor_8,
           CASE WHEN tok[14] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[14] AS DOUBLE) END AS sensor_9,
           CASE WHEN tok[15] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[15] AS DOUBLE) END AS sensor_10,
           CASE WHEN tok[16] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[16] AS DOUBLE) END AS sensor_11,
           CASE WHEN tok[17] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[17] AS DOUBLE) END AS sensor_12,
           CASE WHEN tok[18] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[18] AS DOUBLE) END AS sensor_13,
           CASE WHEN tok[19] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[19] AS DOUBLE) END AS sensor_14,
           CASE WHEN tok[20] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[20] AS DOUBLE) END AS sensor_15,
           CASE WHEN tok[21] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[21] AS DOUBLE) END AS sensor_16,
           CASE WHEN tok[22] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[22] AS DOUBLE) END AS sensor_17,
           CASE WHEN tok[23] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[23] AS DOUBLE) END AS sensor_18,
           CASE WHEN tok[24] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[24] AS DOUBLE) END AS sensor_19,
           CASE WHEN tok[25] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[25] AS DOUBLE) END AS sensor_20,
           CASE WHEN tok[26] IN ('NA', 'NaN', 'nan') THEN NULL ELSE TRY_CAST(tok[26] AS DOUBLE) END AS sensor_21
  FROM judged WHERE n_tokens > 0 AND reason IS NULL
),
stored_keys AS (SELECT DISTINCT unit_id, cycle FROM readings WHERE cycle IS NOT NULL),
fresh AS (
  SELECT p.*, row_number() OVER (PARTITION BY unit_id, cycle ORDER BY received_at DESC, line_id DESC) AS latest_rank,
         row_number() OVER (PARTITION BY unit_id, cycle ORDER BY received_at, line_id) AS first_rank
  FROM parsed p WHERE NOT EXISTS (SELECT 1 FROM stored_keys s WHERE s.unit_id = p.unit_id AND s.cycle = p.cycle)
)"""


def with_log(body: str) -> str:
    return "WITH " + LOG_CTES + "\n" + body


PARSE_SENSOR_LOG_SQL = with_log("SELECT line_id, unit_id, cycle, setting_1, setting_2, setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM parsed")

PREPROCESS_LOG_SUMMARY_SQL = with_log(
    """SELECT (SELECT count(*) FROM parsed) AS row_count,
       (SELECT count(DISTINCT unit_id) FROM parsed) AS unit_count,
       (SELECT count(*) FROM judged WHERE reason IS NOT NULL) AS rejected_count,
       (SELECT count(*) FROM judged WHERE n_tokens = 0) AS blank_count"""
)

LOAD_SENSOR_LOG_SQL = with_log(
    """SELECT unit_id, cycle, setting_1, setting_2, setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21,
       CAST(max(cycle) OVER (PARTITION BY unit_id) - cycle AS INT) AS rul
FROM fresh WHERE latest_rank = 1"""
)

RESTART_LOG_LOAD_SQL = LOAD_SENSOR_LOG_SQL

QUARANTINE_BAD_LINES_SQL = with_log(
    """SELECT line_id, source_file, line_no, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT line_id, source_file, line_no, 'existing_key' FROM parsed p
WHERE EXISTS (SELECT 1 FROM stored_keys s WHERE s.unit_id = p.unit_id AND s.cycle = p.cycle)
UNION ALL
SELECT line_id, source_file, line_no, 'superseded' FROM fresh WHERE latest_rank > 1"""
)

APPEND_READINGS_SQL = with_log(
    """, conflicts AS (
  SELECT unit_id, cycle FROM parsed GROUP BY unit_id, cycle HAVING count(*) > 1
  UNION
  SELECT p.unit_id, p.cycle FROM parsed p JOIN stored_keys s USING (unit_id, cycle)
)
SELECT unit_id, cycle, 'conflict' AS status FROM conflicts
UNION ALL
SELECT unit_id, cycle, 'written' FROM parsed WHERE NOT EXISTS (SELECT 1 FROM conflicts)"""
)

STREAM_INGEST_LOG_LINES_SQL = with_log("SELECT unit_id, cycle, setting_1, setting_2, setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM fresh WHERE first_rank = 1")

ENGINE_DIMENSION_SQL = """
SELECT DISTINCT unit_id, 'FD001' AS dataset, 'HPC Degradation' AS fault_mode, 'Sea level' AS condition FROM readings"""

INSERT_NEW_ENGINES_SQL = """
SELECT DISTINCT unit_id, 'FD001' AS dataset, 'HPC Degradation' AS fault_mode, 'Sea level' AS condition FROM readings
WHERE unit_id NOT IN (SELECT unit_id FROM engines)"""

WRITE_ALERTS_IF_EMPTY_SQL = with_detection(
    "SELECT count(*) AS rows_written, count(*) AS target_rows FROM alerts"
)

RESTART_DETECTION_RUN_SQL = ASSIGN_ALERT_IDS_SQL

APPROX_HEAVY_UNITS_SQL = """
SELECT unit_id, count(*) AS approx_rows FROM readings GROUP BY unit_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM readings)"""

READINGS_QUALITY_REPORT_SQL = """
SELECT (SELECT count(*) FROM readings) AS total_rows,
       (SELECT count(*) FROM readings WHERE cycle IS NULL) AS null_cycle_rows,
       (SELECT count(*) FROM readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM readings)) AS duplicate_rows,
       (SELECT count(*) FROM (SELECT 1 FROM readings WHERE cycle IS NOT NULL GROUP BY unit_id, cycle HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT unit_id, cycle, setting_1, setting_2, setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM readings WHERE cycle IS NOT NULL)
                              GROUP BY unit_id, cycle HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(DISTINCT unit_id) FROM readings WHERE unit_id NOT IN (SELECT unit_id FROM engines)) AS orphan_units,
       (SELECT count(*) FILTER (WHERE setting_1 IS NULL) + count(*) FILTER (WHERE setting_2 IS NULL) + count(*) FILTER (WHERE setting_3 IS NULL) + count(*) FILTER (WHERE sensor_1 IS NULL) + count(*) FILTER (WHERE sensor_2 IS NULL) + count(*) FILTER (WHERE sensor_3 IS NULL) + count(*) FILTER (WHERE sensor_4 IS NULL) + count(*) FILTER (WHERE sensor_5 IS NULL) + count(*) FILTER (WHERE sensor_6 IS NULL) + count(*) FILTER (WHERE sensor_7 IS NULL) + count(*) FILTER (WHERE sensor_8 IS NULL) + count(*) FILTER (WHERE sensor_9 IS NULL) + count(*) FILTER (WHERE sensor_10 IS NULL) + count(*) FILTER (WHERE sensor_11 IS NULL) + count(*) FILTER (WHERE sensor_12 IS NULL) + count(*) FILTER (WHERE sensor_13 IS NULL) + count(*) FILTER (WHERE sensor_14 IS NULL) + count(*) FILTER (WHERE sensor_15 IS NULL) + count(*) FILTER (WHERE sensor_16 IS NULL) + count(*) FILTER (WHERE sensor_17 IS NULL) + count(*) FILTER (WHERE sensor_18 IS NULL) + count(*) FILTER (WHERE sensor_19 IS NULL) + count(*) FILTER (WHERE sensor_20 IS NULL) + count(*) FILTER (WHERE sensor_21 IS NULL) FROM readings) AS null_cells,
       (SELECT count(*) FILTER (WHERE isnan(setting_1)) + count(*) FILTER (WHERE isnan(setting_2)) + count(*) FILTER (WHERE isnan(setting_3)) + count(*) FILTER (WHERE isnan(sensor_1)) + count(*) FILTER (WHERE isnan(sensor_2)) + count(*) FILTER (WHERE isnan(sensor_3)) + count(*) FILTER (WHERE isnan(sensor_4)) + count(*) FILTER (WHERE isnan(sensor_5)) + count(*) FILTER (WHERE isnan(sensor_6)) + count(*) FILTER (WHERE isnan(sensor_7)) + count(*) FILTER (WHERE isnan(sensor_8)) + count(*) FILTER (WHERE isnan(sensor_9)) + count(*) FILTER (WHERE isnan(sensor_10)) + count(*) FILTER (WHERE isnan(sensor_11)) + count(*) FILTER (WHERE isnan(sensor_12)) + count(*) FILTER (WHERE isnan(sensor_13)) + count(*) FILTER (WHERE isnan(sensor_14)) + count(*) FILTER (WHERE isnan(sensor_15)) + count(*) FILTER (WHERE isnan(sensor_16)) + count(*) FILTER (WHERE isnan(sensor_17)) + count(*) FILTER (WHERE isnan(sensor_18)) + count(*) FILTER (WHERE isnan(sensor_19)) + count(*) FILTER (WHERE isnan(sensor_20)) + count(*) FILTER (WHERE isnan(sensor_21)) FROM readings) AS nan_cells,
       (SELECT count(*) FILTER (WHERE isinf(setting_1)) + count(*) FILTER (WHERE isinf(setting_2)) + count(*) FILTER (WHERE isinf(setting_3)) + count(*) FILTER (WHERE isinf(sensor_1)) + count(*) FILTER (WHERE isinf(sensor_2)) + count(*) FILTER (WHERE isinf(sensor_3)) + count(*) FILTER (WHERE isinf(sensor_4)) + count(*) FILTER (WHERE isinf(sensor_5)) + count(*) FILTER (WHERE isinf(sensor_6)) + count(*) FILTER (WHERE isinf(sensor_7)) + count(*) FILTER (WHERE isinf(sensor_8)) + count(*) FILTER (WHERE isinf(sensor_9)) + count(*) FILTER (WHERE isinf(sensor_10)) + count(*) FILTER (WHERE isinf(sensor_11)) + count(*) FILTER (WHERE isinf(sensor_12)) + count(*) FILTER (WHERE isinf(sensor_13)) + count(*) FILTER (WHERE isinf(sensor_14)) + count(*) FILTER (WHERE isinf(sensor_15)) + count(*) FILTER (WHERE isinf(sensor_16)) + count(*) FILTER (WHERE isinf(sensor_17)) + count(*) FILTER (WHERE isinf(sensor_18)) + count(*) FILTER (WHERE isinf(sensor_19)) + count(*) FILTER (WHERE isinf(sensor_20)) + count(*) FILTER (WHERE isinf(sensor_21)) FROM readings) AS infinite_cells,
       (SELECT count(*) FROM readings WHERE ingested_at > recorded_at + INTERVAL 1 HOUR) AS late_rows"""

STREAM_UPSERT_READINGS_SQL = UPSERT_CORRECTED_READINGS_SQL

STREAM_UNIT_LAST_SEEN_SQL = """
SELECT unit_id, max(cycle) AS last_cycle, max(recorded_at) AS last_recorded_at,
       max(ingested_at) AS last_ingested_at, count(*) AS raw_rows
FROM readings GROUP BY unit_id"""

STREAM_HOURLY_SENSOR_STATS_SQL = """
SELECT window_start, sensor_name, count(v) AS value_count, avg(v) AS mean_value, max(v) AS max_value
FROM (
  SELECT window_start, sensor_name, CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS v
  FROM (SELECT date_trunc('hour', recorded_at) AS window_start, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21 FROM readings
        WHERE ingested_at <= date_trunc('hour', recorded_at) + INTERVAL 4 HOUR)
  UNPIVOT INCLUDE NULLS (value FOR sensor_name IN (sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21))
) GROUP BY window_start, sensor_name"""


def _trailing_alerts(sensor_filter: str, frame: str, min_values: int) -> str:
    return with_detection(
        f""", history AS (
  SELECT unit_id, cycle, sensor_name, value,
         count(value) OVER w AS n, avg(value) OVER w AS m, stddev_samp(value) OVER w AS sd,
         min(value) OVER w AS lo, max(value) OVER w AS hi
  FROM long_values WHERE value IS NOT NULL {sensor_filter}
  WINDOW w AS (PARTITION BY unit_id, sensor_name ORDER BY cycle ROWS BETWEEN {frame} AND 1 PRECEDING)
), scored AS (
  SELECT unit_id, cycle, sensor_name, n, CASE WHEN lo = hi THEN 0.0 ELSE sd END AS s, value - m AS d FROM history
)
SELECT unit_id, cycle, sensor_name, d / s AS z_score,
       CASE WHEN abs(d / s) > 5.000000000005 THEN 'HIGH' WHEN abs(d / s) > 4.000000000004 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM scored WHERE n >= {min_values} AND s > 0 AND abs(d / s) > 3.000000000003"""
    )


ROLLING_Z_ALERTS_SQL = _trailing_alerts("AND sensor_name IN (SELECT sensor_name FROM kept)", "30 PRECEDING", 10)

STREAM_CAUSAL_ALERTS_SQL = _trailing_alerts("", "UNBOUNDED PRECEDING", 20)

STREAM_ALERT_COUNTS_SQL = (
    "SELECT unit_id, count(*) AS alerts, count(*) FILTER (WHERE severity = 'HIGH') AS high_alerts, "
    "min(cycle) AS first_alert_cycle, max(cycle) AS last_alert_cycle FROM ("
    + STREAM_CAUSAL_ALERTS_SQL
    + ") GROUP BY unit_id"
)

ALERT_HORIZON_PRECISION_SQL = with_detection(
    """, per_sensor AS (
  SELECT a.sensor_name, count(*) AS alerts, count(*) FILTER (WHERE r.rul <= 30) AS near
  FROM alerts a JOIN rul r USING (unit_id, cycle) GROUP BY a.sensor_name
), base AS (SELECT count(*) AS readings, count(*) FILTER (WHERE rul <= 30) AS near FROM rul)
SELECT p.sensor_name, p.alerts, p.near AS alerts_within_horizon,
       """ + round2_exact("100 * p.near", "p.alerts") + """ AS precision_pct,
       """ + round2_exact("100 * b.near", "b.readings") + """ AS base_rate_pct,
       (p.near / p.alerts) / NULLIF(b.near / b.readings, 0) AS lift
FROM per_sensor p, base b"""
)

FLEET_SURVIVAL_CURVE_SQL = with_clean(
    """, reg AS (
  SELECT unit_id, min(dataset) AS dataset FROM engines e
  WHERE registered_at = (SELECT max(registered_at) FROM engines l WHERE l.unit_id = e.unit_id)
  GROUP BY unit_id
), lives AS (
  SELECT CASE WHEN r.unit_id IS NULL THEN 'UNREGISTERED' ELSE coalesce(upper(trim(r.dataset)), 'UNKNOWN') END AS dataset, life
  FROM (SELECT unit_id, max(cycle) AS life FROM clean GROUP BY unit_id) u LEFT JOIN reg r USING (unit_id)
)
SELECT a.dataset, a.life AS cycle,
       count(*) FILTER (WHERE b.life >= a.life) AS at_risk,
       count(*) FILTER (WHERE b.life = a.life) AS failures,
       count(*) FILTER (WHERE b.life > a.life) / count(*) AS survival,
       median(b.life - a.life) FILTER (WHERE b.life > a.life) AS median_remaining
FROM (SELECT DISTINCT dataset, life FROM lives) a JOIN lives b ON a.dataset = b.dataset
GROUP BY a.dataset, a.life"""
)

RECONCILE_LOG_WITH_READINGS_SQL = "WITH " + LOG_CTES + ", " + CLEAN_READINGS_CTE + "\n" + " UNION ALL ".join(
    f"""SELECT line_id, p.unit_id, p.cycle, '{c}' AS column_name, c.{c} AS stored_value,
       CASE WHEN isfinite(p.{c}) THEN p.{c} END AS logged_value
FROM parsed p JOIN clean c ON p.unit_id = c.unit_id AND p.cycle = c.cycle
WHERE c.{c} IS DISTINCT FROM CASE WHEN isfinite(p.{c}) THEN p.{c} END"""
    for c in [f"setting_{i}" for i in range(1, 4)] + [f"sensor_{i}" for i in range(1, 22)]
)

REFRESH_ALERTS_SQL = f"""SELECT unit_id, cycle, sensor_name,
       CASE WHEN o.severity IS NULL THEN 'added' WHEN n.severity IS NULL THEN 'withdrawn' ELSE 'regraded' END AS change,
       o.severity AS old_severity, n.severity AS new_severity
FROM (WITH seen AS (SELECT * FROM readings WHERE ingested_at <= TIMESTAMP '2026-12-01 00:00:00'),
      {DETECTION_CTES.replace("FROM readings", "FROM seen")} SELECT * FROM alerts) o
FULL JOIN ({with_detection("SELECT * FROM alerts")}) n USING (unit_id, cycle, sensor_name)
WHERE o.severity IS DISTINCT FROM n.severity"""


REGISTRATION_AT_READING_SQL = with_clean(
    """SELECT c.unit_id, c.cycle, r.dataset, r.fault_mode, r.condition, r.registered_at
FROM clean c ASOF LEFT JOIN (
  SELECT * FROM engines QUALIFY row_number() OVER (PARTITION BY unit_id, registered_at
         ORDER BY dataset ASC NULLS LAST, fault_mode ASC NULLS LAST, condition ASC NULLS LAST) = 1) r
ON c.unit_id = r.unit_id AND c.recorded_at >= r.registered_at"""
)

# Units whose current registration keeps the limits, and the detection over their readings alone.
STORED_TABLES_CTES = (
    f"""registry AS ({CURRENT_ENGINE_REGISTRY_SQL}),
units AS (
  SELECT * FROM registry WHERE dataset IS NOT NULL AND length(dataset) <= 10
     AND coalesce(length(fault_mode), 0) <= 50 AND coalesce(length(condition), 0) <= 50
),
stored AS (SELECT * FROM readings WHERE unit_id IN (SELECT unit_id FROM units)),
"""
    + DETECTION_CTES.replace("FROM readings", "FROM stored")
)

PUBLISH_CONSTRAINED_TABLES_SQL = f"""WITH {STORED_TABLES_CTES},
keys AS (SELECT DISTINCT unit_id, cycle FROM readings WHERE cycle IS NOT NULL),
outcomes AS (
  SELECT 'engines' AS table_name, 'stored' AS outcome, (SELECT count(*) FROM units) AS row_count
  UNION ALL SELECT 'engines', 'invalid', (SELECT count(*) FROM registry) - (SELECT count(*) FROM units)
  UNION ALL SELECT 'engines', 'superseded', (SELECT count(*) FROM engines) - (SELECT count(*) FROM registry)
  UNION ALL SELECT 'sensor_readings', 'stored', (SELECT count(*) FROM clean)
  UNION ALL SELECT 'sensor_readings', 'orphan', (SELECT count(*) FROM keys) - (SELECT count(*) FROM clean)
  UNION ALL SELECT 'sensor_readings', 'invalid', (SELECT count(*) FROM readings WHERE cycle IS NULL)
  UNION ALL SELECT 'sensor_readings', 'superseded', (SELECT count(cycle) FROM readings) - (SELECT count(*) FROM keys)
  UNION ALL SELECT 'alerts', 'stored', (SELECT count(*) FROM alerts)
)
SELECT * FROM outcomes WHERE row_count > 0"""

RETIRE_DATASET_SQL = f"""WITH {STORED_TABLES_CTES}
SELECT unit_id, dataset,
       (SELECT count(*) FROM clean c WHERE c.unit_id = u.unit_id) AS deleted_readings,
       (SELECT count(*) FROM alerts a WHERE a.unit_id = u.unit_id) AS deleted_alerts
FROM units u WHERE upper(regexp_replace(dataset, '^\\s+|\\s+$', '', 'g')) = 'FD003'"""

PUBLISH_DASHBOARD_STORE_SQL = with_detection(
    """SELECT unit_id, sensor_name, cycle, value, severity FROM (
  SELECT v.*, a.severity,
         row_number() OVER (i ORDER BY v.cycle) AS earliest, row_number() OVER (i ORDER BY v.cycle DESC) AS latest,
         row_number() OVER (i ORDER BY v.value, v.cycle) AS least, row_number() OVER (i ORDER BY v.value DESC, v.cycle) AS most
  FROM (
    SELECT l.*, (l.cycle - u.first_cycle) * 400 // (u.last_cycle - u.first_cycle + 1) AS place FROM long_values l
    JOIN (SELECT unit_id, min(cycle)::BIGINT AS first_cycle, max(cycle)::BIGINT AS last_cycle FROM clean GROUP BY unit_id) u USING (unit_id)
    WHERE value IS NOT NULL AND CAST(split_part(sensor_name, '_', 2) AS INT) IN (2, 3, 4, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
  ) v LEFT JOIN alerts a USING (unit_id, cycle, sensor_name)
  WINDOW i AS (PARTITION BY v.unit_id, v.sensor_name, v.place)
) WHERE earliest = 1 OR latest = 1 OR least = 1 OR most = 1 OR severity IS NOT NULL"""
)
