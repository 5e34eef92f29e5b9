"""DuckDB SQL that states what the run-log jobs return."""

NEXT_LOAD_MODE_SQL = """
SELECT dataset, run_id AS last_run_id, status AS last_status, script_type AS last_type,
       CASE WHEN status = 'Success' OR script_type = 'Incremental' THEN 'Incremental'
            ELSE 'First Load' END AS next_mode
FROM (SELECT *, row_number() OVER (PARTITION BY dataset
                                   ORDER BY execution_timestamp DESC NULLS LAST, run_id DESC) AS rn
      FROM run_log) WHERE rn = 1
"""

LOAD_STATUS_ON_DATE_SQL = """
SELECT dataset, run_id, status
FROM (SELECT *, row_number() OVER (PARTITION BY dataset
                                   ORDER BY execution_timestamp DESC, run_id DESC) AS rn
      FROM run_log
      WHERE CAST(execution_timestamp AT TIME ZONE 'UTC' AS DATE) = DATE '2025-03-03') WHERE rn = 1
"""

RUN_FAILURES_BY_DATASET_SQL = """
SELECT dataset, count(*) AS runs, count(*) FILTER (WHERE status = 'Failed') AS failed,
       max(execution_timestamp) FILTER (WHERE status = 'Success') AS last_success,
       count(*) FILTER (WHERE status = 'Failed') / count(*) AS failure_share
FROM run_log GROUP BY dataset
"""

FAILED_RUN_RECOVERY_SQL = """
SELECT f.run_id, f.dataset,
       (SELECT s.run_id FROM run_log s
        WHERE s.dataset = f.dataset AND s.status = 'Success'
          AND (s.execution_timestamp > f.execution_timestamp
               OR (s.execution_timestamp = f.execution_timestamp AND s.run_id > f.run_id))
        ORDER BY s.execution_timestamp, s.run_id LIMIT 1) AS recovered_by,
       (SELECT epoch(s.execution_timestamp) - epoch(f.execution_timestamp) FROM run_log s
        WHERE s.dataset = f.dataset AND s.status = 'Success'
          AND (s.execution_timestamp > f.execution_timestamp
               OR (s.execution_timestamp = f.execution_timestamp AND s.run_id > f.run_id))
        ORDER BY s.execution_timestamp, s.run_id LIMIT 1)::BIGINT AS delay_seconds
FROM run_log f WHERE f.status = 'Failed'
"""

LANDED_FILE_AUDIT_SQL = """
WITH landed AS (SELECT file_name FROM emp_feed UNION SELECT file_name FROM timeframe_feed
                UNION SELECT file_name FROM quota_feed UNION SELECT file_name FROM holiday_feed
                UNION SELECT file_name FROM leave_feed),
named AS (SELECT DISTINCT run_id, status, unnest(string_split(file_processed, ',')) AS file_name FROM run_log),
names AS (SELECT file_name FROM landed UNION SELECT file_name FROM named WHERE file_name <> '')
SELECT n.file_name, count(*) FILTER (status = 'Success') AS successes, count(*) FILTER (status = 'Failed') AS failures,
       CASE WHEN n.file_name NOT IN (SELECT file_name FROM landed) THEN 'unknown'
            WHEN count(*) FILTER (status = 'Success') > 0 THEN 'loaded' ELSE 'pending' END AS state
FROM names n LEFT JOIN named r ON r.file_name = n.file_name GROUP BY n.file_name"""
