"""DuckDB SQL for the streaming jobs that have no batch twin."""

from staffwatch.plans.messages_sql import DAILY_FLAG_RATE_SQL, FLAGGED_CTE

CHAT_HISTORY_COMPACTION_SQL = f"SELECT msg_day, messages, flagged, 1 AS files FROM ({DAILY_FLAG_RATE_SQL})"

# First deliveries: the feed's records, then those that only the replay holds.
STRIKE_LOG_STREAM_SQL = "WITH " + FLAGGED_CTE.replace("FROM message_feed", """FROM (
    SELECT * FROM message_feed UNION ALL
    SELECT * FROM message_replay r WHERE NOT EXISTS (
      SELECT 1 FROM message_feed f WHERE f.msg_partition = r.msg_partition AND f.msg_offset = r.msg_offset))""") + """
SELECT msg_partition, msg_offset, sender AS emp_id, ts AT TIME ZONE 'UTC' AS strike_time
FROM flagged WHERE is_flagged = 'Yes'
"""

LANDING_FILE_INGEST_SQL = """
SELECT feed, file_name, landed_on, count(*) AS row_count FROM (
  SELECT 'emp' AS feed, file_name, landed_on FROM emp_feed
  UNION ALL SELECT 'timeframe', file_name, landed_on FROM timeframe_feed
  UNION ALL SELECT 'quota', file_name, landed_on FROM quota_feed
  UNION ALL SELECT 'holiday', file_name, landed_on FROM holiday_feed
  UNION ALL SELECT 'leave', file_name, landed_on FROM leave_feed)
GROUP BY feed, file_name, landed_on
"""
