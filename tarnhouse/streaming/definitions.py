"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from tarnhouse.jobs.events.definitions import EVENT_CTES
from tarnhouse.jobs.logs.definitions import LOG_ENTRY_CTES
from tarnhouse.jobs.staff.definitions import CHANGE_FEED_CTES
from tarnhouse.jobs.text.definitions import WORD_COUNTS
from tarnhouse.plans.definitions import REGION_NAMES

STREAM_WORD_COUNT = WORD_COUNTS

EVENT_LOG_INGEST = f"""
WITH {EVENT_CTES}
SELECT app_id, file_path, event, count(*) AS lines, min(line_no) AS first_line,
       max(line_no) AS last_line
FROM event_lines GROUP BY ALL
"""

STREAM_JOB_STATUS = f"""
WITH {EVENT_CTES}, jobs AS (
    SELECT app_id, count(is_end) AS ends, count(*) FILTER (result = 'JobSucceeded') AS successes,
           max(completed) - max(submitted) AS duration_ms
    FROM (FROM job_starts UNION ALL BY NAME FROM job_ends)
    WHERE job_id IS NOT NULL GROUP BY app_id, job_id
)
SELECT app_id, count(*) FILTER (ends = 0) AS running_jobs,
       count(*) FILTER (ends > 0 AND successes = ends) AS succeeded_jobs,
       count(*) FILTER (successes < ends) AS failed_jobs,
       coalesce(sum(duration_ms), 0)::BIGINT AS job_ms
FROM jobs GROUP BY app_id
"""

STREAM_LOG_LEVEL_COUNTS = f"""
WITH {LOG_ENTRY_CTES}
SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS entries,
       count(*) FILTER (level = 'WARN') AS warnings,
       count(*) FILTER (level IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (arrived_at > ts + INTERVAL 10 MINUTES) AS late_entries
FROM log_entries GROUP BY ALL
"""

STREAM_LOG_SPIKES = f"""
WITH {LOG_ENTRY_CTES}, hourly AS (
    SELECT host, date_trunc('hour', ts) AS hour_start, count(*) AS entries
    FROM problems GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(entries), 0) / 24 FROM hourly b
               WHERE b.host = h.host AND b.hour_start < h.hour_start
                 AND b.hour_start >= h.hour_start - INTERVAL 24 HOURS) AS baseline
    FROM hourly h
)
SELECT * FROM compared WHERE entries >= 5 AND entries > 4 * baseline
"""

STREAM_MERGE_CHANGES = f"""
WITH {CHANGE_FEED_CTES}
SELECT merged.*, change_id AS last_change_id FROM merged LEFT JOIN latest USING (employee_id)
"""

STREAM_RAW_TO_COM = f"""
WITH {REGION_NAMES}, judged AS (
    SELECT DISTINCT change_id, employee_id, op, region_id,
           CASE WHEN employee_id IS NULL THEN 'no_key'
                WHEN (op IN ('I', 'U', 'D')) IS NOT TRUE THEN 'bad_op' END AS problem
    FROM employee_changes
)
SELECT change_id, employee_id, op, region_id, if(problem IS NULL, region_name, NULL) AS region_name,
       problem
FROM judged LEFT JOIN region_names USING (region_id)
"""

STREAM_SQL_SESSIONS = """
WITH gaps AS (
    SELECT *, submitted_at > INTERVAL 30 MINUTES
                + lag(submitted_at) OVER (PARTITION BY user_name ORDER BY submitted_at) AS opens
    FROM (SELECT DISTINCT * FROM sql_statements WHERE user_name IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_name ORDER BY submitted_at) AS number
    FROM gaps
)
SELECT user_name, min(submitted_at) AS started_at, max(submitted_at) AS last_at,
       count(*) AS statements, count(*) FILTER (status = 'ERROR') AS errors
FROM numbered GROUP BY user_name, number
"""
