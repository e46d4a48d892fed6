"""Reference DuckDB SQL for the event log jobs. Tests compare job output against these queries."""

EVENT_CTES = """
event_lines AS MATERIALIZED (
    SELECT DISTINCT app_id, file_path, line_no,
           CASE WHEN json_valid(line) AND starts_with(ltrim(line), '{') THEN line END AS j,
           j ->> 'Event' AS event
    FROM event_log_lines
), logged AS (
    SELECT * FROM event_lines WHERE j IS NOT NULL
), task_events AS (
    SELECT app_id, file_path, line_no, event,
           (j ->> 'Stage ID')::BIGINT AS stage_id,
           (j ->> 'Stage Attempt ID')::INT AS attempt,
           (j ->> '/Task Info/Task ID')::BIGINT AS task_id,
           j ->> '/Task Info/Executor ID' AS executor_id,
           j ->> '/Task Info/Host' AS host,
           (j ->> '/Task Info/Launch Time')::BIGINT AS launched,
           (j ->> '/Task Info/Finish Time')::BIGINT AS finished,
           (j ->> '/Task Info/Failed')::BOOLEAN AS failed,
           j ->> '/Task End Reason/Reason' AS reason,
           j ->> '/Task End Reason/Class Name' AS error_class,
           (j ->> '/Task Metrics/Executor Run Time')::BIGINT AS run_ms,
           j -> 'Task Metrics' AS metrics
    FROM logged WHERE event IN ('SparkListenerTaskStart', 'SparkListenerTaskEnd')
), task_ends AS (
    SELECT * FROM task_events WHERE event = 'SparkListenerTaskEnd'
), job_starts AS (
    SELECT app_id, file_path, line_no,
           (j ->> 'Job ID')::BIGINT AS job_id,
           (j ->> 'Submission Time')::BIGINT AS submitted,
           (j -> 'Stage IDs')::BIGINT[] AS stage_ids,
           j ->> '/Properties/spark.scheduler.pool' AS pool,
           j ->> '/Properties/spark.sql.execution.id' AS execution
    FROM logged WHERE event = 'SparkListenerJobStart'
), job_ends AS (
    SELECT app_id, true AS is_end,
           (j ->> 'Job ID')::BIGINT AS job_id,
           (j ->> 'Completion Time')::BIGINT AS completed,
           j ->> '/Job Result/Result' AS result
    FROM logged WHERE event = 'SparkListenerJobEnd'
)"""


def _coalesce_field_sql(field: str, data_type: str = "BIGINT") -> str:
    candidates = ", ".join(
        f"j ->> '{prefix}/{field}'" for prefix in ("", "/Stage Info", "/Task Info")
    )
    return f"coalesce({candidates})::{data_type}"


def _metric_sql(path: str) -> str:
    return f"coalesce((metrics ->> '/{path}')::BIGINT, 0)"


EVENT_LOG_SCAN = f"""
WITH {EVENT_CTES}
SELECT app_id, file_path, line_no, j IS NOT NULL AS parsed, event,
       epoch_ms(coalesce({_coalesce_field_sql("Timestamp")}, {_coalesce_field_sql("time")},
                         {_coalesce_field_sql("Completion Time")}, {_coalesce_field_sql("Submission Time")},
                         nullif({_coalesce_field_sql("Finish Time")}, 0), {_coalesce_field_sql("Launch Time")}))
           AS event_time,
       {_coalesce_field_sql("Job ID")} AS job_id,
       {_coalesce_field_sql("Stage ID")} AS stage_id,
       {_coalesce_field_sql("Stage Attempt ID", "INT")} AS attempt,
       {_coalesce_field_sql("Task ID")} AS task_id,
       {_coalesce_field_sql("Executor ID", "VARCHAR")} AS executor_id,
       {_coalesce_field_sql("Failed", "BOOLEAN")} AS failed,
       j ->> 'App Name' AS app_name,
       j ->> '/Job Result/Result' AS result,
       (j ->> '/Task Metrics/Executor Run Time')::BIGINT AS run_ms
FROM event_lines
"""

APPLICATION_HISTORY = f"""
WITH {EVENT_CTES}, marked AS (
    SELECT *, event = 'SparkListenerApplicationStart' AS opens,
           event = 'SparkListenerApplicationEnd' AS closes, (j ->> 'Timestamp')::BIGINT AS time
    FROM logged LEFT JOIN task_ends USING (app_id, file_path, line_no, event)
)
SELECT app_id,
       max(j ->> 'App Name') FILTER (opens) AS app_name,
       max(j ->> 'User') FILTER (opens) AS user_name,
       epoch_ms(max(time) FILTER (opens)) AS started_at,
       epoch_ms(max(time) FILTER (closes)) AS ended_at,
       max(time) FILTER (closes) - max(time) FILTER (opens) AS duration_ms,
       count(*) FILTER (closes) > 0 AS completed,
       count(DISTINCT j ->> 'Job ID') FILTER (event = 'SparkListenerJobStart') AS jobs,
       count(*) FILTER (event = 'SparkListenerTaskEnd') AS tasks,
       count(*) FILTER (failed) AS failed_tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms
FROM marked GROUP BY app_id
"""

JOB_HISTORY = f"""
WITH {EVENT_CTES}
SELECT app_id, job_id, epoch_ms(max(submitted)) AS started_at, epoch_ms(max(completed)) AS ended_at,
       max(completed) - max(submitted) AS duration_ms, max(result) AS result,
       max(len(stage_ids))::INT AS stages
FROM (FROM job_starts UNION ALL BY NAME FROM job_ends)
WHERE job_id IS NOT NULL GROUP BY ALL
"""

SQL_EXECUTION_COSTS = f"""
WITH {EVENT_CTES}, executions AS (
    SELECT app_id, (j ->> 'executionId')::BIGINT AS execution_id,
           max(j ->> 'description') FILTER (event LIKE '%SQLExecutionStart') AS description,
           max((j ->> 'time')::BIGINT) FILTER (event LIKE '%SQLExecutionEnd')
             - max((j ->> 'time')::BIGINT) FILTER (event LIKE '%SQLExecutionStart') AS duration_ms
    FROM logged WHERE execution_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(event LIKE '%SQLExecutionStart')
), owners AS (
    SELECT app_id, stage_id, min(job_id) AS job_id
    FROM (SELECT app_id, job_id, unnest(stage_ids) AS stage_id FROM job_starts) GROUP BY ALL
), charged AS (
    SELECT app_id, job_id, line_no, run_ms FROM task_ends JOIN owners USING (app_id, stage_id)
)
SELECT e.*, count(DISTINCT s.job_id) AS jobs, count(c.line_no) AS tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms
FROM executions e
LEFT JOIN (SELECT DISTINCT app_id, job_id, execution FROM job_starts) s
       ON s.app_id = e.app_id AND s.execution = e.execution_id::VARCHAR
LEFT JOIN charged c ON c.app_id = s.app_id AND c.job_id = s.job_id
GROUP BY ALL
"""

STAGE_METRICS = f"""
WITH {EVENT_CTES}
SELECT app_id, stage_id, attempt, count(*) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       sum({_metric_sql("Executor Run Time")})::BIGINT AS run_ms,
       max({_metric_sql("Executor Run Time")}) AS max_run_ms,
       sum({_metric_sql("Input Metrics/Bytes Read")})::BIGINT AS input_bytes,
       sum({_metric_sql("Shuffle Read Metrics/Remote Bytes Read")}
           + {_metric_sql("Shuffle Read Metrics/Local Bytes Read")})::BIGINT AS shuffle_read_bytes,
       sum({_metric_sql("Shuffle Write Metrics/Shuffle Bytes Written")})::BIGINT AS shuffle_write_bytes,
       sum({_metric_sql("Disk Bytes Spilled")})::BIGINT AS spill_bytes
FROM task_ends WHERE stage_id IS NOT NULL AND attempt IS NOT NULL GROUP BY ALL
"""

STAGE_TASK_SKEW = f"""
WITH {EVENT_CTES}, quartiles AS (
    SELECT app_id, stage_id, attempt, count(*) AS tasks, list(run_ms ORDER BY run_ms) AS times,
           times[1] AS min_ms, times[ceil(0.25 * tasks)::INT] AS p25_ms,
           times[ceil(0.5 * tasks)::INT] AS median_ms, times[ceil(0.75 * tasks)::INT] AS p75_ms,
           times[-1] AS max_ms
    FROM task_ends
    WHERE reason = 'Success' AND stage_id IS NOT NULL AND attempt IS NOT NULL AND run_ms IS NOT NULL
    GROUP BY app_id, stage_id, attempt
)
SELECT * EXCLUDE (times), len([t FOR t IN times IF t > 1.5 * median_ms]) AS stragglers,
       max_ms / nullif(median_ms, 0) AS skew
FROM quartiles
"""

STAGE_CRITICAL_PATH = f"""
WITH RECURSIVE {EVENT_CTES}, attempts AS (
    SELECT app_id, (j ->> '/Stage Info/Stage ID')::BIGINT AS stage_id,
           (j -> '/Stage Info/Parent IDs')::BIGINT[] AS parents,
           greatest((j ->> '/Stage Info/Completion Time')::BIGINT
                    - (j ->> '/Stage Info/Submission Time')::BIGINT, 0) AS own_ms
    FROM logged WHERE event = 'SparkListenerStageCompleted' AND stage_id IS NOT NULL
), stages AS MATERIALIZED (
    SELECT app_id, stage_id, sum(own_ms)::BIGINT AS own_ms FROM attempts GROUP BY ALL
), edges AS MATERIALIZED (
    SELECT DISTINCT * FROM (SELECT app_id, stage_id, unnest(parents) AS parent FROM attempts)
    WHERE parent < stage_id
), chains AS (
    SELECT app_id, stage_id, own_ms AS path_ms, 1 AS depth FROM stages
    UNION
    SELECT s.app_id, s.stage_id, max(c.path_ms + s.own_ms), c.depth + 1
    FROM chains c
    JOIN edges e ON e.app_id = c.app_id AND e.parent = c.stage_id
    JOIN stages s ON s.app_id = e.app_id AND s.stage_id = e.stage_id
    GROUP BY s.app_id, s.stage_id, c.depth
), paths AS (
    SELECT app_id, stage_id, max(path_ms) AS path_ms, max(depth) AS depth FROM chains GROUP BY ALL
)
SELECT app_id, stage_id, own_ms, path_ms, depth,
       (SELECT first(p.stage_id ORDER BY p.path_ms DESC, p.stage_id)
        FROM edges e JOIN paths p ON p.app_id = e.app_id AND p.stage_id = e.parent
        WHERE e.app_id = s.app_id AND e.stage_id = s.stage_id) AS critical_parent
FROM stages s JOIN paths USING (app_id, stage_id)
"""

_EXECUTOR_EVENT_CTES = """
executor_events AS (
    SELECT app_id, j ->> 'Executor ID' AS executor_id, j ->> '/Executor Info/Host' AS host,
           if(event LIKE '%Added', (j ->> 'Timestamp')::BIGINT, NULL) AS added,
           if(event LIKE '%Removed', (j ->> 'Timestamp')::BIGINT, NULL) AS removed,
           j ->> 'Removed Reason' AS removed_reason,
           (j ->> '/Executor Info/Total Cores')::INT AS cores
    FROM logged WHERE event IN ('SparkListenerExecutorAdded', 'SparkListenerExecutorRemoved')
)"""

EXECUTOR_SUMMARY = f"""
WITH {EVENT_CTES}, {_EXECUTOR_EVENT_CTES}
SELECT app_id, executor_id, max(host) AS host, epoch_ms(max(added)) AS added_at,
       epoch_ms(max(removed)) AS removed_at, max(removed_reason) AS removed_reason,
       count(line_no) AS tasks, count(*) FILTER (failed) AS failed_tasks,
       sum({_metric_sql("Executor Run Time")})::BIGINT AS run_ms,
       sum({_metric_sql("JVM GC Time")})::BIGINT AS gc_ms,
       CASE WHEN max(removed) > max(added)
            THEN sum({_metric_sql("Executor Run Time")}) / (max(removed) - max(added)) END AS busy_share
FROM (FROM executor_events UNION ALL BY NAME FROM task_ends)
WHERE executor_id IS NOT NULL GROUP BY ALL
"""

HOURLY_CONCURRENCY = """
WITH slices AS (
    SELECT hour, greatest(born, hour) AS since, least(died, hour + 3600000) AS until
    FROM (SELECT *, unnest(range(floor(born / 3600000)::BIGINT * 3600000, died, 3600000)) AS hour
          FROM lives)
), crowds AS (
    SELECT *, (SELECT count(*) FROM slices o
               WHERE o.hour = s.hour AND o.since <= s.since AND s.since < o.until) AS alive
    FROM slices s
)
SELECT epoch_ms(hour) AS hour_start, max(alive) AS peak, sum(until - since)::BIGINT AS total_ms
FROM crowds GROUP BY hour
"""

_EXECUTOR_LIFETIME_CTES = """
last_signs AS (
    SELECT app_id, max(greatest((j ->> 'Timestamp')::BIGINT,
                                (j ->> '/Task Info/Finish Time')::BIGINT)) AS last_sign
    FROM logged GROUP BY app_id
), lives AS (
    SELECT app_id, executor_id, coalesce(max(cores), 1) AS cores, min(added) AS born,
           coalesce(min(removed), min(last_sign)) AS died
    FROM executor_events JOIN last_signs USING (app_id)
    WHERE executor_id IS NOT NULL GROUP BY app_id, executor_id HAVING died > born
)"""

PEAK_EXECUTORS = f"""
WITH {EVENT_CTES}, {_EXECUTOR_EVENT_CTES}, {_EXECUTOR_LIFETIME_CTES}
SELECT hour_start, peak AS peak_executors, total_ms AS executor_ms FROM ({HOURLY_CONCURRENCY})
"""

EXECUTOR_IDLE_TIME = f"""
WITH {EVENT_CTES}, {_EXECUTOR_EVENT_CTES}, {_EXECUTOR_LIFETIME_CTES}, held AS (
    SELECT app_id, count(*) AS alive, sum((died - born) * cores) AS held_ms FROM lives GROUP BY 1
), tasks AS (
    SELECT app_id, finished - launched AS task_ms,
           if(born < finished AND launched < died,
              least(finished, died) - greatest(launched, born), 0) AS busy_ms
    FROM task_ends LEFT JOIN lives USING (app_id, executor_id) WHERE finished > launched
)
SELECT app_id, coalesce(min(alive), 0) AS executors,
       coalesce(min(held_ms), 0)::BIGINT AS held_core_ms,
       coalesce(sum(busy_ms), 0)::BIGINT AS busy_core_ms,
       coalesce(sum(task_ms - busy_ms), 0)::BIGINT AS unplaced_task_ms,
       if(held_core_ms > 0, greatest(1 - busy_core_ms / held_core_ms, 0), NULL) AS idle_share
FROM held FULL JOIN tasks USING (app_id)
GROUP BY app_id
"""

TASK_FAILURE_REASONS = f"""
WITH {EVENT_CTES}
SELECT host, reason, error_class, count(*) AS failures, count(DISTINCT app_id) AS applications,
       coalesce(sum(finished - launched), 0)::BIGINT AS wasted_ms,
       count(*) / max(host_tasks) AS host_share
FROM (SELECT *, count(*) OVER (PARTITION BY host) AS host_tasks FROM task_ends)
WHERE failed GROUP BY ALL
"""

POOL_WAIT_TIMES = f"""
WITH {EVENT_CTES}, waits AS (
    SELECT coalesce(pool, 'default') AS pool,
           (SELECT min(launched) FROM task_events t
            WHERE t.app_id = s.app_id AND list_contains(s.stage_ids, t.stage_id)
              AND t.launched >= s.submitted) - submitted AS wait
    FROM job_starts s WHERE submitted IS NOT NULL
)
SELECT pool, count(*) AS jobs, count(wait) AS launched_jobs, avg(wait) AS avg_wait_ms,
       list(wait ORDER BY wait NULLS LAST)[ceil(0.95 * count(wait))::INT] AS p95_wait_ms,
       max(wait) AS max_wait_ms
FROM waits GROUP BY pool
"""

EVENT_LOG_INTEGRITY = f"""
WITH {EVENT_CTES}, per_file AS (
    SELECT app_id, greatest(max(line_no), 0) - count(*) FILTER (line_no >= 1) AS missing
    FROM event_lines GROUP BY app_id, file_path
), lone_tasks AS (
    SELECT app_id, min(event) AS event FROM task_events WHERE task_id IS NOT NULL
    GROUP BY app_id, task_id HAVING count(DISTINCT event) = 1
)
SELECT app_id, count(DISTINCT file_path) AS files, count(*) AS lines,
       (SELECT count(*) FROM event_log_lines r WHERE r.app_id = l.app_id) - count(*)
           AS repeated_rows,
       (SELECT sum(missing)::BIGINT FROM per_file f WHERE f.app_id = l.app_id) AS missing_lines,
       count(*) FILTER (j IS NULL) AS malformed_lines,
       (SELECT count(*) FROM lone_tasks t WHERE t.app_id = l.app_id AND t.event LIKE '%Start')
           AS open_tasks,
       (SELECT count(*) FROM lone_tasks t WHERE t.app_id = l.app_id AND t.event LIKE '%End')
           AS orphan_tasks
FROM event_lines l GROUP BY app_id
"""

SORTED_TASK_TIMES = f"""
WITH {EVENT_CTES}, names AS (
    SELECT app_id, max(j ->> 'App Name') AS app_name
    FROM logged WHERE event = 'SparkListenerApplicationStart' GROUP BY app_id
)
SELECT app_name, list(run_ms ORDER BY run_ms) AS times
FROM task_ends LEFT JOIN names USING (app_id)
WHERE reason = 'Success' AND run_ms IS NOT NULL GROUP BY app_name
"""
