"""DuckDB reference queries that the tests use to verify the service log jobs."""

from tarnhouse.jobs.events.definitions import EVENT_CTES

_AFTER_TIMESTAMP_PATTERN = (
    r" +(TRACE|DEBUG|INFO|WARN|ERROR|FATAL) {thread}([^ :]+): (.*)$"
)
_SHORT_TIMESTAMP_PATTERN = r"^(\d\d/\d\d/\d\d \d\d:\d\d:\d\d)"
_LONG_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d,\d{3})"


def _fields(time_pattern: str, thread_pattern: str) -> str:
    group_names = "['time', 'level', 'thread', 'logger', 'message']"
    return f"regexp_extract(line, '{time_pattern}{_AFTER_TIMESTAMP_PATTERN.format(thread=thread_pattern)}', {group_names})"


_THREAD, _NO_THREAD = r"\[([^\]]*)\] ", "()"

LOG_ENTRY_CTES = f"""
matched AS (
    SELECT DISTINCT *, CASE layout WHEN 'spark' THEN {_fields(_SHORT_TIMESTAMP_PATTERN, _NO_THREAD)}
                                   WHEN 'hadoop' THEN {_fields(_LONG_TIMESTAMP_PATTERN, _NO_THREAD)}
                                   WHEN 'hive' THEN {_fields(_LONG_TIMESTAMP_PATTERN, _THREAD)} END AS m
    FROM service_log_lines
), timed AS (
    SELECT *,
           if(layout = 'spark', try_strptime('20' || m.time, '%Y/%m/%d %H:%M:%S'),
              try_strptime(replace(m.time, 'T', ' '), '%Y-%m-%d %H:%M:%S,%g')) AS ts,
           ts IS NOT NULL AS parsed
    FROM matched
), log_lines AS MATERIALIZED (
    SELECT file_path, line_no, host, app_id, arrived_at, ts, parsed,
           if(parsed, m.level, NULL) AS level,
           if(parsed AND layout = 'hive', m.thread, NULL) AS thread,
           if(parsed, m.logger, NULL) AS logger,
           if(parsed, m.message, line) AS message,
           max(line_no) FILTER (parsed) OVER (PARTITION BY file_path ORDER BY line_no) AS entry_no
    FROM timed
), log_entries AS (
    SELECT * FROM log_lines WHERE parsed
), problems AS (
    SELECT * FROM log_entries WHERE level IN ('WARN', 'ERROR', 'FATAL')
)"""

SERVICE_LOG_SCAN = f"""
WITH {LOG_ENTRY_CTES}
SELECT file_path, line_no, host, ts, level, thread, logger, message, parsed FROM log_lines
"""

LOG_ENTRIES_WITH_TRACES = f"""
WITH {LOG_ENTRY_CTES}
SELECT file_path, min(line_no) AS line_no, max(ts) AS ts, max(level) AS level,
       max(logger) AS logger, max(message) FILTER (parsed) AS message,
       count(*) FILTER (NOT parsed) AS extra_lines,
       string_agg(message, chr(10) ORDER BY line_no) FILTER (NOT parsed) AS detail
FROM log_lines GROUP BY file_path, entry_no
"""

EXCEPTION_ROOT_CAUSES = f"""
WITH {LOG_ENTRY_CTES}, naming AS (
    SELECT *, regexp_extract(
        message, '^(?:Caused by: )?([A-Za-z0-9._$]*(?:Exception|Error))(?::|$)', 1
    ) AS class
    FROM log_lines WHERE NOT parsed AND class <> ''
), traces AS (
    SELECT file_path, entry_no, first(class ORDER BY line_no) AS exception,
           last(class ORDER BY line_no) AS root_cause
    FROM naming GROUP BY ALL
)
SELECT exception, root_cause, count(*) AS entries, count(DISTINCT host) AS hosts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM traces JOIN log_entries USING (file_path, entry_no) GROUP BY ALL
"""

WARNING_MESSAGE_DIGEST = f"""
WITH {LOG_ENTRY_CTES}, daily AS (
    SELECT ts::DATE AS day, level, logger, regexp_replace(message, '[0-9]+', '#', 'g') AS pattern,
           count(*) AS entries, count(DISTINCT host) AS hosts
    FROM problems GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY level, logger, pattern ORDER BY day) = 1 AS is_new
FROM daily
"""

ERROR_BURSTS = f"""
WITH {LOG_ENTRY_CTES}, gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY host ORDER BY ts) + INTERVAL 5 MINUTES AS opens
    FROM problems WHERE level <> 'WARN'
), runs AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY host ORDER BY ts) AS run FROM gaps
)
SELECT host, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS entries,
       count(DISTINCT file_path) AS files, first(logger ORDER BY uses DESC, logger) AS top_logger
FROM (SELECT *, count(*) OVER (PARTITION BY host, run, logger) AS uses FROM runs)
GROUP BY host, run HAVING count(*) >= 3
"""

FAILED_TASK_LOG_CONTEXT = f"""
WITH {EVENT_CTES}, {LOG_ENTRY_CTES}
SELECT t.file_path, t.line_no, t.app_id, t.task_id, t.host, count(p.ts) AS entries,
       last(p.message ORDER BY p.ts, p.file_path, p.line_no) AS last_message
FROM task_ends t
LEFT JOIN problems p ON p.app_id = t.app_id AND p.host = t.host
                    AND epoch_ms(p.ts) BETWEEN t.launched - 5000 AND t.finished + 5000
WHERE t.failed GROUP BY ALL
"""


def _summary_value_sql(key: str) -> str:
    items = r"regexp_extract_all(message, '(?:[^,\\]|\\.?)+')"
    first_match = f"[item FOR item IN {items} IF starts_with(item, '{key}=')][1]"
    return rf"regexp_replace({first_match}[{len(key) + 2}:], '\\(.?)', '\1', 'g')"


def _sum_amount_sql(column: str) -> str:
    return f"sum(if(regexp_full_match({column}, '[0-9]{{1,15}}'), {column}::BIGINT, 0))::BIGINT"


USER_RESOURCE_USAGE = f"""
WITH {LOG_ENTRY_CTES}, summaries AS (
    SELECT ts, file_path, line_no,
           {_summary_value_sql("appId")} AS application,
           {_summary_value_sql("user")} AS user_name,
           {_summary_value_sql("queue")} AS queue,
           {_summary_value_sql("finalStatus")} AS status,
           {_summary_value_sql("memorySeconds")} AS memory,
           {_summary_value_sql("vcoreSeconds")} AS cores
    FROM log_entries WHERE ends_with(logger, '$ApplicationSummary')
), kept AS (
    SELECT * FROM summaries WHERE application IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY application ORDER BY ts DESC, file_path DESC, line_no DESC
    ) = 1
)
SELECT user_name, queue, count(*) AS applications,
       count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
       {_sum_amount_sql("memory")} AS memory_mb_seconds, {_sum_amount_sql("cores")} AS vcore_seconds
FROM kept GROUP BY ALL
"""

CONTAINER_LOG_LANDING = r"""
WITH marked AS (
    SELECT DISTINCT file_path, line_no, line,
           regexp_extract(
               line, '^Container: (container_(?:e\d+_)?(\d+_\d+)_\d+_\d+) on ([^ ]+)[_:]\d+$',
               ['id', 'app', 'host']
           ) AS header,
           CASE WHEN header['id'] <> '' THEN 'header' WHEN line = 'LogContents:' THEN 'start'
                WHEN line ^@ 'LogType:' THEN 'type' WHEN line ^@ 'End of LogType:' THEN 'end'
           END AS marker
    FROM aggregated_log_lines
), placed AS (
    SELECT *, last(marker IGNORE NULLS) OVER earlier AS last_marker,
           last(if(marker = 'header', header, NULL) IGNORE NULLS) OVER earlier AS container,
           last(if(marker = 'type', line[9:], NULL) IGNORE NULLS) OVER earlier AS name,
           max(if(marker = 'header', line_no, NULL)) OVER earlier AS header_at,
           max(if(marker = 'type', line_no, NULL)) OVER earlier AS type_at,
           coalesce(max(if(marker = 'end', line_no, NULL)) OVER earlier, -1) AS end_at
    FROM marked WINDOW earlier AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, line_no, if(header_at > end_at, 'application_' || container.app, NULL) AS app_id,
       if(header_at > end_at, container.id, NULL) AS container_id,
       if(header_at > end_at, container.host, NULL) AS host,
       if(type_at > greatest(header_at, end_at), name, NULL) AS log_type, line
FROM placed WHERE marker IS NULL AND last_marker = 'start'
"""
