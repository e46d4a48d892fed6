"""DuckDB reference queries that the tests use to verify the output of the storage jobs."""

_DIRECTORY_SQL = "coalesce(nullif(regexp_extract(path, '(?s)^(.*)/', 1), ''), '/')"

SOURCE_FILES_CTE = f"""
source_files AS (SELECT *, {_DIRECTORY_SQL} AS directory FROM file_listing WHERE NOT is_dir)"""

MIRROR_FILE_CTES = f"""{SOURCE_FILES_CTE},
target_files AS (SELECT *, {_DIRECTORY_SQL} AS directory FROM mirror_listing WHERE NOT is_dir)"""

AUDIT_CTES = r"""
audit_lines AS (
    SELECT DISTINCT file_path, line_no, regexp_extract(
        line,
        '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) INFO FSNamesystem\.audit: allowed=(true|false)'
            || '\tugi=([^\t ]*)[^\t]*\tip=/?([^\t]*)\tcmd=([^\t]*)'
            || '\tsrc=([^\t]*)\tdst=([^\t]*)\tperm=',
        ['time', 'allowed', 'user_name', 'ip', 'cmd', 'src', 'dst']
    ) AS m
    FROM audit_log_lines
), records AS (
    SELECT file_path, line_no, try_strptime(m.time, '%Y-%m-%d %H:%M:%S,%g') AS ts,
           m.allowed = 'true' AS allowed, m.user_name, m.ip, m.cmd,
           nullif(m.src, 'null') AS src, nullif(m.dst, 'null') AS dst
    FROM audit_lines WHERE ts IS NOT NULL
), reads AS (
    SELECT * FROM records WHERE allowed AND cmd = 'open' AND src IS NOT NULL
)"""

FILE_INVENTORY = f"""
WITH {SOURCE_FILES_CTE}
SELECT directory, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (ends_with(path, '.jar')) AS matching_files,
       sum(if(ends_with(path, '.jar'), size_bytes, 0))::BIGINT AS matching_bytes
FROM source_files GROUP BY directory
"""

REPLICATION_GAPS = f"""
WITH {SOURCE_FILES_CTE}
SELECT directory, count(*) AS files,
       sum(if(replication <= 1, size_bytes, 0))::BIGINT AS single_copy_bytes,
       sum(size_bytes * (3 - replication))::BIGINT AS bytes_to_copy
FROM source_files WHERE replication < 3 AND size_bytes > 0 GROUP BY directory
"""

DIRECTORY_USAGE = """
WITH beneath AS (
    SELECT *, unnest(list_distinct(
        ['/', if(is_dir, path, '/')]
            || [path[:n] FOR n IN range(1, length(path)) IF path[n + 1] = '/']
    )) AS directory
    FROM file_listing
)
SELECT directory, count(*) FILTER (NOT is_dir) AS files,
       sum(if(is_dir, 0, size_bytes))::BIGINT AS bytes,
       sum(if(is_dir, 0, size_bytes * replication))::BIGINT AS disk_bytes,
       max(modified_at) FILTER (NOT is_dir) AS newest_at
FROM beneath GROUP BY directory
"""

SMALL_FILE_REPORT = f"""
WITH {SOURCE_FILES_CTE}
SELECT directory, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       list(size_bytes ORDER BY size_bytes)[(files + 1) // 2] AS median_bytes,
       ceil(bytes / 134217728)::BIGINT AS needed_files, files - needed_files AS excess_files
FROM source_files
WHERE size_bytes > 0 AND NOT regexp_matches(path, '(^|/)[_.][^/]*$')
GROUP BY directory HAVING excess_files > 0
"""

MIRROR_DRIFT = f"""
WITH {MIRROR_FILE_CTES}
SELECT path, CASE WHEN t.path IS NULL THEN 'missing' WHEN s.path IS NULL THEN 'extra'
                  ELSE 'resized' END AS drift,
       s.size_bytes AS source_bytes, t.size_bytes AS target_bytes
FROM source_files s FULL JOIN target_files t USING (path)
WHERE s.size_bytes IS DISTINCT FROM t.size_bytes
"""

MIRROR_SYNC_PLAN = f"""
WITH {MIRROR_FILE_CTES}, counted AS (
    SELECT s.directory, count(*) AS source_files, count(twin.path) AS twins,
           (SELECT count(*) FROM target_files t WHERE t.directory = s.directory) AS target_files
    FROM source_files s LEFT JOIN target_files twin USING (path, size_bytes) GROUP BY s.directory
)
SELECT directory, source_files, target_files,
       CASE target_files WHEN 0 THEN 'load' WHEN source_files THEN 'none' ELSE 'refresh' END
           AS action,
       action = 'none' AND twins < source_files AS hidden_drift
FROM counted
"""

AUDIT_LOG_SCAN = f"""
WITH {AUDIT_CTES}
SELECT file_path, line_no, ts IS NOT NULL AS parsed, ts, allowed, user_name, ip, cmd, src, dst
FROM audit_lines LEFT JOIN records USING (file_path, line_no)
"""

UNREAD_DATA = rf"""
WITH {AUDIT_CTES}, table_files AS (
    SELECT *, split_part(path, '/', 5)[:-4] || '.' || split_part(path, '/', 6) AS table_name,
           path NOT IN (SELECT src FROM reads) AS unread
    FROM file_listing
    WHERE NOT is_dir AND regexp_matches(path, '^/user/hive/warehouse/[^/]+\.db/[^/]+/')
), table_reads AS (
    SELECT table_name, count(DISTINCT user_name) AS readers, max(ts) AS last_read_at
    FROM table_files LEFT JOIN reads ON src = path GROUP BY table_name
)
SELECT table_name, count(*) AS files, sum(size_bytes)::BIGINT AS bytes,
       count(*) FILTER (unread) AS unread_files,
       sum(if(unread, size_bytes, 0))::BIGINT AS unread_bytes, readers, last_read_at
FROM table_files JOIN table_reads USING (table_name) GROUP BY ALL
"""

DENIED_ACCESS = f"""
WITH {AUDIT_CTES}
SELECT user_name, cmd, count(*) AS denials, count(DISTINCT src) AS paths, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM records WHERE NOT allowed GROUP BY ALL
"""

EXACT_WORKING_SET = f"""
WITH {AUDIT_CTES}
SELECT *, (SELECT count(DISTINCT src) FROM reads WHERE ts::DATE BETWEEN day - 6 AND day) AS paths_7d
FROM (SELECT ts::DATE AS day, count(*) AS reads, count(DISTINCT src) AS paths
      FROM reads GROUP BY day)
"""
