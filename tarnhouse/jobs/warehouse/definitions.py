"""DuckDB reference queries that the tests use to verify the warehouse jobs."""

from tarnhouse.jobs.events.definitions import HOURLY_CONCURRENCY

MULTI_FORMAT_CTES = r"""
loaded AS (
    SELECT region_id, region_name, unnest(['spark', 'delta']) AS table_type FROM region_rows
    UNION ALL
    SELECT region_id, region_name, 'hive' FROM region_rows
    WHERE regexp_matches(region_id, '[,\r\n]|^\\N$') IS NOT TRUE
      AND regexp_matches(region_name, '[,\r\n]|^\\N$') IS NOT TRUE
)"""

EXPORT_CTES = r"""
texts AS (
    SELECT file_path, line_no, string_split(line, ',') AS fields,
           nullif(fields[1], '\N') AS id_text, nullif(fields[4], '\N') AS age_text,
           regexp_full_match(id_text, '[ \t]*[+-]?[0-9]+[ \t]*') AS id_is_number,
           regexp_full_match(age_text, '[ \t]*[+-]?[0-9]+[ \t]*') AS age_is_number
    FROM employee_lines
), exported AS (
    SELECT *,
           if(id_is_number, try_cast(id_text AS BIGINT), NULL) AS employee_id,
           nullif(fields[2], '\N') AS name,
           nullif(fields[3], '\N') AS department,
           if(age_is_number, try_cast(age_text AS INT), NULL) AS age,
           nullif(fields[5], '\N') AS region_id
    FROM texts
)"""

MULTI_FORMAT_UNION = f"""
WITH {MULTI_FORMAT_CTES}
SELECT * FROM loaded WHERE (table_type = 'delta' AND region_id = '1') IS NOT TRUE
"""

MERGE_INSERT_ONLY = """
SELECT * FROM region_rows WHERE load_no <= 1
UNION ALL
SELECT * FROM region_rows WHERE region_id IS NOT NULL
QUALIFY load_no > 1
    AND row_number() OVER (PARTITION BY region_id ORDER BY load_no, region_name NULLS LAST) = 1
"""

DATABASE_LIFECYCLE = """
SELECT step, ok, databases, copies * (SELECT count(*) FROM region_rows) AS table_rows
FROM (VALUES (1, false, '', NULL), (2, true, 'raw', NULL), (3, false, 'raw', NULL),
             (4, true, 'raw', NULL), (5, true, 'com,cur,raw', NULL), (6, true, 'com,cur,raw', NULL),
             (7, true, 'com,cur,raw', 1), (8, false, 'com,cur,raw', 1),
             (9, true, 'com,cur,raw', NULL), (10, true, 'com,cur,raw', 0),
             (11, true, 'com,cur', NULL)) AS steps(step, ok, databases, copies)
"""

DELIMITED_TABLE_READ = f"""
WITH {EXPORT_CTES} SELECT employee_id, name, department, age, region_id FROM exported
"""

DELIMITED_TABLE_WRITE = r"""
WITH judged AS (
    SELECT *, CASE WHEN regexp_matches(concat(name, department, region_id), '[\r\n]')
                       THEN 'line_break'
                   WHEN contains(concat(name, department, region_id), ',') THEN 'delimiter'
                   WHEN '\N' IN (name, department, region_id) THEN 'null_marker' END AS reason
    FROM employees
)
SELECT employee_id,
       CASE WHEN reason IS NULL THEN concat_ws(
           ',', employee_id, coalesce(name, '\N'), coalesce(department, '\N'),
           coalesce(age::VARCHAR, '\N'), coalesce(region_id, '\N')
       ) END AS line,
       reason
FROM judged
"""

STRICT_LOAD_QUARANTINE = f"""
WITH {EXPORT_CTES}, judged AS (
    SELECT *, CASE WHEN len(fields) <> 5 THEN 'field_count'
                   WHEN NOT id_is_number THEN 'bad_id'
                   WHEN id_is_number AND employee_id IS NULL THEN 'id_overflow'
                   WHEN NOT age_is_number THEN 'bad_age'
                   WHEN age_is_number AND age IS NULL THEN 'age_overflow' END AS problem
    FROM exported
)
SELECT file_path, line_no, problem, employee_id, name, department, age, region_id
FROM judged WHERE problem IS NULL
UNION ALL BY NAME
SELECT file_path, line_no, problem FROM judged WHERE problem IS NOT NULL
"""

TEXT_TABLE_RECONCILE = f"""
SELECT employee_id, name, department, age, region_id,
       count(*) FILTER (is_parquet) AS parquet_rows, count(*) FILTER (NOT is_parquet) AS text_rows
FROM (SELECT *, true AS is_parquet FROM employees
      UNION ALL SELECT *, false FROM ({DELIMITED_TABLE_READ}))
GROUP BY ALL HAVING parquet_rows <> text_rows
"""

LATE_DAY_BACKFILL = """
SELECT submitted_at::DATE AS day,
       count(*) FILTER (arrived_at <= submitted_at + INTERVAL 24 HOURS) AS rows_before,
       count(*) AS rows_after,
       rows_after > rows_before AS rebuilt
FROM (SELECT DISTINCT * FROM sql_statements) GROUP BY day
"""

DELETE_WHERE = """
SELECT statement_id, user_name, finished_at, status FROM sql_statements
WHERE (finished_at < TIMESTAMP '2024-03-08 00:00:00') IS NOT TRUE
"""

STATEMENT_CONCURRENCY = f"""
WITH lives AS (
    SELECT DISTINCT statement_id, epoch_us(submitted_at) // 1000 AS born,
           epoch_us(coalesce(finished_at, last_known)) // 1000 AS died
    FROM (SELECT *, max(greatest(submitted_at, finished_at)) OVER () last_known FROM sql_statements)
    WHERE died > born
)
SELECT hour_start, peak AS peak_statements, total_ms AS statement_ms FROM ({HOURLY_CONCURRENCY})
"""
