"""DuckDB reference queries that the tests use to verify the output of the staff jobs."""

CHANGE_FEED_CTES = """
valid AS (
    SELECT * FROM employee_changes WHERE employee_id IS NOT NULL AND op IN ('I', 'U', 'D')
), latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY employee_id ORDER BY changed_at DESC, change_id DESC
    ) = 1
), merged AS (
    SELECT employee_id, name, department, age, region_id FROM latest WHERE op <> 'D'
    UNION ALL
    SELECT * FROM employees WHERE employee_id NOT IN (SELECT employee_id FROM latest)
)"""

DEPARTMENT_AGE_EXPORT = (
    "SELECT department, avg(age) AS avg_age FROM employees GROUP BY department"
)

LITERAL_BAND_LOOKUP = """
WITH bands(band_id, band, low, high) AS (
    VALUES (0, 'unknown', NULL, NULL), (1, 'minor', 1, 17), (2, 'early', 18, 29),
           (3, 'middle', 30, 49), (4, 'late', 50, 120)
), classified AS (
    SELECT employee_id, age, coalesce(band_id, 0) AS band_id
    FROM employees LEFT JOIN bands ON age BETWEEN low AND high
)
SELECT band_id, band, count(employee_id) AS employees, avg(age) AS avg_age
FROM bands LEFT JOIN classified USING (band_id) GROUP BY ALL
"""

DEPARTMENT_AGE_CUBE = """
SELECT ['both', 'department', 'region', 'total'][grouping(department, region_id) + 1] AS level,
       department, region_id, count(*) AS employees, avg(age) AS avg_age, median(age) AS median_age
FROM employees GROUP BY CUBE (department, region_id) HAVING count(*) > 0
"""

MERGE_UPSERT = f"WITH {CHANGE_FEED_CTES} SELECT * FROM merged"

VERSION_DIFF = f"""
WITH {CHANGE_FEED_CTES}
SELECT if(employee_id IN (SELECT employee_id FROM merged), 'update_before', 'delete')
           AS change_type, *
FROM (FROM employees EXCEPT FROM merged)
UNION ALL
SELECT if(employee_id IN (SELECT employee_id FROM employees), 'update_after', 'insert'), *
FROM (FROM merged EXCEPT FROM employees)
"""

MERGE_CONFLICTS = f"""
WITH {CHANGE_FEED_CTES}
SELECT employee_id, count(*) AS source_rows, count(DISTINCT change_id) AS distinct_changes
FROM employees JOIN valid USING (employee_id) GROUP BY employee_id HAVING count(*) > 1
"""

DELETE_BY_KEYS = f"""
WITH {CHANGE_FEED_CTES}
SELECT change_id, employee_id, op, name FROM employee_changes c
WHERE NOT EXISTS (FROM latest l WHERE l.employee_id = c.employee_id AND l.op = 'D')
"""

UPDATE_WHERE = """
SELECT employee_id, name,
       if(moves, department || '/' || region_id, department) AS department,
       if(moves, age + 1, age) AS age,
       if(moves, '1', region_id) AS region_id
FROM (SELECT *, age BETWEEN 18 AND 29 AND region_id <> '1' AS moves FROM employees)
"""

INCREMENTAL_DEPARTMENT_AGES = f"""
WITH {CHANGE_FEED_CTES}
SELECT department, count(*) AS employees, count(age) AS ages, avg(age) AS avg_age
FROM merged GROUP BY department
"""

EMPLOYEE_VALIDITY_HISTORY = f"""
WITH {CHANGE_FEED_CTES}, steps AS (
    SELECT employee_id, NULL::TIMESTAMP AS valid_from, true AS present, department, region_id
    FROM employees
    UNION ALL
    SELECT employee_id, changed_at, op <> 'D',
           if(op = 'D', NULL, department), if(op = 'D', NULL, region_id)
    FROM valid
    QUALIFY row_number() OVER (PARTITION BY employee_id, changed_at ORDER BY change_id DESC) = 1
), moves AS (
    SELECT * FROM steps
    WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER career
         OR department IS DISTINCT FROM lag(department) OVER career
         OR region_id IS DISTINCT FROM lag(region_id) OVER career
)
SELECT employee_id, (count_if(present) OVER career)::INT AS period_no, department, region_id,
       valid_from, lead(valid_from) OVER career AS valid_to
FROM moves
WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from NULLS FIRST)
QUALIFY present
"""
