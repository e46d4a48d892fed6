"""DuckDB reference queries that define the expected output of the layered jobs in tests."""

REGION_NAMES = """
region_names AS (
    SELECT region_id, region_name FROM region_rows
    QUALIFY row_number() OVER (
        PARTITION BY region_id ORDER BY load_no DESC, region_name DESC NULLS LAST
    ) = 1
)"""

LAYERED_SQL_REFRESH = f"""
WITH {REGION_NAMES}, sized AS (
    SELECT region_id, department, count(*) AS employees, avg(age) AS avg_age
    FROM employees GROUP BY ALL
)
SELECT region_id, department, region_name, employees, avg_age,
       rank() OVER (PARTITION BY region_id ORDER BY employees DESC)::INT AS size_rank
FROM sized LEFT JOIN region_names USING (region_id)
"""

LAYERED_ORDER_RANKING = """
WITH totals AS (
    SELECT n_nationkey, n_name, c_custkey, count(*) AS orders,
           sum(if(isfinite(o_totalprice) AND abs(o_totalprice) < 1e15, o_totalprice, 0)
               ::VARCHAR::DECIMAL(18, 2))::DECIMAL(28, 2) AS revenue
    FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    GROUP BY ALL
)
SELECT n_nationkey,
       row_number() OVER (PARTITION BY n_nationkey ORDER BY revenue DESC, c_custkey)::INT
           AS position,
       n_name, c_custkey, orders, revenue
FROM totals QUALIFY position <= 10
"""

USER_SQL_STEPS = r"""
WITH stored_regions AS (
    SELECT region_id FROM region_rows
    WHERE NOT regexp_matches(region_id, '[\t\r\n]|^\\N$')
      AND regexp_matches(region_name, '[\t\r\n]|^\\N$') IS NOT TRUE
), staff AS (
    SELECT *, EXISTS (FROM stored_regions r WHERE r.region_id = e.region_id) AS has_region
    FROM employees e
)
SELECT 'department' AS dimension, department AS member,
       unnest(['employees', 'seniors', 'without_region']) AS measure,
       unnest([count(*), count(*) FILTER (age >= 50), count(*) FILTER (NOT has_region)]) AS value
FROM staff GROUP BY department
UNION ALL
SELECT 'segment', c_mktsegment, unnest(['orders', 'items', 'discounted_items']),
       unnest([count(DISTINCT o_orderkey), count(*), count(*) FILTER (l_discount > 0.05)])
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
GROUP BY c_mktsegment
"""

SQL_WORKSHEET = """
SELECT 9 AS statement_no, true AS ok, region_id AS value1, region_name AS value2, 'spark' AS value3
FROM region_rows
UNION ALL VALUES (9, true, '1', 'Europe; -- west', 'literal'), (3, true, 'raw', NULL, NULL)
UNION ALL SELECT 8, true, unnest(['region_id', 'region_name', 'table_type']), 'string', NULL
UNION ALL SELECT n, n NOT IN (1, 7), NULL, NULL, NULL FROM unnest([1, 2, 4, 5, 6, 7, 10, 11]) t(n)
"""
