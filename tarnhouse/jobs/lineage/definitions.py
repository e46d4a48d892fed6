"""Reference DuckDB SQL for the lineage jobs. Tests compare job output against these queries."""

LINEAGE_CTES = r"""
tokenised AS (
    SELECT DISTINCT statement_id, submitted_at, regexp_extract_all(
        lower(regexp_replace(sql_text, '--[^\n]*', '', 'g')), '[a-z0-9_.]+'
    ) AS tokens
    FROM sql_statements WHERE status = 'FINISHED'
), tokens AS (
    SELECT statement_id, submitted_at, unnest(tokens) AS token,
           generate_subscripts(tokens, 1) AS place, unnest([''] || tokens[:-2]) AS previous
    FROM tokenised WHERE tokens[1] IN ('insert', 'merge', 'create')
), mentions AS (
    SELECT *, first(token) OVER (PARTITION BY statement_id ORDER BY place) AS target_table
    FROM tokens WHERE regexp_full_match(token, '(raw|com|cur)\.[^.]+')
), feeds AS MATERIALIZED (
    SELECT token AS source_table, target_table, count(DISTINCT statement_id) AS statements,
           max(submitted_at) AS last_run_at
    FROM mentions WHERE previous IN ('from', 'join', 'using') AND token <> target_table
    GROUP BY ALL
)"""

_LINEAGE_PATH_CTES = """
walks AS (
    SELECT source_table, target_table, 1 AS hops FROM feeds
    UNION
    SELECT w.source_table, f.target_table, hops + 1
    FROM walks w JOIN feeds f ON f.source_table = w.target_table
    WHERE hops < (SELECT count(DISTINCT target_table) FROM feeds)
)"""

TABLE_LINEAGE = f"WITH {LINEAGE_CTES} SELECT * FROM feeds"

TABLE_DOWNSTREAM = f"""
WITH RECURSIVE {LINEAGE_CTES}, {_LINEAGE_PATH_CTES}
SELECT source_table, target_table AS dependent_table, min(hops) AS hops
FROM walks WHERE source_table <> target_table GROUP BY ALL
"""

TABLE_REFRESH_ORDER = f"""
WITH RECURSIVE {LINEAGE_CTES}, {_LINEAGE_PATH_CTES}, judged AS (
    SELECT table_name, coalesce(max(hops), 0) AS longest,
           count(*) FILTER (
               source_table IN (SELECT source_table FROM walks WHERE source_table = target_table)
           ) > 0 AS blocked
    FROM (SELECT DISTINCT unnest([source_table, target_table]) AS table_name FROM feeds)
    LEFT JOIN walks ON target_table = table_name GROUP BY table_name
)
SELECT table_name, if(blocked, NULL, longest) AS wave, blocked FROM judged
"""

STALE_TABLES = f"""
WITH {LINEAGE_CTES}
SELECT reading.target_table AS table_name, count(DISTINCT reading.source_table) AS newer_sources,
       max(filling.submitted_at) AS source_filled_at
FROM feeds reading JOIN mentions filling ON filling.target_table = reading.source_table
WHERE filling.submitted_at > reading.last_run_at GROUP BY table_name
"""
