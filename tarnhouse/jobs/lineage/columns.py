"""Transitive column lineage from raw source columns to curated columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.jobs.lineage.column_flows import (
    UNKNOWN_COLUMNS,
    UNRESOLVED,
    extract_column_lineage,
)
from tarnhouse.operators.graphs import find_reachable_nodes
from tarnhouse.sources.datasets import load
from tarnhouse.workspace import materialize


def trace_columns(statements: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trace each ``cur_table`` and ``cur_column`` to its upstream ``raw_table`` and ``raw_column``.

    Only value dependencies are tracked: a table joined just to filter rows is not a source. A row
    where ``resolved`` is false has no raw column. It indicates that lineage may be incomplete,
    because an upstream statement does not match the catalog or reads a table with an unknown
    schema. ``cur_column`` is ``*`` if the curated table's schema is also unknown.
    """
    edges = materialize(extract_column_lineage(statements, catalog))
    source = F.col("source")
    is_resolved = F.col("origin") != UNRESOLVED
    is_raw = source.startswith("raw.") & ~source.endswith(UNKNOWN_COLUMNS)
    start_nodes = edges.filter(is_raw | (source == UNRESOLVED)).select(
        source.alias("node")
    )
    return (
        find_reachable_nodes(start_nodes, edges)
        .filter(F.col("node").startswith("cur."))
        .select(
            *_split_qualified_column(F.col("node")),
            *_split_qualified_column(F.when(is_resolved, F.col("origin"))),
            is_resolved
        )
        .toDF("cur_table", "cur_column", "raw_table", "raw_column", "resolved")
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace curated columns to their raw sources through user statements and scheduled loads."""
    statements = load(spark, data_dir, "sql_statements")
    scheduled_loads = load(spark, data_dir, "transform_statements")
    return trace_columns(
        statements.union(scheduled_loads), load(spark, data_dir, "table_columns")
    )


def _split_qualified_column(column: Column) -> tuple[Column, Column]:
    return F.substring_index(column, ".", 2), F.substring_index(column, ".", -1)
