"""Table-level lineage derived from finished SQL statements.

For a statement that starts with ``insert``, ``merge`` or ``create``, the target is the first table
referenced, and the sources are all other tables that follow ``from``, ``join`` or ``using``. This
only requires token matching, so it works for any SQL dialect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.operators.graphs import longest_paths, shortest_hops
from tarnhouse.operators.joins import as_lookup
from tarnhouse.sources.datasets import load
from tarnhouse.tables.lakehouse import LAYERS
from tarnhouse.workspace import materialize

TABLE_NAME = rf"(?:{'|'.join(LAYERS)})\.[a-z0-9_]+"

_IN_TOKEN, _BETWEEN_TOKENS = r"[\w.]", r"[^\w.]"
_WRITE_STATEMENT = f"^{_BETWEEN_TOKENS}*+(?:insert|merge|create){_BETWEEN_TOKENS}"
_TARGET = f"(?<!{_IN_TOKEN}){TABLE_NAME}(?!{_IN_TOKEN})"
_SOURCE = f"{_BETWEEN_TOKENS}(?:from|join|using){_BETWEEN_TOKENS}++({TABLE_NAME})(?!{_IN_TOKEN})"


def extract_table_writes(statements: DataFrame) -> DataFrame:
    """Return finished write statements with their ``target_table`` and ``sources``, if any."""
    text = F.lower(F.regexp_replace("sql_text", r"--[^\n]*", ""))
    return (
        statements.filter("status = 'FINISHED'")
        .withColumn("text", evaluate_once(text))
        .filter(F.col("text").rlike(_WRITE_STATEMENT))
        .select(
            "statement_id",
            "submitted_at",
            F.regexp_extract("text", _TARGET, 0).alias("target_table"),
            F.regexp_extract_all("text", F.lit(_SOURCE), 1).alias("sources"),
        )
    )


def build_table_lineage(writes: DataFrame) -> DataFrame:
    """Return the statement count and last run time per ``source_table`` and ``target_table``."""
    return (
        writes.withColumn("source_table", F.explode_outer("sources"))
        .filter("source_table != target_table")
        .groupBy("source_table", "target_table")
        .agg(
            F.count_distinct("statement_id").alias("statements"),
            F.max("submitted_at").alias("last_run_at"),
        )
    )


def find_downstream_tables(lineage: DataFrame) -> DataFrame:
    """Return each table's transitive dependents, with the shortest path length as ``hops``."""
    return shortest_hops(_to_edges(lineage)).toDF(
        "source_table", "dependent_table", "hops"
    )


def compute_refresh_order(lineage: DataFrame) -> DataFrame:
    """Compute the earliest ``wave`` in which each table can be refreshed after all its sources.

    Tables in or downstream of a cycle have no wave and are marked ``blocked``.
    """
    edges = materialize(_to_edges(lineage))
    tables = edges.selectExpr(
        "explode(array(source, target)) AS node", "1 AS chain"
    ).distinct()
    return longest_paths(tables, edges, ["chain"]).selectExpr(
        "node AS table_name",
        "CAST(chain - 1 AS int) AS wave",
        "chain IS NULL AS blocked",
    )


def find_stale_tables(statements: DataFrame) -> DataFrame:
    """Find tables with a source that any statement wrote to after they last read it."""
    writes = materialize(extract_table_writes(statements))
    latest_writes = writes.groupBy(F.col("target_table").alias("source_table")).agg(
        F.max("submitted_at").alias("filled_at")
    )
    return (
        build_table_lineage(writes)
        .join(as_lookup(latest_writes), "source_table")
        .filter("filled_at > last_run_at")
        .groupBy(F.col("target_table").alias("table_name"))
        .agg(
            F.count("*").alias("newer_sources"),
            F.max("filled_at").alias("source_filled_at"),
        )
    )


def table_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct dependencies between lakehouse tables."""
    return build_table_lineage(
        extract_table_writes(load(spark, data_dir, "sql_statements"))
    )


def table_downstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the downstream tables affected by a change to each lakehouse table."""
    return find_downstream_tables(table_lineage(spark, data_dir))


def table_refresh_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refresh order of the lakehouse tables."""
    return compute_refresh_order(table_lineage(spark, data_dir))


def stale_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lakehouse tables that are stale relative to a source."""
    return find_stale_tables(load(spark, data_dir, "sql_statements"))


def _to_edges(lineage: DataFrame) -> DataFrame:
    return lineage.selectExpr("source_table AS source", "target_table AS target")
