"""File access reports: the audit table, unread data, denied requests and working set size."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.operators import sketches
from tarnhouse.sources.audit_logs import (
    parse_read_events,
    load_audit_lines,
    parse_lines,
)
from tarnhouse.sources.datasets import LINE_KEY, load
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.workspace import new_folder_path

WAREHOUSE = "/user/hive/warehouse"


def write_audit_table(lines: DataFrame, folder: str) -> DataFrame:
    """Parse and deduplicate audit lines, overwrite ``folder`` with the result and return it."""
    return overwrite_folder(parse_lines(lines).distinct(), folder)


def find_unread_data(
    listing: DataFrame, audit_lines: DataFrame, warehouse_dir: str = WAREHOUSE
) -> DataFrame:
    """Report the size, unread files and bytes, and reader count per table in ``warehouse_dir``."""
    table_regex = rf"^{re.escape(warehouse_dir)}/([^/]+)\.db/([^/]+)/"
    table_name = F.concat_ws(
        ".", *(F.regexp_extract("path", table_regex, idx) for idx in (1, 2))
    )
    files = listing.filter(~F.col("is_dir") & F.col("path").rlike(table_regex)).select(
        "path", table_name.alias("table_name"), "size_bytes"
    )
    last_reads = (
        parse_read_events(audit_lines)
        .groupBy(F.col("src").alias("path"), "user_name")
        .agg(F.max("ts").alias("read_at"))
    )
    table_sizes = files.groupBy("table_name").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    is_unread = F.col("read_at").isNull()
    access_stats = (
        files.join(last_reads, "path", "left")
        .groupBy("table_name")
        .agg(
            F.count_if(is_unread).alias("unread_files"),
            sum_or_zero(F.when(is_unread, F.col("size_bytes"))).alias("unread_bytes"),
            F.count_distinct("user_name").alias("readers"),
            F.max("read_at").alias("last_read_at"),
        )
    )
    return table_sizes.join(access_stats, "table_name")


def summarize_denials(audit_lines: DataFrame) -> DataFrame:
    """Aggregate denied requests by user and command: count, distinct paths and time range."""
    candidate_lines = audit_lines.filter(F.col("line").contains("allowed=false"))
    return (
        parse_lines(candidate_lines)
        .filter("NOT allowed")
        .distinct()
        .groupBy("user_name", "cmd")
        .agg(
            F.count("*").alias("denials"),
            F.count_distinct("src").alias("paths"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def estimate_working_set(audit_lines: DataFrame, days: int = 7) -> DataFrame:
    """Count daily reads and estimate distinct files read per day and over the trailing ``days``.

    Builds one HyperLogLog sketch per day. Rolling windows merge these instead of rescanning reads.
    """
    daily_sketches = (
        parse_read_events(audit_lines)
        .select(*LINE_KEY, F.col("ts").cast("date").alias("read_on"), "src")
        .distinct()
        .groupBy("read_on")
        .agg(F.count("*").alias("reads"), sketches.hll_sketch("src").alias("sketch"))
    )
    is_same_day = F.col("day") == F.col("read_on")
    return (
        daily_sketches.withColumn(
            "day", F.explode(F.sequence("read_on", F.date_add("read_on", days - 1)))
        )
        .groupBy("day")
        .agg(
            F.max(F.when(is_same_day, F.col("reads"))).alias("reads"),
            F.max(
                F.when(is_same_day, sketches.estimate_distinct_count("sketch"))
            ).alias("approx_paths"),
            sketches.estimate_merged_distinct_count("sketch").alias(
                f"approx_paths_{days}d"
            ),
        )
        .filter("reads IS NOT NULL")
    )


def audit_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collected audit logs into a single typed table."""
    return write_audit_table(
        load_audit_lines(spark, data_dir), new_folder_path(spark, "audit")
    )


def unread_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount of unread data in each warehouse table."""
    listing = load(spark, data_dir, "file_listing")
    return find_unread_data(listing, load_audit_lines(spark, data_dir))


def denied_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report denied file system requests by user and command."""
    return summarize_denials(load_audit_lines(spark, data_dir))


def approx_working_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct files read per day and over a rolling 7-day window."""
    return estimate_working_set(load_audit_lines(spark, data_dir))
