"""Incident reports: daily warning digests, error bursts, and log context for failed tasks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.times import MINUTE_MS, SECOND_MS, to_epoch_ms
from tarnhouse.operators.sessions import with_session
from tarnhouse.operators.timelines import with_period_event_stats
from tarnhouse.sources import event_logs
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.service_logs import (
    ERROR_LEVELS,
    PROBLEM_LEVELS,
    entries,
    load_service_lines,
)
from tarnhouse.workspace import materialize


def summarize_warnings(lines: DataFrame) -> DataFrame:
    """Count daily warnings and errors by message ``pattern``, with numbers masked as ``#``.

    ``is_new`` marks the first day a pattern appears for a given logger and level.
    """
    day = F.col("ts").cast("date").alias("day")
    pattern = F.regexp_replace("message", "[0-9]+", "#").alias("pattern")
    group_keys = ["level", "logger", "pattern"]
    return (
        entries(lines, ["host", day, "level", "logger", pattern], PROBLEM_LEVELS)
        .groupBy("day", *group_keys)
        .agg(F.count("*").alias("entries"), F.count_distinct("host").alias("hosts"))
        .withColumn(
            "is_new", F.col("day") == F.min("day").over(Window.partitionBy(*group_keys))
        )
    )


def find_error_bursts(
    lines: DataFrame, gap_ms: int = 5 * MINUTE_MS, min_entries: int = 3
) -> DataFrame:
    """Find bursts of at least ``min_entries`` errors per host, with gaps of at most ``gap_ms``."""
    time_cols = [F.col("ts").alias("started_at"), F.col("ts").alias("last_at")]
    # Materialize the errors: they are read twice and are a small fraction of the logs.
    errors = materialize(entries(lines, ["host", "logger", *time_cols], ERROR_LEVELS))
    sessionized = with_session(errors, ["host"], gap_ms)
    burst_key = ["host", "session"]
    subtotals = sessionized.groupingSets(
        [[*burst_key, "logger"], [*burst_key, "file_path"]],
        *burst_key,
        "logger",
        "file_path",
    ).agg(F.count("*").alias("entries"), F.max("last_at").alias("last_at"))
    is_logger_row = F.col("logger").isNotNull()
    logger_sort_key = F.when(is_logger_row, F.struct(-F.col("entries"), "logger"))
    return (
        subtotals.groupBy("host", F.col("session").alias("started_at"))
        .agg(
            F.max("last_at").alias("ended_at"),
            F.sum(F.when(is_logger_row, F.col("entries"))).alias("entries"),
            F.count("file_path").alias("files"),
            F.min(logger_sort_key)["logger"].alias("top_logger"),
        )
        .filter(F.col("entries") >= min_entries)
    )


def correlate_failures_with_logs(
    event_lines: DataFrame, service_lines: DataFrame, margin_ms: int = 5 * SECOND_MS
) -> DataFrame:
    """Match each failed task to warnings and errors from the same application and host.

    ``entries`` counts those logged from ``margin_ms`` before launch to ``margin_ms`` after the
    task finished, and ``last_message`` is the latest of them.
    """
    fields = ["failed", "task_id", "host", "launched", "finished"]
    candidate_lines = event_lines.filter(F.col("line").contains("true"))
    failures = (
        event_logs.events(candidate_lines, [event_logs.TASK_END], fields)
        .filter("failed")
        .withColumns(
            {
                "since": F.col("launched") - margin_ms,
                "until": F.col("finished") + margin_ms,
            }
        )
    )
    join_keys = ["app_id", "host"]
    container_lines = service_lines.filter("app_id IS NOT NULL")
    log_entries = entries(
        container_lines, [*join_keys, "ts", "message"], PROBLEM_LEVELS
    ).select(
        *join_keys,
        to_epoch_ms(F.col("ts")).alias("time"),
        F.struct(*LINE_KEY, "message").alias("entry"),
    )
    return with_period_event_stats(
        failures, log_entries, join_keys, ("since", "until"), "time", "entry"
    ).select(
        *LINE_KEY,
        "app_id",
        "task_id",
        "host",
        F.col("event_count").alias("entries"),
        F.col("last_event.message").alias("last_message"),
    )


def warning_message_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily digest of warnings and errors in the collected service logs."""
    return summarize_warnings(load_service_lines(spark, data_dir))


def error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error bursts in the collected service logs."""
    return find_error_bursts(load_service_lines(spark, data_dir))


def failed_task_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the container log context for each failed task in the collected event logs."""
    event_lines = event_logs.load_event_lines(spark, data_dir)
    return correlate_failures_with_logs(
        event_lines, load_service_lines(spark, data_dir)
    )
