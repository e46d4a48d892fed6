"""Integrity checks to verify that an application's event log is complete before it is used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.event_logs import is_kind, load_event_lines


def check_integrity(lines: DataFrame) -> DataFrame:
    """Count duplicate, missing and malformed lines and unpaired task events per application."""
    distinct_lines = (
        log.parse_lines(lines, ["task_id"])
        .groupBy(
            "app_id",
            "file_path",
            "line_no",
            "parsed",
            "task_id",
            is_kind(log.TASK_START).alias("starts"),
            is_kind(log.TASK_END).alias("ends"),
        )
        .agg(F.count("*").alias("copies"))
    )
    # Grouping sets aggregate by file and by task in one pass, so the lines are parsed only once.
    line_no = F.col("line_no")
    grouped_stats = distinct_lines.groupingSets(
        [["app_id", "file_path"], ["app_id", "task_id"]],
        "app_id",
        "file_path",
        "task_id",
    ).agg(
        F.lit(1).alias("files"),
        F.count("*").alias("lines"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        (F.greatest(F.max(line_no), F.lit(0)) - F.count_if(line_no > 0)).alias(
            "missing_lines"
        ),
        F.count_if(~F.col("parsed")).alias("malformed_lines"),
        F.expr("bool_or(starts) AND NOT bool_or(ends) AS open_tasks"),
        F.expr("bool_or(ends) AND NOT bool_or(starts) AS orphan_tasks"),
    )
    is_file = F.col("file_path").isNotNull()
    is_task = F.col("task_id").isNotNull()
    file_metrics = (
        "files",
        "lines",
        "repeated_rows",
        "missing_lines",
        "malformed_lines",
    )
    return grouped_stats.groupBy("app_id").agg(
        *(
            sum_or_zero(F.when(is_file, F.col(name))).alias(name)
            for name in file_metrics
        ),
        *(
            F.count_if(is_task & F.col(name)).alias(name)
            for name in ("open_tasks", "orphan_tasks")
        ),
    )


def event_log_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run integrity checks on every collected event log."""
    return check_integrity(load_event_lines(spark, data_dir))
