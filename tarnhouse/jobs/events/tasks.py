"""Task failures, run time percentiles and scheduler pool wait times across applications."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import is_true, sum_or_zero
from tarnhouse.operators import quantiles
from tarnhouse.operators.joins import as_lookup
from tarnhouse.operators.timelines import with_next_event
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.event_logs import load_event_lines

DEFAULT_POOL = "default"

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def summarize_failures(lines: DataFrame) -> DataFrame:
    """Count failed tasks by host, reason and error class, with their share of the host's tasks."""
    group_cols = ["host", "reason", "error_class"]
    tasks = log.events(
        lines, [log.TASK_END], [*group_cols, "failed", "launched", "finished"]
    )
    outcomes = tasks.groupBy(*group_cols, is_true("failed").alias("failed")).agg(
        F.count("*").alias("failures"),
        F.count_distinct("app_id").alias("applications"),
        sum_or_zero(F.col("finished") - F.col("launched")).alias("wasted_ms"),
    )
    host_task_count = F.sum("failures").over(Window.partitionBy("host"))
    with_host_share = outcomes.withColumn(
        "host_share", F.col("failures") / host_task_count
    )
    return with_host_share.filter("failed").drop("failed")


def estimate_run_times(lines: DataFrame) -> DataFrame:
    """Estimate run time percentiles of successful tasks per application name, across all runs."""
    app_names = (
        log.parse_events_by_kind(lines, [log.APPLICATION_START], ["app_name"])
        .groupBy("app_id")
        .agg(F.max("app_name").alias("app_name"))
    )
    tasks = log.events(lines, [log.TASK_END], ["reason", "run_ms"])
    estimates = F.percentile_approx(
        "run_ms", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        tasks.filter("reason = 'Success' AND run_ms IS NOT NULL")
        .join(as_lookup(app_names), "app_id", "left")
        .groupBy("app_name")
        .agg(
            F.count("*").alias("tasks"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
            F.max("run_ms").alias("max_ms"),
        )
    )


def measure_pool_waits(lines: DataFrame) -> DataFrame:
    """Summarize the wait from job submission to first task launch for each scheduler pool.

    A job may list a stage that already ran for an earlier job, so only tasks launched at or after
    the job's own submission time are considered.
    """
    job_stages = log.events(
        lines, [log.JOB_START], ["submitted", "pool", "stage_ids"]
    ).select(
        "app_id",
        *LINE_KEY,
        "submitted",
        F.coalesce("pool", F.lit(DEFAULT_POOL)).alias("pool"),
        F.explode_outer("stage_ids").alias("stage_id"),
    )
    launches = log.parse_events_by_kind(
        lines, [log.TASK_START, log.TASK_END], ["stage_id", "launched"]
    )
    submissions = job_stages.filter("submitted IS NOT NULL")
    wait_times = (
        with_next_event(
            submissions,
            launches,
            ["app_id", "stage_id"],
            since="submitted",
            at="launched",
        )
        .groupBy(*LINE_KEY, "pool")
        .agg(F.min(F.col("launched") - F.col("submitted")).alias("wait_ms"))
    )
    return quantiles.summarize(
        quantiles.rank_values(
            quantiles.histogram(wait_times, ["pool"], "wait_ms"), ["pool"]
        ),
        ["pool"],
        jobs=quantiles.row_count(),
        launched_jobs=quantiles.value_count(),
        avg_wait_ms=quantiles.mean(),
        p95_wait_ms=quantiles.percentile(95),
        max_wait_ms=quantiles.percentile(100),
    )


def task_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task failures in the collected event logs by host and reason."""
    return summarize_failures(load_event_lines(spark, data_dir))


def approx_task_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate task run time percentiles for each recurring application."""
    return estimate_run_times(load_event_lines(spark, data_dir))


def pool_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report job wait times for each scheduler pool."""
    return measure_pool_waits(load_event_lines(spark, data_dir))
