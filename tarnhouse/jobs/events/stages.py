"""Aggregated task metrics and task skew for each stage attempt."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.operators import quantiles
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.event_logs import load_event_lines

STAGE_KEY = ["app_id", "stage_id", "attempt"]
VOLUME_FIELDS = [
    "input_bytes",
    "remote_bytes",
    "local_bytes",
    "written_bytes",
    "spill_bytes",
]

# A task is a straggler if its run time exceeds this multiple of the stage median.
STRAGGLER_FACTOR = 1.5


def summarize_stages(lines: DataFrame) -> DataFrame:
    """Aggregate tasks, failures, run time and bytes per stage attempt. Null metrics count as 0."""
    metrics = ["run_ms", *VOLUME_FIELDS]
    tasks = log.events(
        lines, [log.TASK_END], ["stage_id", "attempt", "failed", *metrics]
    )
    return (
        tasks.dropna(subset=STAGE_KEY)
        .fillna(0, metrics)
        .groupBy(*STAGE_KEY)
        .agg(
            F.count("*").alias("tasks"),
            F.count_if("failed").alias("failed_tasks"),
            F.sum("run_ms").alias("run_ms"),
            F.max("run_ms").alias("max_run_ms"),
            F.sum("input_bytes").alias("input_bytes"),
            F.sum(F.col("remote_bytes") + F.col("local_bytes")).alias(
                "shuffle_read_bytes"
            ),
            F.sum("written_bytes").alias("shuffle_write_bytes"),
            F.sum("spill_bytes").alias("spill_bytes"),
        )
    )


def measure_task_skew(lines: DataFrame) -> DataFrame:
    """Compute exact run time quartiles and stragglers for each stage attempt's successful tasks."""
    tasks = log.events(
        lines, [log.TASK_END], ["stage_id", "attempt", "reason", "run_ms"]
    )
    histogram = quantiles.histogram(
        tasks.filter("reason = 'Success'").dropna(), STAGE_KEY, "run_ms"
    )
    # A stage's histogram size is bounded by its longest run time in ms, regardless of task count.
    ranked = quantiles.rank_values(histogram, STAGE_KEY, in_blocks=False)
    median = quantiles.percentile(50).over(Window.partitionBy(*STAGE_KEY))
    percentiles = {
        "min_ms": 0,
        "p25_ms": 25,
        "median_ms": 50,
        "p75_ms": 75,
        "max_ms": 100,
    }
    return quantiles.summarize(
        ranked.withColumn("straggles", F.col("value") > median * STRAGGLER_FACTOR),
        STAGE_KEY,
        tasks=quantiles.row_count(),
        **{
            name: quantiles.percentile(percent) for name, percent in percentiles.items()
        },
        stragglers=quantiles.row_count(F.col("straggles")),
    ).withColumn("skew", F.try_divide("max_ms", "median_ms"))


def stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aggregated task metrics for every stage attempt in the collected event logs."""
    return summarize_stages(load_event_lines(spark, data_dir))


def stage_task_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report task run time skew for every stage attempt in the collected event logs."""
    return measure_task_skew(load_event_lines(spark, data_dir))
