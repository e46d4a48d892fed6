"""Executor utilization and cluster-wide executor counts over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.functions.times import from_epoch_ms
from tarnhouse.operators.joins import as_lookup
from tarnhouse.operators.timelines import hourly_concurrency
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.event_logs import when_kind, is_kind, load_event_lines
from tarnhouse.workspace import materialize

LIFETIME_FIELDS = ["executor_id", "executor_cores", "timestamp", "finished"]


def summarize_executors(lines: DataFrame) -> DataFrame:
    """Summarize the lifetime, task metrics and GC time of each executor.

    ``busy_share`` is task run time divided by lifetime, so it can reach the executor's core count.
    """
    executor_fields = ["executor_id", "executor_host", "timestamp", "removed_reason"]
    task_fields = ["task_executor", "host", "failed", "run_ms", "gc_ms"]
    event_kinds = [log.EXECUTOR_ADDED, log.EXECUTOR_REMOVED, log.TASK_END]
    events = log.events(lines, event_kinds, executor_fields + task_fields)
    is_task = is_kind(log.TASK_END)
    executor_id = F.when(is_task, F.col("task_executor")).otherwise(
        F.col("executor_id")
    )
    added_ms = F.max(when_kind(log.EXECUTOR_ADDED, "timestamp"))
    removed_ms = F.max(when_kind(log.EXECUTOR_REMOVED, "timestamp"))
    run_ms = sum_or_zero(when_kind(log.TASK_END, "run_ms"))
    return (
        events.withColumn("executor_id", executor_id)
        .filter("executor_id IS NOT NULL")
        .groupBy("app_id", "executor_id")
        .agg(
            F.max(F.greatest("executor_host", "host")).alias("host"),
            from_epoch_ms(added_ms).alias("added_at"),
            from_epoch_ms(removed_ms).alias("removed_at"),
            F.max(when_kind(log.EXECUTOR_REMOVED, "removed_reason")).alias(
                "removed_reason"
            ),
            F.count_if(is_task).alias("tasks"),
            F.count_if(is_task & F.col("failed")).alias("failed_tasks"),
            run_ms.alias("run_ms"),
            sum_or_zero(when_kind(log.TASK_END, "gc_ms")).alias("gc_ms"),
            F.when(removed_ms > added_ms, run_ms / (removed_ms - added_ms)).alias(
                "busy_share"
            ),
        )
    )


def executor_lifetimes(events: DataFrame) -> DataFrame:
    """Return each executor's ``cores`` and its ``added`` and ``ended`` times in epoch milliseconds.

    ``events`` must include all event kinds and the ``LIFETIME_FIELDS``, because an executor with
    no removal event uses its application's latest logged timestamp as its end time.
    """
    executors = materialize(
        events.groupBy("app_id", "executor_id").agg(
            F.min(when_kind(log.EXECUTOR_ADDED, "timestamp")).alias("added"),
            F.min(when_kind(log.EXECUTOR_REMOVED, "timestamp")).alias("removed"),
            F.coalesce(F.max("executor_cores"), F.lit(1)).alias("cores"),
            F.max(F.greatest("timestamp", "finished")).alias("last_sign"),
        )
    )
    last_event_times = executors.groupBy("app_id").agg(
        F.max("last_sign").alias("last_sign")
    )
    return (
        executors.filter("executor_id IS NOT NULL")
        .drop("last_sign")
        .join(as_lookup(last_event_times), "app_id")
        .withColumn("ended", F.coalesce("removed", "last_sign"))
        .filter("ended > added")
        .select("app_id", "executor_id", "cores", "added", "ended")
    )


def count_executors_by_hour(lines: DataFrame) -> DataFrame:
    """Compute hourly peak executor concurrency and total executor time across all applications."""
    lifetimes = executor_lifetimes(log.parse_lines(lines, LIFETIME_FIELDS))
    hourly_stats = hourly_concurrency(lifetimes, "added", "ended")
    return hourly_stats.toDF("hour_start", "peak_executors", "executor_ms")


def measure_idle_time(lines: DataFrame) -> DataFrame:
    """Compute each application's allocated executor core time and the fraction spent idle.

    A task occupies one core from launch to finish. ``unplaced_task_ms`` is task time outside any
    known lifetime of the task's executor. It is excluded from ``idle_share`` because it does not
    reflect the utilization of the known executors.
    """
    parsed = log.parse_lines(lines, [*LIFETIME_FIELDS, "task_executor", "launched"])
    events = materialize(parsed.dropna("all", subset=LIFETIME_FIELDS))
    lifetimes = executor_lifetimes(events)
    allocations = lifetimes.selectExpr(
        "app_id", "1 AS executors", "(ended - added) * cores AS held_ms"
    )
    tasks = (
        events.filter(is_kind(log.TASK_END) & F.expr("finished > launched"))
        .selectExpr(
            "app_id", *LINE_KEY, "task_executor AS executor_id", "launched", "finished"
        )
        .distinct()
        .join(as_lookup(lifetimes), ["app_id", "executor_id"], "left")
        .selectExpr(
            "app_id",
            "finished - launched AS task_ms",
            "nvl2(added, greatest(least(finished, ended) - greatest(launched, added), 0), 0) AS ms",
        )
    )
    idle_ms = F.expr("greatest(held_core_ms - busy_core_ms, 0)")
    return (
        allocations.unionByName(tasks, allowMissingColumns=True)
        .groupBy("app_id")
        .agg(
            sum_or_zero("executors").alias("executors"),
            sum_or_zero("held_ms").alias("held_core_ms"),
            sum_or_zero("ms").alias("busy_core_ms"),
            sum_or_zero(F.expr("task_ms - ms")).alias("unplaced_task_ms"),
        )
        .withColumn("idle_share", F.try_divide(idle_ms, "held_core_ms"))
    )


def executor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every executor in the collected event logs."""
    return summarize_executors(load_event_lines(spark, data_dir))


def peak_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cluster-wide peak executor count for each hour."""
    return count_executors_by_hour(load_event_lines(spark, data_dir))


def executor_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each application's allocated core time was idle."""
    return measure_idle_time(load_event_lines(spark, data_dir))
