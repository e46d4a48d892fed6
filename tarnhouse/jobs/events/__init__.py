"""Reports on applications, jobs, stages, tasks and executors, built from Spark event logs."""

from tarnhouse.jobs.events.applications import (
    application_history,
    event_log_scan,
    job_history,
    sql_execution_costs,
)
from tarnhouse.jobs.events.critical_path import stage_critical_path
from tarnhouse.jobs.events.executors import (
    executor_idle_time,
    executor_summary,
    peak_executors,
)
from tarnhouse.jobs.events.integrity import event_log_integrity
from tarnhouse.jobs.events.stages import stage_metrics, stage_task_skew
from tarnhouse.jobs.events.tasks import (
    approx_task_percentiles,
    pool_wait_times,
    task_failure_reasons,
)

__all__ = [
    "application_history",
    "approx_task_percentiles",
    "event_log_integrity",
    "event_log_scan",
    "executor_idle_time",
    "executor_summary",
    "job_history",
    "peak_executors",
    "pool_wait_times",
    "sql_execution_costs",
    "stage_critical_path",
    "stage_metrics",
    "stage_task_skew",
    "task_failure_reasons",
]
