"""Build the event table and summarize applications, jobs and SQL executions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.functions.times import from_epoch_ms
from tarnhouse.sources import event_logs as log
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.event_logs import when_kind, is_kind, load_event_lines
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.workspace import materialize, new_folder_path


def write_event_table(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse and deduplicate log lines, overwrite ``output_dir`` and return the written rows."""
    return overwrite_folder(log.parse_typed_events(lines).distinct(), output_dir)


def summarize_applications(lines: DataFrame) -> DataFrame:
    """Return the name, user, timing and workload metrics of each application, completed or not."""
    column_sources = {
        "app_name": (log.APPLICATION_START, "app_name"),
        "user_name": (log.APPLICATION_START, "user_name"),
        "started": (log.APPLICATION_START, "timestamp"),
        "ended": (log.APPLICATION_END, "timestamp"),
        "has_ended": (log.APPLICATION_END, "parsed"),
        "job_id": (log.JOB_START, "job_id"),
        # Only task-end events keep their line key, so other rows deduplicate before the shuffle.
        **{name: (log.TASK_END, name) for name in (*LINE_KEY, "failed", "run_ms")},
    }
    events = (
        log.parse_lines(
            lines, ["app_name", "user_name", "timestamp", "job_id", "failed", "run_ms"]
        )
        .filter("parsed")
        .select(
            "app_id",
            *(
                when_kind(*source).alias(name)
                for name, source in column_sources.items()
            ),
        )
        .distinct()
    )
    return events.groupBy("app_id").agg(
        F.max("app_name").alias("app_name"),
        F.max("user_name").alias("user_name"),
        *_timing_columns(F.max("started"), F.max("ended")),
        (F.count("has_ended") > 0).alias("completed"),
        F.count("job_id").alias("jobs"),
        F.count("line_no").alias("tasks"),
        F.count_if("failed").alias("failed_tasks"),
        sum_or_zero("run_ms").alias("run_ms"),
    )


def summarize_jobs(lines: DataFrame) -> DataFrame:
    """Return each job's timing and result. Fields from a missing start or end event are null."""
    fields = ["job_id", "submitted", "completed", "result", "stage_ids"]
    events = log.parse_events_by_kind(lines, [log.JOB_START, log.JOB_END], fields)
    start_ms = F.max(when_kind(log.JOB_START, "submitted"))
    end_ms = F.max(when_kind(log.JOB_END, "completed"))
    return (
        events.filter("job_id IS NOT NULL")
        .groupBy("app_id", "job_id")
        .agg(
            *_timing_columns(start_ms, end_ms),
            F.max(when_kind(log.JOB_END, "result")).alias("result"),
            F.max(when_kind(log.JOB_START, F.array_size("stage_ids"))).alias("stages"),
        )
    )


def attribute_sql_costs(lines: DataFrame) -> DataFrame:
    """Aggregate the job count, task count and run time of each SQL execution.

    Later jobs also list the stages they reuse, so each stage is attributed only to its first job.
    """
    event_types = [log.TASK_END, log.JOB_START, log.SQL_START, log.SQL_END]
    fields = ["stage_id", "run_ms", "job_id", "stage_ids", "job_execution"]
    # Materialize the few required fields to avoid rescanning the logs for each event type.
    events = materialize(
        log.parse_events_by_kind(
            lines, event_types, [*fields, "execution_id", "description", "time"]
        )
    )
    duration = F.max(when_kind(log.SQL_END, "time")) - F.max(
        when_kind(log.SQL_START, "time")
    )
    executions = (
        events.filter("execution_id IS NOT NULL")
        .groupBy("app_id", "execution_id")
        .agg(
            F.max(when_kind(log.SQL_START, "description")).alias("description"),
            duration.alias("duration_ms"),
            F.bool_or(is_kind(log.SQL_START)).alias("has_started"),
        )
        .filter("has_started")
        .withColumn("job_execution", F.col("execution_id").cast("string"))
    )
    cost_columns = ["jobs", "tasks", "run_ms"]
    return (
        executions.join(
            _costs_by_execution(events), ["app_id", "job_execution"], "left"
        )
        .fillna(0, cost_columns)
        .select("app_id", "execution_id", "description", "duration_ms", *cost_columns)
    )


def event_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collected event logs into a single typed table."""
    return write_event_table(
        load_event_lines(spark, data_dir), new_folder_path(spark, "events")
    )


def application_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each application in the collected event logs."""
    return summarize_applications(load_event_lines(spark, data_dir))


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job in the collected event logs."""
    return summarize_jobs(load_event_lines(spark, data_dir))


def sql_execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cost of each SQL execution in the collected event logs."""
    return attribute_sql_costs(load_event_lines(spark, data_dir))


def _timing_columns(start_ms: Column, end_ms: Column) -> list[Column]:
    return [
        from_epoch_ms(start_ms).alias("started_at"),
        from_epoch_ms(end_ms).alias("ended_at"),
        (end_ms - start_ms).alias("duration_ms"),
    ]


def _costs_by_execution(events: DataFrame) -> DataFrame:
    job_starts = events.filter(is_kind(log.JOB_START))
    first_job_by_stage = (
        job_starts.select("app_id", "job_id", F.explode("stage_ids").alias("stage_id"))
        .groupBy("app_id", "stage_id")
        .agg(F.min("job_id").alias("job_id"))
    )
    cost_aggs = [F.sum("tasks").alias("tasks"), F.sum("run_ms").alias("run_ms")]
    job_costs = (
        events.filter(is_kind(log.TASK_END))
        .select("app_id", *LINE_KEY, "stage_id", "run_ms")
        .distinct()
        .withColumn("tasks", F.lit(1))
        .groupBy("app_id", "stage_id")
        .agg(*cost_aggs)
        .join(first_job_by_stage, ["app_id", "stage_id"])
        .groupBy("app_id", "job_id")
        .agg(*cost_aggs)
    )
    jobs = job_starts.select("app_id", "job_id", "job_execution").dropna().distinct()
    return (
        jobs.join(job_costs, ["app_id", "job_id"], "left")
        .groupBy("app_id", "job_execution")
        .agg(F.count("*").alias("jobs"), *cost_aggs)
    )
