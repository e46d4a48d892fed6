"""Commands for the streaming jobs. Each job resumes from its last checkpoint."""

from pyspark.sql import DataFrame, SparkSession

from tarnhouse.cli.commands import (
    EMPLOYEES_ARG,
    LAKEHOUSE_OPTIONS,
    REGIONS_ARG,
    Argument,
    CommandGroup,
)
from tarnhouse.jobs.staff.replica import StaffReplica
from tarnhouse.streaming.event_logs import JobStatus, ingest_event_logs
from tarnhouse.streaming.feeds import POLL_INTERVAL, StreamJob, read_inbox
from tarnhouse.streaming.service_logs import LevelCounts, LogSpikes
from tarnhouse.streaming.sql_sessions import SqlSessions
from tarnhouse.streaming.staff import ChangeMerge, ChangePromotion
from tarnhouse.streaming.words import WordCounts
from tarnhouse.tables import Lakehouse

STREAM_JOBS = {
    "job-status": JobStatus,
    "level-counts": LevelCounts,
    "log-spikes": LogSpikes,
    "sql-sessions": SqlSessions,
    "word-counts": WordCounts,
}

_INBOX = Argument("inbox", "the folder into which finished Parquet files are delivered")
_JOB_FOLDER = Argument("folder", "where the job keeps its tables and its progress")
_PROGRESS = Argument("progress", "the folder in which the job notes what it has read")
_KEEP_RUNNING = Argument(
    "--keep-running", f"look for new files every {POLL_INTERVAL}", action="store_true"
)

commands = CommandGroup()


@commands.add(
    Argument("source", "a spark.eventLog.dir"),
    Argument("destination", "the folder of the event table"),
    _PROGRESS,
    _KEEP_RUNNING,
    Argument(
        "--collected", "the source is an inbox of Parquet lines", action="store_true"
    ),
)
def ingest_events(spark: SparkSession, **options: str | bool) -> None:
    """Append new event log lines to a typed Parquet table exactly once."""
    ingest_event_logs(spark, **options).awaitTermination()


@commands.add(
    Argument("job", "what to keep up to date", choices=STREAM_JOBS),
    _INBOX,
    _JOB_FOLDER,
    _KEEP_RUNNING,
)
def follow(
    spark: SparkSession, job: str, inbox: str, folder: str, keep_running: bool = False
) -> DataFrame:
    """Incrementally update a streaming job's tables from new Parquet files in an inbox."""
    stream_job = STREAM_JOBS[job](spark, f"{folder}/tables")
    return _run_stream(spark, stream_job, inbox, f"{folder}/progress", keep_running)


@commands.add(EMPLOYEES_ARG, _INBOX, _JOB_FOLDER, _KEEP_RUNNING)
def merge_changes(
    spark: SparkSession,
    employees: str,
    inbox: str,
    folder: str,
    keep_running: bool = False,
) -> DataFrame:
    """Merge staff CDC records from an inbox into a versioned replica of the staff table."""
    replica = StaffReplica.open(spark.read.parquet(employees), f"{folder}/staff")
    job = ChangeMerge(replica, f"{folder}/quarantine")
    return _run_stream(spark, job, inbox, f"{folder}/progress", keep_running)


@commands.add(REGIONS_ARG, _INBOX, _PROGRESS, _KEEP_RUNNING, *LAKEHOUSE_OPTIONS)
def promote_changes(
    spark: SparkSession,
    regions: str,
    inbox: str,
    progress: str,
    keep_running: bool = False,
    **lake: str,
) -> DataFrame:
    """Validate and deduplicate staff CDC records from an inbox and append them to the com layer."""
    job = ChangePromotion(Lakehouse(spark, **lake), spark.read.parquet(regions))
    return _run_stream(spark, job, inbox, progress, keep_running)


def _run_stream(
    spark: SparkSession, job: StreamJob, inbox: str, progress: str, keep_running: bool
) -> DataFrame:
    job.follow(
        read_inbox(spark, inbox, job.dataset), progress, keep_running
    ).awaitTermination()
    return job.read()
