"""Streaming event log jobs: incremental event ingestion and live Spark job status."""

import logging
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnhouse.functions.expressions import is_true, sum_or_zero
from tarnhouse.operators.joins import as_lookup, filter_by_key_ranges
from tarnhouse.sources import event_logs as log
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import LINE_KEY
from tarnhouse.sources.event_logs import when_kind
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.sources.parquet import read_folder
from tarnhouse.sources.text import number_lines, with_source_file
from tarnhouse.streaming.feeds import (
    FILE_SOURCE_OPTIONS,
    StreamJob,
    list_batch_files,
    read_inbox,
    replay,
)
from tarnhouse.streaming.ledger import Arrivals, FolderLedger
from tarnhouse.tables import Delivery, Merge, VersionedTable
from tarnhouse.workspace import materialize, new_folder_path, temporary_folder

logger = logging.getLogger(__name__)

FILES_PER_WRITE = 10_000

_PATHS_SCHEMA = "path string"
_FILE_STATUS_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

JOBS_SCHEMA = (
    "app_id string, job_id bigint, submitted bigint, completed bigint, failed boolean"
)
STATUS_SCHEMA = "app_id string, running_jobs bigint, succeeded_jobs bigint, failed_jobs bigint, job_ms bigint"

# Job state columns only increase, so the upsert is idempotent and order-independent.
_JOB_STATE_COLUMNS = ("submitted", "completed", "failed")
_UPSERT_JOB_STATE = Merge(
    on=["app_id", "job_id"],
    update={
        name: f"greatest(target.{name}, source.{name})" for name in _JOB_STATE_COLUMNS
    },
)


class EventIngest(StreamJob):
    """Parses collected lines and appends each exactly once to the Parquet table in ``folder``."""

    dataset = "event_log_lines"

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{log.EVENT_TABLE_SCHEMA}, arrived_at timestamp_ntz"
        self.events = FolderLedger(spark, folder, schema, LINE_KEY)

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        self.events.admit(
            log.parse_typed_events(batch_df, ["arrived_at"]),
            Arrivals.of(batch_df),
            delivery,
        )

    def read(self) -> DataFrame:
        return self.events.read()


class EventFileIngest(EventIngest):
    """Ingests the event log files in ``source``, reading each file once it is complete.

    Spark's file source reports a file as soon as it appears, when a rolling log is still being
    written. Each batch therefore records its pending files, and the next batch checks them along
    with its own. Completing a log always produces a new file name, which triggers a batch. Files
    that cannot be decoded stay pending, and every batch logs a warning listing them until they
    are converted or removed.
    """

    def __init__(self, spark: SparkSession, source: str, folder: str, progress: str):
        super().__init__(spark, folder)
        self.spark = spark
        self.source = source
        self.progress = progress

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        new_files_df = list_batch_files(self.spark, self.progress, delivery.number)
        candidates_df = new_files_df.filter(log.has_final_name()).union(
            self.unread_after(delivery.number - 1)
        )
        candidates_df = candidates_df.distinct().withColumn(
            "is_unreadable", log.is_unreadable()
        )
        pending = set()
        for chunk in batched(candidates_df.toLocalIterator(), FILES_PER_WRITE):
            existing = {
                file.path for file in chunk if filesystem.exists(self.spark, file.path)
            }
            if unreadable := existing & {
                file.path for file in chunk if file.is_unreadable
            }:
                logger.warning(
                    "cannot decode, and left unread: %s", ", ".join(sorted(unreadable))
                )
            if (
                completed := existing
                - unreadable
                - log.find_in_progress_files(self.spark, existing)
            ):
                self._ingest(completed, delivery)
            pending |= existing - completed
        pending_df = create_literal_df(
            self.spark, [(path,) for path in pending], _PATHS_SCHEMA
        )
        pending_df.write.parquet(self._note_folder(delivery.number), mode="overwrite")

    def unread_after(self, batch_id: int) -> DataFrame:
        """Return the paths left pending by ``batch_id``, which must be one of the last two."""
        if batch_id < 0:
            return create_literal_df(self.spark, [], _PATHS_SCHEMA)
        return read_folder(self.spark, self._note_folder(batch_id), _PATHS_SCHEMA)

    def _note_folder(self, batch_id: int) -> str:
        """Return the folder that stores a batch's list of pending files.

        Batches alternate between two folders so that a retried batch reads the same list.
        """
        return f"{self.progress}/unread-files/{batch_id % 2}"

    def _ingest(self, paths: set[str], delivery: Delivery) -> None:
        text_df = self.spark.read.text([filesystem.escape_glob(path) for path in paths])
        with temporary_folder(self.spark, "lines") as temp_folder:
            lines_df = number_lines(with_source_file(text_df, self.source), temp_folder)
            super().apply(log.with_app_id(lines_df), delivery)


class JobStatus(StreamJob):
    """Maintains running, succeeded and failed job counts per application in ``folder``."""

    dataset = "event_log_lines"

    def __init__(self, spark: SparkSession, folder: str):
        self.jobs = VersionedTable.create(
            spark, f"{folder}/jobs", JOBS_SCHEMA, if_missing=True
        )
        self.status = VersionedTable.create(
            spark, f"{folder}/status", STATUS_SCHEMA, if_missing=True
        )

    def apply(self, batch_df: DataFrame, delivery: Delivery) -> None:
        with temporary_folder(batch_df.sparkSession, "jobs") as temp_folder:
            updates_df = materialize(_extract_job_state(batch_df), temp_folder)
            self.jobs.merge(updates_df, _UPSERT_JOB_STATE, delivery)
            candidates_df = filter_by_key_ranges(
                self.jobs.read(), updates_df, ["app_id"]
            )
            affected_df = candidates_df.join(
                as_lookup(updates_df.select("app_id").distinct()), "app_id"
            )
            self.status.merge(
                _count_jobs_by_status(affected_df), Merge(on=["app_id"]), delivery
            )

    def read(self) -> DataFrame:
        return self.status.read()

    def compact(self) -> None:
        self.jobs.compact_recent(["app_id", "job_id"])
        self.status.compact_recent(["app_id"])


def ingest_event_logs(
    spark: SparkSession,
    source: str,
    destination: str,
    progress: str,
    keep_running: bool = False,
    collected: bool = False,
) -> StreamingQuery:
    """Append the event logs that arrive in ``source`` to the table in ``destination``.

    ``source`` is a live ``spark.eventLog.dir``, or an inbox of collected lines if ``collected``
    is true. ``progress`` is the checkpoint location.
    """
    if collected:
        stream_df = read_inbox(spark, source, EventIngest.dataset)
        return EventIngest(spark, destination).follow(stream_df, progress, keep_running)
    files_df = spark.readStream.load(
        source, "binaryFile", _FILE_STATUS_SCHEMA, **FILE_SOURCE_OPTIONS
    )
    job = EventFileIngest(spark, source, destination, progress)
    return job.follow(files_df.select("path"), progress, keep_running)


def event_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest collected event logs across several restarts and count lines per file and event."""
    job = EventIngest(spark, new_folder_path(spark, "events"))
    replay(spark, data_dir, job).catch_up()
    return (
        job.read()
        .groupBy("app_id", "file_path", "event")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
    )


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all collected event logs and return the job status counts per application."""
    job = JobStatus(spark, new_folder_path(spark, "job-status"))
    replay(spark, data_dir, job)
    return job.read()


def _extract_job_state(lines_df: DataFrame) -> DataFrame:
    """Extract each job's state from log lines. ``failed`` is null without a job end event."""
    fields = ["job_id", "submitted", "completed", "result"]
    return (
        log.parse_events_by_kind(lines_df, [log.JOB_START, log.JOB_END], fields)
        .filter("job_id IS NOT NULL")
        .groupBy("app_id", "job_id")
        .agg(
            F.max(when_kind(log.JOB_START, "submitted")).alias("submitted"),
            F.max(when_kind(log.JOB_END, "completed")).alias("completed"),
            F.max(when_kind(log.JOB_END, ~is_true("result = 'JobSucceeded'"))).alias(
                "failed"
            ),
        )
    )


def _count_jobs_by_status(jobs_df: DataFrame) -> DataFrame:
    failed = F.col("failed")
    return jobs_df.groupBy("app_id").agg(
        F.count_if(failed.isNull()).alias("running_jobs"),
        F.count_if(~failed).alias("succeeded_jobs"),
        F.count_if(failed).alias("failed_jobs"),
        sum_or_zero(F.col("completed") - F.col("submitted")).alias("job_ms"),
    )
