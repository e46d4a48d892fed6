"""Test how individual late arrivals affect streaming results. All log lines are synthetic."""

import os
import time
from datetime import datetime, timedelta

import zstandard

from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.streaming.event_logs import ingest_event_logs
from tarnhouse.streaming.service_logs import LogSpikes
from tarnhouse.streaming.sql_sessions import SqlSessions
from tarnhouse.tables import Delivery
from tests.comparison import assert_rows

NOON = datetime(2024, 3, 5, 12)
JOB_START = '{"Event":"SparkListenerJobStart","Job ID":0}\n'


def test_late_statement_merges_two_sessions(spark, frame, tmp_path):
    job = SqlSessions(spark, str(tmp_path))

    def apply_batch(batch_id, *minutes):
        rows = [
            (m, "ann", NOON + timedelta(minutes=m), None, "ERROR", None, NOON)
            for m in minutes
        ]
        job.apply(frame(SCHEMAS["sql_statements"], *rows), Delivery("test", batch_id))

    apply_batch(0, 0, 60)
    assert job.read().count() == 2
    apply_batch(1, 30, 60)
    assert_rows(job.read(), ("ann", NOON, NOON + timedelta(hours=1), 3, 3))


def test_late_entries_trigger_and_retract_spike(spark, frame, tmp_path):
    job = LogSpikes(spark, str(tmp_path))

    def apply_batch(batch_id, day, count):
        line = f"24/03/{day:02d} 12:59:59 WARN a: b"
        rows = [
            (f"log{batch_id}", "h", "spark", None, n, line, NOON) for n in range(count)
        ]
        job.apply(
            frame(SCHEMAS["service_log_lines"], *rows), Delivery("test", batch_id)
        )
        return job.read()

    assert_rows(apply_batch(0, day=5, count=4))
    assert_rows(apply_batch(1, day=5, count=1), ("h", NOON, 5, 0.0))
    assert_rows(
        apply_batch(2, day=4, count=30), ("h", NOON - timedelta(days=1), 30, 0.0)
    )


def test_ingests_completed_logs_exactly_once_regardless_of_age(spark, tmp_path):
    log_dir = tmp_path / "logs"
    rolling_dir = log_dir / "eventlog_v2_app-3"
    rolling_dir.mkdir(parents=True)

    def ingest(checkpoint_name="progress"):
        ingest_event_logs(
            spark,
            str(log_dir),
            str(tmp_path / "events"),
            str(tmp_path / checkpoint_name),
        )
        return spark.read.parquet(str(tmp_path / "events")).select(
            "app_id", "line_no", "parsed"
        )

    (log_dir / "app-1").write_text(JOB_START + JOB_START[:9])
    (log_dir / "app-2.inprogress").write_text(JOB_START)
    initial_rows = [("app-1", 1, True), ("app-1", 2, False)]
    assert_rows(ingest(), *initial_rows)

    (log_dir / "app-2.inprogress").rename(log_dir / "app-2")
    os.utime(log_dir / "app-2", (0, NOON.timestamp()))
    (rolling_dir / "events_1_app-3.zstd").write_bytes(
        zstandard.compress(JOB_START.encode())
    )
    all_rows = [*initial_rows, ("app-2", 1, True), ("app-3", 1, True)]
    assert_rows(ingest(), *all_rows)
    assert_rows(ingest(checkpoint_name="lost and started anew"), *all_rows)


def test_defers_active_rolling_log_file_until_complete(spark, tmp_path):
    rolling_dir = tmp_path / "logs" / "eventlog_v2_app"
    rolling_dir.mkdir(parents=True)

    def ingest_and_count():
        ingest_event_logs(
            spark,
            str(rolling_dir.parent),
            str(tmp_path / "events"),
            str(tmp_path / "p"),
        )
        return spark.read.parquet(str(tmp_path / "events")).count()

    (rolling_dir / "appstatus_app.inprogress").touch()
    (rolling_dir / "events_9_app").write_text(JOB_START)
    (rolling_dir / "events_10_app").write_text(JOB_START)
    assert ingest_and_count() == 1
    (rolling_dir / "events_10_app").write_text(JOB_START * 2)
    (rolling_dir / "events_11_app").touch()
    assert ingest_and_count() == 3
    (rolling_dir / "events_11_app").write_text(JOB_START * 4)
    (rolling_dir / "appstatus_app.inprogress").rename(rolling_dir / "appstatus_app")
    assert ingest_and_count() == 7


def test_running_ingest_query_discovers_new_files(spark, tmp_path):
    log_dir = tmp_path / "logs"
    events_dir = tmp_path / "events"
    log_dir.mkdir()
    query = ingest_event_logs(
        spark, str(log_dir), str(events_dir), str(tmp_path / "p"), True
    )
    try:
        while not query.recentProgress:
            time.sleep(0.1)
        (log_dir / "app-1").write_text(JOB_START)
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.read.parquet(str(events_dir)).count() == 1
