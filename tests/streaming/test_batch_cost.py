"""Check that a small batch does not scan or rewrite history between its late and new rows.

The historical files are deliberately corrupted while the batch runs. Only their Parquet footers
stay intact, so reading any row from them fails. All events, log lines and statements are synthetic.
"""

from contextlib import contextmanager
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tarnhouse.jobs.staff.replica import DepartmentAges, StaffReplica
from tarnhouse.sources import filesystem
from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.sources.literals import as_schema
from tarnhouse.streaming.event_logs import EventIngest, JobStatus, ingest_event_logs
from tarnhouse.streaming.service_logs import LogSpikes
from tarnhouse.streaming.sql_sessions import SqlSessions
from tarnhouse.streaming.staff import ChangeMerge
from tarnhouse.tables import Delivery
from tests.comparison import assert_rows

# SQL expressions that derive each dataset's columns from ``id``, ``day`` and ``time``.
COLUMN_EXPRESSIONS = {
    "event_log_lines": [
        "printf('app-%04d', day)",
        "printf('app-%04d', day)",
        "id",
        "to_json(named_struct('Event', 'SparkListenerJobStart', 'Job ID', id % 10))",
        "time",
    ],
    "service_log_lines": [
        *("'log'", "'host'", "'spark'", "string(NULL)", "id"),
        "date_format(time, 'yy/MM/dd HH:mm:ss') || ' WARN a: b'",
        "time",
    ],
    "sql_statements": ["id", "'ann'", "time", "time", "'FINISHED'", "''", "time"],
    "employee_changes": [
        "id",
        "id",
        "'U'",
        "'ann'",
        "'moved'",
        "30",
        "'1'",
        "''",
        "time",
        "time",
    ],
}


def rows_of(spark, dataset, days, row_numbers):
    """Generate one row per day and row number. Each value in ``row_numbers`` must be below 10."""
    return (
        spark.range(days.start, days.stop, days.step)
        .selectExpr(
            "int(id) AS day",
            f"explode(sequence({row_numbers[0]}, {row_numbers[-1]})) AS number",
        )
        .selectExpr(
            "day",
            "10L * day + number AS id",
            "TIMESTAMP_NTZ '2024-01-01 12:00:00' + make_dt_interval(day) AS time",
        )
        .selectExpr(*COLUMN_EXPRESSIONS[dataset])
        .toDF(*as_schema(SCHEMAS[dataset]).names)
    )


@contextmanager
def unreadable(spark, files):
    def overwrite_file(path, content):
        fs, hadoop_path = filesystem.resolve(spark, str(path))
        stream = fs.create(hadoop_path, True)
        stream.write(content)
        stream.close()

    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        overwrite_file(path, footer.rjust(len(content), b"\0"))
    yield
    for path, content in original_contents.items():
        overwrite_file(path, content)


def test_reading_rows_from_corrupted_file_fails(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "rows"))
    with unreadable(spark, tmp_path.rglob("*.parquet")), pytest.raises(Py4JJavaError):
        spark.read.parquet(str(tmp_path / "rows")).filter("id = 3").collect()


@pytest.mark.parametrize(
    ("kind", "size"),
    [
        (EventIngest, "1"),
        (JobStatus, "running_jobs"),
        (LogSpikes, "entries"),
        (SqlSessions, "statements"),
    ],
)
def test_batch_with_late_rows_skips_intermediate_history(spark, tmp_path, kind, size):
    job = kind(spark, str(tmp_path))

    def apply_batch(batch_id, days, row_numbers):
        job.apply(
            rows_of(spark, job.dataset, days, row_numbers), Delivery("test", batch_id)
        )
        return set(tmp_path.rglob("*.parquet"))

    oldest_files = apply_batch(0, range(1), range(5))
    intermediate_files = apply_batch(1, range(3, 43), range(5)) - oldest_files
    with unreadable(spark, intermediate_files):
        apply_batch(2, range(0, 51, 50), range(4, 10))
    assert job.read().selectExpr(f"sum({size})").first()[0] == 10 + 40 * 5 + 6


def test_batch_skips_earlier_files_from_same_day(spark, tmp_path):
    job = EventIngest(spark, str(tmp_path))
    job.apply(rows_of(spark, job.dataset, range(1), range(5)), Delivery("test", 0))
    next_batch_df = rows_of(spark, job.dataset, range(1), range(5, 10)).withColumn(
        "arrived_at", F.expr("arrived_at + INTERVAL 10 SECONDS")
    )
    with unreadable(spark, tmp_path.rglob("*.parquet")):
        job.apply(next_batch_df, Delivery("test", 1))
    assert job.read().count() == 10


def test_cdc_batch_does_not_scan_existing_staff_rows(spark, tmp_path):
    employees_df = spark.range(20_000).selectExpr(
        "id AS employee_id",
        "'ann' AS name",
        "'sales' AS department",
        "30 AS age",
        "'1' region_id",
    )
    replica = StaffReplica.open(employees_df, str(tmp_path / "staff"))
    job = ChangeMerge(replica, str(tmp_path / "quarantine"))
    with unreadable(spark, tmp_path.rglob("*.parquet")):
        job.apply(
            rows_of(spark, job.dataset, range(0, 2000, 200), range(1)),
            Delivery("test", 0),
        )
    assert dict(job.read().groupBy("department").count().collect()) == {
        "moved": 10,
        "sales": 19990,
    }


def test_summary_update_scans_only_files_with_changed_employees(
    spark, lake, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    employees_df = spark.range(20_000).selectExpr(
        "id * 7919 % 20000 employee_id",
        "'' name",
        "'sales' department",
        "50 age",
        "'' region_id",
    )
    age_summary = DepartmentAges.open(
        lake, StaffReplica.open(employees_df, str(tmp_path))
    )
    unaffected_files = [
        path
        for path in tmp_path.rglob("*.parquet")
        if {0, 19_990}.isdisjoint(pq.read_table(path)["employee_id"].to_pylist())
    ]
    assert sum(pq.read_metadata(path).num_rows for path in unaffected_files) > 12_000
    with unreadable(spark, unaffected_files):
        age_summary.apply(
            rows_of(spark, "employee_changes", range(0, 2000, 1999), range(1))
        )
    assert_rows(
        age_summary.read(), ("moved", 2, 2, 30.0), ("sales", 19_998, 19_998, 50.0)
    )


def test_ingest_rescans_only_in_progress_log_directories(
    spark, settings, tmp_path, monkeypatch
):
    settings({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    log_dir, events_dir, checkpoint_dir = (
        tmp_path / name for name in ("logs a+b", "events", "progress")
    )
    line = '{"Event":"SparkListenerJobStart"}\n'
    completed_dir = log_dir / "eventlog_v2_old"
    running_dir = log_dir / "eventlog_v2_new"
    for path, text in {
        completed_dir / "appstatus_old": "",
        completed_dir / "events_1_old": line,
        running_dir / "appstatus_new.inprogress": "",
        running_dir / "events_1_new": "",
    }.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    ingest_event_logs(spark, str(log_dir), str(events_dir), str(checkpoint_dir))

    (running_dir / "events_1_new").write_text(2 * line)
    (running_dir / "appstatus_new.inprogress").rename(running_dir / "appstatus_new")
    resolve_spy = Mock(wraps=filesystem.resolve)
    monkeypatch.setattr(filesystem, "resolve", resolve_spy)
    ingest_event_logs(spark, str(log_dir), str(events_dir), str(checkpoint_dir))

    resolved_paths = " ".join(call.args[1] for call in resolve_spy.call_args_list)
    assert (
        running_dir.name in resolved_paths and completed_dir.name not in resolved_paths
    )
    assert_rows(
        spark.read.parquet(str(events_dir)).groupBy("app_id").count(),
        ("old", 1),
        ("new", 2),
    )
