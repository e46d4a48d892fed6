"""Report tests with hand-computed results. All events, log lines and statements are synthetic."""

import json
from datetime import datetime, timedelta

import pytest

from tarnhouse.jobs.events import applications, executors
from tarnhouse.jobs.events.integrity import check_integrity
from tarnhouse.jobs.events.stages import summarize_stages
from tarnhouse.jobs.lineage.tables import (
    find_stale_tables,
    build_table_lineage,
    extract_table_writes,
)
from tarnhouse.jobs.logs import entries
from tarnhouse.jobs.staff.periods import build_validity_periods
from tarnhouse.jobs.storage import access
from tarnhouse.jobs.storage.inventory import find_replication_gaps
from tarnhouse.jobs.text.vocabulary import find_word_rule_losses
from tarnhouse.jobs.warehouse.statements import compute_hourly_concurrency
from tarnhouse.sources.datasets import SCHEMAS
from tests.comparison import assert_rows

EPOCH = datetime(1970, 1, 1)
TABLE = "/user/hive/warehouse/raw.db/t"


def at(**offset):
    return EPOCH + timedelta(**offset)


def make_executor_events(executor_id, added_ms, removed_ms):
    info = {
        "Executor ID": executor_id,
        "Executor Info": {"Host": "h", "Total Cores": 1},
    }
    return [
        {"Event": "SparkListenerExecutorAdded", "Timestamp": added_ms, **info},
        {
            "Event": "SparkListenerExecutorRemoved",
            "Timestamp": removed_ms,
            "Executor ID": executor_id,
        },
    ]


def make_task_end_event(executor_id, launch_ms, finish_ms, run_ms=None, failed=False):
    times = {"Launch Time": launch_ms, "Finish Time": finish_ms}
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": 0,
        "Stage Attempt ID": 0,
        "Task Info": {
            "Task ID": launch_ms,
            "Executor ID": executor_id,
            "Failed": failed,
            **times,
        },
        "Task Metrics": run_ms and {"Executor Run Time": run_ms},
    }


@pytest.fixture(scope="module")
def event_lines(frame):
    events_by_app = {
        "idle": [
            *make_executor_events("1", 0, 1000),
            make_task_end_event("never added", 0, 1000, run_ms=900),
        ],
        "busy": [
            *make_executor_events("1", 500, 1500),
            make_task_end_event("1", 400, 1500),
        ],
        "half": [
            *make_executor_events("1", 2000, 3000),
            make_task_end_event("1", 2000, 2500, run_ms=400, failed=True),
        ],
    }
    return make_event_log_df(frame, events_by_app)


def make_event_log_df(frame, events_by_app):
    """Build a DataFrame of each application's event log lines, duplicating the final row."""
    rows = [
        (app_id, app_id, line_no, json.dumps(event), EPOCH)
        for app_id, events in events_by_app.items()
        for line_no, event in enumerate(events, start=1)
    ]
    return frame(SCHEMAS["event_log_lines"], *rows, rows[-1])


def job(job_id, stage_ids, execution_id=None):
    return {
        "Event": "SparkListenerJobStart",
        "Job ID": job_id,
        "Stage IDs": stage_ids,
        "Properties": {"spark.sql.execution.id": execution_id},
    }


@pytest.fixture(scope="module")
def audit_lines(frame):
    def make_audit_line(day, allowed, user, command, source, target="null"):
        return (
            f"1970-{day} 00:00:00,250 INFO FSNamesystem.audit: allowed={allowed}\t"
            f"ugi={user} (auth:SIMPLE)\tip=/192.0.2.1\tcmd={command}\tsrc={source}\t"
            f"dst={target}\tperm=null\tproto=rpc"
        )

    lines = [
        make_audit_line("01-01", "true", "ann", "open", f"{TABLE}/a"),
        make_audit_line("01-02", "true", "bo", "open", f"{TABLE}/a"),
        make_audit_line("01-03", "true", "cy", "rename", f"{TABLE}/day=1/b", "/x y"),
        make_audit_line("02-30", "true", "cy", "open", f"{TABLE}/day=1/b"),
        make_audit_line("01-04", "false", "cy", "open", f"{TABLE}/day=1/b"),
        make_audit_line("01-05", "false", "cy", "open", f"{TABLE}/day=1/b"),
    ]
    rows = [
        ("audit", line_no, line, EPOCH) for line_no, line in enumerate(lines, start=1)
    ]
    return frame(SCHEMAS["audit_log_lines"], *rows, rows[0], rows[-1])


@pytest.fixture(scope="module")
def listing(frame):
    rows = [
        (TABLE, True, 0, 0),
        (f"{TABLE}/a", False, 100, 2),
        (f"{TABLE}/_SUCCESS", False, 0, 1),
        (f"{TABLE}/day=1/b", False, 20, 3),
        ("/user/hive/warehouse/cur.db/u/c", False, 5, 3),
        ("/top", False, 7, 1),
    ]
    return frame(SCHEMAS["file_listing"], *((*row, None, EPOCH) for row in rows))


def statements(frame, *rows):
    full_rows = (
        (
            statement_id,
            None,
            at(minutes=start),
            end and at(minutes=end),
            "FINISHED",
            sql,
            EPOCH,
        )
        for statement_id, (start, end, sql) in enumerate(rows)
    )
    return frame(SCHEMAS["sql_statements"], *full_rows)


def test_idle_time_attributes_each_task_to_its_executor(event_lines):
    assert_rows(
        executors.measure_idle_time(event_lines),
        ("idle", 1, 1000, 0, 1000, 1.0),
        ("busy", 1, 1000, 1000, 100, 0.0),
        ("half", 1, 1000, 500, 0, 0.5),
    )


def test_counts_peak_concurrent_executors_by_hour(event_lines):
    assert_rows(executors.count_executors_by_hour(event_lines), (EPOCH, 2, 3000))


def test_summary_includes_executor_without_added_event(event_lines):
    summary_df = executors.summarize_executors(event_lines)
    assert_rows(
        summary_df.select(
            "app_id", "executor_id", "tasks", "failed_tasks", "run_ms", "busy_share"
        ),
        ("idle", "1", 0, 0, 0, 0.0),
        ("idle", "never added", 1, 0, 900, None),
        ("busy", "1", 1, 0, 0, 0.0),
        ("half", "1", 1, 1, 400, 0.4),
    )


def test_stage_metrics_deduplicate_event_lines(event_lines):
    stages_df = summarize_stages(event_lines).select(
        "app_id", "tasks", "failed_tasks", "run_ms"
    )
    assert_rows(stages_df, ("idle", 1, 0, 900), ("busy", 1, 0, 0), ("half", 1, 1, 400))


def test_insert_without_source_table_makes_downstream_table_stale(frame):
    statements_df = statements(
        frame,
        (1, 2, "insert into com.y select * from raw.x -- join raw.z"),
        (3, 4, "insert into cur.z select * from com.y"),
        (5, 6, "insert into raw.x values (1)"),
    )
    assert_rows(
        build_table_lineage(extract_table_writes(statements_df)),
        ("raw.x", "com.y", 1, at(minutes=1)),
        ("com.y", "cur.z", 1, at(minutes=3)),
    )
    assert_rows(find_stale_tables(statements_df), ("com.y", 1, at(minutes=5)))


def test_concurrency_counts_running_statement_until_latest_timestamp(frame):
    df = statements(frame, (10, None, ""), (20, 30, ""), (50, 70, ""))
    assert_rows(
        compute_hourly_concurrency(df),
        (EPOCH, 2, 70 * 60_000),
        (at(hours=1), 2, 20 * 60_000),
    )


def test_reports_tokens_altered_or_dropped_by_word_rule(frame):
    assert_rows(
        find_word_rule_losses(
            frame("value string", ("Plain  1984 -- abc123 It's\n1984",))
        ),
        ("1984", None, 2, False),
        ("--", None, 1, False),
        ("abc123", "abc", 1, False),
        ("it's", "it", 1, True),
    )


@pytest.mark.parametrize("block", [1, 2, 4096])
def test_stack_traces_are_reassembled_across_block_boundaries(
    frame, monkeypatch, block
):
    monkeypatch.setattr(entries, "LINES_PER_BLOCK", block)
    trace = ["a.OuterException: no", "", "Caused by: b.InnerError", "\tat c"]
    lines = [
        "banner",
        *(f"24/03/05 10:11:12 ERROR Job: {n}" for n in (1, 2)),
        *trace,
        "",
    ]
    rows = [
        ("f", "h", "spark", None, n, line, EPOCH)
        for n, line in enumerate(lines, start=1)
    ]
    lines_df = frame(SCHEMAS["service_log_lines"], *reversed(rows), rows[3])
    timestamp = datetime(2024, 3, 5, 10, 11, 12)
    assert_rows(
        entries.assemble_entries(lines_df),
        ("f", 1, None, None, None, None, 1, "banner"),
        ("f", 2, timestamp, "ERROR", "Job", "1", 0, None),
        ("f", 3, timestamp, "ERROR", "Job", "2", 5, "\n".join([*trace, ""])),
    )
    causes_df = entries.count_root_causes(lines_df)
    assert_rows(
        causes_df, ("a.OuterException", "b.InnerError", 1, 1, timestamp, timestamp)
    )


def test_summary_includes_complete_and_incomplete_applications(frame):
    start_event = {
        "Event": "SparkListenerApplicationStart",
        "App Name": "load",
        "User": "ann",
    }
    events_by_app = {
        "ended": [
            {**start_event, "Timestamp": 1000},
            *(job(job_id, [0]) for job_id in (0, 0, 1)),
            make_task_end_event("1", 1, 2, run_ms=30),
            make_task_end_event("1", 2, 3, failed=True),
            {"Event": "SparkListenerApplicationEnd", "Timestamp": 4000},
        ],
        "running": [{**start_event, "Timestamp": 2000}],
        "headless": [make_task_end_event("1", 1, 2, run_ms=5)],
    }
    assert_rows(
        applications.summarize_applications(make_event_log_df(frame, events_by_app)),
        ("ended", "load", "ann", at(seconds=1), at(seconds=4), 3000, True, 2, 2, 1, 30),
        ("running", "load", "ann", at(seconds=2), None, None, False, 0, 0, 0, 0),
        ("headless", None, None, None, None, None, False, 0, 1, 0, 5),
    )


def test_shared_stage_cost_is_attributed_to_execution_of_first_job(frame):
    event_prefix = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecution"
    events = [
        {
            "Event": f"{event_prefix}Start",
            "executionId": 1,
            "description": "first",
            "time": 100,
        },
        {
            "Event": f"{event_prefix}Start",
            "executionId": 2,
            "description": "second",
            "time": 200,
        },
        {"Event": f"{event_prefix}End", "executionId": 1, "time": 350},
        job(0, [0], "1"),
        job(1, [0, 1], "2"),
        job(2, [2], "02"),
        make_task_end_event("1", 1, 2, run_ms=10),
        make_task_end_event("1", 2, 3, run_ms=20, failed=True),
        make_task_end_event("1", 3, 4, run_ms=80) | {"Stage ID": 2},
        make_task_end_event("1", 4, 5, run_ms=40) | {"Stage ID": 1},
    ]
    assert_rows(
        applications.attribute_sql_costs(make_event_log_df(frame, {"app": events})),
        ("app", 1, "first", 250, 1, 2, 30),
        ("app", 2, "second", None, 1, 1, 40),
    )


def test_integrity_check_distinguishes_duplicate_missing_and_truncated_lines(frame):
    def make_line(file_path, line_no, event_suffix, task_id, length=None):
        event = {
            "Event": f"SparkListenerTask{event_suffix}",
            "Task Info": {"Task ID": task_id},
        }
        return "app", file_path, line_no, json.dumps(event)[:length], EPOCH

    rows = [
        make_line("first", 1, "Start", 1),
        make_line("first", 4, "Start", 2),
        make_line("second", 2, "End", 1),
        make_line("second", 3, "End", 3),
        make_line("second", 4, "End", 2, length=-1),
    ]
    lines_df = frame(SCHEMAS["event_log_lines"], *rows, rows[0], rows[-1])
    assert_rows(check_integrity(lines_df), ("app", 2, 5, 2, 3, 1, 1, 1))


def test_audit_line_with_invalid_date_is_marked_unparsed(audit_lines, tmp_path):
    audit_df = access.write_audit_table(audit_lines, str(tmp_path / "audit"))
    timestamp = at(days=2, milliseconds=250)
    source = f"{TABLE}/day=1/b"
    assert audit_df.count() == 6
    assert audit_df.filter("dst IS NOT NULL").count() == 1
    assert_rows(
        audit_df.filter("line_no IN (3, 4)"),
        (
            "audit",
            3,
            True,
            timestamp,
            True,
            "cy",
            "192.0.2.1",
            "rename",
            source,
            "/x y",
        ),
        ("audit", 4, False, *[None] * 7),
    )


def test_only_allowed_open_counts_as_file_read(listing, audit_lines):
    assert_rows(
        access.find_unread_data(listing, audit_lines),
        ("raw.t", 3, 120, 2, 20, 2, at(days=1, milliseconds=250)),
        ("cur.u", 1, 5, 1, 5, 0, None),
    )


def test_denial_summary_deduplicates_audit_lines(audit_lines):
    first_seen = at(days=3, milliseconds=250)
    last_seen = at(days=4, milliseconds=250)
    assert_rows(
        access.summarize_denials(audit_lines),
        ("cy", "open", 2, 1, first_seen, last_seen),
    )


def test_replication_gaps_exclude_empty_and_fully_replicated_files(listing):
    assert_rows(find_replication_gaps(listing), (TABLE, 1, 0, 100), ("/", 1, 7, 14))


def test_validity_period_ends_only_on_tracked_column_change_or_delete(frame):
    changes = [
        (1, 1, "U", "sales", 1),
        (2, 1, "U", "overruled at the same instant", 2),
        (3, 1, "U", None, 2),
        (4, 1, "X", "invalid", 3),
        (6, 1, "D", None, 4),
        (5, 1, "I", None, 5),
        (7, 2, "U", "legal", 1),
        (8, None, "I", "nobody's", 1),
    ]
    rows = [
        (
            change_id,
            employee_id,
            op,
            "name",
            department,
            30,
            "1",
            None,
            at(days=day),
            EPOCH,
        )
        for change_id, employee_id, op, department, day in changes
    ]
    employees_df = frame(SCHEMAS["employees"], (1, "name", "sales", 30, "1"))
    assert_rows(
        build_validity_periods(
            employees_df, frame(SCHEMAS["employee_changes"], *rows, rows[2])
        ),
        (1, 1, "sales", "1", None, at(days=2)),
        (1, 2, None, "1", at(days=2), at(days=4)),
        (1, 3, None, "1", at(days=5), None),
        (2, 1, "legal", "1", at(days=1), None),
    )
