"""Tests for log parsing. All log lines, including the malformed ones, are synthetic."""

from datetime import datetime

import pytest
import zstandard

from tarnhouse.sources import event_logs, service_logs
from tarnhouse.sources.literals import as_schema
from tests.comparison import assert_rows

JOB_START = '{"Event":"SparkListenerJobStart","Job ID":0,"Submission Time":1000}'


def test_event_line_must_be_single_valid_json_object(frame):
    valid_lines = [
        JOB_START,
        f" {JOB_START} ",
        "{}",
        '{"Event":"New","Other":[{"a":"}"}]}',
    ]
    malformed_lines = [
        *(JOB_START[:length] for length in range(len(JOB_START))),
        JOB_START + JOB_START,
        JOB_START + "," + JOB_START,
        JOB_START + "}",
        JOB_START + " trailing",
        f"[{JOB_START}]",
        "{'Event':'x'}",
        '{"a":NaN}',
        '{"a":tru,"Event":"x"}',
        "null",
    ]
    lines_df = frame(
        "app_id string, file_path string, line_no bigint, line string",
        *(
            ("app", "file", line_no, line)
            for line_no, line in enumerate(valid_lines + malformed_lines)
        ),
    )
    events_df = event_logs.parse_typed_events(lines_df)
    assert events_df.schema.toNullable() == as_schema(event_logs.EVENT_TABLE_SCHEMA)
    rows = events_df.orderBy("line_no").collect()
    assert [row.parsed for row in rows] == [True] * len(valid_lines) + [False] * len(
        malformed_lines
    )
    assert all(value is None for row in rows[len(valid_lines) :] for value in row[4:])


def test_reads_single_file_and_rolling_event_logs(spark, tmp_path):
    (tmp_path / "app-1").write_text(f"{JOB_START}\n")
    (tmp_path / "app-2.inprogress").write_text(f"{JOB_START}\n{JOB_START[:9]}")
    rolling_dir = tmp_path / "eventlog_v2_app-3"
    rolling_dir.mkdir()
    (rolling_dir / "appstatus_app-3").touch()
    (rolling_dir / "events_1_app-3.zstd").write_bytes(
        zstandard.compress(f"{JOB_START}\n".encode())
    )
    events_df = event_logs.parse_typed_events(
        event_logs.read_event_log_folder(spark, str(tmp_path))
    )
    assert_rows(
        events_df.select("app_id", "file_path", "line_no", "job_id"),
        ("app-1", "app-1", 1, 0),
        ("app-2", "app-2.inprogress", 1, 0),
        ("app-2", "app-2.inprogress", 2, None),
        ("app-3", "eventlog_v2_app-3/events_1_app-3.zstd", 1, 0),
    )


@pytest.mark.parametrize(
    ("layout", "line", "expected"),
    [
        (
            "spark",
            "24/03/05 10:11:12 WARN Loader: slow read",
            (datetime(2024, 3, 5, 10, 11, 12), "WARN", None, "Loader", "slow read"),
        ),
        (
            "hadoop",
            "2024-03-05 10:11:12,345 ERROR a.Loader: failed: disk ",
            (
                datetime(2024, 3, 5, 10, 11, 12, 345000),
                "ERROR",
                None,
                "a.Loader",
                "failed: disk ",
            ),
        ),
        (
            "hive",
            "2024-02-29T10:11:12,345  INFO [Pool: 1] a.Loader: ",
            (
                datetime(2024, 2, 29, 10, 11, 12, 345000),
                "INFO",
                "Pool: 1",
                "a.Loader",
                "",
            ),
        ),
        ("spark", "24/02/30 10:11:12 WARN Loader: no such day", None),
        ("spark", "24/03/05 10:11:60 WARN Loader: no such second", None),
        ("hadoop", "2024-03-05 10:11:12,345 INFO [main] a.Loader: other layout", None),
        ("hive", "\tat a.Loader.load(Loader.java:1)", None),
    ],
)
def test_parses_service_log_layouts(spark, tmp_path, layout, line, expected):
    (tmp_path / "service.log").write_text(line + "\n")
    lines_df = service_logs.read_service_log_folder(spark, str(tmp_path), layout)
    columns = ["ts", "level", "thread", "logger", "message", "parsed"]
    expected_row = (
        (*expected, True) if expected else (None, None, None, None, line, False)
    )
    assert_rows(service_logs.parse_lines(lines_df).select(*columns), expected_row)


def test_rejects_unknown_layout(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown layout"):
        service_logs.read_service_log_folder(spark, str(tmp_path), "syslog")
