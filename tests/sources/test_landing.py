"""End-to-end tests from file ingestion to reports, using synthetic logs and listings."""

from datetime import datetime

import pytest

from tarnhouse.errors import InputOverwriteError
from tarnhouse.jobs import events, logs, storage, text
from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.sources.landing import land_dataset
from tarnhouse.sources.literals import as_schema
from tests.comparison import assert_rows


@pytest.fixture
def data_folder(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def land(spark, tmp_path, data_folder):
    def land_files(dataset, files):
        for name, lines in files.items():
            path = tmp_path / dataset / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines))
        landed_df = land_dataset(spark, dataset, str(tmp_path / dataset), data_folder)
        assert landed_df.schema == as_schema(SCHEMAS[dataset])
        return landed_df

    return land_files


def test_each_file_is_loaded_as_separate_book(spark, land, data_folder):
    land("book_lines", {"a.txt": ["one", "", "two"], "more/b.txt": ["three four"]})
    pairs_df = text.word_pair_frequency(spark, data_folder)
    assert_rows(pairs_df, ("one", "two", 1), ("three", "four", 1))


def test_builds_job_history_from_landed_event_logs(spark, land, data_folder):
    land(
        "event_log_lines",
        {"app-1.inprogress": ['{"Event":"SparkListenerJobStart","Job ID":4}']},
    )
    assert_rows(
        events.job_history(spark, data_folder).select("app_id", "job_id"), ("app-1", 4)
    )


def test_parses_service_logs_from_multiple_hosts_and_layouts(spark, land, data_folder):
    files = {
        "node1/application_1_2/stderr": ["24/03/05 10:11:12 WARN a: slow", "\tat a.b"],
        "node1/daemon.log": ["2024-03-05 10:11:12,345 ERROR b: [disk] failed: full"],
        "node2/daemon.log": ["2024-03-05T10:11:12,345  INFO [Pool: 1] c: done"],
    }
    landed_df = land("service_log_lines", files)
    assert_rows(landed_df.select("app_id").distinct(), ("application_1_2",), (None,))
    assert_rows(
        logs.service_log_scan(spark, data_folder).select(
            "host", "thread", "logger", "message"
        ),
        ("node1", None, "a", "slow"),
        ("node1", None, None, "\tat a.b"),
        ("node1", None, "b", "[disk] failed: full"),
        ("node2", "Pool: 1", "c", "done"),
    )


def test_detects_drift_between_filesystem_listings(spark, land, data_folder):
    source_listing = [
        "Found 2 items",
        "drwxrwxrwt+  - hive hadoop          0 2024-03-05 10:11 /data",
        "-rw-r--r--   3 ann  hadoop 5000000000 2024-03-05 10:12 /data/two  spaces",
    ]
    mirror_listing = [
        "-rw-r--r--   1 bo users 7 2024-03-06 00:00 hdfs://mirror:9000/data/two  spaces"
    ]
    assert_rows(
        land("file_listing", {"listing.txt": source_listing}),
        ("/data", True, 0, 0, "hive", datetime(2024, 3, 5, 10, 11)),
        (
            "/data/two  spaces",
            False,
            5_000_000_000,
            3,
            "ann",
            datetime(2024, 3, 5, 10, 12),
        ),
    )
    land("mirror_listing", {"listing.txt": mirror_listing})
    drift_df = storage.mirror_drift(spark, data_folder)
    assert_rows(drift_df, ("/data/two  spaces", "resized", 5_000_000_000, 7))


def test_rejects_landing_folder_inside_source_folder(spark, tmp_path):
    with pytest.raises(InputOverwriteError):
        land_dataset(spark, "audit_log_lines", str(tmp_path), str(tmp_path / "data"))
