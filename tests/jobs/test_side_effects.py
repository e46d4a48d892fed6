"""Tests for job side effects: written output, preserved data and rejected input."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnhouse.errors import InputOverwriteError
from tarnhouse.jobs.staff import ages, feed
from tarnhouse.jobs.staff.replica import DepartmentAges, StaffReplica
from tarnhouse.jobs.storage.inventory import summarize_folder
from tarnhouse.jobs.storage.mirrors import SyncResult, sync_dataset
from tarnhouse.jobs.warehouse import regions
from tarnhouse.jobs.warehouse.definitions import MULTI_FORMAT_CTES
from tarnhouse.jobs.warehouse.statements import DailyArchive
from tarnhouse.jobs.warehouse.text_tables import load_strict
from tarnhouse.sources.datasets import SCHEMAS, load
from tarnhouse.sources.delimited import DelimitedFormat
from tarnhouse.sources.literals import as_schema, inline_table
from tarnhouse.tables import VersionedTable
from tests.comparison import assert_rows, fetch_sql_rows


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def change(change_id, employee_id, op, department=None, age=None):
    timestamp = datetime(2024, 3, change_id)
    return (
        change_id,
        employee_id,
        op,
        None,
        department,
        age,
        None,
        None,
        timestamp,
        timestamp,
    )


def test_department_ages_export_overwrites_output_and_prints_preview(
    spark, frame, tmp_path, capsys
):
    people = [
        ("Ida", "Sales", 31),
        ("Jo", "Sales", 40),
        ("Kai", "Legal", None),
        ("Lu", None, 50),
    ]
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    frame(ages.PEOPLE_SCHEMA, *people).write.parquet(input_dir)
    for _ in range(2):
        exported_df = ages.export_department_ages(spark, input_dir, output_dir)
        assert_rows(exported_df, ("Sales", 35.5), ("Legal", None), (None, 50.0))
    stdout = capsys.readouterr().out
    assert "Ida" in stdout and "35.5" in stdout
    with pytest.raises(InputOverwriteError):
        ages.export_department_ages(spark, input_dir, str(tmp_path))


def test_summarize_bands_accepts_inline_table(spark, data_dir):
    bands_df = inline_table(spark, ages.AGE_BANDS, ["band_id", "band", "low", "high"])
    expected = map(tuple, ages.literal_band_lookup(spark, data_dir).collect())
    assert_rows(
        ages.summarize_bands(load(spark, data_dir, "employees"), bands_df), *expected
    )


def test_table_preview_returns_twenty_distinct_source_rows(spark, data_dir):
    preview = set(map(tuple, ages.table_preview(spark, data_dir).collect()))
    assert len(preview) == 20 and preview <= set(
        fetch_sql_rows(data_dir, "FROM employees")
    )


def test_rebuild_regions_is_idempotent(lake, frame):
    regions_df = frame(
        "region_id string, region_name string", ("1", "North"), ("2", "East, far")
    )
    for _ in range(2):
        assert_rows(
            regions.rebuild_regions(lake, regions_df).drop("region_name"),
            *[("1", "spark"), ("2", "spark"), ("1", "hive"), ("2", "delta")],
        )
    history_df = (
        lake.table(regions.VERSIONED_TABLE).history().select("operation", "num_rows")
    )
    assert_rows(history_df, ("create", 0), ("insert", 2), ("delete", 1))
    assert_rows(
        lake.read(regions.TEXT_QUARANTINE), ("2", "East, far", "hive", "delimiter")
    )


def test_describe_tables_is_consistent_across_formats(spark, data_dir):
    metadata_df = regions.describe_tables(spark, data_dir)
    sql = f"WITH {MULTI_FORMAT_CTES} SELECT table_type, count(*) FROM loaded GROUP BY 1"
    counts = dict(fetch_sql_rows(data_dir, sql))
    assert_rows(
        metadata_df.groupBy("table_name", "format", "comment", "row_count").count(),
        ("regions_spark", "parquet", None, counts["spark"], 3),
        ("regions_hive", "delimited", regions.TEXT_COMMENT, counts["hive"], 3),
        ("regions_delta", "versioned", None, counts["delta"], 3),
    )
    assert metadata_df.select("location").distinct().count() == 3


class TestStrictLoad:
    @pytest.fixture
    def load_lines(self, lake, frame):
        lake.create_layers()

        def load_lines(*lines, **options):
            rows = (("f", line_no, line) for line_no, line in enumerate(lines, start=1))
            lines_df = frame(SCHEMAS["employee_lines"], *rows)
            text_format = DelimitedFormat(as_schema("n int, hired_on date"))
            return load_strict(lake, lines_df, text_format, "com.t", **options).drop(
                "file_path"
            )

        return load_lines

    def test_invalid_lines_are_quarantined_unchanged(self, lake, load_lines):
        loaded_df = load_lines("1,2024-03-01", " 4.5,x", "2,x", quarantine="com.bad")
        assert_rows(loaded_df, (1, 1, date(2024, 3, 1)))
        assert_rows(
            lake.read("com.bad"), ("f", 2, " 4.5,x", "bad_n"), ("f", 3, "2,x", "bad_on")
        )

    @pytest.mark.parametrize(
        ("line", "message"),
        [
            (r"x,\N", "f, line 1: bad_n"),
            (r"9999999999,\N", "n_overflow"),
            (r"0,\N", "BY_ZERO"),
        ],
    )
    def test_load_fails_atomically_without_quarantine(
        self, lake, load_lines, line, message
    ):
        derived_columns = {"inverse": 1 / F.col("n")}
        load_lines(r"2,\N", derived=derived_columns)
        with pytest.raises(PySparkException, match=message):
            load_lines(line, derived=derived_columns)
        assert_rows(lake.read("com.t").select("inverse"), (0.5,))


def test_backfill_does_not_rewrite_unaffected_partitions(spark, frame, tmp_path):
    def make_statement(statement_id, submitted_day, arrived_day):
        submitted_at, arrived_at = (
            datetime(2024, 3, day) for day in (submitted_day, arrived_day)
        )
        return statement_id, None, submitted_at, None, None, None, arrived_at

    arrivals = [(1, 1, 2), (2, 2, 2), (3, 2, 4), (3, 2, 4), (4, 3, 9)]
    statements_df = frame(
        SCHEMAS["sql_statements"], *(make_statement(*args) for args in arrivals)
    )
    archive = DailyArchive(spark, str(tmp_path))
    archive.load_punctual(statements_df)
    first_day_files = list_parquet_files(tmp_path / "day=2024-03-01")
    assert_rows(
        archive.backfill(statements_df).drop("day"),
        (1, 1, False),
        (1, 2, True),
        (0, 1, True),
    )
    archive.backfill(statements_df)
    assert_rows(archive.read().select("statement_id"), (1,), (2,), (3,), (4,))
    assert (
        first_day_files
        and list_parquet_files(tmp_path / "day=2024-03-01") == first_day_files
    )


def test_sync_writes_only_when_mirror_differs(spark, frame, tmp_path):
    mirror_dir = str(tmp_path / "copy")
    old_df = frame("n int", (1,), (None,))
    new_df = frame("n int", (2,), (None,))
    assert sync_dataset(old_df.limit(0), mirror_dir) == SyncResult(
        "load", 0, 0, in_sync=False
    )
    assert sync_dataset(old_df, mirror_dir) == SyncResult("load", 2, 0, in_sync=True)
    initial_files = list_parquet_files(tmp_path)
    assert (
        sync_dataset(old_df, mirror_dir, "rows").action
        == sync_dataset(new_df, mirror_dir).action
        == "none"
    )
    assert list_parquet_files(tmp_path) == initial_files
    assert sync_dataset(new_df, mirror_dir, "rows") == SyncResult(
        "refresh", 2, 2, in_sync=True
    )
    assert sync_dataset(new_df.toDF("renamed"), mirror_dir, "rows").action == "refresh"
    with pytest.raises(InputOverwriteError):
        sync_dataset(spark.read.parquet(mirror_dir), str(tmp_path))


def test_summarize_folder_counts_data_files_recursively(spark, tmp_path):
    files = {"a.txt": "12", "x/y/b.txt": "345", "x/y/c.txt": "6", "x/d.csv": "7"}
    for name, text in (
        files | {"x/empty.txt": "", "x/_a=1.txt": "8", "x/.e.txt": "9"}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    txt_summary_df = summarize_folder(spark, str(tmp_path), "*.txt")
    assert_rows(
        txt_summary_df, (f"file:{tmp_path}", 1, 2), (f"file:{tmp_path}/x/y", 2, 4)
    )
    assert summarize_folder(spark, str(tmp_path)).count() == 3


def test_feed_merge_requires_dedup_and_quarantines_invalid_rows(spark, frame, tmp_path):
    employees_df = frame(SCHEMAS["employees"], (1, "Ida", "a", 30, None))
    staff_table = VersionedTable.from_rows(employees_df, str(tmp_path / "staff"))
    rows = [
        change(1, 1, "U", "b"),
        change(2, 1, "I", "c"),
        change(3, None, "U"),
        change(4, 1, "u"),
    ]
    changes_df = frame(SCHEMAS["employee_changes"], *rows, rows[-1])
    assert_rows(feed.merge_without_dedup(staff_table, changes_df), (1, 2, 2))
    assert feed.merge_feed(staff_table, changes_df, str(tmp_path / "bad")).version == 2
    assert_rows(staff_table.read(), (1, None, "c", None, None))
    quarantined_df = spark.read.parquet(str(tmp_path / "bad")).select(
        "change_id", "problem"
    )
    assert_rows(quarantined_df, (3, "no_key"), (4, "bad_op"))


def test_summary_applies_batch_exactly_once_after_failure_and_replay(
    lake, frame, tmp_path, monkeypatch
):
    employees_df = frame(
        SCHEMAS["employees"], (1, None, "a", 30, None), (2, None, None, 50, None)
    )
    summary = DepartmentAges.open(lake, StaffReplica.open(employees_df, str(tmp_path)))
    batch_df = frame(
        SCHEMAS["employee_changes"], change(2, 1, "D"), change(3, 3, "I", None, 40)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StaffReplica, "apply", lambda *_: 1 / 0)
        summary.apply(batch_df)
    summary = DepartmentAges.open(lake, StaffReplica.open(employees_df, str(tmp_path)))
    summary.apply(batch_df)
    summary.apply(batch_df)
    summary.apply(frame(SCHEMAS["employee_changes"], change(1, 1, "U", "older", 31)))
    assert_rows(lake.read("cur.department_ages"), (None, 2, 2, 90, 45.0))


def test_summary_stays_consistent_when_new_batch_follows_failure(
    lake, frame, tmp_path, monkeypatch
):
    employees_df = frame(SCHEMAS["employees"], (1, None, "a", 30, None))
    summary = DepartmentAges.open(lake, StaffReplica.open(employees_df, str(tmp_path)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "merge", lambda *_: 1 / 0)
        summary.apply(frame(SCHEMAS["employee_changes"], change(1, 1, "U", "b", 31)))
    summary.staff.compact()
    summary.apply(frame(SCHEMAS["employee_changes"], change(2, 2, "I", "b", 41)))
    assert_rows(summary.read(), ("b", 2, 2, 36.0))


def test_replica_is_append_only_until_compaction(frame, tmp_path):
    employees_df = frame(
        SCHEMAS["employees"], *((n, None, "a", 30, None) for n in range(9))
    )
    replica = StaffReplica.open(employees_df, str(tmp_path))
    (initial_part,) = replica.table.latest().parts
    replica.apply(
        frame(SCHEMAS["employee_changes"], change(2, 0, "D"), change(3, 8, "U", "b"))
    )
    base_part, appended_part = replica.table.latest().parts
    assert (base_part, appended_part.rows) == (initial_part, 2)
    rows_before_compaction = replica.read().collect()
    replica.compact()
    assert replica.table.latest().num_rows == 9
    replica.apply(frame(SCHEMAS["employee_changes"], change(1, 0, "U", "older")))
    assert_rows(replica.read(), *map(tuple, rows_before_compaction))


def test_failed_refresh_preserves_mirror(spark, tmp_path):
    mirror_dir = str(tmp_path / "mirror")
    sync_dataset(spark.range(2), mirror_dir)
    with pytest.raises(PySparkException):
        sync_dataset(spark.range(3).selectExpr("1 DIV id AS id"), mirror_dir)
    assert_rows(spark.read.parquet(mirror_dir), (0,), (1,))
