"""CLI tests. All log lines and text samples are synthetic."""

from datetime import datetime

import pytest

from tarnhouse import cli
from tarnhouse.sources.datasets import SCHEMAS
from tarnhouse.tables import VersionedTable
from tests.comparison import assert_rows


@pytest.fixture
def tarnhouse(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns output without padding."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        captured = capsys.readouterr()
        return " ".join((captured.out + captured.err).split()).replace(" |", "|")

    return run


def test_run_writes_job_output(spark, tarnhouse, data_dir, tmp_path):
    assert "band" in tarnhouse(
        "run", "literal_band_lookup", data_dir, "--output", tmp_path
    )
    assert spark.read.parquet(str(tmp_path)).count() == 5


def test_rejects_output_path_that_would_overwrite_input(tarnhouse, frame, tmp_path):
    books_dir = tmp_path / "book_lines.parquet"
    logs_dir = tmp_path / "logs"
    frame(SCHEMAS["book_lines"], (1, 1, "so")).write.parquet(str(books_dir))
    logs_dir.mkdir()
    (logs_dir / "app-1").write_text("{}")
    for args in (
        ("run", "word_frequency", tmp_path, "--output", tmp_path),
        ("scan-events", logs_dir, logs_dir),
        ("scan-logs", logs_dir, "spark", tmp_path),
    ):
        assert "would destroy the input" in tarnhouse(*args, status=1)
    assert books_dir.exists() and (logs_dir / "app-1").exists()


def test_missing_input_path_reports_error(tarnhouse, tmp_path):
    assert "Path does not exist" in tarnhouse("words", tmp_path / "nothing", status=1)


@pytest.mark.parametrize(
    ("model", "column"), [("run-time", "predicted"), ("failure-risk", "risk")]
)
def test_trained_model_scores_new_logs(
    tarnhouse, data_root, data_dir, tmp_path, model, column
):
    tarnhouse("train", model, data_dir, tmp_path)
    assert column in tarnhouse("score", model, f"{data_root}/sf0.001", tmp_path)


def test_words_command(tarnhouse, tmp_path):
    (tmp_path / "book.txt").write_text("Über b, über B\n\nüber a")
    assert "|b|2||a|1|" in tarnhouse("words", tmp_path)
    assert "|über|3| +" in tarnhouse("words", tmp_path, "-k", 1, "--pattern", r"\p{L}+")


def test_export_and_sync_commands(tarnhouse, data_dir, tmp_path):
    ages_dir = tmp_path / "ages"
    replica_dir = tmp_path / "copy"
    assert "avg_age" in tarnhouse(
        "department-ages", f"{data_dir}/employees.parquet", ages_dir
    )
    assert "action='load'" in tarnhouse("sync", ages_dir, replica_dir)
    assert "action='none'" in tarnhouse(
        "sync", ages_dir, replica_dir, "--compare", "rows"
    )
    assert "would destroy the input" in tarnhouse("sync", ages_dir, tmp_path, status=1)
    assert f"{replica_dir}|1|" in tarnhouse(
        "inventory", tmp_path, "--pattern", "*.parquet"
    )


def test_sql_steps_on_region_tables(tarnhouse, lake, frame, tmp_path):
    source_dir = tmp_path / "regions"
    steps_file = tmp_path / "steps.toml"
    frame(SCHEMAS["region_rows"], ("1", "North", 1), ("2", "East", 1)).write.parquet(
        str(source_dir)
    )
    steps_file.write_text(
        '[[step]]\ntarget = "cur.kept"\n'
        'sql = "SELECT region_name, load_no + :more FROM ${raw}.regions_delta NATURAL JOIN ${all}"'
    )
    lake_args = ["--root", lake.root, "--prefix", lake.prefix]
    assert "|1|North|hive|" in tarnhouse("region-tables", source_dir, *lake_args)
    options = ["--param", "more=4", "--input", f"all={source_dir}"]
    assert "|East|5|" in tarnhouse("sql", steps_file, *options, *lake_args)
    assert "|versioned|" in tarnhouse("describe", f"{lake.prefix}raw.regions_delta")
    assert "|delete|" in tarnhouse("history", f"{lake.prefix}raw.regions_delta")
    assert "not a versioned" in tarnhouse("history", f"{lake.prefix}cur.kept", status=1)


def test_versioned_table_commands(tarnhouse, frame, tmp_path):
    table_dir = tmp_path / "table"
    source_dir = tmp_path / "source"
    table = VersionedTable.from_rows(
        frame("k int, v int", (1, 10), (2, 20)), str(table_dir)
    )
    frame("k int, v int", (3, 30)).write.parquet(str(source_dir))
    assert "version 2: delete" in tarnhouse("delete", table_dir, "k = 1")
    tarnhouse("restore", table_dir, 1)
    tarnhouse("update", table_dir, "k = 2", "v = v + 1")
    tarnhouse("merge", table_dir, source_dir, "--on", "k")
    assert "3 rows in 1 files" in tarnhouse(
        "compact", table_dir, "--files", 1, "--sort-by", "k"
    )
    assert_rows(table.read(), (1, 10), (2, 21), (3, 30))
    assert "|2|20|" in tarnhouse(
        "show", table_dir, "--timestamp", table.version(2).committed_at
    )
    assert "|delete|1|10|" in tarnhouse("diff", table_dir, 1, 2, "--on", "k")
    assert "now 4 rows" in tarnhouse("append", table_dir, source_dir)


def test_log_scan_and_ingest_commands(spark, tarnhouse, tmp_path):
    logs_dir = tmp_path / "logs"
    logs_dir.mkdir()
    (logs_dir / "app-1").write_text(
        '{"Event":"Made up"}\n24/03/05 10:11:12 WARN Loader: slow\n'
    )
    assert "|app-1|app-1|1|true|Made up|" in tarnhouse(
        "scan-events", logs_dir, tmp_path / "a"
    )
    assert "|WARN|NULL|Loader|slow|" in tarnhouse(
        "scan-logs", logs_dir, "spark", tmp_path / "b"
    )
    tarnhouse("ingest-events", logs_dir, tmp_path / "events", tmp_path / "progress")
    assert spark.read.parquet(str(tmp_path / "events")).count() == 2


def test_follow_processes_new_files_incrementally(tarnhouse, frame, tmp_path):
    input_dir = tmp_path / "inbox"
    for total in (2, 4):
        frame(SCHEMAS["book_lines"], (1, total, "so so")).write.mode("append").parquet(
            str(input_dir)
        )
        assert f"|so|{total}|" in tarnhouse(
            "follow", "word-counts", input_dir, tmp_path / "job"
        )


def test_staff_commands(tarnhouse, lake, frame, tmp_path):
    timestamp = datetime(2024, 3, 1)
    rows = {
        "employees": (1, "Ida", "Sales", 30, "1"),
        "region_rows": ("1", "North", 1),
        "employee_changes": (
            7,
            1,
            "U",
            "Ida",
            "Legal",
            31,
            "1",
            None,
            timestamp,
            timestamp,
        ),
    }
    for name, row in rows.items():
        frame(SCHEMAS[name], row).write.parquet(str(tmp_path / name))
    staff, regions, changes = (tmp_path / name for name in rows)
    lake_args = ["--root", lake.root, "--prefix", lake.prefix]
    assert "|Sales|North|1|30.0|1|" in tarnhouse(
        "staff-summary", staff, regions, *lake_args
    )
    assert "|Legal|1|1|31.0|" in tarnhouse(
        "refresh-ages", staff, changes, tmp_path / "ages", *lake_args
    )
    assert "|Legal|31|1|7|" in tarnhouse(
        "merge-changes", staff, changes, tmp_path / "replica"
    )
    assert "|North|" in tarnhouse(
        "promote-changes", regions, changes, tmp_path / "progress", *lake_args
    )


def test_database_and_table_management_commands(tarnhouse, lake, tmp_path):
    lake_args = ("--root", lake.root, "--prefix", lake.prefix)
    (tmp_path / "rows.txt").write_text("1|North\n")
    tarnhouse("create-database", "raw", *lake_args)
    assert tarnhouse("databases", *lake_args) == "raw"
    declare_args = (
        "declare-delimited",
        "raw.text",
        tmp_path,
        "id int, name string",
        "--delimiter",
        "|",
    )
    assert "|1|North|" in tarnhouse(*declare_args, *lake_args)
    lake.create_versioned_table("raw.versioned", "id int")
    sql = "SELECT nothing; CREATE TABLE ${raw}.plain USING parquet AS FROM ${raw}.text"
    output = tarnhouse("worksheet", "--sql", sql, "--keep-going", *lake_args, status=1)
    assert (
        "statement 1 failed: [UNRESOLVED_COLUMN" in output and "2 succeeded" in output
    )
    assert tarnhouse("tables", "raw", *lake_args) == "plain text versioned"
    tarnhouse("drop-database", "raw", *lake_args, status=1)
    for table in lake.tables("raw"):
        tarnhouse("drop-table", f"raw.{table}", *lake_args)
    tarnhouse("drop-database", "raw", *lake_args)
    assert lake.databases() == [] and (tmp_path / "rows.txt").exists()


def test_land_containers_converts_log_dumps_to_service_logs(spark, tarnhouse, tmp_path):
    entry = "24/03/05 10:11:12 WARN Loader: slow read"
    header = "Container: container_e01_17_0007_01_000002 on worker_3_8041"
    lines = [
        "noise",
        header,
        "LogType:stderr",
        "LogContents:",
        entry,
        "End of LogType:stderr",
    ]
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "app.txt").write_text(
        "\n".join([*lines, "***", "LogContents:", "orphan"])
    )
    output_dir = tmp_path / "data"
    tarnhouse("land-containers", tmp_path / "logs", output_dir)
    assert "|5|worker_3|2024-03-05 10:11:12|WARN|" in tarnhouse(
        "run", "service_log_scan", output_dir
    )
    landed_df = spark.read.parquet(f"{output_dir}/service_log_lines.parquet")
    assert_rows(
        landed_df.select("app_id", "layout", "line"),
        ("application_17_0007", "spark", entry),
    )
    unmatched_df = spark.read.parquet(f"{output_dir}/unplaced_container_lines.parquet")
    assert_rows(unmatched_df.select("line_no", "log_type", "line"), (9, None, "orphan"))
