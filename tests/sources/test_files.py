import gzip

import pytest

from tarnhouse.errors import InputOverwriteError, SchemaMismatchError
from tarnhouse.sources import filesystem
from tarnhouse.sources.literals import inline_table, create_literal_df
from tarnhouse.sources.parquet import overwrite_folder
from tarnhouse.sources.text import read_lines, read_numbered_lines, write_lines
from tests.comparison import assert_rows


def test_literal_df_matches_inline_table(spark):
    rows = [(1, "test"), (2, "it's"), (3, None)]
    literal_df = create_literal_df(spark, rows, "id int, name string")
    inline_df = inline_table(spark, rows, ["id", "name"])
    assert literal_df.dtypes == inline_df.dtypes == [("id", "int"), ("name", "string")]
    assert_rows(literal_df, *rows)
    assert_rows(inline_df, *rows)


def test_rejects_literal_row_with_wrong_column_count(spark):
    with pytest.raises(SchemaMismatchError):
        create_literal_df(spark, [(1,)], "id int, name string")


def test_read_lines_splits_on_lf_cr_and_crlf(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree\x0bstill")
    (tmp_path / "deeper").mkdir()
    (tmp_path / "deeper" / "b.txt.gz").write_bytes(gzip.compress("é\n".encode()))
    expected = ["one", "", "two", "three\x0bstill", "é"]
    assert_rows(read_lines(spark, str(tmp_path)), *((line,) for line in expected))


def test_round_trip_preserves_leading_bom_in_data(spark, frame, tmp_path):
    bom_row = ("\N{ZERO WIDTH NO-BREAK SPACE}a",)
    write_lines(
        frame("text string", (None,), bom_row, bom_row).coalesce(1),
        "text",
        str(tmp_path),
    )
    assert_rows(read_lines(spark, str(tmp_path)), bom_row, bom_row)


def test_line_numbers_are_contiguous_across_file_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    root = tmp_path / "logs [1]"
    root.mkdir()
    line_counts = {"big +50% é.log": 900, "small": 3, "tiny": 1}
    for name, count in line_counts.items():
        (root / name).write_text("".join(f"{n}\n" for n in range(1, count + 1)))
    expected = [
        (name, n, str(n))
        for name, count in line_counts.items()
        for n in range(1, count + 1)
    ]
    assert_rows(read_numbered_lines(spark, str(root)).drop("arrived_at"), *expected)


def test_overwrite_replaces_existing_rows(spark, tmp_path):
    folder = str(tmp_path / "new" / "out [a]")
    overwrite_folder(spark.range(5), folder)
    assert_rows(overwrite_folder(spark.range(1), folder), (0,))
    assert overwrite_folder(spark.range(0), folder).columns == ["id"]


@pytest.mark.parametrize("target", ["a b/in", "a b/in/", "a b", "a b/x/../in", "link"])
def test_overwrite_rejects_target_containing_input(spark, tmp_path, target):
    input_df = overwrite_folder(spark.range(3), f"{tmp_path}/a b/in")
    (tmp_path / "link").symlink_to(tmp_path / "a b")
    with pytest.raises(InputOverwriteError):
        overwrite_folder(input_df.groupBy().count(), f"{tmp_path}/{target}")
    assert overwrite_folder(input_df, f"{tmp_path}/a b/in_2").count() == 3


def test_overwrite_detects_input_in_cached_plan_or_subquery(spark, tmp_path):
    input_df = overwrite_folder(spark.range(3), str(tmp_path))
    with pytest.raises(InputOverwriteError):
        overwrite_folder(
            spark.range(1).select(input_df.groupBy().count().scalar()), str(tmp_path)
        )
    with pytest.raises(InputOverwriteError):
        overwrite_folder(input_df.filter("id > 0").cache().select("id"), str(tmp_path))


def test_create_small_file_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "record.json")
    filesystem.create_small_file(spark, path, "é")
    with pytest.raises(FileExistsError):
        filesystem.create_small_file(spark, path, "other")
    assert filesystem.read_small_file(spark, path) == "é"
    assert not list(tmp_path.glob("*.draft"))
