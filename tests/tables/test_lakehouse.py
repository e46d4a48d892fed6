import pytest
from pyspark.errors import PySparkException

from tarnhouse.errors import CatalogError, SchemaMismatchError
from tarnhouse.sources import filesystem
from tarnhouse.tables import Lakehouse, VersionedTable
from tests.comparison import assert_rows

FORMATS = ["parquet", "delimited", "versioned"]
SCHEMA = "id string, years int"


@pytest.fixture
def lake(lake):
    lake.create_layers()
    return lake


def create(lake, table_format, **options):
    return getattr(lake, f"create_{table_format}_table")("raw.t", SCHEMA, **options)


@pytest.mark.parametrize("table_format", FORMATS)
class TestEveryFormat:
    def test_insert_appends_and_resolves_columns_by_position(
        self, lake, frame, table_format
    ):
        create(lake, table_format)
        assert_rows(lake.read("raw.t"))
        for _ in range(2):
            lake.table("raw.t").insert(
                frame("years bigint, id bigint", (7, 30), (None, None))
            )
        assert lake.read("raw.t").dtypes == [("id", "string"), ("years", "int")]
        assert_rows(lake.sql("SELECT * FROM ${raw}.t"), *[("7", 30), (None, None)] * 2)

    def test_insert_writes_nothing_on_schema_mismatch_or_overflow(
        self, lake, frame, table_format
    ):
        table = create(lake, table_format)
        for invalid_df in (
            frame("id string", ("a",)),
            frame("id string, years string", ("a", "3")),
        ):
            with pytest.raises(SchemaMismatchError):
                table.insert(invalid_df)
        with pytest.raises(PySparkException, match="overflows"):
            table.insert(frame("id string, years bigint", ("a", 1), ("b", 2**40)))
        assert_rows(lake.read("raw.t"))

    def test_describe(self, lake, frame, table_format):
        create(lake, table_format, comment="It's a table").insert(
            frame(SCHEMA, ("a", 1))
        )
        assert_rows(
            lake.describe("raw.t").drop("location"),
            ("t", 1, "id", "string", table_format, "It's a table", 1),
            ("t", 2, "years", "int", table_format, "It's a table", 1),
        )
        assert lake.tables("raw") == ["t"]

    def test_drop_table_deletes_data_and_drop_database_does_not_cascade(
        self, spark, lake, frame, table_format
    ):
        create(lake, table_format).insert(frame(SCHEMA, ("a", 1)))
        location = lake.describe("raw.t").first().location
        with pytest.raises(CatalogError):
            lake.drop_database("raw")
        assert filesystem.exists(spark, location)
        lake.drop_table("raw.t")
        assert not filesystem.exists(spark, location)
        lake.drop_table("raw.t")
        lake.drop_database("raw")
        assert lake.databases() == ["com", "cur"]

    def test_rejects_duplicate_table_name(self, lake, table_format):
        create(lake, table_format)
        for other_format in FORMATS:
            with pytest.raises(CatalogError):
                create(lake, other_format)


def test_create_table_ignores_and_preserves_orphaned_files(spark, lake, tmp_path):
    new_lake = Lakehouse(spark, str(tmp_path), f"other_{lake.prefix}")
    orphaned_file = tmp_path / f"{new_lake.prefix}raw.db" / "t" / "part"
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.touch()
    new_lake.create_layers()
    assert_rows(create(new_lake, "parquet").read())
    assert orphaned_file.exists()


def test_unknown_table_raises_catalog_error(lake):
    for method in (lake.describe, lake.read, lake.table):
        with pytest.raises(CatalogError):
            method("raw.nothing")


def test_delimited_table_tolerates_malformed_lines_and_discovers_new_files(
    lake, tmp_path
):
    (tmp_path / "first").write_text('1|a|b|c\n2|\\N|\n3|"q"|z\n')
    schema = "k int, v string, w string"
    lake.create_delimited_table("raw.t", schema, location=str(tmp_path), delimiter="|")
    initial_rows = [(1, "a", "b"), (2, None, ""), (3, '"q"', "z")]
    assert_rows(lake.read("raw.t"), *initial_rows)
    (tmp_path / "second").write_text(" +4\t|l1\n4.5|z\n\n")
    assert_rows(
        lake.read("raw.t"),
        *initial_rows,
        (4, "l1", None),
        (None, "z", None),
        (None,) * 3,
    )
    lake.drop_table("raw.t")
    assert (tmp_path / "first").exists()


def test_delimited_table_rejects_or_quarantines_unserializable_rows(lake, frame):
    table = create(lake, "delimited")
    valid_rows = [("", 1), (None, None), (' "é\\ ', -2), (r"\n", 3)]
    invalid_rows = [
        ("a,\n", 4, "line_break"),
        ("a,b", 5, "delimiter"),
        (r"\N", 6, "null_marker"),
    ]
    df = frame(SCHEMA, *valid_rows, *(row[:2] for row in invalid_rows))
    with pytest.raises(PySparkException, match="cannot be stored"):
        table.insert(df)
    quarantine = lake.create_parquet_table("raw.rejected", table.quarantine_schema)
    table.insert(df, quarantine)
    assert_rows(table.read(), *valid_rows)
    assert_rows(quarantine.read(), *invalid_rows)


def test_sql_view_reflects_versioned_table_changes(lake, frame):
    table = create(lake, "versioned")
    table.insert(frame(SCHEMA, ("a", 1), ("b", 2)))
    table.append(
        frame("id string, `new col` array<int>", ("c", [3])), allow_new_columns=True
    )
    table.delete("id = 'a'")
    assert_rows(lake.read("raw.t"), ("b", 2, None), ("c", None, [3]))
    for _ in range(3):
        table.append(frame("id string", ("d",)))
    assert_rows(
        lake.read("raw.t"), ("b", 2, None), ("c", None, [3]), *[("d", None, None)] * 3
    )
    table.restore(1)
    assert_rows(lake.read("raw.t"), ("a", 1), ("b", 2))


def test_opening_versioned_table_refreshes_stale_view(spark, lake, frame):
    VersionedTable(spark, create(lake, "versioned").location).insert(
        frame(SCHEMA, ("a", 1))
    )
    lake.table("raw.t")
    assert_rows(lake.read("raw.t"), ("a", 1))


def test_overwriting_versioned_table_preserves_history(lake, frame):
    create(lake, "versioned").insert(frame(SCHEMA, ("a", 1)))
    assert_rows(
        lake.save("raw.t", lake.read("raw.t").selectExpr("years + 1 AS next")), (2,)
    )
    assert_rows(lake.table("raw.t").read(1), ("a", 1))


def test_recover_restores_table_after_save_fails_between_renames(
    spark, lake, monkeypatch
):
    lake.save("com.t", spark.range(2))
    original_rename = Lakehouse._rename
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            Lakehouse, "_rename", lambda *args: (original_rename(*args), 1 / 0)
        )
        lake.save("com.t", spark.range(9))
    lake.recover("com.t")
    assert_rows(lake.read("com.t"), (0,), (1,))
