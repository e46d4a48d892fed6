import random
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tarnhouse import errors
from tarnhouse.tables import Delivery, Merge, VersionedTable
from tests.comparison import assert_rows

KEY_VALUE_SCHEMA = "k int, v string"
ROWS = [(1, "a"), (2, "b"), (3, None)]


@pytest.fixture
def table(frame, tmp_path):
    """Create a table with three rows in three files, at a path containing glob characters."""
    return VersionedTable.from_rows(
        frame(KEY_VALUE_SCHEMA, *ROWS), f"{tmp_path}/a table [1]"
    )


def files_by_key(table):
    return dict(table.read().select("k", F.input_file_name()).collect())


def test_history_lists_commits_newest_first_after_reopening(spark, frame, table):
    table.delete("k = 1")
    table.update(F.col("k") == 99, {"v": "'never'"})
    table.merge(frame(KEY_VALUE_SCHEMA, (2, "x"), (4, "y")), Merge(["k"]))
    history = VersionedTable(spark, table.location).history().collect()
    assert [(row.version, row.operation, row.num_rows) for row in history] == [
        (4, "merge", 3),
        (3, "update", 2),
        (2, "delete", 2),
        (1, "insert", 3),
        (0, "create", 0),
    ]
    assert history[2].parameters == {"condition": "k = 1"}
    commit_times = [row.committed_at for row in history]
    assert commit_times == sorted(set(commit_times), reverse=True)
    assert commit_times[2] == table.version(2).committed_at


def test_time_travel_by_version_or_timestamp(table):
    delete_commit = table.delete("k > 1")
    assert_rows(table.read(0))
    assert_rows(table.read(1), *ROWS)
    assert_rows(
        table.read(timestamp=delete_commit.committed_at.replace(tzinfo=UTC)), (1, "a")
    )
    assert_rows(
        table.read(timestamp=delete_commit.committed_at - timedelta(microseconds=1)),
        *ROWS,
    )


def test_unknown_versions_are_rejected(table):
    before_creation = table.version(0).committed_at - timedelta(microseconds=1)
    for operation in (
        lambda: table.read(2),
        lambda: table.read(-1),
        lambda: table.read(timestamp=before_creation),
        lambda: table.restore(7),
    ):
        with pytest.raises(errors.UnknownVersionError):
            operation()


def test_restore_reuses_data_files_and_preserves_history(table):
    before = files_by_key(table)
    table.delete("true")
    restored = table.restore(1)
    assert (restored.version, restored.parameters, restored.num_rows) == (
        3,
        {"version": "1"},
        3,
    )
    assert files_by_key(table) == before
    assert_rows(table.read(2))


@pytest.mark.parametrize("change", ["delete", "delete_keys", "update", "merge"])
def test_dml_rewrites_only_files_with_matching_rows(frame, table, change):
    before = files_by_key(table)
    args_by_operation = {
        "delete": ["k = 2"],
        "delete_keys": [frame("k int", (2,))],
        "update": ["k = 2", {"v": "'x'"}],
        "merge": [frame(KEY_VALUE_SCHEMA, (2, "x")), Merge(["k"])],
    }
    getattr(table, change)(*args_by_operation[change])
    after = files_by_key(table)
    assert (after[1], after[3]) == (before[1], before[3])
    assert after.get(2) != before[2]


def test_delete_matching_most_files_preserves_unmatched_files(table):
    before = files_by_key(table)
    table.delete("k < 3")
    assert files_by_key(table) == {3: before[3]}


def test_key_range_pruning_finds_all_matches(frame, table):
    table.merge(frame(KEY_VALUE_SCHEMA), Merge(["k", "v"]))
    table.merge(frame(KEY_VALUE_SCHEMA, (30, None)), Merge(["v"], match_nulls=True))
    table.merge(frame(KEY_VALUE_SCHEMA, (2, "x"), (4, "y")), Merge(["k"]))
    assert_rows(table.read(), (1, "a"), (2, "x"), (4, "y"), (30, None))
    table.delete_keys(frame("k string", ("30",), ("4",)))
    table.delete_keys(frame("v string", ("a",), (None,)))
    assert_rows(table.read(), (2, "x"))


def test_noop_delete_commits_version_without_new_data_folder(table, tmp_path):
    assert table.delete("k = 99").version == 2
    assert len(list(tmp_path.glob("*/data/*"))) == 1
    assert_rows(table.read(), *ROWS)


def test_folder_stays_referenced_until_all_its_files_are_replaced(table):
    table.delete("k = 1")
    (part,) = table.delete("k = 2").parts
    assert (part.folder, len(part.replaced)) == (table.version(1).parts[0].folder, 2)
    (part,) = table.update("k = 3", {"v": "'c'"}).parts
    assert (part.rows, part.replaced) == (1, [])
    assert len(table.obsolete_folders(keep_from=4)) == 1
    assert_rows(table.read(), (3, "c"))
    assert_rows(table.diff(2, 3, ["k"]), ("delete", 2, "b"))


def test_reopening_finds_latest_version_for_any_history_length(spark, table):
    for expected_version in range(2, 11):
        table.restore(1)
        assert (
            VersionedTable(spark, table.location).latest().version == expected_version
        )


def test_ambiguous_merge_leaves_table_unchanged(frame, table):
    with pytest.raises(errors.AmbiguousMergeError):
        table.merge(frame(KEY_VALUE_SCHEMA, (2, "x"), (2, "x"), (4, "y")), Merge(["k"]))
    assert table.latest().version == 1
    table.merge(frame(KEY_VALUE_SCHEMA, (4, "x"), (4, "y")), Merge(["k"]))
    assert_rows(table.read(), *ROWS, (4, "x"), (4, "y"))


def test_partial_write_failure_leaves_table_unchanged(spark, table):
    failing_df = spark.range(100, numPartitions=4).selectExpr("1 DIV (id - 99)", "'v'")
    with pytest.raises(PySparkException):
        table.insert(failing_df)
    assert table.history().count() == 2
    assert_rows(table.read(), *ROWS)


def test_merge_can_be_retried_after_failure_before_commit(frame, table, monkeypatch):
    source_df = frame(KEY_VALUE_SCHEMA, (1, "x"), (4, "y"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tarnhouse.tables.history.History.add", lambda *_: 1 / 0)
        table.merge(source_df, Merge(["k"]))
    assert_rows(table.read(), *ROWS)
    assert table.merge(source_df, Merge(["k"])).version == 2
    assert_rows(table.read(), (1, "x"), (2, "b"), (3, None), (4, "y"))


def test_concurrent_write_from_stale_version_is_rejected(
    spark, frame, table, monkeypatch
):
    stale_version = table.latest()
    VersionedTable(spark, table.location).delete("k = 1")
    monkeypatch.setattr(table, "latest", lambda: stale_version)
    with pytest.raises(errors.ConcurrentModificationError):
        table.insert(frame(KEY_VALUE_SCHEMA, (4, "y")))


def test_merge_is_idempotent_per_delivery(spark, frame, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path), "k int, n int")
    for delivery in [("a", 0), ("a", 0), ("a", 1), ("b", 0), ("a", 0)]:
        table.merge(
            frame("k int, n int", (1, 1)),
            Merge.adding(["k"], ["n"]),
            Delivery(*delivery),
        )
    assert_rows(table.read(), (1, 3))
    assert table.latest().version == 3


def test_compact_recent_combines_small_parts_without_rewriting_base(
    spark, frame, tmp_path
):
    table = VersionedTable.from_rows(spark.range(100).toDF("k"), str(tmp_path))
    (base_part,) = table.latest().parts
    for key in range(100, 103):
        table.merge(frame("k bigint", (key,)), Merge(["k"]))
    assert len(table.latest().parts) == 4
    retained_part, compacted_part = table.compact_recent(["k"]).parts
    assert (retained_part, compacted_part.rows) == (base_part, 3)
    assert_rows(table.read(), *((key,) for key in range(103)))


def test_schema_evolution_is_opt_in_and_preserves_earlier_schemas(frame, table):
    evolved_df = frame("extra double, K int", (0.5, 4))
    with pytest.raises(errors.SchemaMismatchError):
        table.append(evolved_df)
    with pytest.raises(errors.SchemaMismatchError):
        table.append(
            frame("k string, extra double", ("4", 0.5)), allow_new_columns=True
        )
    assert table.append(evolved_df, allow_new_columns=True).version == 2
    assert_rows(table.read(), *((*row, None) for row in ROWS), (4, None, 0.5))
    assert table.read(1).columns == ["k", "v"]
    assert_rows(table.diff(2, 1, ["k"]), ("delete", 4, None, 0.5))


def test_compaction_sorts_the_same_rows_into_fewer_files(spark, tmp_path):
    table = VersionedTable.create(spark, str(tmp_path), "k bigint")
    for _ in range(3):
        table.insert(
            spark.range(300, numPartitions=4).selectExpr("nullif(id * 7 % 100, 5)")
        )
    compacted = table.compact(files=3, sort_by=["k"])
    assert (compacted.parameters["files_before"], compacted.num_files) == ("12", 3)
    assert_rows(table.read(), *map(tuple, table.read(3).collect()))
    keys_in_file_order = [
        row.k
        for path in sorted(table.read().inputFiles(), key=lambda uri: Path(uri).name)
        for row in spark.read.parquet(path).collect()
    ]
    assert keys_in_file_order == sorted(
        keys_in_file_order, key=lambda k: -1 if k is None else k
    )
    assert table.compact().num_files == 1


def test_compaction_distributes_duplicate_rows_across_files(spark, tmp_path):
    skewed_df = spark.range(9000).selectExpr("IF(id < 6000, -1, id) AS k")
    table = VersionedTable.from_rows(skewed_df, str(tmp_path))
    table.compact(files=6, sort_by=["k"])
    assert (
        table.read().groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        < 2500
    )


def test_only_folders_unreferenced_by_retained_versions_are_obsolete(table):
    table.delete("k = 1")
    assert table.obsolete_folders(keep_from=2) == []
    table.compact()
    (folder,) = table.obsolete_folders(keep_from=3)
    assert folder.endswith(table.version(1).parts[0].folder)


def test_create_and_open_check_table_existence(spark, table, tmp_path):
    with pytest.raises(errors.CatalogError):
        VersionedTable.create(spark, table.location, KEY_VALUE_SCHEMA)
    with pytest.raises(errors.CatalogError):
        VersionedTable(spark, str(tmp_path / "nothing"))
    assert_rows(
        VersionedTable.create(
            spark, table.location, KEY_VALUE_SCHEMA, if_missing=True
        ).read(),
        *ROWS,
    )


def test_random_operations_match_reference_model_at_every_version(spark, frame, table):
    rng = random.Random(4)
    states = [{}, dict(ROWS)]
    for step in range(14):
        current_state, key = states[-1], rng.randrange(8)
        match step % 4:
            case 0:
                upserts = {k: f"merged {step}" for k in rng.sample(range(8), 4)}
                table.merge(frame(KEY_VALUE_SCHEMA, *upserts.items()), Merge(["k"]))
                states.append(current_state | upserts)
            case 1:
                table.delete(f"k = {key}")
                states.append({k: v for k, v in current_state.items() if k != key})
            case 2:
                table.update(f"k > {key}", {"v": "NULL"})
                states.append(
                    {k: None if k > key else v for k, v in current_state.items()}
                )
            case _:
                restore_version = rng.randrange(1, len(states))
                table.restore(restore_version)
                states.append(states[restore_version])
    assert_rows(spark.sql(table.select_sql()), *states[-1].items())
    for version, state in enumerate(states):
        assert_rows(table.read(version), *state.items())
        assert table.version(version).num_rows == len(state)
        diff_df = table.diff(version, 5, ["k"]).drop("change_type")
        assert_rows(diff_df, *(state.items() ^ states[5].items()))
