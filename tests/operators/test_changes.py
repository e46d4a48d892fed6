import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tarnhouse.errors import SchemaMismatchError
from tarnhouse.operators import changes, conform
from tarnhouse.operators.changes import Merge
from tarnhouse.operators.compare import (
    bag_difference,
    count_differing_rows,
    diff_by_key,
)
from tarnhouse.sources.literals import as_schema
from tests.comparison import assert_rows

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def target(frame):
    return frame(KEY_VALUE_SCHEMA, (1, "a"), (2, "b"), (3, None))


def test_delete_keeps_rows_where_condition_is_null(target):
    assert_rows(changes.delete_where(target, "v = 'a'"), (2, "b"), (3, None))


def test_delete_keys_ignores_null_keys(frame, target):
    keys = frame("v string", ("a",), ("a",), (None,))
    assert_rows(changes.delete_keys(target, keys), (2, "b"), (3, None))


def test_update_assignments_use_original_values(target):
    updated = changes.update_where(target, "k = 1", {"k": "k + 10", "V": "k"})
    assert_rows(updated, (11, "1"), (2, "b"), (3, None))


@pytest.mark.parametrize("assignments", [{"missing": "1"}, {"k": "'3'"}, {"k": "true"}])
def test_update_rejects_assignments_incompatible_with_schema(target, assignments):
    with pytest.raises(SchemaMismatchError):
        changes.update_where(target, "false", assignments)


def test_upsert(frame, target):
    merged = changes.merge(
        target, frame(KEY_VALUE_SCHEMA, (2, "x"), (4, "y")), Merge(["k"])
    )
    assert_rows(merged, (1, "a"), (2, "x"), (3, None), (4, "y"))


def test_merge_with_conditions(frame, target):
    source = frame(
        KEY_VALUE_SCHEMA, (1, "drop"), (2, "x"), (3, "x"), (4, "drop"), (5, "y")
    )
    merge_spec = Merge(
        ["k"],
        update={"v": "target.v || source.v"},
        update_when="target.v != source.v",
        delete_when="source.v = 'drop'",
        insert_when="source.v != 'drop'",
    )
    assert_rows(
        changes.merge(target, source, merge_spec), (2, "bx"), (3, None), (5, "y")
    )


def test_delete_only_merge(frame, target):
    merge_spec = Merge(["k"], update_when=None, delete_when="true", insert_when=None)
    assert_rows(
        changes.merge(target, frame("k int", (1,), (9,)), merge_spec),
        (2, "b"),
        (3, None),
    )


def test_merge_matches_null_keys_only_when_enabled(frame):
    target_df = frame(KEY_VALUE_SCHEMA, (None, "old"))
    source_df = frame(KEY_VALUE_SCHEMA, (None, "new"))
    assert_rows(
        changes.merge(target_df, source_df, Merge(["k"])), (None, "old"), (None, "new")
    )
    assert_rows(
        changes.merge(target_df, source_df, Merge(["k"], match_nulls=True)),
        (None, "new"),
    )


def test_duplicate_source_keys_conflict_only_when_matched(frame, target):
    source = frame(KEY_VALUE_SCHEMA, (1, "x"), (2, "x"), (2, "x"), (9, "x"), (9, "y"))
    assert_rows(changes.find_merge_conflicts(target, source, Merge(["k"])), (2, 2))


tables = st.dictionaries(
    st.integers(0, 9), st.sampled_from([None, "", "a", "A"]), min_size=3
)


@given(tables, tables)
def test_upsert_is_idempotent(frame, old, new):
    source = frame(KEY_VALUE_SCHEMA, *new.items())
    merged = changes.merge(frame(KEY_VALUE_SCHEMA, *old.items()), source, Merge(["k"]))
    assert_rows(changes.merge(merged, source, Merge(["k"])), *(old | new).items())


@given(tables, tables)
def test_diff_by_key_reports_removed_and_added_rows(frame, old, new):
    diff_rows = diff_by_key(
        frame(KEY_VALUE_SCHEMA, *old.items()),
        frame(KEY_VALUE_SCHEMA, *new.items()),
        ["k"],
    ).collect()
    removed = {
        (k, v)
        for change_type, k, v in diff_rows
        if change_type in ("delete", "update_before")
    }
    added = {
        (k, v)
        for change_type, k, v in diff_rows
        if change_type in ("insert", "update_after")
    }
    assert (removed, added) == (old.items() - new.items(), new.items() - old.items())


def test_diff_by_key_rejects_duplicate_keys(frame, target):
    with pytest.raises(SparkRuntimeException, match="not unique"):
        diff_by_key(
            target, frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "b")), ["k"]
        ).collect()


def test_bag_difference_compares_row_multiplicity(frame, target):
    other = frame(KEY_VALUE_SCHEMA, (1, "a"), (1, "a"), (1, "a"), (3, None))
    assert_rows(bag_difference(target, other), (1, "a", 1, 3), (2, "b", 1, 0))
    assert count_differing_rows(target, other) == 3


@pytest.mark.parametrize(
    ("given_type", "declared", "allowed"),
    [
        ("int", "string", True),
        ("bigint", "int", True),
        ("date", "timestamp_ntz", True),
        ("array<int>", "array<double>", True),
        ("struct<a int>", "struct<b string>", True),
        ("string", "int", False),
        ("boolean", "int", False),
        ("array<int>", "string", False),
        ("map<int, string>", "map<int, int>", False),
    ],
)
def test_store_assignment(given_type, declared, allowed):
    source_field, target_field = as_schema(f"a {given_type}, b {declared}")
    assert (
        conform.is_assignable(source_field.dataType, target_field.dataType) is allowed
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(frame, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    with pytest.raises(SparkRuntimeException, match="overflows column n"):
        conform.conform_by_position(
            frame("n bigint", (2**40,)), as_schema("n int")
        ).collect()
