"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tarnhouse.jobs import events, staff, storage, text
from tarnhouse.jobs.events.definitions import SORTED_TASK_TIMES
from tarnhouse.jobs.storage.definitions import EXACT_WORKING_SET
from tarnhouse.jobs.text.definitions import WORD_COUNTS, WORD_CTES
from tarnhouse.operators.profile import profile_columns
from tarnhouse.operators.sketches import frequent_items
from tests.comparison import assert_rows, fetch_sql_rows


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def collect_by_first_column(df):
    return {key: values for key, *values in df.collect()}


def assert_frequent_items(rows, exact_counts):
    total = sum(exact_counts.values())
    assert {row[0] for row in rows} >= {
        k for k, n in exact_counts.items() if n >= total / 1000
    }
    for item, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[item] >= total / 2000
        assert abs(estimate - exact_counts[item]) <= total / 2000


def test_approx_frequent_words(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = text.approx_frequent_words(spark, data_dir).collect()
    assert_frequent_items(rows, dict(fetch_sql_rows(data_dir, WORD_COUNTS)))


def test_frequent_items_finds_items_at_threshold_in_high_cardinality_data(spark):
    items_df = spark.range(600_000, numPartitions=300).selectExpr(
        "IF(id % 1000 < 20, 'common' || id % 1000, 'rare' || id) AS item"
    )
    exact_counts = {f"common{n}": 600 for n in range(20)} | dict.fromkeys(
        range(588_000), 1
    )
    assert_frequent_items(
        frequent_items(items_df, "item", 0.001).collect(), exact_counts
    )


def test_approx_vocabulary_size(spark, data_dir):
    sql = "SELECT book_id, count(*), count(DISTINCT word) FROM words GROUP BY ROLLUP (book_id)"
    exact = fetch_sql_rows(data_dir, f"WITH {WORD_CTES} {sql}")
    estimated = collect_by_first_column(text.approx_vocabulary_size(spark, data_dir))
    assert estimated == {
        book: [n, approx_estimate(distinct)] for book, n, distinct in exact
    }


def test_approx_working_set(spark, data_dir):
    estimated = collect_by_first_column(storage.approx_working_set(spark, data_dir))
    exact = fetch_sql_rows(data_dir, EXACT_WORKING_SET)
    assert estimated == {
        day: [n, approx_estimate(daily), approx_estimate(weekly)]
        for day, n, daily, weekly in exact
    }


def test_approx_task_percentiles(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, SORTED_TASK_TIMES))
    estimated = events.approx_task_percentiles(spark, data_dir).collect()
    assert {row.app_name for row in estimated} == set(exact)
    for app_name, num_tasks, *estimates, max_duration in estimated:
        durations = exact[app_name]
        assert (num_tasks, max_duration) == (len(durations), durations[-1])
        for q, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            lower = math.floor((q - 0.005) * num_tasks)
            upper = math.ceil((q + 0.005) * num_tasks)
            assert estimate in durations[max(lower - 1, 0) : upper]


def test_column_statistics(spark, data_dir):
    profiles = staff.column_statistics(spark, data_dir).collect()
    assert len(profiles) == 5
    for name, *actual in profiles:
        sql = f"""
            SELECT count(*), count(*) - count(c), min(c)::VARCHAR, max(c)::VARCHAR,
                   max(length(c::VARCHAR)), count(DISTINCT c)
            FROM (SELECT {name} AS c FROM employees)
        """
        ((*exact, distinct),) = fetch_sql_rows(data_dir, sql)
        assert actual == [*exact, approx_estimate(distinct)]


def test_profile_handles_empty_columns_arrays_and_dotted_names(frame):
    df = frame(
        "`a.b` int, nothing string, list array<int>", (9, None, [1]), (10, None, None)
    )
    assert_rows(
        profile_columns(df.withColumn("blank", F.lit(""))),
        ("a.b", 2, 0, "9", "10", 2, 2),
        ("nothing", 2, 2, None, None, None, 0),
        ("list", 2, 1, "[1]", "[1]", 3, 1),
        ("blank", 2, 0, "", "", 0, 1),
    )
