"""Check operators that split groups into blocks against simple per-group implementations."""

import math
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarnhouse.operators import quantiles
from tarnhouse.operators.sessions import merge_session_spans, with_session
from tarnhouse.operators.timelines import with_period_event_stats, with_next_event
from tarnhouse.operators.windows import (
    BlockedWindow,
    Running,
    get_block_id,
    split_into_even_blocks,
)
from tests.comparison import assert_rows

keys = st.sampled_from(["a", "b", None])
positions = st.builds(
    lambda block, offset: block * 2**16 + offset, st.integers(-2, 3), st.integers(-2, 2)
)
nullable_positions = st.none() | positions
ordered_rows = st.lists(
    st.tuples(keys, positions, nullable_positions),
    min_size=25,
    unique_by=lambda row: row[:2],
)
ORDERED_SCHEMA = "key string, position bigint, value bigint"


@given(ordered_rows)
def test_running_aggregates_match_native_window(frame, rows):
    df = frame(ORDERED_SCHEMA, *rows)
    native_window = Window.partitionBy("key").orderBy("position")
    running_aggs = {
        "s": Running.sum("value"),
        "lo": Running.min("value"),
        "hi": Running.max("value"),
    }
    window = BlockedWindow(["key"], ["position"], get_block_id("position"))
    expected = df.select(
        "*",
        *(
            aggregate("value").over(native_window)
            for aggregate in (F.sum, F.min, F.max)
        ),
        F.sum("value").over(Window.partitionBy("key")),
    )
    assert_rows(
        window.accumulate(df, running_aggs, {"total": "s"}),
        *map(tuple, expected.collect()),
    )


@given(ordered_rows)
def test_previous_and_following_match_lag_and_lead(frame, rows):
    df = frame(ORDERED_SCHEMA, *rows)
    native_window = Window.partitionBy("key").orderBy("position")
    window = BlockedWindow(["key"], ["position"], get_block_id("position"))
    result = window.following(window.previous(df, "value", "before"), "value", "after")
    expected = df.select(
        "*", F.lag("value").over(native_window), F.lead("value").over(native_window)
    )
    assert_rows(result, *map(tuple, expected.collect()))


def test_even_blocks_split_group_with_ties_on_first_sort_key(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).withColumn("count", F.lit(1))
    blocked_df, window = split_into_even_blocks(df, [], [F.desc("count"), "id"])
    assert blocked_df.groupBy("range_no").count().agg(F.max("count")).first()[0] < 2000
    ranked_df = window.accumulate(blocked_df, {"rank": Running.sum("count")})
    assert ranked_df.filter("rank = id + 1").count() == 8000


@pytest.mark.parametrize("in_blocks", [True, False])
@given(rows=st.lists(st.tuples(keys, nullable_positions), min_size=10))
def test_quantiles_are_exact(frame, in_blocks, rows):
    histogram_df = quantiles.histogram(
        frame("key string, x bigint", *rows), ["key"], "x"
    )
    result = quantiles.summarize(
        quantiles.rank_values(histogram_df, ["key"], in_blocks),
        ["key"],
        rows=quantiles.row_count(),
        median=quantiles.median(),
        **{
            f"p{percent}": quantiles.percentile(percent) for percent in (0, 25, 95, 100)
        },
    )
    expected = []
    for key in {key for key, _ in rows}:
        group = [x for k, x in rows if k == key]
        non_null = sorted(x for x in group if x is not None)
        ranks = [
            max(math.ceil(percent * len(non_null) / 100), 1)
            for percent in (0, 25, 95, 100)
        ]
        values = (
            [float(statistics.median(non_null)), *(non_null[n - 1] for n in ranks)]
            if non_null
            else []
        )
        expected.append((key, len(group), *(values or [None] * 5)))
    assert_rows(result, *expected)


@given(st.lists(st.tuples(keys, st.integers(-40, 40)), min_size=20))
def test_sessionization_is_independent_of_batching(frame, events):
    def to_datetime(second):
        return datetime(1970, 1, 1) + timedelta(seconds=second)

    def make_spans(batch):
        schema = "key string, started_at timestamp_ntz, last_at timestamp_ntz, n bigint"
        return frame(
            schema,
            *(
                (key, to_datetime(second), to_datetime(second), 1)
                for key, second in batch
            ),
        )

    expected = []
    for key, group in groupby(
        sorted(events, key=lambda e: (str(e[0]), e[1])), lambda e: e[0]
    ):
        sessions = []
        for _, second in group:
            if not sessions or second - sessions[-1][-1] > 4:
                sessions.append([])
            sessions[-1].append(second)
        expected += [
            (key, to_datetime(s[0]), to_datetime(s[-1]), len(s)) for s in sessions
        ]

    partial_df = merge_session_spans(make_spans(events[::2]), ["key"], 4000, ["n"])
    assert_rows(
        merge_session_spans(
            partial_df.union(make_spans(events[1::2])), ["key"], 4000, ["n"]
        ),
        *expected,
    )
    sessionized_df = with_session(make_spans(events), ["key"], 4000)
    assert_rows(
        sessionized_df.groupBy("key", "session").agg(F.max("last_at"), F.sum("n")),
        *expected,
    )


timestamped_rows = st.lists(st.tuples(keys, nullable_positions), min_size=15)


@given(timestamped_rows, timestamped_rows)
def test_next_event_is_earliest_at_or_after_lookup_time(frame, lookups, events):
    def find_next_time(key, since):
        candidates = (
            t
            for k, t in events
            if None not in (k, t, since) and k == key and t >= since
        )
        return min(candidates, default=None)

    lookups_df = frame("key string, since bigint", *lookups)
    result = with_next_event(
        lookups_df, frame("key string, at bigint", *events), ["key"], "since", "at"
    )
    assert_rows(
        result, *((key, since, find_next_time(key, since)) for key, since in lookups)
    )


@given(
    st.sets(st.tuples(keys, nullable_positions, nullable_positions), min_size=15),
    timestamped_rows,
)
def test_period_stats_return_event_count_and_latest_value(frame, periods, event_times):
    events = [(key, time, number) for number, (key, time) in enumerate(event_times)]

    def summarize_period(key, start, end):
        non_null = (event for event in events if None not in (*event, start, end))
        matches = [
            (time, number)
            for k, time, number in non_null
            if k == key and start <= time <= end
        ]
        return key, start, end, len(matches), max(matches)[1] if matches else None

    result = with_period_event_stats(
        frame("key string, start bigint, end bigint", *periods),
        frame("key string, at bigint, number int", *events),
        ["key"],
        ("start", "end"),
        "at",
        "number",
    )
    assert_rows(result, *(summarize_period(*period) for period in periods))
