"""Sessionization: group activity into sessions with no inactivity longer than a given gap.

Time is divided into buckets as wide as the gap. Spans that start in the same bucket belong to the
same session, so each bucket is pre-aggregated to one row before sorting. The window size per key
is therefore bounded by the time range, regardless of how many rows the key has.

The input is *spans*: rows with ``started_at`` and ``last_at``, which are equal for a single event.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.times import millis, to_epoch_ms


def merge_session_spans(
    spans: DataFrame, keys: Sequence[str], gap_ms: int, sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one span per session, summing ``sum_cols``.

    The result can be merged again with newer spans.
    """
    buckets = _sessionize_buckets(
        _with_time_bucket(spans, gap_ms), keys, gap_ms, sum_cols
    )
    return buckets.groupBy(*keys, F.col("session").alias("started_at")).agg(
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap_ms: int) -> DataFrame:
    """Add a ``session`` column with the start time of each span's session."""
    bucketed = _with_time_bucket(spans, gap_ms).withColumn("_group", F.struct(*keys))
    buckets = _sessionize_buckets(bucketed, ["_group"], gap_ms, ()).select(
        "_group", "_cell", "session"
    )
    return bucketed.join(buckets, ["_group", "_cell"]).drop("_group", "_cell")


def _with_time_bucket(spans: DataFrame, gap_ms: int) -> DataFrame:
    return spans.withColumn("_cell", F.floor(to_epoch_ms(F.col("started_at")) / gap_ms))


def _sessionize_buckets(
    bucketed: DataFrame, keys: Sequence[str], gap_ms: int, sum_cols: Sequence[str]
) -> DataFrame:
    buckets = bucketed.groupBy(*keys, "_cell").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
        *(F.sum(name).alias(name) for name in sum_cols),
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    active_until = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.col("started_at") <= active_until + millis(gap_ms)
    starts = buckets.withColumn(
        "session", F.when(within_gap, None).otherwise(F.col("started_at"))
    )
    return starts.withColumn("session", F.max("session").over(window))
