"""As-of joins and interval aggregations, using a sweep over one timeline instead of a range join.

Events and lookups are unioned and sorted per key, and each lookup reads a running aggregate. Cost
scales with the sum of the input sizes rather than their product, even when lookups overlap. Times
are integers, such as epoch milliseconds. Null keys and null times never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.functions.times import HOUR_MS, from_epoch_ms
from tarnhouse.operators.windows import BlockedWindow, Running, get_block_id

# Tie-break order for equal timestamps: period start, then events, then period end.
_OPENS, _EVENT, _CLOSES = -1, 0, 1


def with_next_event(
    lookups: DataFrame, events: DataFrame, keys: Sequence[str], since: str, at: str
) -> DataFrame:
    """Add column ``at`` to ``lookups`` with the earliest event time at or after ``since``."""
    event_times = (
        events.select(*keys, at).dropna().distinct().withColumn("_time", F.col(at))
    )
    timed_lookups = lookups.withColumn("_time", F.coalesce(since, F.lit(0)))
    desc_window = BlockedWindow(
        keys, [F.desc("_time"), F.desc_nulls_last(at)], -get_block_id("_time")
    )
    timeline = timed_lookups.unionByName(event_times, allowMissingColumns=True)
    return (
        desc_window.accumulate(timeline, {"_next": Running.min(at)})
        .filter(F.col(at).isNull())
        .select(
            *lookups.columns, F.when(F.col(since).isNotNull(), F.col("_next")).alias(at)
        )
    )


def with_period_event_stats(
    periods: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    bounds: tuple[str, str],
    at: str,
    value_col: str,
) -> DataFrame:
    """Aggregate the ``events`` within each period's inclusive ``bounds``.

    Adds ``event_count`` and ``last_event``, the ``value_col`` of the latest event, with ties broken
    by the greatest ``value_col``. ``periods`` must not contain duplicate rows.
    """
    start, end = map(F.col, bounds)
    event_stats = (
        events.dropna(subset=[*keys, at])
        .groupBy(*keys, F.col(at).alias("_time"))
        .agg(
            F.count("*").alias("_count"), F.max(F.struct(at, value_col)).alias("_last")
        )
        .withColumn("_side", F.lit(_EVENT))
    )
    endpoints = [
        F.struct(F.coalesce(time, F.lit(0)).alias("_time"), F.lit(side).alias("_side"))
        for time, side in ((start, _OPENS), (end, _CLOSES))
    ]
    timeline = periods.select("*", F.inline(F.array(*endpoints))).unionByName(
        event_stats, allowMissingColumns=True
    )
    cumulative = BlockedWindow(
        keys, ["_time", "_side"], get_block_id("_time")
    ).accumulate(
        timeline, {"_seen": Running.sum("_count"), "_latest": Running.max("_last")}
    )
    event_count = sum_or_zero(F.when(start <= end, F.col("_side") * F.col("_seen")))
    return (
        cumulative.filter(F.col("_side") != _EVENT)
        .groupBy(*periods.columns)
        .agg(
            event_count.alias("event_count"),
            F.when(event_count > 0, F.max("_latest")[value_col]).alias("last_event"),
        )
    )


def hourly_concurrency(periods: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return ``peak`` concurrency and ``total_ms`` of activity for each hour a period overlaps.

    Periods are in epoch milliseconds and are end-exclusive, so adjacent periods do not overlap.

    Each period becomes a +1 delta at its start and a -1 delta at its end. Deltas are summed per
    millisecond and accumulated per hour, so a window partition has at most one row per millisecond
    of that hour. The global window then needs only one row per hour to compute the concurrency at
    the start of each hour.
    """
    hour_window = Window.partitionBy("hour").orderBy("time")
    hourly_deltas = (
        periods.filter(F.col(start_col) < F.col(end_col))
        .selectExpr(f"stack(2, {start_col}, 1, {end_col}, -1) AS (time, step)")
        .groupBy("time")
        .agg(F.sum("step").alias("step"))
        .withColumn("hour", F.expr(f"time - pmod(time, {HOUR_MS})"))
        .withColumn("rise", F.sum("step").over(hour_window))
        .groupBy("hour")
        .agg(
            F.sum("step").alias("net_rise"),
            # Concurrency carried over from the previous hour only counts if it lasts into this one.
            F.expr("greatest(max(rise), IF(min(time) > hour, 0, NULL)) AS top_rise"),
            F.expr(f"sum(step * (hour + {HOUR_MS} - time)) AS gained_ms"),
        )
    )
    global_window = Window.orderBy("hour")
    cumulative = hourly_deltas.withColumns(
        {
            "closing": F.sum("net_rise").over(global_window),
            "next_hour": F.lead("hour").over(global_window),
        }
    ).withColumn("opening", F.col("closing") - F.col("net_rise"))

    # Forward-fill hours that have no deltas with the previous hour's closing concurrency.
    fill_end = f"IF(closing > 0, next_hour - {HOUR_MS}, hour)"
    return (
        cumulative.withColumn(
            "covered", F.expr(f"explode(sequence(hour, {fill_end}, {HOUR_MS}))")
        )
        .select(
            from_epoch_ms(F.col("covered")).alias("hour_start"),
            F.expr("IF(covered = hour, opening + top_rise, closing) AS peak"),
            F.expr(
                f"IF(covered = hour, opening * {HOUR_MS} + gained_ms, closing * {HOUR_MS})"
            ).alias("total_ms"),
        )
        .filter("total_ms > 0")
    )
