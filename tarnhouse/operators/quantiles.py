"""Exact integer quantiles without shuffling all of a group's rows to one partition.

Rows are counted by value before the shuffle, reducing each group to its distinct values. These are
then ranked, and the aggregates at the end of this module compute statistics from the ranks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import sum_or_zero
from tarnhouse.operators.windows import BLOCK_BITS, BlockedWindow, Running, get_block_id


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the occurrences of each value per group, returning ``keys, value, frequency``."""
    return df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def rank_values(
    histogram_df: DataFrame,
    keys: Sequence[str],
    in_blocks: bool = True,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Add cumulative (``reached``) and total (``known``) non-null counts to a ``histogram``.

    ``in_blocks`` can be disabled for values with a narrow range, such as ages. For sparse values,
    increase ``block_bits`` to avoid creating a separate block and summary for each value.
    """
    non_null_count = F.when(F.col("value").isNotNull(), F.col("frequency"))
    if in_blocks:
        window = BlockedWindow(
            keys, ["value"], F.coalesce(get_block_id("value", block_bits), F.lit(0))
        )
        return window.accumulate(
            histogram_df, {"reached": Running.sum(non_null_count)}, {"known": "reached"}
        )
    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram_df.withColumns(
        {
            "reached": F.sum(non_null_count).over(cumulative_window),
            "known": F.sum(non_null_count).over(full_window),
        }
    )


def summarize(
    ranked_df: DataFrame, keys: Sequence[str], **statistics: Column
) -> DataFrame:
    """Aggregate the output of ``rank_values`` into one row of named ``statistics`` per group."""
    return ranked_df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in statistics.items())
    )


def row_count(condition: Column | None = None) -> Column:
    """Count rows, including null values, optionally filtered by ``condition``."""
    frequency = F.col("frequency")
    return sum_or_zero(frequency if condition is None else F.when(condition, frequency))


def value_count() -> Column:
    """Count the non-null values."""
    return row_count(F.col("value").isNotNull())


def total() -> Column:
    """Return the sum of the values."""
    return F.sum(F.col("value") * F.col("frequency"))


def mean() -> Column:
    """Return the mean of the non-null values."""
    return F.try_divide(total(), value_count())


def percentile(percent: int) -> Column:
    """Return the smallest value with at least ``percent``% of the values at or below it."""
    return _min_value_where(F.col("reached") * 100 >= F.col("known") * percent)


def median() -> Column:
    """Return the middle value, or the mean of the two middle values."""
    upper = _min_value_where(F.col("reached") * 2 > F.col("known"))
    return (percentile(50).cast("double") + upper) / 2


def _min_value_where(condition: Column) -> Column:
    return F.min(F.when(condition, F.col("value")))
