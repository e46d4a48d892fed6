"""Helpers for joins with skewed keys, or with one side much larger than the other."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegralType, StringType

from tarnhouse.functions.expressions import quote_name

RANGES_PER_KEY = 16

# Types for which Spark can skip Parquet row groups. TIMESTAMP_NTZ is not supported, so tables that
# are filtered by time also store it as a date or a number.
_RANGE_FILTER_TYPES = (IntegralType, DecimalType, StringType, DateType)


def as_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Prepare a DataFrame with one or a few rows per key for a join with potentially skewed data.

    Adaptive query execution broadcasts this side if it is small at runtime, and otherwise splits
    skewed partitions across tasks. However, skew join optimisation requires both sides to come
    directly from a shuffle, and an aggregate on the join key reuses its existing partitioning.
    Passing the rows through a generator hides that partitioning from the planner, and costs
    nothing if they end up being broadcast.
    """
    return aggregated_df.selectExpr("inline(array(struct(*)))")


def key_ranges(df: DataFrame, key: str) -> list[tuple[Column, Column]]:
    """Return literal ranges covering all non-null values of ``key``, for predicate pushdown.

    Keys tend to increase over time, so a batch holds recent keys plus a few old ones, and a single
    range would span all the history in between. The lowest values therefore each get their own
    range, and the last range covers the rest.
    """
    data_type = df.schema[key].dataType
    values_df = df.select(F.col(quote_name(key)).alias("value")).dropna()
    bounds = F.array("value", values_df.agg(F.max("value")).scalar())
    # Encode values as string bytes so all supported types round-trip through Python unchanged.
    encoded_bounds = bounds.cast("array<string>").cast("array<binary>")
    lowest_rows = (
        values_df.distinct()
        .orderBy("value")
        .limit(RANGES_PER_KEY)
        .select(encoded_bounds)
        .collect()
    )

    def to_literal(encoded: bytes) -> Column:
        return F.expr(f"CAST(string(X'{encoded.hex()}') AS {data_type.simpleString()})")

    return [
        (to_literal(value), to_literal(value if rank < len(lowest_rows) else max_value))
        for rank, ((value, max_value),) in enumerate(lowest_rows, start=1)
    ]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, in a form that supports predicate pushdown."""
    return reduce(or_, conditions, F.lit(False))


def filter_by_key_ranges(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows where any of ``keys`` falls outside the ``key_ranges`` of ``other``.

    Null keys are kept. The filters are pushed down to the scan, so if ``df`` is sorted by a key or
    was appended in key order, row groups that cannot match ``other`` are skipped.
    """
    key_types = {
        field.name: field.dataType for field in other.schema if field.name in keys
    }
    for field in df.schema:
        if key_types.get(field.name) == field.dataType and isinstance(
            field.dataType, _RANGE_FILTER_TYPES
        ):
            key, ranges = F.col(quote_name(field.name)), key_ranges(other, field.name)
            df = df.filter(
                key.isNull() | any_of(key.between(*bounds) for bounds in ranges)
            )
    return df
