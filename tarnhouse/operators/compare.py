"""Null-safe comparison of two DataFrames with the same columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import quote_name


def bag_difference(
    left: DataFrame,
    right: DataFrame,
    count_cols: tuple[str, str] = ("left_rows", "right_rows"),
) -> DataFrame:
    """Return each distinct row whose count differs between the two sides, with both counts.

    Uses a single aggregation, so heavily duplicated rows are pre-aggregated before the shuffle.
    """
    combined_df = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return (
        combined_df.groupBy(*map(quote_name, left.columns))
        .agg(
            F.count_if("_left").alias(count_cols[0]),
            F.count_if(~F.col("_left")).alias(count_cols[1]),
        )
        .filter(F.col(count_cols[0]) != F.col(count_cols[1]))
    )


def count_differing_rows(left: DataFrame, right: DataFrame) -> int:
    """Count the rows in the symmetric difference of the two sides, including duplicates."""
    count_diff = F.abs(F.col("left_rows") - F.col("right_rows"))
    return bag_difference(left, right).agg(F.sum(count_diff)).first()[0] or 0


def diff_by_key(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the change records from ``before`` to ``after``, labelled with ``change_type``.

    A new key produces ``insert``, a removed key ``delete``, and a key with changed values both
    ``update_before`` and ``update_after``. Fails if either side has duplicate keys.
    """
    row = F.struct(*map(quote_name, after.columns))
    combined_df = before.select(*keys, row.alias("_old")).unionByName(
        after.select(*keys, row.alias("_new")), allowMissingColumns=True
    )
    paired_df = combined_df.groupBy(*keys).agg(
        F.first("_old", ignorenulls=True).alias("_old"),
        F.first("_new", ignorenulls=True).alias("_new"),
        F.greatest(F.count("_old"), F.count("_new")).alias("_rows"),
    )
    old, new = F.col("_old"), F.col("_new")
    error_message = F.concat(
        F.lit("the key is not unique: "), F.to_json(F.struct(*keys))
    )
    is_changed = F.when(F.col("_rows") == 1, ~old.eqNullSafe(new)).otherwise(
        F.raise_error(error_message)
    )
    rows_by_change_type = F.create_map(
        F.when(new.isNull(), "delete").otherwise("update_before"),
        old,
        F.when(old.isNull(), "insert").otherwise("update_after"),
        new,
    )
    return (
        paired_df.filter(is_changed)
        .select(F.explode(rows_by_change_type).alias("change_type", "_row"))
        .filter(F.col("_row").isNotNull())
        .select("change_type", "_row.*")
    )
