"""Approximate aggregations with known error bounds, using fixed-size, mergeable sketches."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8% in 16 KB; low cardinalities are nearly exact.
_REGISTER_BITS = 14

# A frequent-items sketch tracking n items overcounts by at most this factor times total / n.
_OVERCOUNT_FACTOR = 3.5

# Number of per-partition sketches combined in each intermediate merge before the final merge.
_MERGE_WIDTH = 256


def hll_sketch(value: Column | str) -> Column:
    """Aggregate non-null values of any type into a HyperLogLog sketch."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _REGISTER_BITS
    )


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Return the approximate distinct count of a single sketch."""
    return F.hll_sketch_estimate(sketch)


def estimate_merged_distinct_count(sketch: Column | str) -> Column:
    """Aggregate sketches and return the approximate distinct count of their union."""
    return estimate_distinct_count(F.hll_union_agg(sketch))


def frequent_items(df: DataFrame, column: str, support: float) -> DataFrame:
    """Return ``item, approx_count, total`` for values with a frequency of at least ``support``.

    There are no false negatives. Counts are never underestimated, and are overestimated by at most
    ``support / 2`` times the total, so no value with a frequency below ``support / 2`` is returned.
    """
    sketch_size = ceil(2 * _OVERCOUNT_FACTOR / support)
    top_k = ceil(2 / support)
    partial_sketches = (
        df.select(F.col(column).alias("item"))
        .dropna()
        .withColumn("part", F.floor(F.spark_partition_id() / _MERGE_WIDTH))
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {sketch_size}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant, because Spark cannot combine the sketches of an empty partition.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("n").alias("total"),
    )
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
        )
        .filter(F.col("count") / F.col("total") >= support)
        .withColumnRenamed("count", "approx_count")
    )
