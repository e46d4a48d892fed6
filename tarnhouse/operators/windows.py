"""Window functions for groups that are too large for one task.

A standard window sends an entire group to a single task. Here each group is split into contiguous
blocks in sort order. Rows are windowed only within their block, and a second, much smaller window
combines one partial aggregate per block across the group. Results match the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.workspace import materialize

BLOCK_BITS = 16


def get_block_id(position: Column | str, bits: int = BLOCK_BITS) -> Column:
    """Map integers, such as line numbers or milliseconds, to blocks of ``2 ** bits`` values."""
    return F.shiftright(position, bits)


@dataclass(frozen=True)
class Running:
    """A running aggregate up to the current row that can be computed from partial aggregates."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def sum(cls, value: Column | str) -> "Running":
        """Create a running sum, which is null until the first non-null value."""
        return cls(value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x))

    @classmethod
    def max(cls, value: Column | str) -> "Running":
        """Create a running maximum."""
        return cls(value, F.max, F.greatest)

    @classmethod
    def min(cls, value: Column | str) -> "Running":
        """Create a running minimum."""
        return cls(value, F.min, F.least)


@dataclass(frozen=True)
class BlockedWindow:
    """A window partitioned by ``keys`` (null-safe) and sorted by ``order``.

    ``block`` must be non-null and non-decreasing when rows are sorted by ``order``.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column

    def accumulate(
        self,
        df: DataFrame,
        aggs: dict[str, Running],
        totals: dict[str, str] | None = None,
    ) -> DataFrame:
        """Add one running aggregate column per entry in ``aggs``.

        ``totals`` maps additional output columns to names in ``aggs``. Each holds the final value
        of that running aggregate for the group.
        """
        totals = totals or {}
        # A struct of keys and block is a null-safe join key, and the join and window share a shuffle.
        blocked_df = df.withColumn(
            "_place", F.struct(*self.keys, self.block.alias("_block"))
        )
        group_window = Window.partitionBy(*(F.col("_place")[key] for key in self.keys))
        prior_blocks = group_window.orderBy("_place._block").rowsBetween(
            Window.unboundedPreceding, -1
        )
        partial_aggs = [
            agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()
        ]
        prefix_df = (
            blocked_df.groupBy("_place")
            # The count stops a distinct in ``df`` from being optimised away on this side of the join
            # only. Both sides then reuse its shuffle, so the input is scanned and parsed once.
            .agg(F.count("*").alias("_rows"), *partial_aggs)
            .filter("_rows > 0")
            .select(
                "_place",
                F.struct(
                    *(
                        agg.aggregate(n).over(prior_blocks).alias(n)
                        for n, agg in aggs.items()
                    )
                ).alias("_before"),
                *(
                    aggs[src].aggregate(src).over(group_window).alias(n)
                    for n, src in totals.items()
                ),
            )
        )
        running_window = (
            Window.partitionBy("_place")
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        running_cols = {
            name: agg.combine(
                F.col("_before")[name], agg.aggregate(agg.value).over(running_window)
            )
            for name, agg in aggs.items()
        }
        return (
            blocked_df.join(prefix_df, "_place")
            .withColumns(running_cols)
            .select(*df.columns, *aggs, *totals)
        )

    def previous(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the previous row's ``value``, or null in a group's first row."""
        return self._neighbour(df, value, output_col, F.lag)

    def following(
        self, df: DataFrame, value: Column | str, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the next row's ``value``, or null in a group's last row."""
        return self._neighbour(df, value, output_col, F.lead)

    def _neighbour(
        self,
        df: DataFrame,
        value: Column | str,
        output_col: str,
        offset_fn: Callable[..., Column],
    ) -> DataFrame:
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(*self.order)
        is_interior = F.lag("_block").over(block_window) == F.lead("_block").over(
            block_window
        )
        # Only each block's first and last rows share a partition; interior rows stay split by block.
        boundary_window = Window.partitionBy(*self.keys, "_inner_block").orderBy(
            *self.order
        )
        return (
            df.withColumns({"_block": self.block, "_own": F.array(value)})
            .withColumns(
                {
                    "_near": offset_fn("_own").over(block_window),
                    "_inner_block": F.when(is_interior, F.col("_block")),
                }
            )
            .withColumn(
                output_col,
                F.get(F.coalesce("_near", offset_fn("_own").over(boundary_window)), 0),
            )
            .drop("_block", "_own", "_near", "_inner_block")
        )


def split_into_even_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> tuple[DataFrame, BlockedWindow]:
    """Range-partition ``df`` into similarly sized blocks, for sort orders with no natural blocks.

    Returns the DataFrame with a ``range_no`` column, and a window over it. Range boundaries are
    sampled, so the result is materialized to give all downstream readers the same blocks.
    """
    ranged_df = df.repartitionByRange(*keys, *order).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(ranged_df), BlockedWindow(keys, order, F.col("range_no"))
