"""Array expressions that stay fast on very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import let

_BLOCK_SIZE = 256


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive cumulative sum or maximum of an array of non-negative ``numbers``.

    Appending copies the array, so each block is scanned separately and then combined with the
    aggregate of the preceding blocks.
    """

    def prefix_scan(values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(F.lit(0)),
            lambda acc, value: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), value))
            ),
        )

    def scan_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: prefix_scan(F.slice(values, start + 1, _BLOCK_SIZE))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _BLOCK_SIZE), lambda value: combine(carry, value)
        )

    def propagate_carries(blocks: Column) -> Column:
        return let(
            prefix_scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            lambda carries: F.transform(
                blocks, lambda block, i: apply_carry(block, carries[i])
            ),
        )

    return F.flatten(let(let(numbers, scan_blocks), propagate_carries))
