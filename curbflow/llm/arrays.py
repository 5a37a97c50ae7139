"""Helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 512


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of non-negative ints.

    Appending to an array copies it, so long arrays are scanned in blocks to keep the cost near linear.
    """

    def scan_block(block: Column, initial: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
            lambda acc: F.slice(acc, 2, _SCAN_BLOCK_SIZE),
        )

    def scan_in_blocks(values: Column) -> Column:
        def append_block(acc: Column, block_start: Column) -> Column:
            carry = F.element_at(F.element_at(acc, -1), -1)
            return F.concat(
                acc,
                F.array(
                    scan_block(F.slice(values, block_start, _SCAN_BLOCK_SIZE), carry)
                ),
            )

        block_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK_SIZE)
        )
        initial = F.array(F.array(F.lit(0))).cast("array<array<int>>")
        return F.slice(
            F.flatten(F.aggregate(block_starts, initial, append_block)),
            2,
            F.size(values),
        )

    return let(numbers, scan_in_blocks)
