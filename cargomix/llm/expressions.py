"""Column expression helpers for operators built on native Spark SQL functions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    expr,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
)


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest used in place of the full text in shuffles."""
    return unhex(sha2(text_or_empty(text), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if nested lambdas reuse it."""
    return transform(array(value), lambda x: body(x))[0]


def shift_left(value: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", value, num_bits)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    Appending to an array copies it, so a sequential scan would take quadratic time. Doubling the
    stride at each step takes O(n log n).
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        stride = shift_left(lit(1), step)
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items) - 1, lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step + 1), items, apply_scan_step)

    return let(values, scan)


def count_at_most(sorted_numbers: Sequence[int], value: Column) -> Column:
    """Count the numbers <= ``value`` in an ascending sequence using binary search."""
    if not sorted_numbers:
        return lit(0)
    numbers = expr(
        f"array({', '.join(f'{int(number)}L' for number in sorted_numbers)})"
    )
    strides = [1 << bit for bit in reversed(range(len(sorted_numbers).bit_length()))]
    return aggregate(
        lit(strides),
        lit(0),
        lambda count, stride: when(
            get(numbers, count + stride - 1) <= value, count + stride
        ).otherwise(count),
    )
