"""Monetary sums, percentile ranks and deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    lit,
    lpad,
    octet_length,
    pmod,
    xxhash64,
)

from tapewatch.schemas import TOTAL


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def zero_pad(number: Column, width: int) -> Column:
    """Format a non-negative number as a string, zero-padded to at least `width` digits."""
    text = number.cast("string")
    return lpad(text, greatest(octet_length(text), lit(width)), "0")


def percentile_rank(count: Column, percent: int) -> Column:
    """Return the 1-based rank of a percentile among `count` values in ascending order."""
    return integer_divide(count * percent + 99, 100)


def deterministic_randint(
    upper_bound: Column | int, seed: int, salt: str, *key_columns: Column | str
) -> Column:
    """Return a uniform integer in `[0, upper_bound)` that depends only on the arguments.

    Unlike `rand`, the result is stable across repartitioning and task retries. Different salts
    produce independent values.
    """
    return pmod(xxhash64(lit(f"{salt}:{seed}"), *key_columns), lit(upper_bound))
