"""Aggregation and division helpers that handle empty groups and rounding ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum `value` over the rows matching `where`; return 0 instead of null if there are none."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def mean(value: Column) -> Column:
    """Average 64-bit integers without overflowing or losing small values to rounding."""
    low_bits = value % 2**32
    split_sum = F.sum((value - low_bits).cast("double")) + F.sum(
        low_bits.cast("double")
    )
    return try_divide(split_sum, count(value))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def divide_to_hundredths(dividend: Column, divisor: Column) -> Column:
    """Divide two positive integers, rounding half up to two decimal places.

    Uses integer arithmetic because doubles can round exact ties incorrectly.
    """
    dividend = dividend.cast("decimal(30,0)")
    divisor = divisor.cast("decimal(30,0)")
    return call_function("div", dividend * 200 + divisor, divisor * 2) / 100.0
