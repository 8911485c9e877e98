"""Daily activity encoded as one bitmask per month.

Households watch on most days, so one row per active day costs almost as much to shuffle as one row
per event. `month` is the first day of the month, and bit n of `days` represents `month` + n days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    datediff,
    explode,
    expr,
    sequence,
    shiftleft,
    trunc,
)


def aggregate_by_month(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Group by `keys` and the month of event_date, computing the `days` bitmask and `aggregations`."""
    month = trunc("event_date", "month").alias("month")
    day_bit = expr("shiftleft(1L, day(event_date) - 1)")
    return df.groupBy(*keys, month).agg(bit_or(day_bit).alias("days"), *aggregations)


def explode_to_days(monthly_df: DataFrame) -> DataFrame:
    """Expand monthly bitmasks into one row per active event_date."""
    daily_df = monthly_df.withColumn(
        "event_date", explode(sequence(first_active_date(), last_active_date()))
    )
    return daily_df.filter(is_active(col("event_date"))).drop("month", "days")


def merge_active_days() -> Column:
    """Return an aggregate that ORs the `days` bitmasks of rows from the same month."""
    return bit_or("days").alias("days")


def count_active_days() -> Column:
    """Count the active days in a row's bitmask."""
    return bit_count("days")


def first_active_date() -> Column:
    """Return the first active date in a row's bitmask."""
    return expr("date_add(month, bit_count(days ^ (days - 1)) - 1)")


def last_active_date() -> Column:
    """Return the last active date in a row's bitmask."""
    return expr("date_add(month, length(bin(days)) - 1)")


def is_active(day: Column, window_days: int = 1) -> Column:
    """Check whether a row has activity in the `window_days` days ending on `day`.

    `day` must fall in the row's month, or fewer than `window_days` days after it.
    """
    padded_mask = shiftleft("days", window_days - 1)
    window_bits = call_function("shiftright", padded_mask, datediff(day, "month"))
    return window_bits.bitwiseAND(2**window_days - 1) != 0
