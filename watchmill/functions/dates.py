"""Conversions between dates, batch dates, date keys and daily file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_sub,
    dayofmonth,
    lpad,
    month,
    substring,
    weekday,
    when,
    year,
)

from watchmill.functions.formats import matches

DAILY_FILE_PATTERN = r"(?!0000)[0-9]{8}\.json"


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer. Arithmetic is several times faster than formatting."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def to_batch_date(day: Column) -> Column:
    """Format a date as a yyyyMMdd string."""
    return lpad(date_key(day).cast("string"), 8, "0")


def from_batch_date(text: Column) -> Column:
    """Parse the first eight characters as yyyyMMdd; return null for invalid dates."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return concat_ws("-", *parts).try_cast("date")


def file_date(file_name: Column) -> Column:
    """Extract the date from a yyyyMMdd.json file name; return null for any other name."""
    return when(matches(file_name, DAILY_FILE_PATTERN), from_batch_date(file_name))


def week_start(day: Column) -> Column:
    """Return the Monday of the date's week."""
    return date_sub(day, weekday(day))


def is_weekend(day: Column) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(day) >= 5
