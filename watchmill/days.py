"""Batch dates and date ranges as job arguments."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from watchmill.errors import UsageError

Day = date | str

_DAY_TEXT = re.compile(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_day(day: Day) -> date:
    """Parse a date in yyyyMMdd or yyyy-MM-dd format, raising UsageError if it is invalid."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not _DAY_TEXT.fullmatch(day):
        raise UsageError(f"{day!r} is not written as yyyyMMdd or yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise UsageError(f"{day!r} is not a real date") from error


def parse_days(days: Day | Iterable[Day]) -> list[date]:
    """Parse one or more days into a sorted list of distinct dates."""
    day_values = [days] if isinstance(days, Day) else days
    return sorted({parse_day(day) for day in day_values})


def compact(day: Day) -> str:
    """Format a day as yyyyMMdd, as used in batch dates and file names."""
    return parse_day(day).isoformat().replace("-", "")


def chunk_days(days: list[date], chunk_size: int) -> list[list[date]]:
    """Split the days into consecutive chunks of at most `chunk_size`."""
    if chunk_size < 1:
        raise UsageError("a step must hold at least one day")
    return [
        days[start : start + chunk_size] for start in range(0, len(days), chunk_size)
    ]


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise UsageError(f"the start {self.start} is after the end {self.end}")

    @classmethod
    def of(cls, start: Day, end: Day | None = None) -> DateRange:
        """Parse `start` and `end` into a range; `end` defaults to today."""
        return cls(parse_day(start), date.today() if end is None else parse_day(end))

    @classmethod
    def whole_years(cls, days: Iterable[Day]) -> DateRange:
        """Return the range of full calendar years spanning `days`, or the current year if empty."""
        years = [day.year for day in parse_days(days)] or [date.today().year]
        return cls(date(years[0], 1, 1), date(years[-1], 12, 31))

    def __contains__(self, day: Day) -> bool:
        return self.start <= parse_day(day) <= self.end

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(days=offset) for offset in range(len(self)))

    def __str__(self) -> str:
        return f"{compact(self.start)}-{compact(self.end)}"
