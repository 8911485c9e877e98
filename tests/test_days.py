"""Tests for batch date parsing and date ranges."""

from datetime import date, datetime

import pytest

from watchmill.days import DateRange, compact, parse_day, parse_days


@pytest.mark.parametrize(
    "day", ["20220401", "2022-04-01", date(2022, 4, 1), datetime(2022, 4, 1)]
)
def test_parse_day_accepts_supported_formats(day):
    assert parse_day(day) == date(2022, 4, 1)
    assert compact(day) == "20220401"


@pytest.mark.parametrize("text", ["", "2022-4-1", "20220431", "2022W131", "20220401\n"])
def test_parse_day_rejects_malformed_and_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_parse_days_deduplicates_and_sorts():
    assert parse_days(["20220402", "2022-04-01", "2022-04-02"]) == list(
        DateRange.of("20220401", "20220402")
    )
    assert parse_days("20220401") == [date(2022, 4, 1)]


def test_date_range_bounds_are_inclusive():
    date_range = DateRange.of("2024-02-28", "20240301")
    assert [day.day for day in date_range] == [28, 29, 1]
    assert "20240301" in date_range and "2024-03-02" not in date_range


def test_date_range_end_defaults_to_today_and_cannot_precede_start():
    assert DateRange.of("20220401").end == date.today()
    with pytest.raises(ValueError, match="after the end"):
        DateRange.of("20220402", "20220401")


def test_whole_years_expands_dates_to_year_boundaries():
    assert str(DateRange.whole_years(["20230105", "20211231"])) == "20210101-20231231"
