"""Test that activity bitmaps behave like sets of dates, including at month boundaries."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from random import Random

from tests.compare import collect_multiset
from tests.samples import create_clean_events_df, make_event
from watchmill.days import DateRange
from watchmill.operators import activity

WINTER_DATES = list(DateRange(date(2023, 12, 20), date(2024, 3, 10)))
ACTIVE_DAYS_BY_CONTRACT = {
    f"HN{size}": set(Random(size).sample(WINTER_DATES, size))
    for size in (1, 2, 5, 9, 20, 82)
}
EVENTS = [
    make_event(contract=contract, day=day)
    for contract, days in ACTIVE_DAYS_BY_CONTRACT.items()
    for day in days
] * 2


def test_monthly_bitmaps_preserve_active_dates_bounds_and_counts(spark):
    monthly_df = activity.aggregate_by_month(
        create_clean_events_df(spark, EVENTS), ["contract_id"]
    )
    assert collect_multiset(activity.explode_to_days(monthly_df)) == {
        (event.contract, event.day): 1 for event in EVENTS
    }

    expected = defaultdict(set)
    for event in EVENTS:
        expected[event.contract, event.day.replace(day=1)].add(event.day)
    metrics = (
        activity.first_active_date(),
        activity.last_active_date(),
        activity.count_active_days(),
    )
    assert set(
        collect_multiset(monthly_df.select("contract_id", "month", *metrics))
    ) == {(*key, min(days), max(days), len(days)) for key, days in expected.items()}
