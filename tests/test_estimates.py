"""Test approximate aggregates against exact results computed by DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.compare import run_reference_sql
from watchmill.queries import profiling

pytestmark = pytest.mark.parametrize(
    "folder", ["larger", "odd", "empty"], indirect=True
)

EXACT_PROFILE_SQL = """
-- uses: flat_events
SELECT file_date, name, count(*), count(*) FILTER (coalesce(trim(value, ' '), '') = ''),
    count(DISTINCT value)
FROM (
    SELECT file_date, _index, _type, _id, contract AS Contract, mac AS Mac,
        total_duration::VARCHAR AS TotalDuration, app_name AS AppName
    FROM flat_events
) UNPIVOT INCLUDE NULLS (value FOR name IN (* EXCLUDE (file_date)))
GROUP BY ALL
"""

EXACT_AUDIENCE_SQL = """
-- uses: clean_events
SELECT grain, date_trunc(grain, event_date)::DATE, app_name, count(*),
    count(DISTINCT contract_id), count(DISTINCT device_mac)
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM clean_events)
GROUP BY ALL
"""


def approx_count(count: int) -> object:
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_daily_profile_has_exact_totals_and_distinct_counts_within_tolerance(
    spark, folder
):
    actual = {
        row[:-1]: row[-1]
        for row in profiling.approx_column_profile(spark, folder).collect()
    }
    assert actual == {
        row[:-1]: approx_count(row[-1])
        for row in run_reference_sql(EXACT_PROFILE_SQL, folder)
    }


def test_duration_percentiles_are_within_rank_tolerance(spark, folder):
    rows = sorted(profiling.duration_percentiles(spark, folder).collect())
    complete_rows = run_reference_sql(
        "-- uses: complete_rows\nSELECT total_duration FROM complete_rows", folder
    )
    durations = sorted(seconds for (seconds,) in complete_rows)
    assert [row.percentile_no for row in rows] == [25, 50, 75, 95]
    if not durations:
        assert {row[1:] for row in rows} == {(None, None)}
        return
    for percentile, seconds, minutes in rows:
        rank = percentile / 100 * len(durations)
        tolerance = 0.01 * len(durations) + 1
        assert seconds in durations and minutes == seconds / 60
        assert bisect_left(durations, seconds) <= rank + tolerance
        assert bisect_right(durations, seconds) >= rank - tolerance
