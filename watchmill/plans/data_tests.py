"""Data quality tests for the warehouse."""

from watchmill.operators.checks import (
    WARN,
    AcceptedRange,
    AcceptedValues,
    ColumnCheck,
    NotNull,
    Relationship,
    Unique,
)
from watchmill.operators.star import DIMENSION_BY_KEY

# Accepted app_name values for clean events.
KNOWN_APPS = ("CHANNEL", "VOD", "CHILD", "KPLUS", "RELAX", "SPORT", "FIMS", "APP")

WAREHOUSE_TESTS: list[ColumnCheck] = [
    # Late exports duplicate event IDs across days, so warn instead of failing.
    Unique("viewing_history", "event_id", severity=WARN),
    Unique("staging_valid", "event_id"),
    NotNull("staging_valid", "event_id"),
    NotNull("staging_valid", "total_duration_seconds"),
    AcceptedRange("staging_valid", "total_duration_seconds", 0, 86_400),
    NotNull("staging_valid", "app_name"),
    AcceptedValues("staging_valid", "app_name", KNOWN_APPS),
    Unique("fact_views", "fact_view_key"),
    NotNull("fact_views", "fact_view_key"),
    *(
        check
        for key, dimension in DIMENSION_BY_KEY.items()
        for check in (
            NotNull("fact_views", key),
            Relationship("fact_views", key, dimension),
            Unique(dimension, key),
            NotNull(dimension, key),
        )
    ),
]
