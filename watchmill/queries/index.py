"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from watchmill.queries import (
    audits,
    ingestion,
    learning,
    loads,
    profiling,
    sharing,
    streams,
    usage,
    warehouse,
)

TOPICS = [
    ingestion,
    warehouse,
    loads,
    audits,
    profiling,
    usage,
    sharing,
    streams,
    learning,
]


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic modules, keyed by name in definition order."""
    return {
        name: member
        for topic in TOPICS
        for name, member in vars(topic).items()
        if inspect.isfunction(member)
        and member.__module__ == topic.__name__
        and not name.startswith("_")
    }
