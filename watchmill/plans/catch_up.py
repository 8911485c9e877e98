"""Run the daily pipeline for every pending day in the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, zeroifnull

from watchmill.days import DateRange, Day, compact, chunk_days
from watchmill.functions.dates import date_key
from watchmill.functions.keys import surrogate_key
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.plans.incremental import load_history
from watchmill.plans.lakehouse import Lakehouse
from watchmill.plans.reports import MAIN_REPORT
from watchmill.session import run_concurrently, small_tasks
from watchmill.sources.landing_zone import LandingZone

log = logging.getLogger(__name__)


def catch_up(
    lakehouse: Lakehouse,
    landing: LandingZone,
    run_date: Day | None = None,
    calendar: DateRange | None = None,
    *,
    device_limit: int = DEVICE_LIMIT,
    validate: bool = False,
    days_per_step: int = 31,
) -> DataFrame:
    """Load all pending days, or only `run_date` if given, and return the data test results.

    The result is equivalent to one daily run per day in date order, but days are processed in
    batches of up to `days_per_step`. An upload stays pending until its day's report rows are
    written, so a retry resumes with the incomplete days. A re-uploaded day becomes pending again.
    """
    warehouse = lakehouse.warehouse
    selected_days = None if run_date is None else [run_date]
    with lakehouse.lock() as confirm_lock, small_tasks(lakehouse.spark):
        lakehouse.admit(landing, selected_days, validate=validate)
        for days in chunk_days(lakehouse.waiting_days(selected_days), days_per_step):
            log.info(
                "catching up on %d days from %s to %s", len(days), days[0], days[-1]
            )
            lakehouse.refine(days, device_limit)
            load_history(warehouse.history, lakehouse.silver, days)
            confirm_lock()
            updates = {
                "models": partial(warehouse.build, calendar, merge_days=days),
                "reports": partial(lakehouse.reports.refresh_days, days),
            }
            run_concurrently(lakehouse.spark, updates)
            lakehouse.mark_reported(days)
        return warehouse.test()


def build_coverage_report(
    lakehouse: Lakehouse, existing_days: Iterable[Day]
) -> DataFrame:
    """Join the stored main report with fact and wide table row counts per day and app.

    For days loaded from landing, load_type is "replaced" if the day is in `existing_days` and
    "new" otherwise. All other days are "kept".
    """
    warehouse = lakehouse.warehouse
    batch_date = col("batch_date")
    load_type = (
        when(
            ~batch_date.isin([compact(day) for day in lakehouse.bronze.consumed()]),
            "kept",
        )
        .when(batch_date.isin([compact(day) for day in existing_days]), "replaced")
        .otherwise("new")
    )
    join_keys = ["date_key", "app_key"]
    app_key = surrogate_key("app_name").alias("app_key")
    fact_counts = (
        warehouse.fact.read().groupBy(join_keys).agg(count("*").alias("fact_rows"))
    )
    wide_counts = (
        warehouse.read("one_big_table")
        .groupBy("event_date", "app_name")
        .agg(count("*").alias("wide_rows"))
        .select(date_key(col("event_date")).alias("date_key"), app_key, "wide_rows")
    )
    return (
        lakehouse.reports.tables[MAIN_REPORT]
        .read()
        .select("*", batch_date.cast("int").alias("date_key"), app_key)
        .join(warehouse.read("dim_app").drop("app_key"), "app_name", "left")
        .join(fact_counts, join_keys, "left")
        .join(wide_counts, join_keys, "left")
        .select(
            "batch_date",
            "app_name",
            "app_category",
            load_type.alias("load_type"),
            "total_sessions",
            "unique_contracts",
            "total_seconds",
            *(zeroifnull(name).alias(name) for name in ("fact_rows", "wide_rows")),
        )
    )
