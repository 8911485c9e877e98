"""Incremental loads of landing files into tables already populated from the lake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchmill.days import DateRange, Day, compact
from watchmill.operators import checks, silver, staging
from watchmill.plans import incremental
from watchmill.plans.backfill import backfill
from watchmill.plans.catch_up import catch_up, build_coverage_report
from watchmill.plans.daily import run_day, build_run_report
from watchmill.queries import inputs
from watchmill.queries.inputs import CALENDAR, Calendar
from watchmill.session import run_concurrently
from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset

log = logging.getLogger(__name__)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: Day = "2022-04-27",
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Load one date through all warehouse layers; report row counts and failed tests per model."""
    dataset = Dataset(spark, data_dir)
    date_range = DateRange.of(*calendar)
    lakehouse = inputs.build_lakehouse(spark, data_dir, date_range)
    warehouse = lakehouse.warehouse
    summary_before_df = scratch.materialize(warehouse.summary(), "before")
    test_results_df = run_day(lakehouse, dataset.landing(), run_date, date_range)
    return build_run_report(
        summary_before_df,
        warehouse.summary(),
        warehouse.test() if test_results_df is None else test_results_df,
    )


def catch_up_run(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Load all pending days into a built warehouse; report mart, fact and wide table coverage."""
    date_range = DateRange.of(*calendar)
    lakehouse = inputs.build_lakehouse(spark, data_dir, date_range, with_reports=True)
    existing_days = lakehouse.warehouse.history.days()
    test_results_df = catch_up(
        lakehouse, Dataset(spark, data_dir).landing(), calendar=date_range
    )
    log.info(
        "the data tests %s", "passed" if checks.passed(test_results_df) else "failed"
    )
    return build_coverage_report(lakehouse, existing_days)


def reload_viewing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewing history after overwriting new, late and re-exported date partitions."""
    warehouse, batches = inputs.prepare_history_and_batches(spark, data_dir)
    incremental.load_history(warehouse.history, batches, batches.days())
    return warehouse.history.read()


def fact_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert clean landing events into the fact table by event ID and return the result."""
    dataset = Dataset(spark, data_dir)
    fact_table = incremental.fact_table(
        spark, scratch.create_temp_folder(spark, "fact")
    )

    def stage_events(events_df: DataFrame) -> DataFrame:
        return staging.stage_clean(silver.clean_events(events_df))

    writes = {
        "fact": lambda: incremental.update_fact(
            fact_table, stage_events(dataset.events()), gathered=True
        ),
        "batches": lambda: scratch.materialize(
            stage_events(dataset.landing().events()), "batches", dense=True
        ),
    }
    incremental.update_fact(fact_table, run_concurrently(spark, writes)["batches"])
    return fact_table.read()


def fact_append_by_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an append-only fact table using key lookups, before and after the landing data load."""
    warehouse, batches = inputs.prepare_history_and_batches(spark, data_dir)
    fact_table = incremental.lookup_fact_table(
        spark, scratch.create_temp_folder(spark, "fact")
    )
    incremental.append_new_days(fact_table, warehouse.read("staging_valid"))
    incremental.load_history(warehouse.history, batches, batches.days())
    incremental.append_new_days(fact_table, warehouse.read("staging_valid"))
    return fact_table.read()
