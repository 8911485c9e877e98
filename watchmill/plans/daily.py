"""Daily pipeline: load one date from landing into bronze, silver and the warehouse, then test."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from watchmill.days import DateRange, Day, compact, parse_day
from watchmill.functions.numbers import total
from watchmill.operators.checks import FAIL
from watchmill.operators.frames import union_all
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.plans.incremental import load_history
from watchmill.plans.lakehouse import Lakehouse
from watchmill.plans.silver_job import report_quality
from watchmill.session import small_tasks
from watchmill.sources.landing_zone import LandingZone

log = logging.getLogger(__name__)


def run_day(
    lakehouse: Lakehouse,
    landing: LandingZone,
    run_date: Day,
    calendar: DateRange | None = None,
    device_limit: int = DEVICE_LIMIT,
    *,
    validate: bool = False,
    refresh_report: bool = False,
) -> DataFrame | None:
    """Process one day and return the data test results, or None if it is not in landing or bronze.

    If a step raises, the run stops and the next run for that date resumes from the failed step,
    unless there is a newer upload or a different device limit. Data test failures are reported in
    the results and do not trigger a rollback.

    With `validate`, an upload that fails validation is treated as missing. With `refresh_report`,
    the day is also recomputed in the stored main report.
    """
    day = parse_day(run_date)
    bronze = lakehouse.bronze
    silver = lakehouse.silver
    warehouse = lakehouse.warehouse
    steps = {
        "silver": lambda: report_quality(lakehouse.refine([day], device_limit)),
        "history": lambda: load_history(warehouse.history, silver, day),
        "models": lambda: warehouse.build(calendar, merge_days=day),
    }
    if refresh_report:
        steps["report"] = lambda: lakehouse.reports.refresh_days(day)
        steps["reported"] = lambda: lakehouse.mark_reported([day])
    with lakehouse.lock() as confirm_lock, small_tasks(lakehouse.spark):
        lakehouse.admit(landing, [day], validate=validate)
        if not bronze.days(among=[day]):
            log.warning("skipping %s: it is neither in landing nor in bronze", day)
            return None

        upload = bronze.consumed().get(day, compact(day))
        checkpoint = lakehouse.progress("daily", f"{upload}-limit{device_limit}")
        if "tests" in checkpoint.finished():
            checkpoint.restart()
        for name, step in steps.items():
            if name not in checkpoint.finished():
                log.info("%s: %s", day, name)
                step()
                checkpoint.record([name])
                confirm_lock()
        test_results = warehouse.test()
        checkpoint.record(["tests"])
        return test_results


def build_run_report(
    before_df: DataFrame, after_df: DataFrame, test_results: DataFrame
) -> DataFrame:
    """Return each model's row counts from two warehouse summaries and its failed test count."""
    dfs = [
        before_df.selectExpr("model_name", "row_count AS rows_before"),
        after_df.selectExpr("model_name", "row_count AS rows_after"),
        test_results.select("model_name", "status"),
    ]
    return (
        union_all(dfs)
        .groupBy("model_name")
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
            count_if(col("status") == FAIL).alias("failed_tests"),
        )
    )
