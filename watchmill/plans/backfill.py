"""Backfill a date range into the silver layer, viewing history and fact table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from watchmill.days import DateRange, Day, compact, chunk_days
from watchmill.functions.dates import to_batch_date
from watchmill.functions.numbers import total
from watchmill.operators.frames import build_date_spine, union_all
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.plans.incremental import load_history
from watchmill.plans.lakehouse import Lakehouse
from watchmill.sources.landing_zone import LandingZone

log = logging.getLogger(__name__)


def backfill(
    lakehouse: Lakehouse,
    landing: LandingZone,
    start: Day,
    end: Day,
    *,
    reset: bool = False,
    days_per_step: int = 31,
    device_limit: int = DEVICE_LIMIT,
    validate: bool = False,
) -> DataFrame:
    """Backfill the date range and return a per-day summary of the stored data.

    The result is equivalent to loading each day in date order, but days are processed and
    checkpointed in batches of up to `days_per_step`. Rerunning the same range processes only the
    pending days; `reset` reprocesses all of them.
    """
    date_range = DateRange.of(start, end)
    silver = lakehouse.silver
    warehouse = lakehouse.warehouse
    with lakehouse.lock() as confirm_lock:
        checkpoint = lakehouse.progress("backfill", str(date_range))
        if reset:
            checkpoint.restart()
        completed_days = checkpoint.finished()
        pending_days = [day for day in date_range if compact(day) not in completed_days]
        for batch_days in chunk_days(pending_days, days_per_step):
            lakehouse.admit(landing, batch_days, validate=validate)
            days = _write_available_silver_days(lakehouse, batch_days, device_limit)
            log.info(
                "%s to %s: %d days have data", batch_days[0], batch_days[-1], len(days)
            )
            if days:
                load_history(warehouse.history, silver, days)
                warehouse.merge_fact(days)
            checkpoint.record(map(compact, batch_days))
            confirm_lock()
    return _build_backfill_report(lakehouse, date_range)


def _write_available_silver_days(
    lakehouse: Lakehouse, days: list[date], device_limit: int
) -> list[date]:
    """Write silver partitions for the days available in bronze and return those days.

    A new day gets a silver partition only if it has events, so it needs no prior archive lookup.
    Days with an existing partition are checked first, since overwriting one with no data would
    truncate it.
    """
    bronze = lakehouse.bronze
    silver = lakehouse.silver
    new_days = set(days) - {*silver.days(), *bronze.lines.days()}
    bronze_days = set(bronze.days(among=set(days) - new_days))
    if bronze_days or new_days:
        lakehouse.refine(sorted(bronze_days | new_days), device_limit)
    return sorted(bronze_days | new_days.intersection(silver.days()))


def _build_backfill_report(lakehouse: Lakehouse, date_range: DateRange) -> DataFrame:
    warehouse = lakehouse.warehouse
    dfs = [
        build_date_spine(lakehouse.spark, date_range, "day").select(
            to_batch_date(col("day")).alias("batch_date")
        ),
        warehouse.history.read(date_range).select("batch_date", "is_fraudulent"),
        warehouse.fact.read(date_range).selectExpr(
            "lpad(CAST(date_key AS STRING), 8, '0') AS batch_date", "duration_seconds"
        ),
    ]
    promoted_days = [compact(day) for day in lakehouse.bronze.consumed()]
    silver_rows = count("is_fraudulent")
    input_source = (
        when(silver_rows == 0, "skipped")
        .when(col("batch_date").isin(promoted_days), "landing")
        .otherwise("bronze")
    )
    return (
        union_all(dfs)
        .groupBy("batch_date")
        .agg(
            input_source.alias("input_source"),
            silver_rows.alias("silver_rows"),
            count_if(~col("is_fraudulent")).alias("clean_rows"),
            count("duration_seconds").alias("fact_rows"),
            total("duration_seconds").alias("fact_seconds"),
        )
    )
