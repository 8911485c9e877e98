"""Idempotent incremental loads that update tables without a full rebuild."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill import schemas
from watchmill.days import Day, compact, parse_days
from watchmill.operators import audience, staging, star, usage
from watchmill.operators.frames import collect_distinct_days, repartition_by_day
from watchmill.sources import scratch
from watchmill.sources.lake import DatePartitionedTable
from watchmill.sources.tables import DayPartitionedTable, SnapshotTable


def fact_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the viewing fact table with hashed keys, maintained by `merge_fact`."""
    return DayPartitionedTable(
        spark, folder, schemas.FACT_VIEWS, "date_key", key="fact_view_key"
    )


def lookup_fact_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the viewing fact table keyed by dimension lookups, maintained by `append_new_days`."""
    return DayPartitionedTable(spark, folder, schemas.FACT_BY_LOOKUP, "date_key")


def device_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the device dimension table, maintained by `upsert_devices`."""
    return SnapshotTable(spark, folder, schemas.DIM_DEVICE)


def mart_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the daily app mart table, maintained by `refresh_mart`."""
    return DayPartitionedTable(spark, folder, schemas.DAILY_APP_MART, "batch_date")


def sketch_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the audience sketch table, maintained by `refresh_sketches`."""
    return DayPartitionedTable(spark, folder, schemas.AUDIENCE_SKETCHES, "batch_date")


def _filter_by_batch_dates(
    df: DataFrame, days: Day | Iterable[Day] | None
) -> DataFrame:
    if days is None:
        return df
    return df.filter(col("batch_date").isin([compact(day) for day in parse_days(days)]))


def load_history(
    history: DayPartitionedTable,
    silver: DatePartitionedTable,
    days: Day | Iterable[Day],
) -> None:
    """Overwrite the history partitions for `days` with stored silver data in a single commit."""
    days = parse_days(days)
    history.replace_days(silver.read(days), days, gathered=True)


def update_fact(
    fact: DayPartitionedTable,
    valid_df: DataFrame,
    days: Day | Iterable[Day] | None = None,
    *,
    gathered: bool = False,
) -> None:
    """Run `merge_fact` if the fact table exists; otherwise build it from all staged rows.

    Set `gathered` if the rows are already clustered by day, so the initial build skips the shuffle.
    """
    if fact.exists():
        merge_fact(fact, valid_df, days)
    else:
        fact.replace(star.fact_views(valid_df), gathered=gathered)


def merge_fact(
    fact: DayPartitionedTable,
    valid_df: DataFrame,
    days: Day | Iterable[Day] | None = None,
) -> None:
    """Upsert staged rows into the fact table, optionally limited to `days`.

    The result is equivalent to merging each day in date order. An incoming event replaces all
    existing rows with the same ID, regardless of their date partition.
    """
    days = (
        collect_distinct_days(valid_df, "batch_date")
        if days is None
        else parse_days(days)
    )
    latest_df = star.get_latest_per_event(_filter_by_batch_dates(valid_df, days))
    # Derive hashed keys and minutes after the shuffles, since they would double the row size.
    partitioned_df = repartition_by_day(
        latest_df.select(*staging.EVENT_COLUMNS, "batch_date"), "batch_date", len(days)
    )
    batch_df = star.fact_views(staging.stage_clean(partitioned_df))
    if not fact.days():
        fact.replace(batch_df, gathered=True)
        return
    with scratch.temp_workspace(fact.spark, "merge") as workspace:
        fact.merge(scratch.materialize(batch_df, "batch", workspace.path, dense=True))


def append_new_days(fact: DayPartitionedTable, valid_df: DataFrame) -> None:
    """Append staged days after the fact table's latest partition, leaving earlier days unchanged.

    Keys are looked up in dimensions rebuilt for this load. Only members referenced by the new days
    are needed, so older history is never scanned.
    """
    if loaded_days := fact.days():
        valid_df = valid_df.filter(col("batch_date") > loaded_days[-1])
    dimensions = {
        key: star.build_dimension_keys(valid_df, key) for key in star.NATURAL_KEYS
    }
    with scratch.temp_workspace(fact.spark, "append") as workspace:
        materialized_dims = scratch.materialize_all(
            dimensions, workspace.path, dense=True
        )
        day_count = len(collect_distinct_days(valid_df, "batch_date"))
        fact.replace_days(
            star.build_fact_by_lookup(valid_df, materialized_dims, day_count),
            gathered=True,
        )


def upsert_devices(
    devices: SnapshotTable, clean_df: DataFrame, oui_lookup: DataFrame
) -> DataFrame:
    """Upsert into the device dimension and return it with a change_type for each row."""
    existing_df = devices.read()
    with scratch.temp_workspace(devices.spark, "upsert") as workspace:
        incoming_df = star.build_dim_device(clean_df, oui_lookup)
        materialized_df = scratch.materialize(
            incoming_df, "incoming", workspace.path, dense=True
        )
        devices.replace(star.upsert(existing_df, materialized_df, "device_key"))
    return star.detect_device_changes(existing_df, devices.read())


def refresh_mart(
    mart: DayPartitionedTable, clean_df: DataFrame, days: Day | Iterable[Day] = ()
) -> None:
    """Recompute the mart for the days in `clean_df` and drop any of `days` with no events."""
    mart.replace_days(usage.build_daily_app_mart(clean_df), days)


def refresh_sketches(
    sketches: DayPartitionedTable, clean_df: DataFrame, days: Day | Iterable[Day] = ()
) -> None:
    """Recompute the sketches for the days in `clean_df` and drop any of `days` with no events."""
    sketches.replace_days(audience.audience_sketches(clean_df), days)
