"""Data quality monitoring and cross-layer reconciliation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill.days import DateRange
from watchmill.operators import audits, silver, staging, star
from watchmill.operators.frames import collect_distinct_days
from watchmill.queries import inputs
from watchmill.queries.inputs import CALENDAR, Calendar
from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid and flagged rows, device classes and dates per silver batch and overall."""
    return audits.build_quality_report(inputs.silver(spark, data_dir))


def issue_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged events by day and reason."""
    return audits.count_issues(inputs.silver(spark, data_dir))


def flag_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagged watch time excluded from reports, per day and app."""
    return audits.compute_flag_impact(inputs.silver(spark, data_dir))


def retention_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows remaining after each successive cleaning rule."""
    return audits.build_retention_waterfall(inputs.events(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the layers and reconcile daily counts to detect missing or duplicate rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = inputs.create_warehouse_with_history(spark, data_dir)
    valid_df = warehouse.read("staging_valid")
    enriched_df = staging.enrich(
        valid_df, dataset.app_segments(), inputs.load_oui_lookup(spark, data_dir)
    )
    warehouse.store("enriched_views", enriched_df)
    warehouse.build_fact()
    return warehouse.reconcile(dataset.events())


def unmapped_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of clean events with no segment or manufacturer lookup match."""
    return audits.compute_unmapped_rate(inputs.load_enriched_events(spark, data_dir))


def orphan_fact_keys(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Find orphan fact keys after upserting the landing data and rebuilding the dimensions."""
    landing_silver_df = silver.to_silver(Dataset(spark, data_dir).landing().events())
    lake_df, incoming_df = scratch.materialize_all(
        {
            "lake": inputs.load_clean_events(spark, data_dir),
            "arrived": landing_silver_df,
        },
        dense=True,
    ).values()
    existing_df = staging.stage_clean(lake_df)
    updates_df = staging.stage_clean(silver.clean_rows(incoming_df))
    merged_df = star.upsert(
        existing_df, star.get_latest_per_event(updates_df), "event_id"
    )
    is_replaced_day = col("batch_date").isin(
        collect_distinct_days(incoming_df, "batch_date")
    )
    reloaded_df = existing_df.filter(~is_replaced_day).unionByName(updates_df)
    dimensions = {
        key: star.build_dimension_keys(reloaded_df, key) for key in star.NATURAL_KEYS
    }
    dimensions["date_key"] = star.dim_date(spark, DateRange.of(*calendar))
    return audits.orphan_keys(star.fact_views(merged_df), dimensions)


def events_across_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-day duplicates caused by late exports, which daily deduplication misses."""
    return audits.find_cross_day_duplicates(inputs.silver(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what re-exports of days already in the lake would add, remove or change in silver."""
    dataset = Dataset(spark, data_dir)
    redelivered_df = dataset.landing().events(
        collect_distinct_days(dataset.events(), "file_date")
    )
    incoming_df = scratch.materialize(redelivered_df, "redelivered")
    existing_df = dataset.events(collect_distinct_days(incoming_df, "file_date"))
    return audits.diff_silver_versions(
        silver.to_silver(existing_df), silver.to_silver(incoming_df)
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily raw record count and mean duration, with the day-over-day change."""
    return audits.compute_daily_volume(inputs.events(spark, data_dir))


def duration_drop_alert(
    spark: SparkSession, data_dir: str, alert_ratio: float = audits.ALERT_RATIO
) -> DataFrame:
    """Flag days whose mean watch time is well below that of the preceding week."""
    return audits.detect_duration_drops(
        inputs.events(spark, data_dir), alert_ratio=alert_ratio
    )
