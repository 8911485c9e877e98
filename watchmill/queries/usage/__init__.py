"""Business reports on clean events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.days import DateRange
from watchmill.operators import star, usage
from watchmill.plans import incremental
from watchmill.queries import inputs
from watchmill.queries.inputs import CALENDAR, Calendar
from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset
from watchmill.sources.lake import write_table


def daily_app_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main mart: sessions, subscribers, devices and watch time per day and app."""
    mart_df = usage.build_daily_app_mart(inputs.load_clean_events(spark, data_dir))
    return write_table(
        mart_df, scratch.create_temp_folder(spark, "mart"), "daily_app_mart"
    )


def daily_app_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and outlier-sensitive mean session duration per day and app."""
    return usage.compute_daily_app_median(inputs.load_clean_events(spark, data_dir))


def top_app_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top app by total and per-session watch time."""
    return usage.get_top_app_per_day(inputs.load_clean_events(spark, data_dir))


def duration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration deciles and each decile's share of watch time."""
    return usage.compute_duration_deciles(inputs.load_clean_events(spark, data_dir))


def duration_cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much sessions capped at 24 hours inflate each app's daily metrics."""
    return usage.compute_duration_cap_impact(inputs.load_clean_events(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each content segment's share of sessions and watch time."""
    segments_df = Dataset(spark, data_dir).app_segments()
    return usage.compute_segment_share(
        inputs.load_clean_events(spark, data_dir), segments_df
    )


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, subscribers and watch time by the region in the contract prefix."""
    regions_df = Dataset(spark, data_dir).contract_regions()
    return usage.compute_region_share(
        inputs.load_clean_events(spark, data_dir), regions_df
    )


def plan_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sessions, subscribers and watch time by the plan in the contract prefix."""
    return usage.compute_plan_share(inputs.load_clean_events(spark, data_dir))


def engagement_cube(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Compute dashboard totals and subtotals by content category, manufacturer and weekday."""
    dim_date_df = star.dim_date(spark, DateRange.of(*calendar))
    return usage.build_engagement_cube(
        star.build_dashboard_rows(
            inputs.load_enriched_events(spark, data_dir), dim_date_df
        )
    )


def always_on_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices left running for consecutive days, which inflate watch time."""
    return usage.find_always_on_devices(inputs.load_clean_events(spark, data_dir))
