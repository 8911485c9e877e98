"""Data profiling queries for the raw logs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchmill.operators import events, profiling
from watchmill.plans.profiling_suite import drop_incomplete_events, profile
from watchmill.queries import inputs
from watchmill.sources import scratch


def _build_value_profile(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    return profiling.build_value_profile(inputs.events(spark, data_dir), columns)


def profiling_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports for the raw logs and return their summary metrics."""
    return profile(
        inputs.events(spark, data_dir), scratch.create_temp_folder(spark, "reports")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per column."""
    return profiling.profile_columns(
        _build_value_profile(spark, data_dir, events.CONTENT_COLUMNS)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw fields per day, using approximate distinct counts to reduce cost."""
    return profiling.profile_columns_approx(inputs.events(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the export's metadata columns are constant and can be dropped."""
    return profiling.detect_constant_columns(
        _build_value_profile(spark, data_dir, profiling.METADATA_COLUMNS)
    )


def event_id_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the length, character set and uniqueness of event IDs."""
    return profiling.check_event_ids(_build_value_profile(spark, data_dir, ["_id"]))


def duplicate_ids_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently duplicated event IDs."""
    return profiling.get_top_duplicate_ids(
        _build_value_profile(spark, data_dir, ["_id"])
    )


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys among contracts and MAC addresses, which may be placeholders or defaults."""
    return profiling.find_hot_keys(inputs.events(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed events with all required fields, the input to downstream profiles."""
    return drop_incomplete_events(inputs.events(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after dropping incomplete events, and the number dropped."""
    return events.summarize_completeness(inputs.events(spark, data_dir))


def format_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check contracts, MAC addresses and app names for valid formats and non-ASCII characters."""
    return profiling.check_formats(inputs.load_complete_events(spark, data_dir))


def invalid_values_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent malformed contracts and MAC addresses."""
    return profiling.get_top_invalid_values(
        inputs.load_complete_events(spark, data_dir)
    )


def type_app_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate export type and app name to check whether either column is redundant."""
    return profiling.build_type_app_crosstab(
        inputs.load_complete_events(spark, data_dir)
    )


def app_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and share per app name, ignoring case and surrounding whitespace."""
    return profiling.compute_app_frequency(inputs.load_complete_events(spark, data_dir))


def contract_prefix_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common 2- to 6-letter contract prefixes, which encode region and plan."""
    return profiling.build_contract_prefix_histogram(
        inputs.load_complete_events(spark, data_dir)
    )


def mac_prefix_histogram(
    spark: SparkSession, data_dir: str, lengths: Sequence[int] = (6,), count: int = 100
) -> DataFrame:
    """Return the most common manufacturer prefixes in the raw MAC addresses."""
    histogram_df = profiling.mac_prefix_histogram(
        inputs.load_complete_events(spark, data_dir), lengths, count
    )
    return histogram_df if len(set(lengths)) > 1 else histogram_df.drop("prefix_length")


def contract_device_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of devices per contract and contracts per device."""
    return profiling.compute_contract_device_cardinality(
        inputs.load_complete_events(spark, data_dir)
    )


def top_contracts_by_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five raw contract values by device count."""
    return profiling.get_top_contracts_by_devices(
        inputs.load_complete_events(spark, data_dir)
    )


def duration_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for all, valid and invalid durations, including the spike at the cap."""
    return profiling.compute_duration_statistics(
        inputs.load_complete_events(spark, data_dir)
    )


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 95th percentile of event duration."""
    return profiling.duration_percentiles(inputs.load_complete_events(spark, data_dir))
