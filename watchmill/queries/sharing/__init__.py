"""Queries for detecting shared and resold accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.operators import links, sharing
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.queries import inputs
from watchmill.sources.scratch import materialize


def contract_daily_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per well-formed contract and day. The device limit applies to this count."""
    return sharing.count_daily_devices(inputs.load_validated_events(spark, data_dir))


def suspect_contracts(
    spark: SparkSession, data_dir: str, device_limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Find well-formed contracts that exceeded the daily device limit, with supporting evidence."""
    return sharing.find_suspect_contracts(
        inputs.load_validated_events(spark, data_dir), device_limit
    )


def sharing_whole_period(
    spark: SparkSession, data_dir: str, threshold: int = sharing.PERIOD_DEVICE_THRESHOLD
) -> DataFrame:
    """Return all events, flagging those whose contract has too many devices over the period."""
    columns = "batch_date", "event_id", "contract_id", "device_mac", "device_flag"
    silver_df = materialize(inputs.silver(spark, data_dir).select(*columns), "silver")
    return sharing.flag_whole_period(silver_df, threshold)


def sharing_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest device limits based on the upper percentiles of devices per contract."""
    return sharing.suggest_limits(inputs.load_validated_events(spark, data_dir))


def sharing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each candidate device limit would flag and exclude from reports."""
    return sharing.sweep_limits(inputs.load_validated_events(spark, data_dir))


def placeholder_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute events with placeholder contracts to their likely contract, based on the device."""
    return sharing.attribute_placeholders(inputs.load_validated_events(spark, data_dir))


def device_contract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List devices with multiple contracts, distinguishing handovers from concurrent use."""
    return links.build_device_history(
        links.build_device_activity(inputs.load_validated_events(spark, data_dir))
    )


def sharing_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sharing rings: connected components of contracts linked by shared devices."""
    return links.find_sharing_rings(
        links.build_device_links(inputs.load_validated_events(spark, data_dir))
    )


def suspect_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's shortest distance to a known suspect, in shared-device hops."""
    return links.compute_suspect_distance(
        links.build_device_activity(inputs.load_validated_events(spark, data_dir))
    )


def similar_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contract pairs with near-identical device sets, a sign of re-registration or resale."""
    return links.find_similar_contracts(
        links.build_device_links(inputs.load_validated_events(spark, data_dir))
    )
