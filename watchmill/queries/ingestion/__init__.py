"""Ingestion queries, from landing files to the silver layer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from watchmill.days import Day
from watchmill.operators import events, landing
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.queries import inputs
from watchmill.sources import files, scratch
from watchmill.sources.bronze import Bronze
from watchmill.sources.dataset import Dataset


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landing file's name and lines before ingestion into the lake."""
    return landing.validate_uploads(Dataset(spark, data_dir).landing().lines)


def landing_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in the landing files to detect schema drift."""
    return landing.profile_field_types(Dataset(spark, data_dir).landing().lines)


def flatten_last_days(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return flattened raw events, with their dates, for the latest `count` days that have data."""
    return events.filter_latest_days(inputs.events(spark, data_dir), count).select(
        events.CONTENT_COLUMNS
    )
