"""Streaming jobs that process all available files.

Rerunning a job with the same `folder` resumes from its checkpoint and reads only new files. Set
`every` to a trigger interval such as "1 minute" to poll for new files until the job is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset
from watchmill.streaming.alerts import maintain_sharing_alerts
from watchmill.streaming.arrivals import read_event_stream, read_landing_stream
from watchmill.streaming.dedup import maintain_unique_events
from watchmill.streaming.silver import maintain_silver
from watchmill.streaming.usage import maintain_daily_usage


def _resolve_state_folder(spark: SparkSession, folder: str) -> str:
    return folder or scratch.create_temp_folder(spark, "stream")


def stream_landing_to_silver(
    spark: SparkSession, data_dir: str, folder: str = "", every: str = ""
) -> DataFrame:
    """Stream landing files into silver, reprocessing days with late or redelivered files."""
    dataset = Dataset(spark, data_dir)
    state_folder = _resolve_state_folder(spark, folder)
    landing_folder = dataset.path("landing") if dataset.has("landing") else None
    return maintain_silver(
        read_landing_stream(dataset),
        state_folder,
        every=every,
        landing_folder=landing_folder,
    )


def stream_dedup_events(
    spark: SparkSession, data_dir: str, folder: str = "", every: str = ""
) -> DataFrame:
    """Deduplicate the stream by event ID, removing retries and late cross-day duplicates."""
    events_df = read_event_stream(Dataset(spark, data_dir))
    return maintain_unique_events(
        events_df, _resolve_state_folder(spark, folder), every=every
    )


def stream_daily_usage(
    spark: SparkSession, data_dir: str, folder: str = "", every: str = ""
) -> DataFrame:
    """Maintain provisional counts of incoming, rejected and watched events per day and segment."""
    dataset = Dataset(spark, data_dir)
    events_df = read_event_stream(dataset)
    segments_df = dataset.app_segments()
    return maintain_daily_usage(
        events_df, segments_df, _resolve_state_folder(spark, folder), every=every
    )


def stream_sharing_alerts(
    spark: SparkSession, data_dir: str, folder: str = "", every: str = ""
) -> DataFrame:
    """Emit one alert per contract and day as soon as the device limit is exceeded."""
    events_df = read_event_stream(Dataset(spark, data_dir))
    return maintain_sharing_alerts(
        events_df, _resolve_state_folder(spark, folder), every=every
    )
