"""Streaming aggregation of provisional usage counts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from watchmill.functions.numbers import total
from watchmill.operators.silver import get_rejection_rules
from watchmill.operators.staging import with_segment
from watchmill.sources import files
from watchmill.sources.tables import SnapshotTable
from watchmill.streaming.arrivals import consume

_DAILY_USAGE_SCHEMA = """
    file_date date, app_segment string, arrived_rows bigint, accepted_rows bigint,
    rejected_rows bigint, accepted_seconds bigint"""


def usage_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the daily usage totals table stored under `folder`."""
    return SnapshotTable(spark, files.join(folder, "totals"), _DAILY_USAGE_SCHEMA)


def maintain_daily_usage(
    events: DataFrame, segments: DataFrame, folder: str, *, every: str = ""
) -> DataFrame:
    """Update and return daily arrived, accepted and rejected totals per segment under `folder`.

    Only row-level rejection rules are applied, so the totals still include duplicates and
    shared accounts. The state store holds one row per day and segment.
    """
    table = usage_table(events.sparkSession, folder)
    is_rejected = col("rejected")
    totals = (
        with_segment(events, segments)
        .withColumn("rejected", reduce(or_, get_rejection_rules().values()))
        .groupBy("file_date", "app_segment")
        .agg(
            count("*").alias("arrived_rows"),
            count_if(~is_rejected).alias("accepted_rows"),
            count_if(is_rejected).alias("rejected_rows"),
            total("total_duration", ~is_rejected).alias("accepted_seconds"),
        )
    )
    consume(
        totals,
        folder,
        lambda batch, _batch_id: table.replace(batch),
        every,
        mode="complete",
    )
    return table.read()
