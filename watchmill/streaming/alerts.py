"""Streaming alerts for contracts that exceed the daily device limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from watchmill.functions.dates import to_batch_date
from watchmill.functions.formats import is_contract, normalize_mac
from watchmill.operators.frames import collect_distinct_days
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.sources import files, scratch
from watchmill.sources.tables import DayPartitionedTable
from watchmill.streaming.arrivals import ROCKSDB_STATE_STORE_CONF, consume

_ALERTS_SCHEMA = """
    file_date date, contract_id string, device_count bigint, raised_in_batch bigint,
    batch_date string"""


def alert_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the alerts table under `folder`. Notifiers can use `raised_in_batch` as a cursor."""
    return DayPartitionedTable(
        spark, files.join(folder, "alerts"), _ALERTS_SCHEMA, "batch_date"
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Streaming deduplication shuffles every copy of a row to one task before dropping it.
    Deduplicating within each Arrow batch first limits the skew caused by hot keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates()


def maintain_sharing_alerts(
    events_df: DataFrame,
    folder: str,
    device_limit: int = DEVICE_LIMIT,
    *,
    every: str = "",
) -> DataFrame:
    """Raise one alert per contract and day, in the micro-batch where it first exceeds the limit.

    Later batches only update `device_count`. Returns all alerts so far. The state store holds one
    entry per device rather than a set per contract, avoiding skew from contracts with many devices.
    """
    spark = events_df.sparkSession
    alerts = alert_table(spark, folder)
    device = normalize_mac(col("mac")).alias("device")
    contract_devices_df = events_df.filter(
        is_contract(col("contract")) & col("mac").isNotNull()
    ).select("file_date", col("contract").alias("contract_id"), device)
    over_limit_df = (
        _deduplicate_stream(contract_devices_df)
        .groupBy("file_date", "contract_id")
        .agg(count("*").alias("device_count"))
        .filter(col("device_count") > device_limit)
        .withColumn("batch_date", to_batch_date(col("file_date")))
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.temp_workspace(spark, "changed") as workspace:
            batch_df = batch_df.withColumn(
                "raised_in_batch", lit(batch_id).cast("bigint")
            )
            batch_df = scratch.materialize(batch_df, "changed", workspace.path)
            if days := collect_distinct_days(batch_df, "batch_date"):
                # Counts and batch IDs increase monotonically, so replaying a batch is idempotent.
                merged_df = (
                    alerts.read(days)
                    .unionByName(batch_df)
                    .groupBy("batch_date", "file_date", "contract_id")
                    .agg(
                        F.max("device_count").alias("device_count"),
                        F.min("raised_in_batch").alias("raised_in_batch"),
                    )
                )
                alerts.replace_days(merged_df, days)

    consume(
        over_limit_df,
        folder,
        upsert_alerts,
        every,
        mode="update",
        defaults=ROCKSDB_STATE_STORE_CONF,
    )
    return alerts.read().select("file_date", "contract_id", "device_count")
