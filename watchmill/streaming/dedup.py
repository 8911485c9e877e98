"""Deduplicate an event stream that contains retries and late-arriving duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from watchmill.days import compact
from watchmill.functions.dates import to_batch_date
from watchmill.operators.events import PAYLOAD_FIELDS
from watchmill.operators.frames import union_all
from watchmill.sources import files, scratch
from watchmill.sources.tables import DayPartitionedTable
from watchmill.streaming.arrivals import ROCKSDB_STATE_STORE_CONF, consume

_UNIQUE_EVENTS_SCHEMA = """
    event_id string, file_date date, contract string, mac string, total_duration bigint,
    app_name string, copies bigint, line_no bigint, batch_date string"""
_ROW_COLUMNS = ["file_date", "line_no", *PAYLOAD_FIELDS]


def event_table(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the deduplicated events table stored under `folder`."""
    return DayPartitionedTable(
        spark,
        files.join(folder, "events"),
        _UNIQUE_EVENTS_SCHEMA,
        "batch_date",
        key="event_id",
    )


def maintain_unique_events(
    events: DataFrame, folder: str, *, every: str = ""
) -> DataFrame:
    """Upsert deduplicated events into a table under `folder` and return its contents.

    Each event ID keeps its occurrence count and its earliest row by file date and line number,
    regardless of arrival order. The state store holds only a count and the min and max dates per
    ID, which bound the partitions that can contain its stored record. Event rows bypass the state
    store and are compared with that record to select the earliest.
    """
    spark = events.sparkSession
    table = event_table(spark, folder)
    event_rows = events.filter(col("_id").isNotNull()).select(
        col("_id").alias("event_id"), *_ROW_COLUMNS
    )
    event_stats = event_rows.groupBy("event_id").agg(
        count("*").alias("copies"),
        F.min("file_date").alias("first_date"),
        F.max("file_date").alias("last_date"),
    )

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        with scratch.temp_workspace(spark, "changed") as workspace:
            batch = scratch.materialize(batch, "batch", workspace.path)
            min_date, max_date = batch.agg(
                F.min("first_date"), F.max("last_date")
            ).first()
            if min_date is None:
                return
            days = [
                day
                for day in table.days()
                if compact(min_date) <= day <= compact(max_date)
            ]
            existing_rows = table.read(days).join(
                batch.filter("copies > 1"), "event_id", "left_semi"
            )
            # Counts only increase, so replaying a batch is idempotent.
            row_struct = when(isnotnull("line_no"), struct(*_ROW_COLUMNS))
            updates = (
                union_all([existing_rows, batch])
                .groupBy("event_id")
                .agg(F.min(row_struct).alias("first"), F.max("copies").alias("copies"))
                .select("event_id", "first.*", "copies")
                .withColumn("batch_date", to_batch_date(col("file_date")))
            )
            table.merge(
                scratch.materialize(updates, "changed", workspace.path), within=days
            )

    stream = union_all([event_stats, event_rows])
    consume(
        stream,
        folder,
        upsert_batch,
        every,
        mode="update",
        defaults=ROCKSDB_STATE_STORE_CONF,
    )
    return table.read().drop("line_no", "batch_date")
