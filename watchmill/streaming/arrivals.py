"""Streaming file sources with explicit schemas, and a runner for streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from watchmill import schemas
from watchmill.errors import UsageError
from watchmill.operators.events import flatten
from watchmill.session import set_defaults
from watchmill.sources import files
from watchmill.sources.dataset import Dataset
from watchmill.sources.landing_zone import with_file_metadata

# Use RocksDB for streams with unbounded state, which would exceed the heap without a watermark.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Cap the micro-batch size so that a crash during a large backlog loses little progress.
BYTES_PER_BATCH = 256 * 2**30


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=BYTES_PER_BATCH
    )


def _parquet(dataset: Dataset, name: str, schema: str) -> DataFrame:
    if not dataset.has(name):
        raise UsageError(f"{dataset.folder} holds no {name} to follow")
    # The file source requires a folder or a glob, so pass a single file as a glob pattern.
    pattern = (
        name if files.is_folder(dataset.spark, dataset.path(name)) else f"{{{name}}}"
    )
    return (
        _create_stream_reader(dataset.spark)
        .schema(schema)
        .parquet(dataset.path(pattern))
    )


def read_event_stream(dataset: Dataset) -> DataFrame:
    """Stream flattened events from Parquet files as they arrive in the lake."""
    return flatten(_parquet(dataset, "bronze_events.parquet", schemas.BRONZE_EVENTS))


def read_landing_stream(dataset: Dataset) -> DataFrame:
    """Stream lines from the landing zone. Lines from JSON Lines files are not numbered yet."""
    if dataset.has("landing"):
        return with_file_metadata(
            _create_stream_reader(dataset.spark).text(
                dataset.path("landing"), recursiveFileLookup=True
            )
        )
    return _parquet(dataset, "landing_lines.parquet", schemas.LANDING_LINES)


def consume(
    stream: DataFrame,
    folder: str,
    store: Callable[[DataFrame, int], None],
    every: str = "",
    *,
    mode: str = "append",
    defaults: Mapping[str, str] | None = None,
    meanwhile: Callable[[], None] = lambda: None,
) -> None:
    """Process all available micro-batches with `store`, checkpointing under `folder`, then stop.

    If `every` is a trigger interval such as "1 minute", poll for new files until stopped.
    After a crash, the last batch is replayed with the same ID and rows, so `store` must be
    idempotent. `defaults` are Spark configs for this query only, applied unless already set.
    `meanwhile` is called once a minute while the query runs, and once more after it terminates.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", files.join(folder, "_checkpoint"))
        .foreachBatch(store)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    applied_keys = set_defaults(spark, defaults or {})
    try:
        query = writer.start()
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
    try:
        while not query.awaitTermination(60):
            meanwhile()
    finally:
        query.stop()
    meanwhile()
