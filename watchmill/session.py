"""Spark session configuration for the CLI.

The library works in any session; these settings only improve performance and stability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
T = TypeVar("T")

STARTUP_SETTINGS = {
    # Above 2000 partitions Spark averages block sizes, which would hide skew from the planner.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A warehouse run has more distinct stages than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Values from spark-submit or the cluster configuration take precedence over these defaults.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a hash join instead of a sort-merge join when AQE measures one side below this size.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages in different queries reuse the same compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Minimum default on a cluster. AQE coalesces small partitions but never increases their number.
CLUSTER_SHUFFLE_PARTITIONS = 2000

# Spark sizes tasks by compressed bytes. In an in-memory sort, events take over 10x their file size
# and joined events 20x their shuffle size, so these limits amount to about 200 MB per task.
_FILE_BYTES_PER_TASK = 16 << 20
_SHUFFLE_BYTES_PER_TASK = 8 << 20


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("watchmill")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        num_cores
        if is_single_machine(spark)
        else max(CLUSTER_SHUFFLE_PARTITIONS, 4 * num_cores)
    )
    set_defaults(
        spark, {**SQL_DEFAULTS, "spark.sql.shuffle.partitions": str(num_partitions)}
    )
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for SQL settings that are not already set, and return the applied keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def small_tasks(spark: SparkSession, input_bytes: int = 0) -> Iterator[None]:
    """Temporarily limit partition sizes so each task can sort its events in memory.

    Sizes already set on the session are preserved. Spark never adds shuffle partitions, so the
    initial partition count is raised if the on-disk size, `input_bytes`, requires it.
    """
    size_settings = {
        "spark.sql.files.maxPartitionBytes": _FILE_BYTES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_TASK,
    }
    num_partitions = ceil(input_bytes / _SHUFFLE_BYTES_PER_TASK)
    if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        size_settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )
    applied_keys = set_defaults(
        spark, {key: str(value) for key, value in size_settings.items()}
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Wait for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=16) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
