"""Cluster utilities for operators: materialization, code distribution and shared file access."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from itertools import count
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import watchmill
from watchmill.operators.frames import estimate_source_bytes
from watchmill.session import set_defaults
from watchmill.sources import files, scratch

Batches = Iterator[pa.RecordBatch]
Materializer = Callable[[DataFrame], DataFrame]

# A hash table of this many ids takes less than 100 MB.
MAX_BROADCAST_IDS = 1_000_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets steps repeated in a loop reuse their compiled codegen classes.
    "spark.sql.codegen.useIdInClassName": "false",
}

# The JVM and the Python worker each hold a few copies of a batch, all off-heap.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the SQL settings that are not already set on the session."""
    applied_keys = set_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to shared storage, cleaned up on exit.

    A materialized step survives executor loss, so its shuffle files are freed once it is written.
    Within the block, Spark also optimizes skewed joins even if that requires an extra shuffle.
    """
    step_counter = count()
    with default_settings(spark, _STEP_SETTINGS), scratch.temp_workspace(
        spark, label
    ) as workspace:
        yield lambda df: scratch.materialize(
            df, f"step{next(step_counter)}", workspace.path
        )


def ship_package(spark: SparkSession) -> None:
    """Ship this package's sources once per SparkContext, so executors don't need it installed."""
    package_dir = Path(watchmill.__file__).parent
    with _ship_lock:
        # A package that is not a directory came from an archive, which Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = files.join(
            scratch.create_temp_folder(spark, "code"), "watchmill-sources.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _shipped_contexts.add(spark.sparkContext)


def _run_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Yield the batches produced by `function`, then release unused memory to the OS.

    Spark reuses Python workers across tasks. Without this, a worker would stay at its peak memory
    usage, even while it sits idle and other stages fill the executor's heap.
    """
    # Sharing an allocator lets Arrow reuse memory freed by NumPy, and one call releases both.
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from function(batches)
    finally:
        # PyArrow releases whichever pool is the default, so release before restoring the old pool.
        system_pool.release_unused()
        pa.set_memory_pool(previous_pool)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `function` with `mapInArrow`, after shipping this package to the executors.

    Sets a small Arrow batch byte limit unless the session already has one. The limit is left in
    place because the result is evaluated lazily.
    """
    set_defaults(df.sparkSession, _BATCH_SETTINGS)
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_run_and_release_memory, function), schema)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split, so that all cores are used."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    is_small = (
        estimate_source_bytes(df) < split_bytes
        and 0 < len(df.inputFiles()) < parallelism
    )
    return df.repartition(parallelism) if is_small else df


def exclude_doc_ids(
    docs: DataFrame, excluded: DataFrame, broadcast_limit: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Drop rows whose doc_id appears in `excluded`, using a null-safe anti join.

    Up to `broadcast_limit` distinct ids are broadcast to avoid shuffling the documents. Above that,
    a shuffle hash join avoids sorting them.
    """
    ids = scratch.materialize(excluded.select("doc_id").distinct(), "unwanted")
    ids = ids.hint("broadcast" if ids.count() <= broadcast_limit else "shuffle_hash")
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for use inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
