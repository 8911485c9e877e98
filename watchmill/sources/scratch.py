"""Scratch space on shared cluster storage, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchmill.session import is_single_machine, run_concurrently
from watchmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only on a single machine."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_machine(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="watchmill-"))
    return sc.getCheckpointDir()


def temp_workspace(spark: SparkSession, label: str) -> files.TempFolder:
    """Create a shared temporary folder that is deleted when its `with` block exits."""
    return files.TempFolder(spark, get_shared_folder(spark), f"watchmill-{label}")


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder, deleted on application exit, and return its path."""
    return temp_workspace(spark, label).path


def materialize(
    rows: DataFrame, label: str, folder: str | None = None, *, dense: bool = False
) -> DataFrame:
    """Write `rows` to Parquet under `folder` (or a new temporary folder) and read them back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also preserves
    column pruning and gives the planner accurate size statistics. `dense` uses the same compression
    codec as the persistent tables, trading speed for smaller files.
    """
    spark = rows.sparkSession
    path = files.join(folder or create_temp_folder(spark, label), label)
    rows.write.parquet(path, compression=files.PARQUET_CODEC if dense else None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(
    dfs: Mapping[str, DataFrame], folder: str | None = None, *, dense: bool = False
) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently, using their keys as labels."""
    spark = next(iter(dfs.values())).sparkSession
    materialize_df = partial(materialize, folder=folder, dense=dense)
    tasks = {name: partial(materialize_df, df, name) for name, df in dfs.items()}
    return run_concurrently(spark, tasks)
