"""Count tokens per document in flat, unindexed token files.

The files contain only token IDs, with a separator after each document. They are split into blocks
regardless of document boundaries. Each task scans its blocks for separators, and a prefix scan
then gives each block the end offset of the last document before it.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_prepend,
    arrays_zip,
    col,
    expr,
    posexplode,
    size,
    when,
    zeroifnull,
)

from watchmill.llm.arrays import to_list_array
from watchmill.llm.cluster import (
    Batches,
    resolve_file_system,
    map_batches,
    stored_steps,
)
from watchmill.operators.skew import number_rows

TOKENS_PER_BLOCK = 1 << 22

_BLOCKS_PER_TASK = 64
_SCAN_RESULT_SCHEMA = "start long, ends array<long>, open_ended boolean"


def _find_separators(
    blocks: Batches, separator: int, id_type: np.dtype, total: int
) -> Batches:
    """Yield each block's document end offsets, relative to the whole token stream."""
    bytes_per_id = id_type.itemsize
    for batch in blocks:
        for block in batch.to_pylist():
            fs, path = resolve_file_system(block["path"])
            with fs.open_input_file(path) as file:
                content = file.read_at(
                    block["size"] * bytes_per_id, block["at"] * bytes_per_id
                )
            ids = np.frombuffer(content, id_type)
            ends = np.flatnonzero(ids == separator) + block["start"] + 1
            is_unterminated = (
                block["start"] + len(ids) == total and ids[-1] != separator
            )
            ends = np.append(ends, total) if is_unterminated else ends
            yield pa.record_batch(
                {
                    "start": [block["start"]],
                    "ends": to_list_array(ends, np.array([0, len(ends)])),
                    "open_ended": [is_unterminated],
                }
            )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    id_type: str = "<u2",
    block_tokens: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Count tokens per document in a directory or glob, read as one stream in path order.

    Returns zero-based doc_no and start, n_tokens excluding the separator, and `terminated`.
    A document may span any number of blocks and files. Consecutive separators delimit an empty
    document, and IDs after the last separator form an unterminated one. Empty files and directories
    yield no rows. Raises ValueError if a file's size is not a multiple of the NumPy `id_type` size.
    """
    bytes_per_id = np.dtype(id_type).itemsize
    file_listing = spark.read.format("binaryFile").load(path).select("path", "length")
    files = number_rows(file_listing, ["path"], earlier_sum={"offset": col("length")})
    first_truncated = F.min(when(col("length") % bytes_per_id != 0, col("path")))
    total_bytes, truncated_file = files.agg(
        zeroifnull(F.sum("length")), first_truncated
    ).first()
    if truncated_file:
        raise ValueError(
            f"{truncated_file} does not hold a whole number of {bytes_per_id}-byte ids"
        )
    total = total_bytes // bytes_per_id

    n_tasks = math.ceil(total / block_tokens / _BLOCKS_PER_TASK)
    blocks = (
        files.filter("length > 0")
        .withColumn(
            "at",
            expr(
                f"explode(sequence(0, length DIV {bytes_per_id} - 1, {block_tokens}))"
            ),
        )
        .selectExpr(
            "path",
            "at",
            f"least({block_tokens}, length DIV {bytes_per_id} - at) AS size",
            f"offset DIV {bytes_per_id} + at AS start",
        )
        .repartition(max(n_tasks, spark.sparkContext.defaultParallelism), "start")
    )
    scan_blocks = partial(
        _find_separators, separator=separator, id_type=np.dtype(id_type), total=total
    )
    with stored_steps(spark, "separators") as materialize:
        scan_results = materialize(
            map_batches(blocks, scan_blocks, _SCAN_RESULT_SCHEMA)
        )
        blocks_with_offsets = number_rows(
            scan_results,
            ["start"],
            earlier_max={"last_end": array_max("ends")},
            earlier_sum={"documents_before": size("ends")},
        )
    starts = array_prepend("ends", zeroifnull("last_end")).alias("starts")
    documents = blocks_with_offsets.select(
        "documents_before", "open_ended", posexplode(arrays_zip(starts, "ends"))
    ).filter("col.ends IS NOT NULL")
    terminated = ~(col("open_ended") & (col("col.ends") == total))
    return documents.select(
        (col("documents_before") + col("pos")).alias("doc_no"),
        col("col.starts").alias("start"),
        (col("col.ends") - col("col.starts") - terminated.cast("long")).alias(
            "n_tokens"
        ),
        terminated.alias("terminated"),
    )
