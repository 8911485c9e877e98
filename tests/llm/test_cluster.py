"""Tests for broadcast limits and for Python worker batch sizes and memory use."""

from __future__ import annotations

import atexit
import os
import subprocess

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import values
from tests.llm.samples import create_documents_df, create_df
from watchmill.llm.cluster import map_batches, exclude_doc_ids


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_broadcast_limit_selects_join_strategy_without_changing_result(
    cluster, limit, join
):
    docs = create_documents_df(
        cluster, [(1, "a"), (2, "b"), (2, "c"), (3, None), (3, None), (None, "d")]
    )
    filtered_df = exclude_doc_ids(
        docs, create_df(cluster, zip([2, 2, None, 9]), "doc_id long"), limit
    )
    assert join in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (filtered_df.columns, values(filtered_df, "doc_id")) == (
        docs.columns,
        [1, 3, 3],
    )


def test_long_texts_are_sent_to_workers_in_small_batches(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"texts": [len(batch)]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "lpad(id, 100000, ' ') AS text"
    )
    batch_sizes = values(map_batches(texts_df, count_batch_rows, "texts long"), "texts")
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) < 50


def test_idle_worker_releases_freed_memory_to_os(spark):
    def get_rss_mb(pid: int) -> int:
        return (
            int(subprocess.check_output(["ps", "-o", "rss=", "-p", str(pid)])) // 1024
        )

    def allocate_memory(batches):
        list(batches)
        blocks = [np.ones(8192) for _ in range(3200)]
        # Fragment the heap as a cache would: a few blocks outlive the task among the freed ones.
        atexit.register(len, blocks[::-100])
        yield pa.record_batch({"pid": [os.getpid()], "mb": [get_rss_mb(os.getpid())]})

    usage_df = map_batches(
        spark.range(1, numPartitions=1), allocate_memory, "pid long, mb long"
    )
    [(pid, task_rss_mb)] = usage_df.collect()
    assert get_rss_mb(pid) < task_rss_mb - 150
