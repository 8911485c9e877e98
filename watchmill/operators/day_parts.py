"""Assign rows to balanced, date-ordered partitions so that they are shuffled only once.

Partitioned rows can be grouped and joined without another shuffle on any keys that include
`PARTITION_COLUMN`. They can also be written by day without repartitioning, since each partition
holds a contiguous range of days or part of one day.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    try_element_at,
    unix_date,
    xxhash64,
)

PARTITION_COLUMN = "_part"

# A task buffers its events twice, sorting once to deduplicate and once to write, which takes about
# 500 bytes per event. Below the minimum row count, an extra task is not worth the overhead.
ROWS_PER_PART = 250_000
_MIN_ROWS_PER_PARTITION = 10_000


class DayPartitioner:
    """Partitions by daily row counts, keyed by unix_date. Inaccurate counts only cause skew."""

    def __init__(self, spark: SparkSession, rows_per_day: Mapping[int, int]) -> None:
        self._days = dict(sorted(rows_per_day.items())) or {0: 1}
        total_rows = sum(self._days.values())
        parallelism = spark.sparkContext.defaultParallelism
        self.count = max(
            ceil(total_rows / ROWS_PER_PART),
            min(parallelism, total_rows // _MIN_ROWS_PER_PARTITION),
            2,
        )
        self._size = ceil(total_rows / self.count)

    def part_of(self, day_column: str, key: str) -> Column:
        """Compute `PARTITION_COLUMN`. Rows with the same day and key get the same partition id."""
        offsets = accumulate(self._days.values(), initial=0)
        map_entries = ", ".join(
            f"{day}, array({offset}L, {row_count}L)"
            for (day, row_count), offset in zip(self._days.items(), offsets)
        )
        day_span = try_element_at(expr(f"map({map_entries})"), unix_date(day_column))
        position = day_span[0] + pmod(xxhash64(key), day_span[1])
        partition_id = call_function("div", position, lit(self._size)).cast("int")
        return coalesce(partition_id, lit(0)).alias(PARTITION_COLUMN)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows by the partition id in `PARTITION_COLUMN`."""
        return df.repartitionById(self.count, col(PARTITION_COLUMN))
