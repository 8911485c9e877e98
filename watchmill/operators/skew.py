"""Skew-resistant joins and running aggregates that stay distributed when one key holds most rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from watchmill.operators.frames import ROW_COUNT
from watchmill.sources.scratch import materialize

ROWS_PER_SLICE = 100_000

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.01% of the rows and is
# joined without splitting, which gives the same result.
MAX_HOT_KEYS = 10_000


def salted_join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    needed: Column | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left-join a DataFrame to its own aggregate, salting each key in proportion to its row count.

    Spark cannot split a skewed join when one side is an aggregate on the join key. However, the
    aggregate provides each key's size: `summary_df` has one row per key with its row_count. A hot
    key's rows are split into slices by the hash of `spread_by`, which is stable across retries,
    and its summary row is replicated to each slice. Other keys add no overhead, and rows with a
    null key, which never match, are spread across partitions.

    Summary rows that fail `needed` are dropped unless their key is hot. If the remaining summary
    is small enough, Spark broadcasts it and `df` is not shuffled at all.
    """
    join_keys = list(join_keys)
    has_key = reduce(and_, (isnotnull(key) for key in join_keys))
    num_slices = ceil(col(ROW_COUNT) / rows_per_slice)
    summary_filter = (
        has_key if needed is None else has_key & (needed | (num_slices > 1))
    )
    # Both joins below depend on this small shuffle, so Spark knows its size before shuffling `df`.
    rebalanced_df = summary_df.filter(summary_filter).hint("rebalance", *join_keys)
    replicated_df = rebalanced_df.withColumn(
        "_slice", explode(sequence(lit(0), num_slices - 1))
    )
    # Ordering by every column keeps both summary subplans identical, so Spark computes it once.
    hot_keys_df = (
        replicated_df.filter(col("_slice") == 1)
        .orderBy(desc(ROW_COUNT), *summary_df.columns)
        .limit(MAX_HOT_KEYS)
        .select(*join_keys, num_slices.alias("_slices"))
    )
    # The salt includes the key hash and is the first join key, so sorts compare numbers, not strings.
    key_hash = xxhash64(*join_keys)
    spread_hash = xxhash64(*spread_by)
    slice_id = coalesce(pmod(spread_hash, "_slices"), lit(0))
    salted_df = df.join(broadcast(hot_keys_df), join_keys, "left").withColumn(
        "_salt", when(has_key, key_hash.bitwiseXOR(slice_id)).otherwise(spread_hash)
    )
    replicated_df = replicated_df.withColumn(
        "_salt", key_hash.bitwiseXOR(col("_slice"))
    )
    return salted_df.join(replicated_df, ["_salt", *join_keys], "left").drop(
        "_salt", "_slice", "_slices"
    )


def number_in_groups(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    earlier_max: Mapping[str, Column] | None = None,
    earlier_sum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as `position`, scaling to groups of any size.

    Each entry of `earlier_max` and `earlier_sum` adds a column with the expression's maximum or sum
    over the group's preceding rows. A plain window would sort a whole group in one task. Instead,
    rows are range-partitioned into evenly sized blocks, the window runs per block, and a group that
    spans several blocks carries forward the aggregates of its preceding blocks.
    """
    max_exprs = earlier_max or {}
    sum_exprs = {"position": lit(1), **(earlier_sum or {})}
    partitioned_df = df.repartitionByRange(key, *order).withColumn(
        "_block", spark_partition_id()
    )
    blocks_df = materialize(partitioned_df, "blocks")

    block_totals_df = blocks_df.groupBy(key, "_block").agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items()),
        *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
    )
    frame_bounds = Window.unboundedPreceding, -1
    preceding_blocks = (
        Window.partitionBy(key).orderBy("_block").rowsBetween(*frame_bounds)
    )
    carryover_df = block_totals_df.select(
        key,
        "_block",
        *(
            F.sum(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name in sum_exprs
        ),
        *(
            F.max(name).over(preceding_blocks).alias(f"_carried_{name}")
            for name in max_exprs
        ),
    ).filter(col("_carried_position").isNotNull())

    preceding_rows = (
        Window.partitionBy(key, "_block").orderBy(*order).rowsBetween(*frame_bounds)
    )
    running_aggs = {
        name: zeroifnull(F.sum(expr).over(preceding_rows))
        + zeroifnull(f"_carried_{name}")
        for name, expr in sum_exprs.items()
    } | {
        name: greatest(F.max(expr).over(preceding_rows), f"_carried_{name}")
        for name, expr in max_exprs.items()
    }
    running_aggs["position"] += 1
    # At most one group continues into each block, so there are fewer carryover rows than partitions.
    return blocks_df.join(broadcast(carryover_df), [key, "_block"], "left").select(
        *df.columns, *(expr.alias(name) for name, expr in running_aggs.items())
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    earlier_max: Mapping[str, Column] | None = None,
    earlier_sum: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Apply `number_in_groups` to all rows as a single group (a distributed prefix scan)."""
    single_group_df = df.withColumn("_all", lit(True))
    return number_in_groups(
        single_group_df, "_all", order, earlier_max, earlier_sum
    ).drop("_all")
