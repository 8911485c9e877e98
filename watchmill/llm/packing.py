"""Best-fit packing of documents into training sequences of several allowed capacities.

A document is split only if it exceeds the maximum capacity (Ding et al., "Fewer truncations improve
language modeling", 2024). The pieces are hash-partitioned into shards of bounded size, and each
shard is packed in descending order of piece length. A piece goes into the open sequence with the
tightest fit. If none has room, a new one is opened at the capacity with the lowest cost per token.
Finally, each sequence is resized to the cheapest capacity that holds its contents.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from watchmill.llm.cluster import ship_package
from watchmill.sources import scratch

CAPACITIES = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 50_000

_PLACEMENTS_SCHEMA = """
    doc_id long, doc_tokens long, doc_offset long, n_tokens long,
    sequence_id long, capacity long, sequence_offset long
"""


def sequence_costs(
    capacities: Iterable[int] = CAPACITIES,
    overhead: float = 64,
    attention_span: float = 49_152,
) -> dict[int, float]:
    """Return each capacity's cost in tokens: fixed overhead, length and a quadratic attention term.

    `attention_span` is the length at which attention costs as much as the rest of the model, about
    twelve times the model's hidden size.
    """
    return {size: overhead + size + size * size / attention_span for size in capacities}


def best_fit_decreasing(
    lengths: list[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack `lengths`, which must be sorted in descending order, into bins.

    Returns each item's bin index, each item's offset within its bin, and each bin's capacity.
    """

    def choose_capacity(min_size: int, available_tokens: int) -> int:
        """Return the capacity of at least `min_size` with the lowest cost per non-padding token."""
        candidates = (size for size in costs if size >= min_size)
        return min(
            candidates,
            key=lambda size: (costs[size] / min(size, available_tokens), size),
        )

    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = defaultdict(list)
    bin_ids = []
    offsets = []
    loads = []
    remaining_tokens = sum(lengths)
    for length in lengths:
        best_fit_index = bisect_left(free_sizes, length)
        if best_fit_index < len(free_sizes):
            free_size = free_sizes[best_fit_index]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_index]
        else:
            free_size = choose_capacity(length, remaining_tokens)
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        remaining_tokens -= length
        if not bins_by_free_size[free_size - length]:
            insort(free_sizes, free_size - length)
        bins_by_free_size[free_size - length].append(bin_id)
    return bin_ids, offsets, [choose_capacity(load, load) for load in loads]


def pack_documents(
    lengths: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack all tokens of the (doc_id, n_tokens) rows into sequences with capacities from `costs`.

    Returns one row per piece: doc_id, doc_tokens, the piece's doc_offset and n_tokens, and its
    sequence_id, capacity and sequence_offset. Rows with a zero or null token count are dropped.
    Duplicate rows and rows with a null id are packed like any other. Length ties are broken by id,
    so the result does not depend on input order or partitioning.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("at least one capacity is needed, and all must be positive")
    max_capacity = max(costs)
    pieces = (
        lengths.selectExpr(
            "CAST(doc_id AS long)", "CAST(n_tokens AS long) AS doc_tokens"
        )
        .filter("doc_tokens > 0")
        .withColumn(
            "doc_offset", expr(f"explode(sequence(0, doc_tokens - 1, {max_capacity}))")
        )
        .withColumn("n_tokens", expr(f"least({max_capacity}, doc_tokens - doc_offset)"))
    )
    # Salt identical pieces with a serial number so that they also spread across shards.
    piece_counts = scratch.materialize(pieces.groupBy(pieces.columns).count(), "pieces")
    num_shards = max(
        1, math.ceil((piece_counts.agg(F.sum("count")).first()[0] or 0) / shard_pieces)
    )
    sharded = piece_counts.withColumn(
        "copy", expr("explode(sequence(1, count))")
    ).select(
        *pieces.columns,
        pmod(xxhash64(*pieces.columns, "copy"), num_shards).alias("shard"),
    )
    sort_keys = [
        ("n_tokens", "descending"),
        *((name, "ascending") for name in pieces.columns[:3]),
    ]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        bin_ids, offsets, capacities = map(
            np.array, best_fit_decreasing(shard["n_tokens"].to_pylist(), costs)
        )
        return (
            shard.drop_columns("shard")
            .append_column(
                "sequence_id", [bin_ids * num_shards + shard["shard"].to_numpy()]
            )
            .append_column("capacity", [capacities[bin_ids]])
            .append_column("sequence_offset", [offsets])
        )

    ship_package(lengths.sparkSession)
    num_tasks = min(
        num_shards, int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        sharded.repartition(num_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, _PLACEMENTS_SCHEMA)
    )


def fill_sequences(
    placements: DataFrame, encoded_docs: DataFrame, pad_id: int
) -> DataFrame:
    """Build padded token sequences from placements and the corresponding (doc_id, ids) rows.

    Returns sequence_id, `ids` padded to capacity, and the pieces' doc_ids and starts for masking
    attention between them. Documents with the same id and length are assumed to be identical.
    """
    join_key = struct(col("doc_id").cast("long"), F.size("ids").cast("long")).alias(
        "document"
    )
    distinct_docs = encoded_docs.select(join_key, "ids").dropDuplicates(["document"])
    piece = struct(
        "sequence_offset",
        "doc_id",
        expr("slice(ids, int(doc_offset) + 1, int(n_tokens))").alias("ids"),
    )
    sequences = (
        placements.join(
            distinct_docs, struct("doc_id", "doc_tokens") == col("document")
        )
        .groupBy("sequence_id", "capacity")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("n_tokens").alias("used"),
        )
    )
    padding = array_repeat(lit(pad_id), (col("capacity") - col("used")).cast("int"))
    return sequences.select(
        "sequence_id",
        concat(flatten("pieces.ids"), padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.sequence_offset").alias("starts"),
    )
