"""Near-duplicate detection with SimHash and covering LSH, which has no false negatives.

For a radius r there are 2^(r+1) - 1 bit masks such that any r bits lie outside at least one of them
(Pagh, "Locality-sensitive hashing without false negatives", 2016). Fingerprints within Hamming
distance r therefore share a bucket under some mask.

The members of a bucket differ only outside its mask, so an oversized bucket is split by covering
those bits in the same way. Each split halves the bits in which members can differ. This bounds the
bucket size after a few levels, regardless of skew, without losing any matching pair.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    greatest,
    inline_outer,
    isnull,
    lit,
    replace,
    reverse,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from watchmill.llm.arrays import split_batch_by_weight
from watchmill.llm.cluster import (
    Batches,
    Materializer,
    map_batches,
    repartition_small_input,
    stored_steps,
    exclude_doc_ids,
)
from watchmill.llm.text import bind, select_id_and_text, words_of
from watchmill.operators.frames import union_all
from watchmill.operators.graph import connected_components
from watchmill.sources import scratch

SHINGLE_WORDS = 3
RADIUS = 3
MAX_RADIUS = 7
BUCKET_LIMIT = 2048

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MEMBERS_PER_BATCH = 100_000


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Compute the 64-bit SimHash `fingerprint` of each distinct (doc_id, text).

    A bit is set if it is set in the XXH64 of more than half of the text's shingles, after ASCII
    lowercasing. A text shorter than a shingle counts as one shingle; one without words yields zero.
    """
    lowercased = reduce(
        lambda text, letter: replace(text, lit(letter), lit(letter.lower())),
        _UPPER_CASE,
        col("text"),
    )
    tokenized = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id",
        xxhash64("text").alias("content"),
        bind(lowercased, words_of).alias("words"),
    )
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    word_cols = [f"word{offset}" for offset in range(shingle_words)]
    shifted = [
        F.slice("words", offset + 1, n_shingles).alias(name)
        for offset, name in enumerate(word_cols)
    ]
    shingles = tokenized.select("doc_id", "content", inline_outer(arrays_zip(*shifted)))
    hashed = shingles.withColumn(
        "hash",
        when(isnull(word_cols[0]), 0).otherwise(xxhash64(concat_ws(" ", *word_cols))),
    )

    # Pack two bit counters into each sum, in its low and high 32 bits.
    bit_pairs = [
        shiftrightunsigned("hash", bit).bitwiseAND(1 << 32 | 1) for bit in range(32)
    ]
    bit_counts = hashed.groupBy("doc_id", "content").agg(
        F.count("*").alias("shingles"), array(*map(F.sum, bit_pairs)).alias("votes")
    )

    def append_majority_bits(acc: Column, votes: Column) -> Column:
        low, high = votes.bitwiseAND(2**32 - 1), shiftright(votes, 32)
        low, high = (
            (2 * count > col("shingles")).cast("long") for count in (low, high)
        )
        return shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(shiftleft(high, 32))

    fingerprint = aggregate(reverse("votes"), lit(0).cast("long"), append_majority_bits)
    return bit_counts.select("doc_id", fingerprint.alias("fingerprint"))


def covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Return signed masks containing `fixed_bits`, such that any `radius` other bits lie outside one.

    Each free bit gets a non-zero vector of radius + 1 bits. Mask v selects the bits whose vector has
    an odd dot product with v. For any `radius` vectors, some non-zero v is orthogonal to them all.
    """
    # Assign unit vectors first, so every mask gains a bit if more than `radius` bits are free.
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(64) if not fixed_bits >> bit & 1]
    masks = []
    for v in vectors:
        selected_bits = [
            bit
            for bit, vector in zip(free_bits, cycle(vectors))
            if (vector & v).bit_count() % 2
        ]
        mask = fixed_bits | sum(1 << bit for bit in selected_bits)
        masks.append((mask + 2**63) % 2**64 - 2**63)
    return masks


def _build_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int, materialize: Materializer
) -> DataFrame:
    """Build edges (a, b) that yield the same connected components as all pairs within `radius`."""
    pending, parent_masks, edge_dfs = (
        fingerprints.withColumn("mask", lit(0).cast("long")),
        [0],
        [],
    )
    while parent_masks:
        child_masks_sql = ", ".join(
            f"{parent}L, array({', '.join(f'{mask}L' for mask in covering_masks(radius, parent))})"
            for parent in parent_masks
        )
        entries = pending.selectExpr(
            "fingerprint",
            "mask AS parent",
            f"explode(array_distinct(map({child_masks_sql})[mask])) AS mask",
        ).withColumn("key", col("fingerprint").bitwiseAND(col("mask")))
        bucket_keys = ["parent", "mask", "key"]
        bucket_sizes = materialize(
            entries.groupBy(*bucket_keys).count().filter("count > 1")
        )
        entries = materialize(entries.join(bucket_sizes, bucket_keys))

        within_limit = col("count") <= max(bucket_limit, 2**radius)
        members = (
            entries.filter(within_limit)
            .groupBy(*bucket_keys)
            .agg(collect_list("fingerprint"))
        )
        link_members = partial(_link_bucket_members, radius=radius)
        edge_dfs.append(
            map_batches(members.drop(*bucket_keys), link_members, "a long, b long")
        )
        pending = entries.filter(~within_limit).select("fingerprint", "mask").distinct()
        parent_masks = [mask for (mask,) in pending.select("mask").distinct().collect()]
    return materialize(union_all(edge_dfs).distinct())


def _link_bucket_members(batches: Batches, radius: int) -> Batches:
    """Compare members within many buckets at once, yielding member-to-root edges, not all pairs."""
    for input_batch in batches:
        for batch in split_batch_by_weight(
            input_batch, input_batch[0].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
        ):
            values = batch[0].flatten().to_numpy()
            sizes = batch[0].value_lengths().to_numpy()
            bits = values.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            left = np.arange(len(values))
            roots = np.arange(len(values))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= radius
                ]
                roots = _union_sets(roots, matches, matches + offset)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"a": values[is_non_root], "b": values[roots][is_non_root]}
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each member's union-find root after merging the sets of every a[i] and b[i]."""
    while not np.array_equal(a := roots[a], b := roots[b]):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add component_id, the smallest connected doc_id, to materialized (doc_id, fingerprint) rows.

    Fingerprints within Hamming distance `radius` are linked. `bucket_limit` does not affect results.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    with stored_steps(fingerprints.sparkSession, "simhash") as materialize:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        edges = _build_edges(
            nodes.select("fingerprint"), radius, bucket_limit, materialize
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        assignments = materialize(
            nodes.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        component_ids = materialize(
            assignments.groupBy("component").agg(
                F.min("first_id").alias("component_id")
            )
        )
        labeled = assignments.join(component_ids, "component").select(
            "fingerprint", "component_id"
        )
        labeled = scratch.materialize(labeled, "groups")
    return fingerprints.join(labeled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for each distinct (doc_id, text).

    Texts without words have fingerprint zero and are matched like any other. Rows with a null ID
    are grouped but never supply the component_id, so it is null for a group of only such rows.
    """
    fingerprints = scratch.materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    return group_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep the document with the smallest ID in each group, preserving all columns.

    Rows that share an ID are kept or dropped together. Rows with a null ID are always kept.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    is_canonical = bool_or(col("doc_id") == col("component_id")).alias("leads")
    return exclude_doc_ids(
        docs, groups.groupBy("doc_id").agg(is_canonical).filter("NOT leads")
    )
