"""Tests for best-fit packing, using an exhaustive bin search and sequence round trips."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_multiset, collect_by_key
from tests.llm.samples import (
    create_documents_df,
    create_df,
    random_words,
    with_conflicting_columns,
)
from watchmill.llm import packing, queries
from watchmill.llm.tokenizer import Vocabulary

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
COSTS = {16: 20, 32: 33, 64: 80}


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_each_chunk_is_assigned_to_best_fit_bin(lengths):
    lengths.sort(reverse=True)
    bin_ids, offsets, capacities = packing.best_fit_decreasing(lengths, COSTS)
    free_space, loads = [], Counter()
    for i, (length, bin_id, offset) in enumerate(zip(lengths, bin_ids, offsets)):
        if not any(space >= length for space in free_space):
            candidate_sizes = [size for size in COSTS if size >= length]
            free_space.append(
                min(
                    candidate_sizes,
                    key=lambda size: COSTS[size] / min(size, sum(lengths[i:])),
                )
            )
        assert free_space[bin_id] == min(
            space for space in free_space if space >= length
        )
        assert offset == loads[bin_id]
        free_space[bin_id] -= length
        loads[bin_id] += length
    assert capacities == [
        min(size for size in COSTS if size >= load) for load in loads.values()
    ]


def test_opens_cheapest_bin_size_and_shrinks_to_fit():
    assert packing.best_fit_decreasing([40, 20, 16, 16], COSTS) == (
        [0, 0, 1, 1],
        [0, 40, 0, 16],
        [64, 32],
    )
    assert packing.best_fit_decreasing([6, 6, 6], {6: 7, 10: 10})[2] == [6, 6, 6]


def test_every_token_is_packed_exactly_once_regardless_of_partitioning(spark):
    rng = random.Random(13)
    rows = [(doc_id, int(rng.lognormvariate(2.5, 1))) for doc_id in range(2000)]
    rows += [(-1, None), (-2, 0), (-3, 64), (-4, 10_000), (None, 5), *[(-5, 9)] * 1000]
    lengths_df = with_conflicting_columns(create_df(spark, rows, LENGTHS_SCHEMA))
    placements = packing.pack_documents(lengths_df, COSTS, shard_pieces=500).collect()

    expected_chunks = [
        (doc_id, offset, min(64, n - offset))
        for doc_id, n in rows
        for offset in range(0, n or 0, 64)
    ]
    assert Counter(
        (row.doc_id, row.doc_offset, row.n_tokens) for row in placements
    ) == Counter(expected_chunks)
    loads = Counter()
    for row in sorted(placements, key=lambda row: row.sequence_offset):
        assert row.sequence_offset == loads[row.sequence_id, row.capacity]
        loads[row.sequence_id, row.capacity] += row.n_tokens
    assert len(loads) == len({row.sequence_id for row in placements})
    assert all(
        size == min(s for s in COSTS if s >= load) for (_, size), load in loads.items()
    )
    assert loads.total() > 0.95 * sum(size for _, size in loads)
    repacked_df = packing.pack_documents(
        lengths_df.repartition(7), COSTS, shard_pieces=500
    )
    assert collect_multiset(repacked_df) == Counter(map(tuple, placements))


def test_sequences_contain_document_tokens_and_padding(spark):
    texts = [
        None,
        "",
        *(" ".join(random_words(random.Random(size), size)) for size in range(1, 40)),
    ]
    docs = create_documents_df(
        spark, [*enumerate(texts), (None, "no id"), (2, texts[2])]
    )
    encoded_df = Vocabulary(spark, queries.resolve_tokenizer_path()).encode(
        docs, end_id=2
    )
    placements = packing.pack_documents(
        encoded_df.withColumn("n_tokens", F.size("ids")), COSTS
    )
    sequences = collect_by_key(
        packing.fill_sequences(placements, encoded_df, pad_id=-1), "sequence_id", "ids"
    )

    tokens_by_doc = dict(map(tuple, encoded_df.collect()))
    loads = defaultdict(int)
    for row in placements.collect():
        ids = sequences[row.sequence_id]
        chunk = tokens_by_doc[row.doc_id][row.doc_offset :][: row.n_tokens]
        assert (len(ids), ids[row.sequence_offset :][: row.n_tokens]) == (
            row.capacity,
            chunk,
        )
        loads[row.sequence_id] += row.n_tokens
    assert all(
        set(ids[loads[sequence_id] :]) <= {-1} for sequence_id, ids in sequences.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(create_df(spark, [], LENGTHS_SCHEMA)).collect() == []
