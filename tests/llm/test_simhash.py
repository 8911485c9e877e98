"""Test SimHash fingerprints and grouping against a Python reference implementation."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from tests.compare import collect_multiset, collect_by_key, values
from tests.llm.samples import create_documents_df, create_df, random_words, split_words
from watchmill.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles]
    bit_counts = [
        sum(hash_value >> bit & 1 for hash_value in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    labels = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and labels[
            a
        ] != labels[b]:
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_every_set_of_differing_bits_has_a_disjoint_mask(radius):
    for fixed_bits in (0, simhash.covering_masks(3)[5]):
        masks = simhash.covering_masks(radius, fixed_bits)
        assert all(mask & fixed_bits == fixed_bits for mask in masks)
        free_bits = [1 << bit for bit in range(64) if not fixed_bits >> bit & 1]
        assert all(
            any(not m & sum(bits) for m in masks)
            for bits in combinations(free_bits, radius)
        )


def test_fingerprints_match_reference_for_edge_cases(spark):
    long_text = " ".join(random_words(random.Random(5), 20_000))
    texts = [
        None,
        "",
        " \t",
        "one",
        "One two",
        "ÉA b\xa0c\x0bd",
        "a b c d",
        "x x x x x",
    ]
    texts.append(long_text)
    actual = collect_by_key(
        simhash.compute_fingerprints(create_documents_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
    )
    assert actual == {
        doc_id: signed(reference_fingerprint(text)) for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("bucket_limit", [2048, 3])
def test_groups_are_exact_regardless_of_bucket_splitting(spark, bucket_limit):
    rng = random.Random(6)

    def flip_random_bits(value: int, count: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(150):
        chain.append(flip_random_bits(chain[-1], 4 if step % 50 == 49 else 3))
    sparse_cluster = [flip_random_bits(centre, rng.randint(0, 6)) for _ in range(300)]
    dense_cluster = [
        flip_random_bits(0, rng.randint(0, 5), bit_width=9) for _ in range(100)
    ]
    fingerprints = dict(
        zip(rng.sample(range(10_000), 551), chain + sparse_cluster + dense_cluster)
    )
    fingerprints_df = create_df(
        spark,
        zip(fingerprints, map(signed, fingerprints.values())),
        "doc_id long, fingerprint long",
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, bucket_limit=bucket_limit)
    assert collect_by_key(groups_df, "doc_id", "component_id") == reference_components(
        fingerprints, 3
    )


def test_drop_near_duplicates_keeps_one_doc_id_per_group(spark):
    text, other_text = (
        " ".join(random_words(random.Random(seed), 3000)) for seed in (7, 8)
    )
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (9, f"{text} end"),
        (3, other_text),
    ]
    docs_df = create_documents_df(spark, [*rows, (7, None), (6, ""), (None, text)])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, values(deduplicated_df, "doc_id")) == (
        docs_df.columns,
        [None, 2, 2, 3, 6],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.group_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_simhash_groups_match_python_reference(spark, given_folder):
    texts = collect_by_key(
        queries.table(spark, given_folder, "documents"), "doc_id", "text"
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", label): 1
        for doc_id, label in reference_components(fingerprints, 3).items()
    }
    assert collect_multiset(queries.simhash_groups(spark, given_folder)) == expected
