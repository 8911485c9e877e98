"""Tests for contract similarity and audience overlap against brute-force pairwise comparison."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.compare import collect_multiset
from tests.samples import create_df
from watchmill.operators import links


def random_sets(seed: int, count: int, universe: int) -> dict[str, set[str]]:
    """Generate random sets of varying sizes, each paired with a perturbed copy."""
    rng = Random(seed)
    items = [f"item{n}" for n in range(universe)]
    sets = {}
    for i in range(count):
        base = set(rng.sample(items, rng.choice([1, 2, 3, 4, 6, 9, 20])))
        sets[f"A{i}"] = base
        sets[f"B{i}"] = {item for item in sorted(base) if rng.random() < 0.8} | {
            items[0]
        }
    return sets


def to_membership_rows(sets: dict[str, set[str]]) -> list[tuple[str, str]]:
    return [(name, item) for name, items in sets.items() for item in items]


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(Fraction(1, 2), 2), (Fraction(1, 5), 1)]
)
def test_similar_contracts_match_brute_force(spark, min_jaccard, min_shared):
    devices = random_sets(5, count=80, universe=40)
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(devices.items()), 2)
        if len(x & y) >= max(min_shared, min_jaccard * len(x | y))
    ]
    devices_df = create_df(
        spark, "contract_id string, device_mac string", to_membership_rows(devices)
    )
    similar_df = links.find_similar_contracts(devices_df, min_jaccard, min_shared)
    assert sorted(collect_multiset(similar_df).elements()) == expected


def test_default_macs_shared_by_all_contracts_generate_no_candidates(spark):
    contract_count = 500
    devices = {
        f"HN{n}": {f"tv{n}", f"box{n}", "default", "spare"}
        for n in range(contract_count)
    }
    devices_df = create_df(
        spark, "contract_id string, device_mac string", to_membership_rows(devices)
    )
    shared_df = devices_df.filter("device_mac IN ('default', 'spare')")
    shared_df = shared_df.selectExpr("*", f"{contract_count} AS holders")
    assert links.generate_candidate_pairs(
        devices_df, shared_df, Fraction(1, 2), min_shared=2
    ).isEmpty()


def test_widely_shared_devices_from_two_pools_generate_no_candidates(spark):
    devices = {f"HN{n}": {f"tv{n % 200}", f"box{n // 200}"} for n in range(40_000)}
    devices_df = create_df(
        spark, "contract_id string, device_mac string", to_membership_rows(devices)
    )
    shared_df = devices_df.selectExpr("*", "200 AS holders")
    assert links.generate_candidate_pairs(
        devices_df, shared_df, Fraction(1, 2), min_shared=2
    ).isEmpty()
