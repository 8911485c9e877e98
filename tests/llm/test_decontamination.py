"""Tests for greedy string tiling against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_by_key, values
from tests.llm.samples import create_documents_df, create_df, random_words
from watchmill.llm import decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_tiles(
    item: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = [*item, "item end"]
    text = [*text, "text end"]
    tiles = []
    while True:
        longest_match = (0, 0, 0)
        for item_pos, text_pos in product(range(len(item)), range(len(text))):
            length = 0
            while item[item_pos + length] == text[text_pos + length]:
                length += 1
            longest_match = (
                (item_pos, text_pos, length)
                if length > longest_match[2]
                else longest_match
            )
        item_pos, text_pos, length = longest_match
        if length < min_match:
            return tiles
        item[item_pos : item_pos + length], text[text_pos : text_pos + length] = [
            "used"
        ] * length, [None] * length
        tiles.append(longest_match)


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_reference_implementation(item, text, min_match):
    arrays = (np.array(tokens, np.uint64) for tokens in (item, text))
    assert decontamination.greedy_tiles(*arrays, min_match) == reference_tiles(
        item, text, min_match
    )


def test_find_overlaps_matches_brute_force(spark):
    rng = random.Random(9)
    vocabulary = random_words(rng, 12)
    common_prefix = random_words(rng, 6)
    items = [
        common_prefix + rng.choices(vocabulary, k=rng.randint(0, 18)) for _ in range(12)
    ]

    def generate_document() -> list[str]:
        source_item, words = rng.choice(items), []
        for _ in range(rng.randint(0, 4)):
            start = rng.randrange(len(source_item))
            words += source_item[start : start + rng.randint(2, 9)] + rng.choices(
                vocabulary, k=2
            )
        return words

    texts = [generate_document() for _ in range(120)]
    expected = {}
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        tiles = reference_tiles(item, text, 3)
        n_covered = sum(length for *_, length in tiles)
        if 5 * n_covered >= 3 * len(item) or any(length >= 8 for *_, length in tiles):
            expected[doc_id, item_id] = (n_covered / len(item), sorted(tiles))

    docs = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = create_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    criteria = decontamination.ContaminationCriteria(
        min_match=3, threshold=0.6, long_tile=8
    )
    actual = decontamination.find_overlaps(docs, benchmark, criteria).collect()
    assert len(actual) == len(expected) > 30
    assert {
        row[:2]: (row.coverage, list(map(tuple, row.tiles))) for row in actual
    } == expected


def test_flags_reordered_and_reformatted_items_without_false_positives(spark):
    rng = random.Random(10)
    item = random_words(rng, 30, "abcdéü")
    filler = " ".join(random_words(rng, 200_000))
    reordered = " and then ".join(
        " ".join(item[start : start + 6]) for start in (24, 6, 18, 0, 12)
    )
    ideographs = "".join(map(chr, range(0x4E00, 0x4E14)))
    texts = {
        1: f"{filler} {reordered}",
        2: "“" + ",\n".join(item).upper() + "”",
        3: " ".join(item[22:] + item[:7]),
        4: f"前{ideographs}後",
        5: " ".join(item[25:] + item[:9]),
        6: " ".join(item[:8] * 9),
        7: re.sub(r"((\S+ ){4})", r"\1break ", " ".join(item)),
        8: "too short",
        9: "",
        10: None,
        11: " ".join(item[5:15]),
    }
    docs = create_documents_df(spark, [*texts.items(), (3, texts[3]), (None, texts[2])])
    benchmark_rows = [(1, " ".join(item))] * 2 + [
        (None, ideographs),
        (2, "too short"),
        (3, None),
        (4, ""),
    ]
    benchmark = create_df(spark, benchmark_rows, BENCHMARK_SCHEMA)
    flags = decontamination.flag_contaminated(docs, benchmark)
    expected_coverage = {1: 1.0, 2: 1.0, 3: 0.5, 4: 1.0, 11: 1 / 3, None: 1.0}
    expected = {
        doc_id: (doc_id in expected_coverage, expected_coverage.get(doc_id))
        for doc_id in [*texts, None]
    }
    assert collect_by_key(flags, "doc_id", "contaminated", "coverage") == expected
    clean_df = decontamination.drop_contaminated(docs, benchmark)
    assert (clean_df.columns, values(clean_df, "doc_id")) == (
        docs.columns,
        [5, 6, 7, 8, 9, 10],
    )


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a b c d e")]), ([(1, "a b c d e")], [])]
)
def test_empty_corpus_or_benchmark_returns_no_overlaps(spark, docs, items):
    benchmark = create_df(spark, items, BENCHMARK_SCHEMA)
    assert decontamination.find_overlaps(
        create_documents_df(spark, docs), benchmark
    ).isEmpty()
