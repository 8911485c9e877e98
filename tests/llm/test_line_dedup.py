"""Tests for line deduplication against a brute-force, all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    random_words,
    split_words,
)
from watchmill.llm import line_dedup
from watchmill.llm.line_dedup import deduplicate_lines


def brute_force_deduplicate(rows: list[tuple[int, str]], threshold: Fraction) -> dict:
    seen_word_sets, expected = set(), {}
    for doc_id, text in sorted(rows):
        kept_lines, removed_indices = [], []
        for i, line in enumerate(text.split("\n")):
            words = frozenset(split_words(line))
            if words and any(
                len(words & other) >= threshold * len(words | other)
                for other in seen_word_sets
            ):
                removed_indices.append(i)
            else:
                kept_lines.append(line)
            seen_word_sets.add(words)
        expected[doc_id] = ("\n".join(kept_lines), removed_indices)
    return expected


def mutate_line(
    rng: random.Random, words: list[str], vocabulary: list[str], max_changes: int
) -> str:
    sampled_words = rng.sample(words, max(len(words) - rng.randint(0, max_changes), 0))
    return " ".join(
        sampled_words + rng.choices(vocabulary, k=rng.randint(0, max_changes))
    )


@pytest.mark.parametrize(
    ("threshold", "options"),
    [(Fraction(4, 5), {}), (Fraction(3, 5), {"crowd": 12})],
)
def test_deduplicate_lines_matches_brute_force(spark, threshold, options):
    rng = random.Random(1)
    vocabulary = random_words(rng, 400)
    templates = [
        rng.sample(vocabulary, size)
        for size in [1, 2, 4, 5, 9, 10, 15, 20, 40, 300] * 2
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                mutate_line(rng, template, vocabulary, 4)
                for template in rng.sample(templates, 5)
            ),
        )
        for doc_id in rng.sample(range(-500, 500), 160)
    ]
    actual = deduplicate_lines(
        create_documents_df(spark, rows), float(threshold), "gone", **options
    ).collect()
    assert {
        row.doc_id: (row.text, row.gone) for row in actual
    } == brute_force_deduplicate(rows, threshold)


def test_edge_case_rows_are_handled_as_documented(spark):
    long_line = " ".join(f"w{i}" for i in range(30_000))
    cases = [
        (1, "a b c d e\n\n \t\ne\td  c b a", "a b c d e\n\n \t"),
        (2, "a b c d", ""),
        (3, "a b c x\n\nsame", "a b c x\n\nsame"),
        (3, "a b c x\n\nsame", "a b c x\n\nsame"),
        (4, "same\nown", "own"),
        (4, "other\nsame", "other"),
        (5, None, None),
        (10, "A B C D E", "A B C D E"),
        (6, "", ""),
        (None, "same", "same"),
        (7, long_line, long_line),
        (8, f"{long_line} more\nend", "end"),
        (9, "\n".join(["again"] * 20_000), "again"),
    ]
    docs = create_documents_df(spark, [row[:2] for row in cases])
    deduped_df = deduplicate_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (doc_id, text, *["extra"] * len(CONFLICTING_COLUMNS))
        for doc_id, _, text in cases
    ]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("shared_words", [8, 20])
def test_large_near_duplicate_group_generates_few_candidate_pairs(
    spark, monkeypatch, shared_words
):
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    template = " ".join(random_words(random.Random(2), shared_words))
    docs = create_documents_df(
        spark, [(doc_id, f"{template} {doc_id}") for doc_id in range(2000)]
    )
    non_empty_rows = deduplicate_lines(docs).filter("text != ''").collect()
    assert [row.doc_id for row in non_empty_rows] == [0]
    assert sum(pair_counts) < 25 * 2000


def test_small_near_duplicate_groups_verify_one_pair_per_duplicate(spark, monkeypatch):
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(candidates, *args):
        pair_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    templates = [" ".join(f"g{group}w{i}" for i in range(20)) for group in range(10)]
    docs = create_documents_df(
        spark, [(doc_id, f"{templates[doc_id % 10]} {doc_id}") for doc_id in range(100)]
    )
    non_empty_rows = deduplicate_lines(docs).filter("text != ''").collect()
    assert sorted(row.doc_id for row in non_empty_rows) == list(range(10))
    assert sum(pair_counts) == 90


def test_removes_line_when_only_one_of_many_candidates_matches(spark):
    # Lines this long pass the signature filter. Each omits a different one of the eight chunks,
    # so any two have a Jaccard similarity of 0.75.
    chunks = [" ".join(f"p{i}w{j}" for j in range(200)) for i in range(8)]
    lines = [" ".join(chunks[:i] + chunks[i + 1 :]) for i in range(8)]
    rows = list(enumerate(lines + [f"{line} more" for line in lines]))
    actual = deduplicate_lines(
        create_documents_df(spark, rows), report_as="gone"
    ).collect()
    expected = brute_force_deduplicate(rows, Fraction(4, 5))
    assert {row.doc_id: (row.text, row.gone) for row in actual} == expected


def test_word_counting_and_ordering_share_one_input_scan(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def get_cached_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    docs = spark.range(50).selectExpr(
        "id AS doc_id", "concat('a b c d e f g h ', id) AS text"
    )
    cached_before = get_cached_rdd_ids()
    conf_before = spark.conf.getAll
    actual = deduplicate_lines(docs.mapInArrow(count_rows, docs.schema)).collect()
    assert [row.doc_id for row in actual if row.text] == [0]
    # Three scans: one for the words, one for candidate verification and one for the output.
    assert rows_read.value == 3 * 50
    assert get_cached_rdd_ids() <= cached_before
    assert spark.conf.getAll == conf_before


def test_empty_input_returns_no_rows_and_invalid_threshold_raises(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        deduplicate_lines(create_documents_df(spark, []), threshold=0)
