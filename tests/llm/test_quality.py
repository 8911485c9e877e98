"""Tests for quality signals, filter rules and rule ordering."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error, repeat, sha2

from tests.compare import assert_matches_sql, collect_by_key, values
from tests.llm.samples import create_documents_df, random_words, split_words
from watchmill.llm import quality, queries
from watchmill.llm.quality import QualityRule, RuleProfile

SIGNALS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def by_brute_force(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_brute_force_counts(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "b",
        "A",
        "é😀",
        "#<",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x0c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(200)]
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\nx\n \n \nx \nx",
    ]
    texts.append(" ".join(rng.choices(random_words(rng, 60), k=100_000)))
    evaluated_df = quality.evaluate_documents(
        create_documents_df(spark, enumerate(texts)), report=SIGNALS
    )
    assert collect_by_key(evaluated_df, "doc_id", *SIGNALS) == dict(
        enumerate(map(by_brute_force, texts))
    )


def test_each_rule_rejects_its_violation_and_keeps_valid_text(spark):
    valid_words = random_words(random.Random(4), 60)
    # Each invalid text deliberately violates exactly one rule.
    texts = {
        None: " ".join(valid_words[:50]),
        "too_few_words": " ".join(valid_words[:49]),
        "repeated_phrases": " ".join(valid_words[:40] * 2),
        "repeated_lines": "\n".join([" ".join(valid_words), *["menu"] * 4]),
        "many_symbols": " | ".join(valid_words),
        "word_length": " ".join(word * 3 for word in valid_words),
        "few_letters": " ".join(
            f"{word[0]}{i:04}" for i, word in enumerate(valid_words)
        ),
        "abusive": " ".join([*valid_words, "Idiot!"]),
    }
    docs_df = create_documents_df(spark, enumerate(texts.values()))
    assert collect_by_key(
        quality.evaluate_documents(docs_df), "doc_id", "rejected_by"
    ) == dict(enumerate(texts))
    valid_df = quality.keep_good_documents(docs_df.union(docs_df))
    assert (valid_df.columns, values(valid_df, "doc_id")) == (docs_df.columns, [0, 0])


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [
        QualityRule(name, lambda _: lit(False))
        for name in ("slow", "twin", "cheap", "rare")
    ]
    profile = RuleProfile(
        {"slow": 1000, "twin": 11, "cheap": 10, "rare": 10},
        {
            frozenset({"cheap", "twin"}): 50,
            frozenset({"slow"}): 90,
            frozenset({"rare"}): 2,
        },
    )
    assert [rule.name for rule in profile.best_order(rules)] == [
        "cheap",
        "rare",
        "slow",
        "twin",
    ]


def test_profile_rules_measures_cost_and_selectivity(spark):
    slow_rule = QualityRule(
        "slow", lambda s: sha2(repeat(s["text"], 20_000), 512).startswith("x")
    )
    short_rule = QualityRule("short", lambda s: s["n_words"] < 3)
    docs_df = create_documents_df(
        spark, [(doc_id, "word " * (1 + doc_id % 4)) for doc_id in range(400)]
    )
    profile = quality.profile_rules(docs_df, [slow_rule, short_rule])
    assert profile.outcomes == {frozenset(): 200, frozenset({"short"}): 200}
    assert profile.nanoseconds["slow"] > profile.nanoseconds["short"] > 0
    assert (
        sum(
            quality.profile_rules(
                docs_df, [short_rule], sample_rows=40
            ).outcomes.values()
        )
        < 100
    )


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        quality.RULES[0],
        QualityRule("never", lambda s: raise_error(s["text"]).isNull()),
    ]
    evaluated_df = create_documents_df(spark, [(1, "short")]).select(
        quality.verdict(rules).rejected_by
    )
    assert evaluated_df.first()[0] == "too_few_words"


def test_empty_input_returns_no_rows_and_empty_rules_raise(spark):
    assert quality.evaluate_documents(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        quality.evaluate_documents(create_documents_df(spark, []), rules=[])


def test_quality_verdicts_match_reference_sql(spark, given_folder):
    result_df = queries.quality_verdicts(spark, given_folder)
    assert_matches_sql(
        result_df, queries.load_reference_sql("quality_verdicts"), given_folder
    )
