"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Rule order affects only the cost, not which texts are kept. Each rule is therefore profiled on a
sample, and those that reject the most texts per unit of time run first. The cascade is a single
column expression, with no shuffle and no Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    count,
    expr,
    get,
    inline,
    isnull,
    java_method,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from watchmill.llm.cluster import repartition_small_input
from watchmill.llm.text import bind, has_word, select_id_and_text, split_lines, words_of

SAMPLE_ROWS = 2000
PHRASE_WORDS = 3

# Common English insults. An occasional match is harmless; a high density indicates abusive text.
INSULTS = """
    asshole bastard bitch clown cretin dimwit disgusting dumbass fuck fucking idiot idiots imbecile
    jackass jerk loser losers lowlife moron morons pathetic scum scumbag shit stupid trash worthless
""".split()


@dataclass(frozen=True)
class QualityRule:
    """A rejection predicate over the columns from `build_signals`. A null result does not reject."""

    name: str
    condition: Callable[[Mapping[str, Column]], Column]

    def rejects(self, signals: Mapping[str, Column]) -> Column:
        """Return the rejection condition, treating null as false."""
        return coalesce(self.condition(signals), lit(False))


BASE_RULES = (
    QualityRule("too_few_words", lambda s: s["n_words"] < 50),
    QualityRule("repeated_phrases", lambda s: 2 * s["n_repeat_words"] > s["n_words"]),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda s: 2 * s["n_dup_lines"] > s["n_lines"]),
    QualityRule("many_symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    QualityRule(
        "word_length",
        lambda s: ~s["word_chars"].between(3 * s["n_words"], 10 * s["n_words"]),
    ),
    QualityRule("few_letters", lambda s: 2 * s["n_non_letters"] > s["word_chars"]),
    QualityRule("abusive", lambda s: 200 * s["n_insults"] > s["n_words"]),
)


def build_signals(text: Column, words: Column) -> dict[str, Column]:
    """Build the quality signal columns by name. A signal is evaluated only when it is needed."""
    lines = F.filter(split_lines(text), has_word)
    punctuation = lit(".,;:!?\"'()")
    insults = F.filter(
        words, lambda word: lower(btrim(word, punctuation)).isin(INSULTS)
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_non_letters": regexp_count(text, lit(r"[^a-z\s\p{L}\p{M}]")),
        "n_lines": size(lines),
        "n_dup_lines": bind(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_phrase_words(words),
        "n_insults": size(insults),
    }
    return {"text": text, "words": words} | {
        name: n.cast("long") for name, n in counts.items()
    }


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, in O(n log n)."""

    def hash_phrase(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(PHRASE_WORDS)))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.phrase.isin(
                get(sorted_entries, i - 1).phrase, get(sorted_entries, i + 1).phrase
            )

        return sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(PHRASE_WORDS)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(phrase_hashes: Column) -> Column:
        entries = transform(
            phrase_hashes, lambda p, i: struct(p.alias("phrase"), i.alias("start"))
        )
        return when(
            size(array_distinct(phrase_hashes)) == size(phrase_hashes), 0
        ).otherwise(
            bind(bind(sort_array(entries), find_duplicate_starts), count_covered_words)
        )

    last_start = size(words) - PHRASE_WORDS
    phrase_hashes = transform(sequence(lit(0), last_start), hash_phrase)
    return when(last_start > 0, bind(phrase_hashes, count_repeated_words)).otherwise(0)


def _with_signals(func: Callable[[dict[str, Column]], Column]) -> Column:
    """Apply `func` to the signals of the `text` column, splitting it into words only once."""
    text = coalesce("text", lit(""))
    return bind(words_of(text), lambda words: func(build_signals(text, words)))


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: runtime per rule and text count per set of rejecting rules."""

    nanoseconds: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]

    def best_order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by rejections per unit cost, ignoring texts already rejected."""
        remaining, ordered, outcomes = list(rules), [], dict(self.outcomes)

        def score_rule(rule: QualityRule) -> tuple[float, int]:
            cost = max(self.nanoseconds[rule.name], 1)
            return (
                sum(n for names, n in outcomes.items() if rule.name in names) / cost,
                -cost,
            )

        while remaining:
            best = max(remaining, key=score_rule)
            remaining.remove(best)
            ordered.append(best)
            outcomes = {
                names: n for names, n in outcomes.items() if best.name not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Run every rule on about `sample_rows` random texts, timing each call on the executors."""

    def time_rule(rule: QualityRule, signals: Mapping[str, Column]) -> Column:
        nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
        rejected_by = when(rule.rejects(signals), rule.name)
        return struct(
            nano_time.alias("began"),
            rejected_by.alias("rule"),
            nano_time.alias("ended"),
        )

    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError(
            "a cascade needs at least one rule, and each with a name of its own"
        )
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    calls = _with_signals(
        lambda signals: array(*(time_rule(rule, signals) for rule in rules))
    )
    durations = [
        F.sum(expr(f"calls[{i}].ended - calls[{i}].began")) for i in range(len(rules))
    ]
    groups = (
        sample.select(calls.alias("calls"))
        .groupBy(array_compact("calls.rule").alias("rejecting"))
        .agg(count("*").alias("texts"), array(*durations).alias("times"))
        .collect()
    )
    return RuleProfile(
        {
            rule.name: sum(group.times[i] for group in groups)
            for i, rule in enumerate(rules)
        },
        {frozenset(group.rejecting): group.texts for group in groups},
    )


def _first_rejection(
    ordered_rules: Sequence[QualityRule], signals: Mapping[str, Column]
) -> Column:
    return coalesce(*(when(rule.rejects(signals), rule.name) for rule in ordered_rules))


def verdict(ordered_rules: Sequence[QualityRule], report: Sequence[str] = ()) -> Column:
    """Return a struct of the signals in `report` and the first rule to reject the `text` column."""

    def build_verdict(signals: dict[str, Column]) -> Column:
        def add_rejected_by(values: Column) -> Column:
            precomputed = {name: values[name] for name in report}
            return values.withField(
                "rejected_by", _first_rejection(ordered_rules, signals | precomputed)
            )

        return bind(
            struct(*(signals[name].alias(name) for name in report)), add_rejected_by
        )

    return _with_signals(build_verdict)


def evaluate_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return doc_id, the signals named in `report`, rejected_by and kept for each row.

    Rows are evaluated independently, regardless of ID. Null text is treated as empty. If several
    rules would reject a text, rejected_by names the first to run, which depends on profiled timings.
    """
    ordered_rules = profile_rules(docs, rules, sample_rows).best_order(rules)
    evaluated = repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", inline(array(verdict(ordered_rules, report)))
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that `evaluate_documents` marks as kept, preserving all columns."""
    ordered_rules = profile_rules(docs, rules, sample_rows).best_order(rules)
    return docs.filter(verdict(ordered_rules).rejected_by.isNull())
