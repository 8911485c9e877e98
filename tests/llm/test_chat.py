"""Reference and round-trip tests for chat windowing. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, length

from tests.compare import collect_by_key
from tests.llm.samples import create_df, random_words, with_conflicting_columns
from watchmill.llm import chat, queries

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_STRINGS = [
    chat.START,
    chat.SEPARATOR,
    chat.END,
    "</s>",
    "[INST]",
    "[/INST]",
    "<s>",
    "<",
    "[",
    "|",
]
ADVERSARIAL_STRINGS += ["\\", "\\", "/s>", "INST]", "$1", "\n", "😀", "ok"]


def reference_windows(
    turns: list[tuple[str, str]], budget: int, history: int, segment_size: int
) -> list:
    """Return the indices of the repeated context turns and of the new turns for each window."""
    sizes = [len(role) + len(text) + 3 for role, text in turns]
    segment_ids = [start // segment_size for start in accumulate(sizes, initial=0)]
    system_prefix = [0] if turns[0][0] == "system" else []
    capacity = budget - sum(sizes[: len(system_prefix)])
    windows = []
    for i in range(len(system_prefix), len(turns)):
        if windows and segment_ids[i] == segment_ids[i - 1]:
            if (
                sum(sizes[j] for indices in windows[-1] for j in indices) + sizes[i]
                <= capacity
            ):
                windows[-1][1].append(i)
                continue
        context_budget = min(history, capacity - sizes[i])
        context = [
            j for j in range(len(system_prefix), i) if sum(sizes[j:i]) <= context_budget
        ]
        windows.append((context, [i]))
    if system_prefix and (not windows or segment_ids[1] > 0):
        windows.insert(0, ([], []))
    (_, first_new), *rest = windows
    return [
        ([], system_prefix + first_new),
        *((system_prefix + context, new) for context, new in rest),
    ]


def test_windows_match_reference_implementation(cluster):
    rng = random.Random(16)
    conversations = {0: [("system", "alone")]}
    for conv_id in range(1, 40):
        n_turns = rng.choice([2, 9, 150])
        roles = rng.choices(["user", "assistant", "system"], [5, 5, 1], k=n_turns)
        roles[0] = rng.choice(["system", "user"])
        word_counts = rng.choices([0, 1, 3, 8, 90], [4, 8, 8, 4, 1], k=len(roles))
        conversations[conv_id] = [
            (r, " ".join(random_words(rng, n))) for r, n in zip(roles, word_counts)
        ]
    rows = [
        (k, 7 * i, *turn)
        for k, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)

    expected = {}
    for conv_id, turns in conversations.items():
        for context, new in reference_windows(turns, 150, 60, 500):
            window_turns = [turns[i] for i in context + new]
            n_tokens = sum(len(role) + len(text) + 3 for role, text in window_turns)
            targets = [turns[i][1] for i in new if turns[i][0] == "assistant"]
            expected[conv_id, new[0]] = (
                len(context),
                n_tokens,
                n_tokens > 150,
                window_turns,
                targets,
            )

    windows = chat.format_conversations(
        create_df(cluster, rows, TURNS_SCHEMA), 150, 60, length, 500
    )
    text = col("text")
    actual = windows.select(
        *windows.columns[:5],
        chat.parse_turns(text),
        chat.extract_masked_texts(text, col("loss_spans")),
    ).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_escaping_round_trips_and_leaves_no_control_strings(spark):
    rng = random.Random(17)
    texts = [
        "".join(rng.choices(ADVERSARIAL_STRINGS, k=rng.randint(0, 8)))
        for _ in range(2000)
    ]
    benign_text = r"if a < b[0] || c: print('\n<b>')"
    escaped_col = chat.escape(col("text"))
    texts_df = create_df(spark, zip([benign_text, *texts]), "text string")
    actual = texts_df.select("text", escaped_col, chat.unescape(escaped_col)).collect()
    assert actual[0] == (benign_text,) * 3
    assert all(text == unescaped for text, _, unescaped in actual)
    assert not any(
        control in escaped
        for _, escaped, _ in actual
        for control in chat.CONTROL_STRINGS
    )


def test_edge_case_conversations_round_trip(spark):
    adversarial_text = "".join(ADVERSARIAL_STRINGS)
    long_text = "word " * 100_000
    ordered_turns = {
        1: [
            (0, "user", adversarial_text),
            (1, "assistant", adversarial_text + "<"),
            (2, adversarial_text, "|"),
        ],
        2: [(0, None, "x"), (1, "assistant", None), (1, "user", "a"), (1, "user", "b")],
        3: [
            (5, "assistant", "twice"),
            (5, "assistant", "twice"),
            (None, "assistant", "last"),
        ],
        4: [(0, "system", "s"), (1, "assistant", long_text), (2, "assistant", "after")],
        None: [(0, "user", "no id")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    windows = chat.format_conversations(
        with_conflicting_columns(create_df(spark, rows, TURNS_SCHEMA))
    )

    def compute_digests(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        return len(turns), full_digest, len(loss_text), loss_digest

    digests = queries.conversation_digests(windows)
    assert collect_by_key(digests, *digests.columns[:5]) == {
        k: compute_digests(turns) for k, turns in ordered_turns.items()
    }


def test_empty_input_returns_no_windows_and_invalid_history_raises(spark):
    assert chat.format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        chat.format_conversations(
            create_df(spark, [], TURNS_SCHEMA), budget=10, history=10
        )
