"""Format conversations as training windows that fit a token budget.

Each turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>`. Conversations are split into
windows at turn boundaries using prefix sums of token counts. Every window starts with the system
prompt, if there is one, and repeats as much recent history as fits. The loss mask covers each
assistant message only in the window where it first appears.

Very long conversations are first split into segments by a distributed prefix scan, so no task holds
more than one segment of a conversation. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from watchmill.llm.text import bind
from watchmill.operators.frames import union_all
from watchmill.operators.skew import number_in_groups
from watchmill.sources import scratch

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
SYSTEM, ASSISTANT = "system", "assistant"
TOKEN_BUDGET = 1024
HISTORY_TOKENS = 256
SEGMENT_TOKENS = 1 << 16

# Strings that must be escaped in text: the special token prefix and other chat templates' markers.
CONTROL_STRINGS = ["<|", "<s>", "</s>", "[INST]", "[/INST]"]

_MARKERS_PER_TURN = 3
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]

# Turn kinds: a segment's own turn, or history or the system prompt copied from an earlier segment.
_OWN = "own"
_HISTORY = "history"
_OPENING = "opening"


def _control_pattern(escape_pattern: str) -> str:
    """Build a regex matching a control string's first character, followed by `escape_pattern`.

    A lookahead checks for the rest of the control string, after any number of backslashes.
    """
    alternatives = [
        rf"{re.escape(first_char)}(?=\\*+(?:{'|'.join(re.escape(s[1:]) for s in strings)}))"
        for first_char, strings in groupby(
            CONTROL_STRINGS, key=lambda string: string[0]
        )
    ]
    return f"({'|'.join(alternatives)}){escape_pattern}"


def escape(text: Column) -> Column:
    """Escape each control string by adding one more backslash after its first character."""
    return regexp_replace(text, _control_pattern(""), r"$1\\")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return regexp_replace(text, _control_pattern(r"\\"), "$1")


def estimate_tokens(text: Column) -> Column:
    """Estimate one token per 1-4 letters, 1-3 digits, or other non-whitespace character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|\S"))


def _assign_segments(turns: DataFrame, history: int, segment_tokens: int) -> DataFrame:
    """Assign each turn a `segment`, copying history and system prompts into later segments."""
    sizes = turns.groupBy("conversation").agg(F.sum("tokens").alias("size"))
    long_chats = scratch.materialize(
        sizes.filter(col("size") > segment_tokens), "long_chats"
    )
    unsegmented = turns.join(long_chats, "conversation", "left_anti")
    segmented = number_in_groups(
        turns.join(long_chats, "conversation", "left_semi"),
        "conversation",
        _TURN_SORT_COLUMNS,
        earlier_sum={"before": col("tokens")},
    ).withColumn("segment", expr(f"before DIV {segment_tokens}"))

    history_turns = segmented.filter(
        col("before") % segment_tokens >= segment_tokens - history
    )
    later_segments = (
        segmented.filter("segment > 0").select("conversation", "segment").distinct()
    )
    system_prompts = segmented.filter((col("position") == 1) & (col("role") == SYSTEM))
    turns_by_kind = [
        (_OWN, unsegmented.withColumn("segment", lit(0))),
        (_OWN, segmented),
        (_HISTORY, history_turns.withColumn("segment", col("segment") + 1)),
        (_OPENING, system_prompts.drop("segment").join(later_segments, "conversation")),
    ]
    return union_all(df.withColumn("kind", lit(kind)) for kind, df in turns_by_kind)


def _aggregate_segments(segments: DataFrame) -> DataFrame:
    """Return one row per segment: `opening` (any system prompt) and `body` (with prefix sums)."""
    window_spec = Window.partitionBy("conversation", "segment").orderBy(
        "position", *_TURN_SORT_COLUMNS
    )
    stop = F.sum("tokens").over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
    position = coalesce("position", row_number().over(window_spec))
    turn = struct("position", "start", "stop", "tokens", "kind", "role", "text")

    def is_system_prompt(turn: Column) -> Column:
        return (turn.position == 1) & (turn.role == SYSTEM)

    return (
        segments.withColumns(
            {"position": position, "start": stop - col("tokens"), "stop": stop}
        )
        .withColumns({name: escape(col(name)) for name in ("role", "text")})
        .groupBy("conversation", "segment")
        .agg(sort_array(collect_list(turn)).alias("turns"))
        .filter(array_contains("turns.kind", _OWN))
        .select(
            "conversation.conv_id",
            F.filter("turns", is_system_prompt).alias("opening"),
            F.filter("turns", lambda turn: ~is_system_prompt(turn)).alias("body"),
        )
    )


def _window_spans(budget: int, history: int) -> Column:
    """Compute a segment's windows as token offsets: history start, first new turn, and end."""
    system_tokens = zeroifnull(get("opening", 0).tokens)
    capacity = budget - system_tokens

    def start_span(turn: Column) -> Column:
        min_start = turn.start - greatest(
            least(lit(history), capacity - turn.tokens), lit(0)
        )
        origin = get(F.filter("body.start", lambda start: start >= min_start), 0)
        return struct(
            origin.alias("origin"), turn.start.alias("fresh"), turn.stop.alias("stop")
        )

    def add_turn(spans: Column, turn: Column) -> Column:
        current = try_element_at(spans, lit(-1))
        closed = F.slice(spans, 1, size(spans) - 1)
        extended = array_append(closed, current.withField("stop", turn.stop))
        fits_budget = turn.stop - current.origin <= capacity
        return when(fits_budget, extended).otherwise(
            array_append(spans, start_span(turn))
        )

    spans_type = "array<struct<origin: long, fresh: long, stop: long>>"
    own_turns = F.filter("body", lambda turn: turn.kind == _OWN)
    system_only_spans = array(struct(lit(0), lit(0), lit(0))).cast(spans_type)
    return when(size(own_turns) == 0, system_only_spans).otherwise(
        aggregate(own_turns, array().cast(spans_type), add_turn)
    )


def _window_turns(span: Column, number: Column) -> Column:
    """Select a window's turns from its segment, flagging each as `new` or repeated."""
    body = F.filter(
        "body", lambda turn: (turn.start >= span.origin) & (turn.stop <= span.stop)
    )
    return concat(
        transform(
            "opening", lambda t: t.withField("new", (t.kind == _OWN) & (number == 0))
        ),
        transform(body, lambda turn: turn.withField("new", turn.start >= span.fresh)),
    )


def _loss_spans(turns: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc.offset + len(START) + length(turn.role) + len(SEPARATOR)
        span = struct(start.alias("start"), length(turn.text).alias("length"))
        is_target = turn.new & (turn.role == ASSISTANT)
        spans = when(is_target, array_append(acc.spans, span)).otherwise(acc.spans)
        end = start + length(turn.text) + len(END)
        return struct(end.alias("offset"), spans.alias("spans"))

    acc_type = "struct<offset: int, spans: array<struct<start: int, length: int>>>"
    return aggregate(turns, struct(lit(0), array()).cast(acc_type), add_turn).spans


def format_conversations(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history: int = HISTORY_TOKENS,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    segment_tokens: int = SEGMENT_TOKENS,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows that repeat up to `history` tokens.

    Output columns are conv_id; first_turn, the number of turns before the window's first new turn;
    n_repeated, the number of leading turns repeated from an earlier window; n_tokens; over_budget;
    text; and loss_spans, in zero-based code points. Turns are never split. A turn that does not fit
    even without history gets its own window, which is flagged as over_budget.

    Null roles and texts are treated as empty, and rows with a null conv_id form one conversation.
    Rows are ordered by turn (nulls last), role and text. Duplicate rows count as separate turns.
    """
    if not 0 <= history < budget <= segment_tokens:
        raise ValueError(
            "history must be less than the budget, and that at most segment_tokens"
        )
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turns = conversations.select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        (count_tokens(role) + count_tokens(text) + _MARKERS_PER_TURN)
        .cast("long")
        .alias("tokens"),
    )
    segments = _aggregate_segments(_assign_segments(turns, history, segment_tokens))
    windows = segments.select(
        "conv_id",
        explode(transform(_window_spans(budget, history), _window_turns)).alias(
            "turns"
        ),
    )

    def render_turn(turn: Column) -> Column:
        return concat(lit(START), turn.role, lit(SEPARATOR), turn.text, lit(END))

    n_repeated = size(F.filter("turns", lambda turn: ~turn.new))
    n_tokens = aggregate("turns.tokens", lit(0).cast("long"), lambda acc, x: acc + x)
    return windows.select(
        "conv_id",
        (get("turns", n_repeated).position - 1).alias("first_turn"),
        n_repeated.alias("n_repeated"),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget).alias("over_budget"),
        array_join(transform("turns", render_turn), "").alias("text"),
        _loss_spans(col("turns")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse a window's text into an array of (role, text) structs."""

    def parse_turn(parts: Column) -> Column:
        role = substr(parts[0], lit(len(START) + 1))
        return struct(unescape(role).alias("role"), unescape(parts[1]).alias("text"))

    turns = array_remove(split(text, re.escape(END)), "")
    return transform(
        turns, lambda turn: bind(split(turn, re.escape(SEPARATOR)), parse_turn)
    )


def extract_masked_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by a window's loss mask."""
    return transform(
        loss_spans, lambda span: unescape(text.substr(span.start + 1, span.length))
    )
