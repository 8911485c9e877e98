"""Text and array column expressions that run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    contains,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Word delimiters in addition to the space character.
CONTROL_WHITESPACE = "\t\n\x0b\x0c\r"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, cast to the types that document operators expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once instead of per element inside a lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def whitespace_to_spaces(text: Column) -> Column:
    """Replace each ASCII whitespace character with a space. Null yields an empty string."""
    text = coalesce(text, lit(""))

    def contains_char(char: str) -> Column:
        # Spark searches bytes faster than strings.
        return contains(text.cast("binary"), lit(char.encode()))

    has_rare_whitespace = reduce(
        or_, (contains_char(char) for char in CONTROL_WHITESPACE if char != "\n")
    )
    return when(
        has_rare_whitespace, regexp_replace(text, f"[{CONTROL_WHITESPACE}]", " ")
    ).otherwise(
        when(contains_char("\n"), replace(text, lit("\n"), lit(" "))).otherwise(text)
    )


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    # Java splits on a single literal character several times faster than on a regex.
    return array_remove(split(whitespace_to_spaces(text), " "), "")


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null yields a single empty line."""
    return split(coalesce(text, lit("")), "\n")


def has_word(text: Column) -> Column:
    """Check whether the text contains at least one word, as defined by `words_of`."""
    return text.rlike(f"[^ {CONTROL_WHITESPACE}]")
