"""Declarative data checks: unique, not null, accepted range, accepted values and relationships."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from watchmill.functions.keys import pack_keys, unpack_keys
from watchmill.functions.numbers import total
from watchmill.operators.frames import explode_records, union_all

WARN, ERROR = "warn", "error"
PASS, FAIL = "pass", "fail"


@dataclass(frozen=True)
class ColumnCheck:
    """Base class for a data quality check on one column of a model."""

    name: ClassVar[str]
    model: str
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        """Return the failure count for one distinct value (cast to string), or null if it passes.

        `row_count` is the value's frequency in this model, and `parents` its frequency in the parent
        model. Both are 0 for a value that appears only in other models.
        """
        raise NotImplementedError


class Unique(ColumnCheck):
    """Counts the non-null values that occur more than once."""

    name = "unique"

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        return when(value.isNotNull() & (row_count > 1), 1)


class NotNull(ColumnCheck):
    """Counts the rows where the column is null."""

    name = "not_null"

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        return when(value.isNull(), row_count)


@dataclass(frozen=True)
class AcceptedRange(ColumnCheck):
    """Counts the rows with a value below `low` or above `high`."""

    name = "accepted_range"
    low: float
    high: float

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        return when(~value.try_cast("double").between(self.low, self.high), row_count)


@dataclass(frozen=True)
class AcceptedValues(ColumnCheck):
    """Counts the distinct non-null values that are not in `values`."""

    name = "accepted_values"
    values: tuple[str, ...]

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        return when(~value.isin(*self.values) & (row_count > 0), 1)


@dataclass(frozen=True)
class Relationship(ColumnCheck):
    """Counts the rows whose non-null value is missing from the same column of the `parent` model."""

    name = "relationships"
    parent: str

    def failures(self, value: Column, row_count: Column, parents: Column) -> Column:
        return when(value.isNotNull() & (parents == 0), row_count)


def run_checks(
    checks: Sequence[ColumnCheck], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per check with its failure count and status; `read_model` loads a model by name.

    Every check depends only on value frequencies, so all checked columns and the parent keys they
    reference are counted in a single pre-aggregated shuffle, without joins. Columns with the same
    name share most values, so each value is stored once, with a count per model.
    """
    relationships = [check for check in checks if isinstance(check, Relationship)]
    parent_models = {
        (check.model, check.column): check.parent for check in relationships
    }
    if len(parent_models) < len(relationships):
        raise ValueError("a column can have only one relationship test")

    checked_columns = [(check.model, check.column) for check in checks]
    models_by_column: dict[str, list[str]] = {}
    for model, column in dict.fromkeys(
        checked_columns + [(check.parent, check.column) for check in relationships]
    ):
        models_by_column.setdefault(column, []).append(model)
    column_names = list(models_by_column)
    count_columns = [
        f"rows_{i}" for i in range(max(map(len, models_by_column.values())))
    ]

    def get_count_column(model: str, column: str) -> str:
        return count_columns[models_by_column[column].index(model)]

    records_by_model: dict[str, list[dict[str, object]]] = {}
    for column_index, column in enumerate(column_names):
        for model in models_by_column[column]:
            indicators = {
                name: int(name == get_count_column(model, column))
                for name in count_columns
            }
            record = {
                "slot": column_index,
                "value": col(column).cast("string"),
                **indicators,
            }
            records_by_model.setdefault(model, []).append(record)

    values_df = union_all(
        read_model(model).select(explode_records(records))
        for model, records in records_by_model.items()
    )
    counts_df = (
        pack_keys(values_df, "value")
        .groupBy("slot", "value")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )

    def count_failures(check: ColumnCheck) -> Column:
        row_count = col(get_count_column(check.model, check.column))
        parent = parent_models.get((check.model, check.column))
        parent_count = col(get_count_column(parent, check.column)) if parent else lit(0)
        is_checked_column = col("slot") == column_names.index(check.column)
        return total(
            check.failures(col("value"), row_count, parent_count),
            where=is_checked_column,
        )

    results = explode_records(
        {
            "model_name": check.model,
            "column_name": check.column,
            "test_name": check.name,
            "severity": check.severity,
            "failures": count_failures(check),
        }
        for check in checks
    )
    status = (
        when(col("failures") == 0, PASS)
        .when(col("severity") == WARN, WARN)
        .otherwise(FAIL)
    )
    return unpack_keys(counts_df, "value").select(results).withColumn("status", status)


def passed(results_df: DataFrame) -> bool:
    """Return True if no check in the `run_checks` results failed. Warnings are ignored."""
    return results_df.filter(col("status") == FAIL).isEmpty()
