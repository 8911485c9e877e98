"""Test helpers for inspecting shuffles and Parquet writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

ShuffleSchemas = list[dict[str, str]]


class CompletedWrite(NamedTuple):
    """Metadata captured from a completed Parquet write."""

    path: str
    shuffles: ShuffleSchemas
    codecs: set[str]
    rows: int


def shuffles(df: DataFrame) -> ShuffleSchemas:
    """Return a column-to-type mapping for each shuffle in the physical plan."""
    return get_plan_node_schemas(df, "Exchange")


def get_plan_node_schemas(df: DataFrame, node_name: str) -> list[dict[str, str]]:
    """Return a column-to-type mapping for each physical plan node named `node_name`."""

    def walk_plan(node) -> Iterator[dict[str, str]]:
        if node.nodeName().strip() == node_name:
            yield {
                field.name(): field.dataType().typeName()
                for field in node.schema().fields()
            }
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        walk_plan(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def get_shuffled_types(column: str, shuffle_schemas: ShuffleSchemas) -> set[str]:
    """Return the column's data types across shuffles, or an empty set if it is never shuffled."""
    return {schema[column] for schema in shuffle_schemas if column in schema}


@contextmanager
def writes_to(fragment: str) -> Iterator[list[CompletedWrite]]:
    """Capture Parquet writes to paths containing `fragment` and assert that at least one occurs."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def parquet_spy(
        writer: DataFrameWriter, path: str, *args: object, **options: object
    ) -> None:
        original_parquet(writer, path, *args, **options)
        if fragment in path:
            footers = [
                pq.read_metadata(file) for file in Path(path).rglob("part-*.parquet")
            ]
            codecs = {
                footer.row_group(0).column(0).compression
                for footer in footers
                if footer.num_rows
            }
            row_count = sum(footer.num_rows for footer in footers)
            writes.append(CompletedWrite(path, shuffles(writer._df), codecs, row_count))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield writes
    assert writes
