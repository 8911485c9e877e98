"""Operations on flattened events: export records with their payload unnested, before cleaning.

The columns are _index, _type, _id, _score, contract, mac, total_duration, app_name, file_date and
line_no, whether the events come from the lake or from landing files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, trim

from watchmill.functions.formats import is_missing

# Maps flattened column names to fields in a record's _source.
PAYLOAD_FIELDS = {
    "contract": "Contract",
    "mac": "Mac",
    "total_duration": "TotalDuration",
    "app_name": "AppName",
}
CONTENT_COLUMNS = ["_index", "_type", "_id", *PAYLOAD_FIELDS, "file_date"]
TEXT_COLUMNS = ["_index", "_type", "contract", "mac", "app_name"]


def flatten(records_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten dated export records from a batch or a stream, passing through `extra_columns`."""
    payload_exprs = [
        f"_source.{field} AS {name}" for name, field in PAYLOAD_FIELDS.items()
    ]
    metadata_columns = ["file_date", "line_no", *extra_columns]
    return records_df.selectExpr(
        "_index", "_type", "_id", "_score", *payload_exprs, *metadata_columns
    )


def filter_latest_days(events_df: DataFrame, num_days: int) -> DataFrame:
    """Return the events from the latest `num_days` days that have data.

    The dates are collected first so that the filter uses literals and can prune the scan.
    """
    latest_dates_df = (
        events_df.select("file_date")
        .distinct()
        .orderBy(desc("file_date"))
        .limit(num_days)
    )
    return events_df.filter(
        col("file_date").isin([day for (day,) in latest_dates_df.collect()])
    )


def is_complete() -> Column:
    """Check whether a flattened event has an id and all four payload fields."""
    condition = col("total_duration").isNotNull()
    for name in ("_id", "contract", "mac", "app_name"):
        condition &= ~is_missing(col(name))
    return condition


def trim_text_columns(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from `TEXT_COLUMNS`."""
    return df.withColumns({name: trim(name) for name in TEXT_COLUMNS})


def filter_complete_events(events_df: DataFrame) -> DataFrame:
    """Return complete events with text columns trimmed, except the id. Duplicates are kept."""
    return trim_text_columns(events_df.filter(is_complete())).select(CONTENT_COLUMNS)


def summarize_completeness(events_df: DataFrame) -> DataFrame:
    """Return one row with the input, output and removed row counts for `filter_complete_events`."""
    rows_before = count("*")
    rows_after = count_if(is_complete())
    return events_df.agg(
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        (rows_before - rows_after).alias("rows_removed"),
    )
