"""Read and write lookup tables as CSV with a header, string columns and RFC 4180 quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from watchmill.sources import files

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}

# Spark's nullValue defaults to the empty string. Override it with a value that never occurs.
_SENTINEL = uuid.uuid4().hex


def write_csv(rows: DataFrame, folder: str, name: str) -> str:
    """Overwrite the CSV table `name` in `folder`, preserving whitespace, and return its path."""
    path = files.join(folder, name)
    rows.write.mode("overwrite").csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
    return path


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file or table, applying `schema` by column position.

    Without a schema, columns are named from the header and read as strings. Missing values become
    null, while quoted empty strings are preserved.
    """
    return spark.read.csv(
        path, schema=schema, multiLine=True, nullValue=_SENTINEL, **_CSV_OPTIONS
    )


def read_oui_register(spark: SparkSession, path: str) -> DataFrame:
    """Read the downloaded OUI registry, selecting the three columns used by the vendor lookup."""
    registry_df = read_csv(spark, path)
    normalized_columns = [
        name.lower().replace(" ", "_") for name in registry_df.columns
    ]
    return registry_df.toDF(*normalized_columns).select(
        "assignment", "organization_name", "organization_address"
    )
