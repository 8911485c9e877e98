"""DataFrame utilities shared across reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, inline, lit, struct
from pyspark.sql.types import StructType

from watchmill.days import DateRange

ROW_COUNT = "row_count"

# Below this size, a single task reads the data faster than Spark can set up a shuffle.
_SMALL_SOURCE_BYTES = 4 << 20

# A full task split across this many daily files still writes at least a megabyte per file.
_DAYS_PER_TASK = 31


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    fields = StructType.fromDDL(schema)
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def build_date_spine(
    spark: SparkSession, period: DateRange, day_column: str
) -> DataFrame:
    """Return one row for each day of the period."""
    offsets_df = spark.range(len(period), numPartitions=1)
    return offsets_df.select(
        date_add(lit(period.start), col("id").cast("int")).alias(day_column)
    )


def collect_distinct_days(df: DataFrame, day_column: str) -> list:
    """Return the sorted distinct days. Collecting is safe, as there are at most a few thousand."""
    return sorted(day for (day,) in df.select(day_column).distinct().collect())


def repartition_by_day(
    df: DataFrame, day_column: str, day_count: int | None = None
) -> DataFrame:
    """Rebalance rows by day before a partitioned write; large days are still split.

    After a shuffle on another key, every task would otherwise write a small file for every day.
    This is unnecessary for rows read directly from daily partitions. The full shuffle is skipped
    as not worth the cost if `day_count` is at most a month.
    """
    if day_count is not None and day_count <= _DAYS_PER_TASK:
        return df
    return df.hint("rebalance", day_column)


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables from Spark's plan statistics."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )


def unsplit_if_tiny(stored: DataFrame) -> DataFrame:
    """Coalesce to one partition if the source files are small, so that reports avoid a shuffle."""
    return (
        stored.coalesce(1)
        if estimate_source_bytes(stored) < _SMALL_SOURCE_BYTES
        else stored
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return an expression that expands each row into one row per record of columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def row_weight(df: DataFrame) -> Column:
    """Return how many source rows each row represents: row_count if pre-aggregated, otherwise 1."""
    return col(ROW_COUNT) if ROW_COUNT in df.columns else lit(1)


def count_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as row_count.

    The result can be re-aggregated, so one pass over the logs can feed many reports.
    """
    return df.groupBy(*keys).agg(F.sum(row_weight(df)).alias(ROW_COUNT))


def top_n(
    df: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows by `order_by`, overall or per group, with a 1-based rank_no.

    Each task emits only its local top rows, so no group is ever ranked in full.
    """
    if per:
        row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
        return df.withColumn("rank_no", row_number).filter(col("rank_no") <= n)
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
