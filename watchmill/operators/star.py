"""The star schema: four dimensions, the viewing fact table and the wide table that joins them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    date_format,
    dayofmonth,
    dayofweek,
    desc,
    expr,
    isnull,
    lit,
    quarter,
    row_number,
    struct,
    weekofyear,
    when,
    xxhash64,
    year,
)

from watchmill.days import DateRange
from watchmill.functions.dates import date_key
from watchmill.functions.keys import pack_keys, surrogate_key, unpack_keys
from watchmill.operators.frames import build_date_spine, repartition_by_day, union_all
from watchmill.operators.staging import (
    DURATION_MINUTES_EXPR,
    with_manufacturer,
    with_segment,
)

# Defaults for attributes that no source provides yet.
CUSTOMER_SEGMENT = "Standard"
DEVICE_TYPE = "SmartTV"

DIMENSION_BY_KEY = {
    "app_key": "dim_app",
    "contract_key": "dim_contract",
    "device_key": "dim_device",
    "date_key": "dim_date",
}
NATURAL_KEYS = {
    "app_key": "app_name",
    "device_key": "device_mac",
    "contract_key": "contract_id",
}
_KEY_JOIN_ORDER = ("contract_key", "device_key", "app_key")


def build_dimension_keys(clean_df: DataFrame, key: str) -> DataFrame:
    """Return a dimension's distinct non-null natural keys, each with its surrogate `key`."""
    natural_key = NATURAL_KEYS[key]
    distinct_df = (
        clean_df.select(natural_key).distinct().filter(col(natural_key).isNotNull())
    )
    return distinct_df.select(surrogate_key(natural_key).alias(key), natural_key)


def build_dim_app(clean_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Build the app dimension from clean events, with each app's content category."""
    apps_df = with_segment(build_dimension_keys(clean_df, "app_key"), segments_df)
    return apps_df.selectExpr("app_key", "app_name", "app_segment AS app_category")


def build_dim_contract(clean_df: DataFrame) -> DataFrame:
    """Build the contract dimension from clean events."""
    return build_dimension_keys(clean_df, "contract_key").withColumn(
        "customer_segment", lit(CUSTOMER_SEGMENT)
    )


def build_dim_device(clean_df: DataFrame, oui_lookup_df: DataFrame) -> DataFrame:
    """Build the device dimension from clean events, with manufacturer and manufacturer country."""
    return with_manufacturer(
        build_dimension_keys(clean_df, "device_key"), oui_lookup_df
    ).select(
        "device_key",
        "device_mac",
        col("mac_oui").alias("oui_prefix"),
        col("device_manufacturer").alias("manufacturer"),
        col("device_country").alias("country_code"),
        lit(DEVICE_TYPE).alias("device_type"),
    )


def dim_date(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build the date dimension. Weekdays start at Sunday = 1, and weeks follow ISO 8601."""
    day = col("full_date")
    return build_date_spine(spark, date_range, "full_date").select(
        date_key(day).alias("date_key"),
        day,
        date_format(day, "MMMM").alias("month"),
        dayofweek(day).alias("day_of_week"),
        dayofmonth(day).alias("day_of_month"),
        weekofyear(day).alias("week_of_year"),
        quarter(day).alias("quarter_of_year"),
        year(day).alias("year_number"),
        lit(False).alias("is_holiday"),
    )


def build_dimensions(
    clean_df: DataFrame,
    segments_df: DataFrame,
    oui_lookup_df: DataFrame,
    date_range: DateRange,
) -> dict[str, DataFrame]:
    """Build all four dimensions, keyed by table name."""
    return {
        "dim_app": build_dim_app(clean_df, segments_df),
        "dim_contract": build_dim_contract(clean_df),
        "dim_device": build_dim_device(clean_df, oui_lookup_df),
        "dim_date": dim_date(clean_df.sparkSession, date_range),
    }


def with_log_coverage(dim_date_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Add has_logs to the date dimension: whether any flat event has that day as its file_date."""
    log_dates_df = events_df.selectExpr(
        "file_date AS full_date", "true AS has_logs"
    ).distinct()
    coverage_df = dim_date_df.join(log_dates_df, "full_date", "left").fillna(
        {"has_logs": False}
    )
    return coverage_df.select(*dim_date_df.columns, "has_logs")


def fact_views(valid_df: DataFrame) -> DataFrame:
    """Build one fact row (`schemas.FACT_VIEWS`) per staged row, hashing keys to avoid joins."""
    return valid_df.select(
        surrogate_key("event_id").alias("fact_view_key"),
        surrogate_key("contract_id").alias("contract_key"),
        surrogate_key("app_name").alias("app_key"),
        surrogate_key("device_mac").alias("device_key"),
        col("batch_date").cast("int").alias("date_key"),
        "total_duration_seconds",
        "total_duration_minutes",
        col("total_duration_seconds").alias("duration_seconds"),
    )


def get_latest_per_event(valid_df: DataFrame) -> DataFrame:
    """Return the row with the latest batch_date for each event ID.

    Merging these rows in one batch yields the same fact table as merging each day in order.
    """
    latest_first = Window.partitionBy(xxhash64("event_id"), "event_id").orderBy(
        desc("batch_date")
    )
    ranked_df = valid_df.withColumn("_rank", row_number().over(latest_first))
    return ranked_df.filter(col("_rank") == 1).drop("_rank")


def build_fact_by_lookup(
    valid_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    day_count: int | None = None,
) -> DataFrame:
    """Build fact rows (`schemas.FACT_BY_LOOKUP`) by dimension lookup; unmatched keys are null.

    `dimensions` must contain the dimension for each key in `NATURAL_KEYS`. The output is partitioned
    for writing by day; `day_count` is passed to `repartition_by_day`. Derived columns are added
    after all shuffles, and the two growing dimensions (contract and device) are joined first.
    """
    joined_df = valid_df
    for key in _KEY_JOIN_ORDER:
        natural_key = NATURAL_KEYS[key]
        joined_df = joined_df.join(
            pack_keys(dimensions[key].select(key, natural_key), key),
            natural_key,
            "left",
        )
    projected_df = joined_df.select(
        "event_id", "total_duration_seconds", "batch_date", *NATURAL_KEYS
    )
    return unpack_keys(
        repartition_by_day(projected_df, "batch_date", day_count), *NATURAL_KEYS
    ).select(
        surrogate_key("event_id").alias("fact_key"),
        "event_id",
        *NATURAL_KEYS,
        col("batch_date").alias("date_key"),
        "total_duration_seconds",
        expr(DURATION_MINUTES_EXPR),
    )


def one_big_table(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the fact table with its four dimensions; unmatched keys get null attributes.

    Returns the columns of `schemas.ONE_BIG_TABLE` followed by date_key, the partition column.
    Pass dimensions read from storage, so Spark knows their size and can split skewed joins.
    The growing contract and device dimensions join first, so their shuffles omit the others' columns.
    """
    joined_df = pack_keys(fact_df, "fact_view_key", *_KEY_JOIN_ORDER)
    for key in _KEY_JOIN_ORDER:
        joined_df = joined_df.join(
            pack_keys(dimensions[DIMENSION_BY_KEY[key]], key), key, "left"
        )
    joined_df = joined_df.join(dimensions["dim_date"], "date_key", "left")
    return unpack_keys(joined_df, "fact_view_key").selectExpr(
        "fact_view_key",
        "duration_seconds",
        "duration_seconds / 60 AS duration_minutes",
        "full_date AS event_date",
        "day_of_week",
        "month",
        "year_number",
        "quarter_of_year",
        "device_mac",
        "manufacturer",
        "country_code AS device_origin",
        "device_type",
        "app_name",
        "app_category",
        "contract_id",
        "customer_segment",
        "date_key",
    )


def hash_orphan_keys(
    fact_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Hash the set of foreign keys missing from their dimension, for each date_key that has any."""
    orphans_df = union_all(
        fact_df.select("date_key", key)
        .distinct()
        .join(dimensions[DIMENSION_BY_KEY[key]], key, "left_anti")
        .select("date_key", xxhash64(lit(key), key).alias("hash"))
        for key in NATURAL_KEYS
    )
    return orphans_df.groupBy("date_key").agg(bit_xor("hash"))


def sort_by_date(wide_df: DataFrame, day_count: int | None = None) -> DataFrame:
    """Sort the wide table by event_date, assuming it is written partitioned by date_key.

    A global sort would run the joins a second time to sample range boundaries. `day_count` is
    passed to `repartition_by_day`.
    """
    return repartition_by_day(wide_df, "date_key", day_count).sortWithinPartitions(
        "date_key", "event_date"
    )


def build_dashboard_rows(enriched_df: DataFrame, dim_date_df: DataFrame) -> DataFrame:
    """Build the same engagement columns as a full wide table build, without the large joins."""
    dated_df = enriched_df.withColumn("date_key", col("batch_date").cast("int"))
    return dated_df.join(dim_date_df, "date_key", "left").selectExpr(
        "IF(app_name IS NULL, NULL, app_segment) AS app_category",
        "device_manufacturer AS manufacturer",
        "day_of_week",
        "contract_id",
        "total_duration_seconds AS duration_seconds",
    )


def upsert(existing_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Upsert by `key`: return all incoming rows plus existing rows with no incoming match."""
    return existing_df.join(incoming_df, key, "left_anti").unionByName(incoming_df)


def detect_device_changes(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Add change_type (inserted, updated or unchanged) to the current device dimension."""
    attributes = struct("manufacturer", "country_code")
    previous_attributes_df = previous_df.select(
        "device_key", attributes.alias("earlier")
    )
    change_type = (
        when(isnull("earlier"), "inserted")
        .when(col("earlier").eqNullSafe(attributes), "unchanged")
        .otherwise("updated")
    )
    joined_df = current_df.join(previous_attributes_df, "device_key", "left")
    return joined_df.select(*current_df.columns, change_type.alias("change_type"))
