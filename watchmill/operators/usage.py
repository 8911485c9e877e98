"""Content usage and watch time metrics. `clean_df` holds the non-fraudulent silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    expr,
    greatest,
    grouping_id,
    least,
    lit,
    regexp_extract,
    sequence,
    struct,
    when,
)

from watchmill.functions.formats import DURATION_CAP
from watchmill.functions.keys import surrogate_key
from watchmill.functions.numbers import percent, divide_to_hundredths
from watchmill.operators.frames import ROW_COUNT, explode_records, count_by_keys
from watchmill.operators.staging import with_region, with_segment

DURATION_COLUMN = "total_duration_seconds"


def _aggregate_usage(
    df: DataFrame, *keys: str, seconds: str = DURATION_COLUMN
) -> DataFrame:
    return df.groupBy(*keys).agg(
        count("*").alias("session_count"), F.sum(seconds).alias("total_seconds")
    )


def build_daily_app_mart(clean_df: DataFrame) -> DataFrame:
    """Build `schemas.DAILY_APP_MART`: sessions, subscribers, devices and watch time per day and app.

    The distinct counts shuffle by contract and by device, so a dominant app does not cause skew.
    """
    sessions = count("*")
    seconds = F.sum(DURATION_COLUMN)
    metrics_df = clean_df.groupBy("batch_date", "app_name").agg(
        sessions.alias("total_sessions"),
        count_distinct("contract_id").alias("unique_contracts"),
        count_distinct("device_mac").alias("unique_devices"),
        seconds.alias("total_seconds"),
        divide_to_hundredths(seconds, lit(3600)).alias("total_hours"),
        divide_to_hundredths(seconds, sessions * 60).alias("avg_minutes_per_session"),
    )
    return metrics_df.select(surrogate_key("batch_date", "app_name").alias("pk"), "*")


def compute_daily_app_median(clean_df: DataFrame) -> DataFrame:
    """Compute the exact median and mean session duration, in minutes, per day and app.

    The median comes from a histogram with at most 86,400 rows per group, regardless of traffic.
    """
    window = Window.partitionBy("batch_date", "app_name")
    histogram_df = count_by_keys(
        clean_df, "batch_date", "app_name", DURATION_COLUMN
    ).withColumns(
        {
            "last_rank": F.sum(ROW_COUNT).over(window.orderBy(DURATION_COLUMN)),
            "sessions": F.sum(ROW_COUNT).over(window),
        }
    )
    seconds = col(DURATION_COLUMN)
    doubled_rank = col("last_rank") * 2
    lower_median = F.min(when(doubled_rank >= col("sessions"), seconds))
    upper_median = F.min(when(doubled_rank > col("sessions"), seconds))
    return histogram_df.groupBy("batch_date", "app_name").agg(
        F.sum(ROW_COUNT).alias("session_count"),
        ((lower_median + upper_median) / 2 / 60).alias("p50_minutes"),
        (F.sum(seconds * col(ROW_COUNT)) / F.sum(ROW_COUNT) / 60).alias("avg_minutes"),
    )


def compute_duration_deciles(clean_df: DataFrame) -> DataFrame:
    """Split sessions into deciles by duration and compute each decile's share of watch time.

    Instead of sorting sessions, this ranks the at most 86,400 distinct durations and calculates
    how many sessions of each duration fall into each decile.
    """
    histogram_df = count_by_keys(clean_df, DURATION_COLUMN).withColumns(
        {
            "last_rank": F.sum(ROW_COUNT).over(Window.orderBy(DURATION_COLUMN)),
            "sessions": F.sum(ROW_COUNT).over(Window.partitionBy()),
            "all_seconds": F.sum(col(DURATION_COLUMN) * col(ROW_COUNT)).over(
                Window.partitionBy()
            ),
        }
    )

    def get_last_rank(decile: Column) -> Column:
        return decile * expr("sessions div 10") + least(decile, col("sessions") % 10)

    decile = col("decile")
    last_rank = col("last_rank")
    rank_offset = greatest(last_rank - col(ROW_COUNT), get_last_rank(decile - 1))
    allocations_df = (
        histogram_df.withColumn("decile", explode(sequence(lit(1), lit(10))))
        .withColumn("taken", least(last_rank, get_last_rank(decile)) - rank_offset)
        .filter(col("taken") > 0)
    )
    seconds = F.sum(col("taken") * col(DURATION_COLUMN))
    return allocations_df.groupBy("decile").agg(
        F.sum("taken").alias("session_count"),
        F.min(DURATION_COLUMN).alias("min_seconds"),
        F.max(DURATION_COLUMN).alias("max_seconds"),
        seconds.alias("total_seconds"),
        percent(seconds, F.max("all_seconds")).alias("share_pct"),
    )


def compute_duration_cap_impact(clean_df: DataFrame) -> DataFrame:
    """Count capped sessions per day and app, and measure how much they inflate the averages."""
    seconds = col(DURATION_COLUMN)
    capped_count = count_if(seconds == DURATION_CAP)
    return clean_df.groupBy("batch_date", "app_name").agg(
        count("*").alias("session_count"),
        capped_count.alias("capped_sessions"),
        percent(capped_count * DURATION_CAP, F.sum(seconds)).alias("capped_hours_pct"),
        (avg(seconds) / 60).alias("avg_minutes"),
        (avg(when(seconds < DURATION_CAP, seconds)) / 60).alias(
            "avg_minutes_below_cap"
        ),
    )


def get_top_app_per_day(clean_df: DataFrame) -> DataFrame:
    """Return each day's top app by 'total' watch time and by 'per_session' watch time."""
    app_usage_df = _aggregate_usage(
        clean_df.filter(col("app_name").isNotNull()), "batch_date", "app_name"
    )
    seconds = col("total_seconds")
    sessions = col("session_count")
    scores = {"total": seconds, "per_session": seconds.cast("decimal(19,0)") / sessions}

    def build_top_app_record(ranked_by: str) -> dict[str, object]:
        top_app = F.min(
            struct((-scores[ranked_by]).alias("lag"), "app_name", sessions, seconds)
        )
        return {
            "ranked_by": ranked_by,
            **{
                name: top_app[name]
                for name in ("app_name", "session_count", "total_seconds")
            },
        }

    top_apps_df = app_usage_df.groupBy("batch_date").agg(
        explode_records(map(build_top_app_record, scores))
    )
    return top_apps_df.withColumn("avg_minutes", seconds / sessions / 60)


def _compute_usage_shares(df: DataFrame, group_column: str) -> DataFrame:
    """Compute usage per `group_column`, which must be low-cardinality for the global window."""
    sessions = count("*")
    seconds = F.sum(DURATION_COLUMN)
    global_window = Window.partitionBy()
    return df.groupBy(group_column).agg(
        sessions.alias("session_count"),
        count_distinct("contract_id").alias("unique_contracts"),
        (seconds / 3600).alias("total_hours"),
        percent(sessions, F.sum(sessions).over(global_window)).alias(
            "session_share_pct"
        ),
        percent(seconds, F.sum(seconds).over(global_window)).alias("hours_share_pct"),
    )


def compute_segment_share(clean_df: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Compute sessions, subscribers, hours, and session and hour shares per content segment."""
    return _compute_usage_shares(with_segment(clean_df, segments_df), "app_segment")


def compute_region_share(clean_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute sessions, subscribers, hours and session share per region."""
    return _compute_usage_shares(with_region(clean_df, regions_df), "region_name").drop(
        "hours_share_pct"
    )


def compute_plan_share(clean_df: DataFrame) -> DataFrame:
    """Compute usage per plan_code (up to three letters after a contract ID's region prefix)."""
    plan_code = regexp_extract("contract_id", "^[A-Z]{2}([A-Z]*)", 1)
    return _compute_usage_shares(
        clean_df.withColumn("plan_code", plan_code), "plan_code"
    )


def build_engagement_cube(wide_df: DataFrame) -> DataFrame:
    """Build a usage cube over content category, device manufacturer and weekday.

    rolled_up is the grouping ID: it adds 4, 2 and 1 respectively for each rolled-up dimension.
    Sessions are pre-aggregated by contract before the cube multiplies the row count by eight.
    """
    dimensions = ["app_category", "manufacturer", "day_of_week"]
    per_contract_df = _aggregate_usage(
        wide_df, *dimensions, "contract_id", seconds="duration_seconds"
    )
    cube_df = per_contract_df.cube(dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("session_count").alias("session_count"),
        count_distinct("contract_id").alias("unique_contracts"),
        (F.sum("total_seconds") / 3600).alias("total_hours"),
    )
    return cube_df.select(
        "rolled_up", *dimensions, "session_count", "unique_contracts", "total_hours"
    )


def find_always_on_devices(
    clean_df: DataFrame, min_daily_seconds: int = 72_000, min_days: int = 3
) -> DataFrame:
    """Find streaks of `min_days` or more days on which a device played at least `min_daily_seconds`."""
    high_usage_days_df = (
        clean_df.groupBy("device_mac", "event_date")
        .agg(
            F.sum(DURATION_COLUMN).alias("seconds"),
            count_if(col(DURATION_COLUMN) == DURATION_CAP).alias("capped"),
        )
        .filter(col("seconds") >= min_daily_seconds)
    )
    # Gaps and islands: with one row per device and day, date minus row number is constant in a streak.
    row_number = F.row_number().over(
        Window.partitionBy("device_mac").orderBy("event_date")
    )
    streaks_df = (
        high_usage_days_df.withColumn("run", date_sub("event_date", row_number))
        .groupBy("device_mac", "run")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.sum("seconds").alias("total_seconds"),
            F.sum("capped").alias("capped_sessions"),
        )
    )
    return streaks_df.filter(col("day_count") >= min_days).drop("run")
