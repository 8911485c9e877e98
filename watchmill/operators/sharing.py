"""Account sharing analysis: device counts per contract and device limit tuning.

`events_df` is either silver data or the cheaper output of `silver.validate_and_deduplicate`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    isnull,
    last,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from watchmill.functions.formats import is_canonical_mac, is_contract, is_valid_duration
from watchmill.functions.numbers import total
from watchmill.operators.frames import ROW_COUNT, count_by_keys, union_all
from watchmill.operators.silver import DEVICE_LIMIT, TOO_MANY_DEVICES
from watchmill.operators.skew import salted_join_summary

PERIOD_DEVICE_THRESHOLD = 5


def filter_valid_contracts(events_df: DataFrame) -> DataFrame:
    """Keep rows with a valid contract ID, since placeholder IDs would dominate the results."""
    return events_df.filter(is_contract(col("contract_id")))


def sum_valid_seconds() -> Column:
    """Sum a group's watch time, excluding invalid durations."""
    seconds = col("total_duration_seconds")
    return total(seconds, is_valid_duration(seconds))


def count_devices(events_df: DataFrame) -> DataFrame:
    """Count distinct MAC addresses for each valid contract, per day and over the whole period.

    The whole-period row has a null event_date. Each row includes `devices`, row_count and
    valid_seconds.
    """
    per_device_df = (
        filter_valid_contracts(events_df)
        .groupingSets(
            [
                ["contract_id", "event_date", "device_mac"],
                ["contract_id", "device_mac"],
            ],
            *("contract_id", "event_date", "device_mac"),
        )
        .agg(count("*").alias("rows"), sum_valid_seconds().alias("seconds"))
    )
    return per_device_df.groupBy("contract_id", "event_date").agg(
        count("device_mac").alias("devices"),
        F.sum("rows").alias(ROW_COUNT),
        F.sum("seconds").alias("valid_seconds"),
    )


def count_daily_devices(events_df: DataFrame) -> DataFrame:
    """Compute device_count, row_count and clean_seconds per day and valid contract.

    clean_seconds is the watch time of rows that pass every rule, ignoring the device limit.
    """
    no_other_reason = col("fraud_reasons").isin("", TOO_MANY_DEVICES)
    return (
        filter_valid_contracts(events_df)
        .groupBy("event_date", "contract_id")
        .agg(
            count_distinct("device_mac").alias("device_count"),
            count("*").alias(ROW_COUNT),
            total("total_duration_seconds", no_other_reason).alias("clean_seconds"),
        )
    )


def summarize_contract_activity(
    events_df: DataFrame, device_limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Summarize each valid contract's usage, device counts and days over the device limit."""
    devices = col("devices")
    is_period_total = isnull("event_date")
    suspect_date = when(devices > device_limit, col("event_date"))
    return (
        count_devices(events_df)
        .groupBy("contract_id")
        .agg(
            count(suspect_date).alias("suspect_days"),
            F.min(suspect_date).alias("first_suspect_date"),
            F.max(suspect_date).alias("last_suspect_date"),
            F.max(when(~is_period_total, devices)).alias("max_daily_devices"),
            total(devices, is_period_total).alias("period_devices"),
            total(ROW_COUNT, suspect_date.isNotNull()).alias("flagged_rows"),
            total(ROW_COUNT, is_period_total).alias(ROW_COUNT),
            total("valid_seconds", is_period_total).alias("valid_seconds"),
        )
    )


def find_suspect_contracts(
    events_df: DataFrame, device_limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Return valid contracts that exceeded the daily device limit, with supporting metrics."""
    activity_df = summarize_contract_activity(events_df, device_limit)
    return activity_df.filter(col("suspect_days") > 0).drop(ROW_COUNT, "valid_seconds")


def flag_whole_period(
    silver: DataFrame, threshold: int = PERIOD_DEVICE_THRESHOLD
) -> DataFrame:
    """Flag silver rows whose raw contract ID has at least `threshold` devices across all days."""
    per_contract_df = (
        count_by_keys(silver, "contract_id", "device_mac")
        .groupBy("contract_id")
        .agg(
            count("device_mac").alias("period_devices"),
            F.sum(ROW_COUNT).alias(ROW_COUNT),
        )
        .filter(col("contract_id").isNotNull())
    )
    event_keys = ["batch_date", "event_id"]
    is_suspect = coalesce(col("period_devices") >= threshold, lit(False))
    return salted_join_summary(
        silver, per_contract_df, ["contract_id"], spread_by=event_keys
    ).select(
        *event_keys,
        "contract_id",
        "device_flag",
        "period_devices",
        is_suspect.alias("is_fraud_suspect"),
    )


def suggest_limits(events_df: DataFrame) -> DataFrame:
    """Compute the exact p99 and p99.9 of devices per contract, by 'day' and by 'period'.

    Also reports the mean plus three standard deviations, to show how the long tail distorts it. All
    statistics use a histogram of group sizes; n rows have at most sqrt(2n) distinct sizes.
    """
    scope = when(isnull("event_date"), "period").otherwise("day").alias("count_scope")
    histogram_df = (
        count_devices(events_df)
        .groupBy(scope, "devices")
        .agg(count("*").alias("groups"))
    )
    devices = col("devices")
    groups = col("groups")
    scope_window = Window.partitionBy("count_scope")
    total_groups = F.sum(groups).over(scope_window)

    def compute_percentile(per_mille: int) -> Column:
        cumulative_groups = F.sum(groups).over(scope_window.orderBy(devices))
        return F.min(
            when(cumulative_groups * 1000 >= total_groups * per_mille, devices)
        ).over(scope_window)

    stats_df = histogram_df.withColumns(
        {
            "mean": F.sum(devices * groups).over(scope_window) / total_groups,
            "p99": compute_percentile(990),
            "p999": compute_percentile(999),
        }
    )
    variance = try_divide(
        F.sum(groups * (devices - col("mean")) ** 2), F.sum(groups) - 1
    )
    all_scopes_df = events_df.sparkSession.sql(
        "SELECT explode(array('day', 'period')) AS count_scope"
    )
    return (
        union_all([stats_df, all_scopes_df])
        .groupBy("count_scope")
        .agg(
            total(groups).alias("group_count"),
            F.max("mean").alias("mean_devices"),
            (F.max("mean") + 3 * sqrt(variance)).alias("sigma_limit"),
            F.max("p99").alias("p99"),
            F.max("p999").alias("p999"),
            total(groups, devices > col("p99")).alias("above_p99"),
            total(groups, devices > col("p999")).alias("above_p999"),
        )
    )


def sweep_limits(events_df: DataFrame, max_limit: int = 20) -> DataFrame:
    """Measure what each daily device limit from 1 to `max_limit` would flag and exclude from reports."""
    # A contract-day at level k exceeds limits 1 to k. A contract has at most `max_limit` levels.
    level = least(col("device_count") - 1, lit(max_limit)).cast("int").alias("level")
    per_contract_df = (
        count_daily_devices(events_df)
        .filter(col("device_count") > 1)
        .groupBy("contract_id", level)
        .agg(
            count("*").alias("contract_days"),
            F.sum(ROW_COUNT).alias("flagged_rows"),
            F.sum("clean_seconds").alias("lost_seconds"),
        )
    )
    is_max_level = col("level") == F.max("level").over(
        Window.partitionBy("contract_id")
    )
    over_limit_df = per_contract_df.withColumn(
        "contracts", is_max_level.cast("int")
    ).withColumn("threshold", explode(sequence(lit(1), "level")))
    all_thresholds_df = events_df.sparkSession.range(
        1, max_limit + 1, numPartitions=1
    ).select(col("id").cast("int").alias("threshold"))
    metric_columns = "contract_days", "contracts", "flagged_rows", "lost_seconds"
    return (
        union_all([over_limit_df, all_thresholds_df])
        .groupBy("threshold")
        .agg(*(total(name).alias(name) for name in metric_columns))
    )


def attribute_placeholders(events_df: DataFrame) -> DataFrame:
    """Infer the likely subscriber for each device and day with events lacking a valid contract.

    Uses the contract most recently seen on the device, on or before that day. status is 'attributed',
    'ambiguous' if several contracts share that latest day, or 'unknown' if none has been seen yet.
    """
    valid_contract = when(is_contract(col("contract_id")), col("contract_id"))
    is_placeholder = isnull("contract_id")
    device_days_df = (
        events_df.filter(is_canonical_mac(col("device_mac")))
        .groupBy("device_mac", "event_date", valid_contract.alias("contract_id"))
        .agg(count("*").alias("rows"), sum_valid_seconds().alias("seconds"))
        .groupBy("device_mac", "event_date")
        .agg(
            total("rows", is_placeholder).alias(ROW_COUNT),
            total("seconds", is_placeholder).alias("valid_seconds"),
            count("contract_id").alias("contracts"),
            F.min("contract_id").alias("contract_id"),
        )
    )
    # Each MAC has at most one row per day, even a factory default shared by many devices.
    device_window = Window.partitionBy("device_mac").orderBy("event_date")
    contract_usage = when(
        col("contracts") > 0, struct("event_date", "contracts", "contract_id")
    )
    contract_count = col("last.contracts")
    status = when(contract_count == 1, "attributed").when(
        contract_count > 1, "ambiguous"
    )
    return (
        device_days_df.withColumn(
            "last", last(contract_usage, ignorenulls=True).over(device_window)
        )
        .filter(col(ROW_COUNT) > 0)
        .select(
            *("device_mac", "event_date", ROW_COUNT, "valid_seconds"),
            status.otherwise("unknown").alias("status"),
            when(contract_count == 1, col("last.contract_id")).alias("contract_id"),
            datediff("event_date", "last.event_date").alias("days_since_seen"),
        )
    )
