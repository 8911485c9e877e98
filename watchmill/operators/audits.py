"""Audit reports that reconcile layers and measure the impact of cleaning and reloading data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    lpad,
    max_by,
    split,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)

from watchmill.functions import formats
from watchmill.functions.dates import to_batch_date
from watchmill.functions.keys import pack_keys, surrogate_key, unpack_keys
from watchmill.functions.numbers import mean, percent, total
from watchmill.operators import silver as rules
from watchmill.operators import staging
from watchmill.operators.events import is_complete
from watchmill.operators.frames import (
    ROW_COUNT,
    explode_records,
    count_by_keys,
    union_all,
)

# Alert when a day's mean duration falls below this fraction of its baseline.
ALERT_RATIO = 0.85

COMPARED_COLUMNS = [
    "contract_id",
    "total_duration_seconds",
    "app_name",
    "fraud_reasons",
    "device_mac",
    "device_flag",
]

_BALANCED_EXCEPT_FACT_ROWS = """
    split_mismatches = 0 AND null_key_rows = 0
    AND valid_rows + fraud_rows = silver_rows AND valid_rows = enriched_rows"""


def build_quality_report(silver: DataFrame) -> DataFrame:
    """Report valid, fraud and device flag counts and the date range, per batch and overall ('ALL')."""
    counts_df = count_by_keys(
        silver, "batch_date", "event_date", "device_flag", "is_fraudulent"
    )
    flags = rules.NORMAL, rules.MULTI_DEVICE, rules.FRAUD_SUSPECT
    metrics = [
        total(ROW_COUNT).alias("total_rows"),
        total(ROW_COUNT, ~col("is_fraudulent")).alias("valid_rows"),
        total(ROW_COUNT, col("is_fraudulent")).alias("fraudulent_rows"),
        *(
            total(ROW_COUNT, col("device_flag") == flag).alias(f"{flag}_rows")
            for flag in flags
        ),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
    ]
    rollup_df = counts_df.withColumn(
        "batch_date", explode(array("batch_date", lit("ALL")))
    )
    total_placeholder_df = silver.sparkSession.sql("SELECT 'ALL' AS batch_date")
    return (
        union_all([rollup_df, total_placeholder_df]).groupBy("batch_date").agg(*metrics)
    )


def count_issues(silver: DataFrame) -> DataFrame:
    """Count rows per day and fraud reason, with sole-reason counts and percentage of the batch."""
    # There are at most 2^8 combinations of reasons in a day.
    combinations_df = count_by_keys(silver, "batch_date", "fraud_reasons").withColumn(
        "batch_rows", F.sum(ROW_COUNT).over(Window.partitionBy("batch_date"))
    )
    reasons_df = combinations_df.filter(col("fraud_reasons") != "").withColumn(
        "reason", explode(split("fraud_reasons", rules.REASON_SEPARATOR))
    )
    return reasons_df.groupBy("batch_date", "reason").agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT),
        total(ROW_COUNT, col("fraud_reasons") == col("reason")).alias(
            "sole_reason_rows"
        ),
        percent(F.sum(ROW_COUNT), F.max("batch_rows")).alias("pct_of_batch"),
    )


def compute_flag_impact(silver: DataFrame) -> DataFrame:
    """Compute sessions and hours per day and app, with and without flagged events.

    Invalid durations add no hours. sharing_hours counts hours excluded solely by the device limit.
    """
    seconds = col("total_duration_seconds")
    is_clean = ~col("is_fraudulent")
    total_seconds = total(seconds, formats.is_valid_duration(seconds))
    clean_seconds = total(seconds, is_clean)
    sharing_seconds = total(seconds, col("fraud_reasons") == rules.TOO_MANY_DEVICES)
    return silver.groupBy("batch_date", "app_name").agg(
        count("*").alias("session_count"),
        count_if(is_clean).alias("clean_sessions"),
        (total_seconds / 3600).alias("total_hours"),
        (clean_seconds / 3600).alias("clean_hours"),
        (sharing_seconds / 3600).alias("sharing_hours"),
        percent(total_seconds - clean_seconds, total_seconds).alias(
            "flagged_hours_pct"
        ),
    )


def build_retention_waterfall(events: DataFrame) -> DataFrame:
    """Count the flattened events that would remain after each cleaning rule if rules dropped rows."""
    steps = {
        "landing": lit(True),
        "complete": is_complete(),
        "valid_duration": formats.is_valid_duration(col("total_duration")),
        "not_test_app": trim("app_name") != formats.TEST_APP,
        "valid_contract": formats.is_contract(trim("contract"), max_letters=4),
    }
    cumulative_rules = accumulate(steps.values(), and_)
    counts_df = events.agg(
        *(count_if(rule).alias(name) for name, rule in zip(steps, cumulative_rules))
    )
    return counts_df.select(
        explode_records(
            {
                "step_no": step_no,
                "step_name": name,
                "rows_left": col(name),
                "rows_removed": col(previous) - col(name),
                "retained_pct": percent(col(name), col("landing")),
            }
            for step_no, (previous, name) in enumerate(
                zip(["landing", *steps], steps), start=1
            )
        )
    )


def reconcile_layers(
    events: DataFrame,
    silver: DataFrame,
    valid: DataFrame,
    fraud: DataFrame,
    enriched: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Count the actual rows in each layer per day and check that the counts reconcile."""
    split_layers = {"silver_rows": silver, "valid_rows": valid, "fraud_rows": fraud}
    tagged_df = union_all(
        df.select("batch_date", "event_id", lit(name).alias("layer"))
        for name, df in split_layers.items()
    )
    event_counts_df = tagged_df.groupBy("batch_date", "event_id").agg(
        *(count_if(col("layer") == name).alias(name) for name in split_layers)
    )
    is_split_mismatch = (col("valid_rows") > 0) == (col("fraud_rows") > 0)
    has_null_key = reduce(
        or_, (isnull(name) for name in fact.columns if name.endswith("_key"))
    )
    metric_dfs = [
        count_by_keys(events, "file_date").select(
            to_batch_date(col("file_date")).alias("batch_date"),
            col(ROW_COUNT).alias("bronze_rows"),
        ),
        event_counts_df.withColumn(
            "split_mismatches", when(is_split_mismatch, col("silver_rows"))
        ),
        enriched.select("batch_date", lit(1).alias("enriched_rows")),
        fact.select(
            lpad(col("date_key").cast("string"), 8, "0").alias("batch_date"),
            lit(1).alias("fact_rows"),
            has_null_key.cast("int").alias("null_key_rows"),
        ),
    ]
    metric_columns = [
        *split_layers,
        "enriched_rows",
        "fact_rows",
        "split_mismatches",
        "null_key_rows",
    ]
    daily_df = (
        union_all(metric_dfs)
        .groupBy("batch_date")
        .agg(*(total(name).alias(name) for name in ["bronze_rows", *metric_columns]))
    )
    return daily_df.selectExpr(
        "batch_date",
        "bronze_rows",
        "bronze_rows - silver_rows AS dropped_repeats",
        *metric_columns,
        f"{_BALANCED_EXCEPT_FACT_ROWS} AND valid_rows = fact_rows AS balanced",
    )


def adjust_for_merges(
    reconciliation: DataFrame, enriched: DataFrame, fact: DataFrame
) -> DataFrame:
    """Add events_not_in_fact and `sound` to the output of `reconcile_layers`.

    Merges move late events to another day and retain withdrawn ones, so daily fact counts may differ.
    `sound` is true if the upstream layers reconcile and the fact table has all of the day's events.
    """
    keys_df = enriched.select(
        "batch_date", surrogate_key("event_id").alias("fact_view_key")
    )
    missing_counts_df = count_by_keys(
        keys_df.join(fact, "fact_view_key", "left_anti"), "batch_date"
    )
    return reconciliation.join(missing_counts_df, "batch_date", "left").selectExpr(
        *reconciliation.columns,
        f"coalesce({ROW_COUNT}, 0) AS events_not_in_fact",
        f"{_BALANCED_EXCEPT_FACT_ROWS} AND {ROW_COUNT} IS NULL AS sound",
    )


def compute_unmapped_rate(enriched: DataFrame) -> DataFrame:
    """Compute the daily fraction of clean events with no match in each lookup."""
    unmapped_conditions = {
        "no_segment_rate": col("app_segment") == staging.DEFAULT_SEGMENT,
        "no_manufacturer_rate": col("device_manufacturer")
        == staging.DEFAULT_MANUFACTURER,
        "no_country_rate": col("device_country") == staging.DEFAULT_COUNTRY,
    }
    return enriched.groupBy("batch_date").agg(
        count("*").alias(ROW_COUNT),
        *(
            (count_if(condition) / count("*")).alias(name)
            for name, condition in unmapped_conditions.items()
        ),
    )


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find fact foreign keys missing from their dimension; `dimensions` is keyed by key column.

    Both sides are unioned and aggregated together, so hot keys are reduced before the shuffle.
    """

    def build_key_record(key: str) -> dict[str, object]:
        return {"key_column": key, "key_value": col(key).cast("string")}

    fact_keys_df = fact.select(
        explode_records(map(build_key_record, dimensions)), "duration_seconds"
    )
    dim_key_dfs = [
        df.select(explode_records([{**build_key_record(key), "known": 1}]))
        for key, df in dimensions.items()
    ]
    orphans_df = (
        pack_keys(union_all([fact_keys_df, *dim_key_dfs]), "key_value")
        .groupBy("key_column", "key_value")
        .agg(
            count("*").alias("fact_rows"),
            F.sum("duration_seconds").alias("total_seconds"),
            count("known").alias("known"),
        )
        .filter((col("known") == 0) & col("key_value").isNotNull())
        .drop("known")
    )
    return unpack_keys(orphans_df, "key_value")


def find_cross_day_duplicates(silver: DataFrame) -> DataFrame:
    """Find event ids that appear on multiple days and compute their overcounted watch time."""
    is_clean = ~col("is_fraudulent")
    seconds = col("total_duration_seconds")
    payload = struct("contract_id", "device_mac", "app_name", seconds)
    clean_date = when(is_clean, col("event_date"))
    latest_clean_seconds = coalesce(max_by(seconds, clean_date), lit(0))
    event_stats_df = silver.groupBy(
        xxhash64("event_id").alias("_sort_first"), "event_id"
    ).agg(
        count("event_id").alias("day_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        count_if(is_clean).alias("clean_days"),
        (F.min(payload) != F.max(payload)).alias("values_differ"),
        (total(seconds, is_clean) - latest_clean_seconds).alias("overcounted_seconds"),
    )
    return event_stats_df.filter(col("day_count") > 1).drop("_sort_first")


def diff_silver_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return events added, removed or changed between two silver versions of the same days."""

    def prepare_for_join(silver: DataFrame, name: str) -> DataFrame:
        # Wrap the join key in a struct so that null ids match.
        join_key = struct("batch_date", "event_id")
        return silver.select(
            xxhash64(join_key).alias("_sort_first"),
            join_key.alias("key"),
            struct(*COMPARED_COLUMNS).alias(name),
        )

    before, after = col("old"), col("new")
    joined_df = prepare_for_join(old_df, "old").join(
        prepare_for_join(new_df, "new"), ["_sort_first", "key"], "full"
    )
    changed_columns = [
        when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    ]
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        "key.*",
        change_type.alias("change_type"),
        when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        before["total_duration_seconds"].alias("old_seconds"),
        after["total_duration_seconds"].alias("new_seconds"),
    )


def compute_daily_volume(events: DataFrame) -> DataFrame:
    """Compute daily raw record counts, mean duration and volume change from the previous calendar day."""
    daily_df = events.groupBy("file_date").agg(
        count("*").alias("record_count"),
        count_if(is_complete()).alias("complete_count"),
        mean(when(is_complete(), col("total_duration"))).alias("avg_duration"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    previous_day_window = Window.orderBy(unix_date("file_date")).rangeBetween(-1, -1)
    previous_count = F.max("record_count").over(previous_day_window)
    return daily_df.withColumn(
        "change_pct", percent(col("record_count") - previous_count, previous_count)
    )


def detect_duration_drops(
    events: DataFrame, baseline_days: int = 7, alert_ratio: float = ALERT_RATIO
) -> DataFrame:
    """Compare each day's mean valid duration with the trailing average and flag drops.

    A sudden drop more often means a broken export than a change in viewing.
    """
    daily_df = (
        events.filter(formats.is_valid_duration(col("total_duration")))
        .groupBy("file_date")
        .agg(avg("total_duration").alias("avg_duration"))
    )
    # An unpartitioned window is safe here because there is only one row per day.
    baseline_window = Window.orderBy(unix_date("file_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline = avg("avg_duration").over(baseline_window)
    ratio = col("avg_duration") / baseline
    return daily_df.withColumns(
        {
            "baseline": baseline,
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "ratio": ratio,
            "is_alert": coalesce(ratio < alert_ratio, lit(False)),
        }
    )
