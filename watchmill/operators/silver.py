"""Transform flat events to silver: validate, deduplicate by ID and detect shared accounts.

Invalid events are kept with their rejection reasons for auditing. Every rule is scoped to a single
day, so any set of days can be processed or reprocessed in one job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    pmod,
    regexp_replace,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from watchmill.errors import UsageError
from watchmill.functions import formats
from watchmill.functions.dates import to_batch_date
from watchmill.operators.day_parts import PARTITION_COLUMN, DayPartitioner
from watchmill.operators.frames import count_by_keys, top_n
from watchmill.operators.skew import MAX_HOT_KEYS, ROWS_PER_SLICE

DEVICE_LIMIT = 10

# Values of device_flag, and strings used to build fraud_reasons.
NORMAL = "normal"
MULTI_DEVICE = "multi_device"
FRAUD_SUSPECT = "fraud_suspect"
TOO_MANY_DEVICES = "Too many devices"
REASON_SEPARATOR = ", "

# Sampling one in this many lines is enough to detect a hot ID that would overload a task.
_LINES_PER_PROBE = 1024

_CONTRACT_DAY_KEYS = ("valid_contract", "event_date")


def get_rejection_rules() -> dict[str, Column]:
    """Map row-level rejection reasons to predicates, in reporting order. Predicates are never null."""
    contract, mac = col("contract"), col("mac")
    missing_contract = formats.is_missing(contract)
    missing_mac = formats.is_missing(mac)
    return {
        "Missing event_id": isnull("_id"),
        "Missing contract_id": missing_contract,
        "Missing device_mac": missing_mac,
        "Invalid total_duration_seconds": ~formats.is_valid_duration(
            col("total_duration")
        ),
        "Test app BHD": col("app_name").eqNullSafe(formats.TEST_APP),
        "Invalid contract_id format": ~(
            formats.is_contract(contract) | missing_contract
        ),
        "Invalid MAC format": ~(formats.is_mac(mac) | missing_mac),
    }


def validate_and_deduplicate(events: DataFrame) -> DataFrame:
    """Apply the row-level rejection rules and keep the first line per day and event ID.

    Null IDs count as one ID. Sharing detection is skipped, so the result lacks device_flag and
    is_fraudulent. It includes valid_contract, which is contract_id if well formed and null
    otherwise. Jobs that need neither flag can use this to avoid a join.
    """
    return _deduplicate_events(_apply_rejection_rules(events))


def _apply_rejection_rules(events: DataFrame) -> DataFrame:
    """Return dated events as file_date, _id and a `line` struct of fields and rejection reasons."""
    reasons = [
        when(condition, reason) for reason, condition in get_rejection_rules().items()
    ]
    line = struct(
        "line_no",
        "contract",
        "total_duration",
        "app_name",
        formats.normalize_mac(col("mac")).alias("device_mac"),
        concat_ws(REASON_SEPARATOR, *reasons).alias("fraud_reasons"),
        formats.is_contract(col("contract")).alias("contract_ok"),
    )
    # A later join on the date would push this filter to one side only. The two subplans would then
    # differ, and Spark would read and shuffle the events twice.
    dated_df = events.filter(col("file_date").isNotNull())
    # A projection evaluates each regex once; the aggregate would evaluate it once per use.
    return dated_df.select("file_date", "_id", line.alias("line"))


def _deduplicate_events(
    validated_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Keep the first line per day and ID. `passthrough_columns` must depend only on day and ID."""
    # This sort-based aggregate reduces heavily duplicated IDs before the shuffle. IDs share a
    # prefix, so putting their hash first lets the sort compare one number instead of whole keys.
    keys = xxhash64("file_date", "_id"), "file_date", "_id", *passthrough_columns
    deduplicated_df = validated_df.groupBy(*keys).agg(F.min("line").alias("line"))
    return deduplicated_df.withColumn(
        "batch_date", to_batch_date(col("file_date"))
    ).selectExpr(
        "_id AS event_id",
        "line.contract AS contract_id",
        "line.total_duration AS total_duration_seconds",
        "line.app_name",
        "batch_date",
        "file_date AS event_date",
        "line.fraud_reasons",
        "line.device_mac",
        "IF(line.contract_ok, line.contract, NULL) AS valid_contract",
        *passthrough_columns,
    )


def _repartition_events(events: DataFrame) -> tuple[DataFrame, DayPartitioner]:
    """Apply the rejection rules and repartition by day and ID. Return the events and partitioner.

    All lines with the same ID go to one task. To limit skew, a hot ID's lines after its earliest
    sampled line are dropped before the shuffle, since none of them can be the first occurrence.
    """
    spark = events.sparkSession
    line_count = col("lines")
    sampled_id = when(pmod(F.hash("line_no"), _LINES_PER_PROBE) == 0, struct("_id"))
    is_hot = isnotnull("probed") & (line_count * _LINES_PER_PROBE > ROWS_PER_SLICE)
    daily_stats = (
        events.filter(col("file_date").isNotNull())
        .groupBy("file_date", sampled_id.alias("probed"))
        .agg(F.count("*").alias("lines"), F.min("line_no").alias("known_line"))
        .groupBy(unix_date("file_date"))
        .agg(
            F.sum(line_count),
            collect_list(when(is_hot, struct("probed._id", "known_line"))),
        )
        .collect()
    )
    validated_df = _apply_rejection_rules(events)
    partitioner = DayPartitioner(spark, {day: count for day, count, _ in daily_stats})
    if hot_keys := [
        (day, *hot_id) for day, _, hot_ids in daily_stats for hot_id in hot_ids
    ][:MAX_HOT_KEYS]:
        hot_keys_df = spark.createDataFrame(
            hot_keys, "day int, id string, known_line bigint"
        )
        is_later_duplicate = expr(
            "unix_date(file_date) = day AND _id <=> id AND line.line_no > known_line"
        )
        validated_df = validated_df.join(
            broadcast(hot_keys_df), is_later_duplicate, "left_anti"
        )
    return (
        partitioner.deal(
            validated_df.select("*", partitioner.part_of("file_date", "_id"))
        ),
        partitioner,
    )


def to_silver(events: DataFrame, device_limit: int = DEVICE_LIMIT) -> DataFrame:
    """Build one silver row (`schemas.SILVER`) per day and event ID.

    A contract with more than `device_limit` devices in a day is a fraud suspect for that day, and
    so is an event without a valid contract. The output is partitioned by day.
    """
    _validate_device_limit(device_limit)
    partitioned_df, partitioner = _repartition_events(events)
    return _flag_sharing(
        _deduplicate_events(partitioned_df, PARTITION_COLUMN), partitioner, device_limit
    )


def reapply_device_limit(silver: DataFrame, device_limit: int) -> DataFrame:
    """Recompute the flags on complete days of silver data, matching `to_silver` with a new limit.

    Single-device contracts are unaffected by any limit, so their rows are not shuffled. All other
    rows are repartitioned by day.
    """
    _validate_device_limit(device_limit)
    is_single_device = col("device_flag").eqNullSafe(NORMAL)
    candidates_df = silver.filter(~is_single_device)
    daily_counts_df = count_by_keys(
        candidates_df, unix_date("event_date").alias("day")
    ).dropna()
    partitioner = DayPartitioner(silver.sparkSession, dict(daily_counts_df.collect()))
    partitioned_df = partitioner.deal(
        candidates_df.select("*", partitioner.part_of("event_date", "event_id"))
    )
    row_reasons = regexp_replace(
        "fraud_reasons", f"({REASON_SEPARATOR})?{TOO_MANY_DEVICES}$", ""
    )
    valid_contract = when(formats.is_contract(col("contract_id")), col("contract_id"))
    validated_df = partitioned_df.withColumns(
        {"fraud_reasons": row_reasons, "valid_contract": valid_contract}
    )
    flagged_df = _flag_sharing(validated_df, partitioner, device_limit)
    return silver.filter(is_single_device).select(flagged_df.columns).union(flagged_df)


def _flag_sharing(
    validated_df: DataFrame, partitioner: DayPartitioner, device_limit: int
) -> DataFrame:
    # Nine in ten contracts use exactly one device, so only the others are joined.
    counts_df = _count_devices(
        validated_df, partitioner, device_limit, needed=col("devices") != 1
    )
    # The counts are too large to broadcast, but a partition never has more counts than events. A
    # shuffle hash join avoids making another sorted copy of those events.
    joined_df = _join_device_counts(validated_df, counts_df.hint("shuffle_hash"))
    devices = coalesce("devices", lit(1))
    is_suspect = isnull("valid_contract") | (devices > device_limit)
    row_reasons = nullif("fraud_reasons", lit(""))
    reasons = concat_ws(
        REASON_SEPARATOR, row_reasons, when(is_suspect, TOO_MANY_DEVICES)
    )
    flag = (
        when(is_suspect, FRAUD_SUSPECT)
        .when(devices == 1, NORMAL)
        .otherwise(MULTI_DEVICE)
    )
    return joined_df.select(
        "event_id",
        "contract_id",
        "total_duration_seconds",
        "app_name",
        "batch_date",
        "event_date",
        reasons.alias("fraud_reasons"),
        "device_mac",
        flag.alias("device_flag"),
        (row_reasons.isNotNull() | is_suspect).alias("is_fraudulent"),
    )


def clean_events(events: DataFrame, device_limit: int = DEVICE_LIMIT) -> DataFrame:
    """Build the non-fraudulent silver rows, without the three flag columns.

    Cheaper than filtering `to_silver`: only the few contracts over the limit have to be joined.
    The output is partitioned by day.
    """
    _validate_device_limit(device_limit)
    partitioned_df, partitioner = _repartition_events(events)
    validated_df = _deduplicate_events(partitioned_df, PARTITION_COLUMN)
    is_over_limit = col("devices") > device_limit
    counts_df = _count_devices(
        validated_df, partitioner, device_limit, needed=is_over_limit
    )
    return (
        _join_device_counts(validated_df, counts_df)
        .filter((col("fraud_reasons") == "") & ~is_over_limit.eqNullSafe(True))
        .drop("fraud_reasons", "valid_contract", "devices")
    )


def clean_rows(silver: DataFrame) -> DataFrame:
    """Filter existing silver data to non-fraudulent rows."""
    return silver.filter(~col("is_fraudulent"))


def _validate_device_limit(device_limit: int) -> None:
    if device_limit < 1:
        raise UsageError(f"the device limit must be at least 1, not {device_limit}")


def _count_devices(
    validated_df: DataFrame,
    partitioner: DayPartitioner,
    device_limit: int,
    needed: Column,
) -> DataFrame:
    """Count distinct MAC addresses per valid contract and day in partitioned events, as `devices`.

    Counts matching `needed` are sent to the partitions holding their contract, so no events are
    shuffled. Each partition contributes at most `device_limit` + 1 addresses per contract and day,
    enough to detect a violation: `devices` is exact up to the limit and a lower bound above it.
    """
    keys = [*_CONTRACT_DAY_KEYS, PARTITION_COLUMN]
    macs_df = validated_df.filter(isnotnull("valid_contract")).select(
        *keys, "device_mac"
    )
    capped_macs_df = top_n(
        macs_df.distinct(), device_limit + 1, [asc_nulls_last("device_mac")], per=keys
    )
    devices = size(
        collect_set("device_mac").over(Window.partitionBy(*_CONTRACT_DAY_KEYS))
    )
    return partitioner.deal(
        capped_macs_df.select(*keys, devices.alias("devices")).filter(needed).distinct()
    )


def _join_device_counts(validated_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left-join partitioned events to `_count_devices` output; `devices` is null if unmatched."""
    # The salt is the first join key, so a sort compares numbers instead of strings.
    salt = {"_salt": xxhash64(PARTITION_COLUMN, *_CONTRACT_DAY_KEYS)}
    return (
        validated_df.withColumns(salt)
        .join(
            counts_df.withColumns(salt),
            ["_salt", PARTITION_COLUMN, *_CONTRACT_DAY_KEYS],
            "left",
        )
        .drop("_salt", PARTITION_COLUMN)
    )
