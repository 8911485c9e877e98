"""Data profiling reports for the raw logs.

Reports that take `complete_events` expect the output of `events.filter_complete_events`, or
pre-aggregated counts of it that retain the columns the report uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    percentile_approx,
    regexp_extract,
    stddev_samp,
    try_divide,
    upper,
    when,
)

from watchmill.errors import UsageError
from watchmill.functions import formats
from watchmill.functions.dates import to_batch_date
from watchmill.functions.numbers import mean, percent, total
from watchmill.functions.sketches import distinct_sketch
from watchmill.operators.events import CONTENT_COLUMNS, PAYLOAD_FIELDS
from watchmill.operators.frames import (
    ROW_COUNT,
    explode_records,
    count_by_keys,
    top_n,
    union_all,
    unsplit_if_tiny,
    row_weight,
)

METADATA_COLUMNS = ["_index", "_score"]

# Silver allows five letters in a contract ID. Profiling uses a stricter limit to count only clearly
# valid IDs, and a looser one to list only malformed IDs that a longer plan code cannot explain.
STRICT_CONTRACT_LETTERS = 4
LOOSE_CONTRACT_LETTERS = 6

# Above this ratio of distinct contracts to rows, the contract is almost a unique key.
NEAR_UNIQUE_RATIO = 0.95


def _get_source_field_name(column: str) -> str:
    return PAYLOAD_FIELDS.get(column, column)


def value_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return value frequencies as column_name (the source field), value (a string) and row_count.

    All columns share one scan and one shuffle, and hot values are pre-aggregated map-side.
    """

    def to_string(column: str) -> Column:
        if column == "file_date":
            return to_batch_date(col(column))
        # Adding zero normalizes -0.0 to 0.0.
        return (col(column) + 0.0 if column == "_score" else col(column)).cast("string")

    unpivoted = explode_records(
        {"column_name": _get_source_field_name(name), "value": to_string(name)}
        for name in columns
    )
    return count_by_keys(
        df.select(unpivoted, row_weight(df).alias(ROW_COUNT)), "column_name", "value"
    )


def build_value_profile(events: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Extend `value_counts` with the per-value attributes that the column reports need.

    value_count is the number of distinct values a row represents. It is 1 until
    `compact_value_profile` merges rows.
    """
    value = col("value")
    is_id = (col("column_name") == "_id") & value.isNotNull()
    return value_counts(events, columns).withColumns(
        {
            "length": F.length(value),
            "missing": formats.is_missing(value),
            "invalid_id": is_id & ~formats.matches(value, formats.EVENT_ID_PATTERN),
            "value_count": lit(1),
        }
    )


def compact_value_profile(value_profile: DataFrame) -> DataFrame:
    """Aggregate the values that no report lists individually, leaving report results unchanged."""
    column = col("column_name")
    keep_value = column.isin(METADATA_COLUMNS) | (
        (column == "_id") & (col(ROW_COUNT) > 1)
    )
    value = when(keep_value, col("value")).alias("value")
    return value_profile.groupBy(column, value, "length", "missing", "invalid_id").agg(
        F.sum(ROW_COUNT).alias(ROW_COUNT), F.sum("value_count").alias("value_count")
    )


def _aggregate_per_column(
    value_profile: DataFrame, columns: Iterable[str], *aggregations: Column
) -> DataFrame:
    """Aggregate a value profile for each given column, including columns with no values."""
    names = [_get_source_field_name(column) for column in columns]
    placeholder_rows = value_profile.sparkSession.range(1, numPartitions=1).select(
        explode(lit(names)).alias("column_name")
    )
    selected_rows = value_profile.filter(col("column_name").isin(names))
    return (
        union_all([selected_rows, placeholder_rows])
        .groupBy("column_name")
        .agg(*aggregations)
    )


def profile_columns(value_profile: DataFrame) -> DataFrame:
    """Compute the missing count and exact distinct count of each content column."""
    total_rows = total(ROW_COUNT)
    missing_count = total(ROW_COUNT, col("missing"))
    return _aggregate_per_column(
        value_profile,
        CONTENT_COLUMNS,
        total_rows.alias("total_rows"),
        missing_count.alias("missing_count"),
        coalesce(percent(missing_count, total_rows), lit(0.0)).alias("missing_pct"),
        total("value_count", isnotnull("length")).alias("distinct_count"),
    )


def detect_constant_columns(value_profile: DataFrame) -> DataFrame:
    """Report whether each metadata column is constant and can be dropped."""
    distinct_count = total("value_count")
    return _aggregate_per_column(
        value_profile,
        METADATA_COLUMNS,
        distinct_count.alias("distinct_values"),
        total(ROW_COUNT, isnull("value")).alias("null_rows"),
        (distinct_count == 1).alias("is_constant"),
        when(distinct_count == 1, F.min("value")).alias("constant_value"),
    )


def check_event_ids(value_profile: DataFrame) -> DataFrame:
    """Return a one-row summary of event ID length, format and uniqueness."""
    per_length = (
        value_profile.filter(col("column_name") == "_id")
        .groupBy("length")
        .agg(
            F.sum(ROW_COUNT).alias("rows"),
            F.sum("value_count").alias("ids"),
            total(ROW_COUNT, col("invalid_id")).alias("invalid"),
        )
    )
    return per_length.agg(
        total("rows").alias("total_rows"),
        total("rows", isnull("length")).alias("null_ids"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
        F.count("length").alias("distinct_lengths"),
        total("invalid").alias("invalid_ids"),
        (total("rows") - total("ids")).alias("surplus_rows"),
    )


def get_top_duplicate_ids(value_profile: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently duplicated event IDs, treating null as an ID."""
    duplicates = value_profile.filter(
        f"column_name = '_id' AND {ROW_COUNT} > value_count"
    )
    top_ids = top_n(duplicates, limit, [desc(ROW_COUNT), "value"])
    return top_ids.selectExpr("rank_no", "value AS event_id", ROW_COUNT)


def find_hot_keys(events: DataFrame, min_share: float = 0.0001) -> DataFrame:
    """Find contracts and MACs in over `min_share` of all rows, such as placeholders and defaults.

    The counts are exact. A pre-aggregated count in the JVM is cheaper than a frequency sketch that
    would have to process every row in Python.
    """
    total_rows = events.agg(F.count("*")).scalar()
    return (
        value_counts(events, ["contract", "mac"])
        .filter(col("value").isNotNull() & (col(ROW_COUNT) > total_rows * min_share))
        .selectExpr(
            "column_name AS field_name",
            "value AS key_value",
            "row_count AS approx_rows",
        )
    )


def profile_columns_approx(events: DataFrame) -> DataFrame:
    """Compute missing and approximate distinct counts per day and field.

    Only sketches are shuffled, not the values themselves.
    """
    fields = [name for name in CONTENT_COLUMNS if name != "file_date"]

    def is_missing(name: str) -> Column:
        return (
            isnull(name) if name == "total_duration" else formats.is_missing(col(name))
        )

    return events.groupBy("file_date").agg(
        explode_records(
            {
                "column_name": _get_source_field_name(name),
                "total_rows": F.count("*"),
                "missing_count": count_if(is_missing(name)),
                "approx_distinct": hll_sketch_estimate(distinct_sketch(col(name))),
            }
            for name in fields
        )
    )


def check_formats(complete_events: DataFrame) -> DataFrame:
    """Count valid, invalid and non-ASCII rows for contracts, MAC addresses and app names."""
    weight = row_weight(complete_events)
    valid_counts = {
        "contract": total(
            weight, formats.is_contract(col("contract"), STRICT_CONTRACT_LETTERS)
        ),
        "mac": total(weight, formats.is_mac(col("mac"))),
        "app_name": lit(None).cast("bigint"),
    }
    return complete_events.select(
        explode_records(
            {
                "field_name": _get_source_field_name(name),
                "total_rows": total(weight),
                "valid_rows": valid_count,
                "invalid_rows": total(weight) - valid_count,
                "non_ascii_rows": total(weight, formats.has_non_ascii(col(name))),
            }
            for name, valid_count in valid_counts.items()
        )
    )


def get_top_invalid_values(complete_events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent malformed contracts and MAC addresses."""
    contract, mac = col("contract"), col("mac")
    malformed = complete_events.select(
        when(~formats.is_contract(contract, LOOSE_CONTRACT_LETTERS), contract).alias(
            "contract"
        ),
        when(~formats.is_mac(mac), mac).alias("mac"),
        row_weight(complete_events).alias(ROW_COUNT),
    )
    counts = value_counts(malformed, ["contract", "mac"]).filter(
        col("value").isNotNull()
    )
    top_values = top_n(counts, limit, [desc(ROW_COUNT), "value"], per=["column_name"])
    return top_values.selectExpr(
        "column_name AS field_name", "rank_no", "value AS bad_value", ROW_COUNT
    )


def build_type_app_crosstab(complete_events: DataFrame) -> DataFrame:
    """Count rows per export type and app name, flagging case-insensitive mismatches."""
    is_mismatch = coalesce(lower("_type") != lower("app_name"), lit(False))
    return count_by_keys(complete_events, "_type", "app_name").withColumn(
        "is_mismatch", is_mismatch
    )


def compute_app_frequency(complete_events: DataFrame) -> DataFrame:
    """Compute the row count and percentage share of each app name, ignoring case."""
    app_counts = count_by_keys(
        count_by_keys(complete_events, "app_name"), upper("app_name").alias("app_name")
    )
    total_rows = app_counts.agg(F.sum(ROW_COUNT)).scalar()
    return app_counts.withColumn("share_pct", percent(col(ROW_COUNT), total_rows))


def _count_prefixes(
    complete_events: DataFrame, column: str, char_class: str, lengths: Sequence[int]
) -> DataFrame:
    """Count rows per prefix_length and prefix.

    The prefix is '' if the value has too few leading characters matching `char_class`.
    """
    if not lengths or min(lengths) < 1:
        raise UsageError("prefix lengths must be at least 1")
    longest_prefix = regexp_extract(column, rf"\A{char_class}{{0,{max(lengths)}}}", 0)
    stem_counts = count_by_keys(
        complete_events, longest_prefix.alias("stem")
    ).withColumn("prefix_length", explode(lit(sorted(set(lengths)))))
    stem = col("stem")
    length = col("prefix_length")
    prefix = when(F.length(stem) >= length, left(stem, length)).otherwise("")
    return count_by_keys(stem_counts, "prefix_length", prefix.alias("prefix"))


def _get_top_prefixes(counts: DataFrame, limit: int) -> DataFrame:
    top_prefixes = top_n(
        counts, limit, [desc(ROW_COUNT), "prefix"], per=["prefix_length"]
    )
    return top_prefixes.select("prefix_length", "rank_no", "prefix", ROW_COUNT)


def build_contract_prefix_histogram(
    complete_events: DataFrame,
    lengths: Sequence[int] = (2, 3, 4, 5, 6),
    limit: int = 100,
) -> DataFrame:
    """Return the most frequent uppercase contract prefixes of each length.

    Contracts with too few leading uppercase letters are counted under ''.
    """
    return _get_top_prefixes(
        _count_prefixes(complete_events, "contract", "[A-Z]", lengths), limit
    )


def mac_prefix_histogram(
    complete_events: DataFrame, lengths: Sequence[int] = (6,), limit: int = 100
) -> DataFrame:
    """Return the most frequent hex prefixes of each length in raw, unnormalized MAC addresses."""
    counts = _count_prefixes(complete_events, "mac", "[0-9A-Fa-f]", lengths)
    return _get_top_prefixes(counts.filter(col("prefix") != ""), limit)


def compute_contract_device_cardinality(complete_events: DataFrame) -> DataFrame:
    """Summarize the number of distinct MACs per contract and distinct contracts per MAC."""
    directions = {"macs_per_contract": "contract", "contracts_per_mac": "mac"}
    unpivoted = explode_records(
        {"direction": name, "key": col(key)} for name, key in directions.items()
    )
    link_keys = complete_events.select("contract", "mac").distinct().select(unpivoted)
    key_counts = link_keys.groupBy("direction", "key").count()

    def summarize(direction: str) -> dict[str, object]:
        count = when(col("direction") == direction, col("count"))
        return {
            "direction": direction,
            "key_count": F.count(count),
            "min_count": F.min(count),
            "max_count": F.max(count),
            "avg_count": avg(count),
            "keys_with_several": count_if(count > 1),
        }

    return key_counts.select(explode_records(map(summarize, directions)))


def get_top_contracts_by_devices(
    complete_events: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the raw contract values with the most distinct MAC addresses."""
    contracts = complete_events.groupBy("contract").agg(
        count_distinct("mac").alias("mac_count")
    )
    top_contracts = top_n(contracts, limit, [desc("mac_count"), "contract"])
    return top_contracts.select("rank_no", "contract", "mac_count")


def compute_duration_statistics(complete_events: DataFrame) -> DataFrame:
    """Summarize all, valid and invalid durations. The input must not be pre-aggregated."""
    seconds = col("total_duration")
    is_valid = formats.is_valid_duration(seconds)

    def describe(subset: str, values: Column) -> dict[str, object]:
        return {
            "subset": subset,
            ROW_COUNT: F.count(values),
            "mean_seconds": mean(values),
            "stddev_seconds": stddev_samp(values),
            "min_seconds": F.min(values),
            "max_seconds": F.max(values),
            "variation": try_divide(stddev_samp(values), mean(values)),
            "at_cap_rows": count_if(values == formats.DURATION_CAP),
        }

    subsets = {
        "all": seconds,
        "valid": when(is_valid, seconds),
        "invalid": when(~is_valid, seconds),
    }
    return complete_events.select(
        explode_records(describe(*subset) for subset in subsets.items())
    )


def duration_percentiles(
    complete_events: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate duration percentiles with a mergeable sketch.

    The input must not be pre-aggregated.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("total_duration", fractions, int(1 / rank_error))
    return complete_events.agg(quantiles.alias("found")).select(
        explode_records(
            {
                "percentile_no": percentile,
                "duration_seconds": col("found")[index],
                "duration_minutes": col("found")[index] / 60,
            }
            for index, percentile in enumerate(percentiles)
        )
    )


def headline_metrics(
    reports: Mapping[str, DataFrame], counts: Mapping[str, int]
) -> DataFrame:
    """Return key metrics as (metric, metric_value), derived from the reports for consistency."""

    def select_metrics(report: str, **expressions: str) -> DataFrame:
        return reports[report].selectExpr(
            *(f"{sql} AS {name}" for name, sql in expressions.items())
        )

    report_metrics = union_all(
        [
            select_metrics(
                "daily_volume",
                total_rows="record_count",
                days="1",
                kept_rows="complete_count",
            ),
            select_metrics("event_id_check", surplus_ids="surplus_rows"),
            select_metrics(
                "contract_device_cardinality",
                contracts="IF(direction = 'macs_per_contract', key_count, 0)",
                macs="IF(direction = 'contracts_per_mac', key_count, 0)",
                multi_mac_contracts="IF(direction = 'macs_per_contract', keys_with_several, 0)",
                multi_contract_macs="IF(direction = 'contracts_per_mac', keys_with_several, 0)",
            ),
            select_metrics(
                "format_validity",
                valid_contract_rows="IF(field_name = 'Contract', valid_rows, 0)",
                valid_mac_rows="IF(field_name = 'Mac', valid_rows, 0)",
            ),
            select_metrics(
                "duration_statistics",
                valid_duration_rows="IF(subset = 'valid', row_count, 0)",
            ),
            select_metrics(
                "type_app_crosstab", type_mismatch_rows="IF(is_mismatch, row_count, 0)"
            ),
        ]
    )
    metrics = {name: total(name) for name in report_metrics.columns}
    distinct_ratio = coalesce(
        try_divide(metrics["contracts"], metrics["kept_rows"]), lit(0.0)
    )
    metrics |= {
        "removed_rows": metrics["total_rows"] - metrics["kept_rows"],
        "diversity_ratio": distinct_ratio,
        "contract_near_unique": distinct_ratio > NEAR_UNIQUE_RATIO,
        **{name: lit(count) for name, count in counts.items()},
    }
    return unsplit_if_tiny(report_metrics).select(
        explode_records(
            {"metric": name, "metric_value": value.cast("double")}
            for name, value in metrics.items()
        )
    )
