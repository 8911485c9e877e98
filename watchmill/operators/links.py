"""Link analysis of contracts that share devices.

The data is skewed on both keys: a factory-default MAC address can appear under a large share of all
contracts, and a wholesale contract can have a large share of all devices. No operator here cross
joins, or sorts in a single task, all contracts of a device or all devices of a contract.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from watchmill.functions.formats import is_canonical_mac
from watchmill.operators import activity
from watchmill.operators.frames import ROW_COUNT, union_all
from watchmill.operators.graph import connected_components, find_nearest_sources
from watchmill.operators.sharing import filter_valid_contracts
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.operators.skew import salted_join_summary, number_in_groups
from watchmill.sources.scratch import materialize

_LINK_COLUMNS = ["contract_id", "device_mac"]

# Twelve hex digits can also be a contract ID, so prefix device nodes to avoid ID collisions.
_DEVICE_NODE_PREFIX = "#"

# Device sets up to this size are joined on device pairs. This affects performance, not results.
PAIRED_SET_SIZE = 16


def build_device_activity(events: DataFrame) -> DataFrame:
    """Return the days on which each valid contract used each MAC, by month (see `activity`).

    `events` are silver or screened rows. The result is read several times, so it is materialized.
    """
    valid_events = filter_valid_contracts(events).filter(col("device_mac").isNotNull())
    return materialize(
        activity.aggregate_by_month(valid_events, _LINK_COLUMNS), "sightings"
    )


def build_device_links(df: DataFrame) -> DataFrame:
    """Materialize the distinct pairs of valid contract ID and canonical MAC address."""
    valid_df = filter_valid_contracts(df).filter(is_canonical_mac(col("device_mac")))
    return materialize(valid_df.select(_LINK_COLUMNS).distinct(), "links")


def _find_suspect_ids(device_activity: DataFrame, device_limit: int) -> DataFrame:
    """Return the IDs of contracts that used more than `device_limit` MACs on any single day."""
    max_daily_devices = greatest(
        *(expr(f"sum(getbit(days, {day}))") for day in range(31))
    )
    monthly_peaks = device_activity.groupBy("contract_id", "month").agg(
        max_daily_devices.alias("devices")
    )
    return (
        monthly_peaks.filter(col("devices") > device_limit)
        .select("contract_id")
        .distinct()
    )


def _find_shared_links(links: DataFrame) -> DataFrame:
    """Return the links of shared devices, with each device's contract count and min contract ID."""
    device_stats = links.groupBy("device_mac").agg(
        count("*").alias(ROW_COUNT), F.min("contract_id").alias("first_holder")
    )
    is_shared = col(ROW_COUNT) > 1
    joined = salted_join_summary(
        links, device_stats, ["device_mac"], spread_by=["contract_id"], needed=is_shared
    )
    return materialize(
        joined.filter(is_shared).withColumnRenamed(ROW_COUNT, "holders"), "shared"
    )


def build_device_history(
    device_activity: DataFrame, device_limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Build each shared device's contract history, distinguishing handovers from parallel use."""
    links = (
        device_activity.filter(is_canonical_mac(col("device_mac")))
        .groupBy(_LINK_COLUMNS)
        .agg(
            F.min(activity.first_active_date()).alias("first_date"),
            F.max(activity.last_active_date()).alias("last_date"),
            F.sum(activity.count_active_days()).alias("active_days"),
        )
    )
    ordered = number_in_groups(
        _find_shared_links(materialize(links, "links")),
        "device_mac",
        ["first_date", "contract_id"],
        {
            "previous": struct("first_date", "contract_id"),
            "used_until": col("last_date"),
        },
    )
    relation = (
        when(col("position") == 1, "first")
        .when(col("first_date") > col("used_until"), "handover")
        .otherwise("parallel")
    )
    # Materialize the suspects so that Spark can either broadcast them or split a skewed join.
    suspects = materialize(
        _find_suspect_ids(device_activity, device_limit).withColumn(
            "marked", lit(True)
        ),
        "marked",
    )
    return ordered.join(suspects, "contract_id", "left").select(
        "device_mac",
        "contract_id",
        col("position").cast("int").alias("sequence_no"),
        "first_date",
        "last_date",
        "active_days",
        col("previous.contract_id").alias("previous_contract"),
        relation.alias("relation"),
        col("marked").isNotNull().alias("contract_is_suspect"),
    )


def find_sharing_rings(links: DataFrame) -> DataFrame:
    """Assign each contract to a ring: the connected component formed by shared devices.

    Each contract on a device gets an edge only to the device's smallest contract ID (first_holder),
    which gives the same components as linking every pair. Each device is counted once, under that
    contract.
    """
    edges = (
        _find_shared_links(links)
        .filter(col("contract_id") != col("first_holder"))
        .selectExpr("contract_id AS a", "first_holder AS b")
    )
    components = connected_components(edges.distinct())
    device_count_deltas = [
        links.selectExpr("contract_id", "1 AS devices"),
        edges.selectExpr("a AS contract_id", "-1 AS devices"),
    ]
    contracts = materialize(
        union_all(device_count_deltas)
        .groupBy("contract_id")
        .agg(F.sum("devices").alias("devices"))
        .join(
            components.withColumnRenamed("node", "contract_id"), "contract_id", "left"
        ),
        "contracts",
    )
    rings = (
        contracts.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min("contract_id").alias("ring_id"),
            count("*").alias(ROW_COUNT),
            F.sum("devices").alias("ring_devices"),
        )
    )
    return salted_join_summary(
        contracts, rings, ["component"], spread_by=["contract_id"]
    ).select(
        "contract_id",
        coalesce("ring_id", "contract_id").alias("ring_id"),
        coalesce(ROW_COUNT, lit(1)).alias("ring_contracts"),
        coalesce("ring_devices", "devices").alias("ring_devices"),
    )


def compute_suspect_distance(
    device_activity: DataFrame, device_limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Return each reachable contract's distance to its nearest suspect, in shared-device hops."""
    device_node = concat(lit(_DEVICE_NODE_PREFIX), "device_mac")
    edges = (
        _find_shared_links(build_device_links(device_activity))
        .select("contract_id", device_node)
        .toDF("a", "b")
    )
    reached = find_nearest_sources(
        edges, _find_suspect_ids(device_activity, device_limit).toDF("node")
    )
    return reached.filter(~col("node").startswith(_DEVICE_NODE_PREFIX)).selectExpr(
        "node AS contract_id",
        "CAST(hops div 2 AS INT) AS hops",
        "source AS nearest_suspect",
    )


def find_similar_contracts(
    links: DataFrame, min_jaccard: Fraction = Fraction(1, 2), min_shared: int = 2
) -> DataFrame:
    """Find all contract pairs whose device sets meet the Jaccard and overlap thresholds.

    The result is exact: each candidate pair is verified by joining the smaller set's devices to the
    larger set's.
    """
    shared_links = _find_shared_links(links).select(
        "contract_id", "device_mac", "holders"
    )
    candidates = materialize(
        generate_candidate_pairs(links, shared_links, min_jaccard, min_shared),
        "candidates",
    )
    overlaps = (
        candidates.join(
            shared_links.selectExpr("contract_id AS smaller", "device_mac"), "smaller"
        )
        .join(
            shared_links.selectExpr("contract_id AS larger", "device_mac"),
            ["larger", "device_mac"],
        )
        .groupBy(candidates.columns)
        .agg(count("*").alias("shared_devices"))
    )
    intersection_size = col("shared_devices")
    union_size = col("smaller_size") + col("larger_size") - intersection_size
    return overlaps.filter(
        (intersection_size >= min_shared)
        & (intersection_size >= _ceil_fraction(union_size, min_jaccard))
    ).select(
        least("smaller", "larger").alias("contract_a"),
        greatest("smaller", "larger").alias("contract_b"),
        intersection_size,
        (intersection_size / union_size).alias("jaccard"),
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `size * fraction`, rounded up to an integer."""
    return ceil(size * fraction.numerator / fraction.denominator)


def generate_candidate_pairs(
    links: DataFrame, shared_links: DataFrame, min_jaccard: Fraction, min_shared: int
) -> DataFrame:
    """Generate a superset of the similar pairs by prefix filtering (Xiao, Wang, Lin and Yu, 2008).

    With each set sorted by ascending device frequency, two sets that must share k devices share one
    that is not among the last k - 1 of either. A default MAC address sorts last in every set and so
    generates no candidates.

    Even the rarest device in a small set may be a hot key. When at least two devices must be
    shared, small sets are therefore joined on device pairs, which are far more selective.
    """
    ranked = number_in_groups(shared_links, "contract_id", ["holders", "device_mac"])
    count_inputs = [
        links.selectExpr("contract_id", "1 AS size"),
        shared_links.selectExpr("contract_id", f"1 AS {ROW_COUNT}"),
    ]
    set_sizes = (
        union_all(count_inputs)
        .groupBy("contract_id")
        .agg(count("size").alias("size"), count(ROW_COUNT).alias(ROW_COUNT))
    )
    is_eligible = col(ROW_COUNT) >= min_shared
    suffix_length = col(ROW_COUNT) - col("position") + 1
    tokens = (
        salted_join_summary(
            ranked,
            set_sizes,
            ["contract_id"],
            spread_by=["device_mac"],
            needed=is_eligible,
        )
        .select("contract_id", "device_mac", "size", suffix_length.alias("remaining"))
        .filter(col("remaining") >= min_shared - 1)
    )
    tokens = materialize(tokens, "tokens")
    small_set_limit = PAIRED_SET_SIZE if min_shared > 1 else 0
    size = col("size")
    remaining = col("remaining")

    def build_prefix_keys(
        side: str, overlap_ratio: Fraction, max_paired_size: int
    ) -> DataFrame:
        """Build join keys from each prefix device and, in small sets, each possible second one."""
        min_overlap = greatest(_ceil_fraction(size, overlap_ratio), lit(min_shared))
        prefix_tokens = tokens.filter(remaining >= min_overlap)
        second_tokens = tokens.filter(
            (size <= max_paired_size) & (remaining >= min_overlap - 1)
        ).selectExpr(
            "contract_id", "size", "device_mac AS second", "remaining AS after"
        )
        key_dfs = [
            prefix_tokens.filter(size > small_set_limit).withColumn("second", lit("")),
            prefix_tokens.join(second_tokens, ["contract_id", "size"]).filter(
                "after < remaining"
            ),
        ]
        join_keys = union_all(key_dfs).select(
            "device_mac", "second", "contract_id", size, remaining
        )
        return join_keys.toDF(
            "device_mac", "second", side, f"{side}_size", f"{side}_remaining"
        )

    # Similar sets overlap by at least this fraction of their combined size, so the smaller set can
    # use a shorter prefix.
    combined_overlap_ratio = min_jaccard / (1 + min_jaccard)
    smaller = build_prefix_keys("smaller", 2 * combined_overlap_ratio, small_set_limit)
    larger = build_prefix_keys(
        "larger", min_jaccard, int(small_set_limit / min_jaccard)
    )
    is_ordered = expr("(smaller_size, smaller) < (larger_size, larger)")
    required_overlap = _ceil_fraction(
        col("smaller_size") + col("larger_size"), combined_overlap_ratio
    )
    positional_filter = (
        least("smaller_remaining", "larger_remaining") >= required_overlap
    )
    return (
        smaller.join(larger, ["device_mac", "second"])
        .filter(is_ordered & positional_filter)
        .select("smaller", "smaller_size", "larger", "larger_size")
        .distinct()
    )
