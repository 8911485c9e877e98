"""Unsupervised detection of account sharing within the device limit.

Each contract-day is scored by summing -ln(fraction of days with at least that value) over its
features: the right-tail form of ECOD (Li et al., 2022). This suits counts that are nearly always 1,
where a Gaussian fits poorly, and it flags only unusually high usage, never low usage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    greatest,
    grouping,
    lit,
    log2,
    nullif,
    percentile_approx,
    struct,
    when,
    zeroifnull,
)

from watchmill.functions.formats import is_canonical_mac
from watchmill.models.stored import StoredModel
from watchmill.operators.frames import explode_records, count_by_keys
from watchmill.operators.sharing import filter_valid_contracts, sum_valid_seconds
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.operators.staging import DEFAULT_MANUFACTURER, with_manufacturer

FEATURES = ["device_count", "maker_count", "app_count", "watch_hours"]

# Each integer below this gets its own bucket (level). Above it, each doubling is split into this
# many buckets, so fewer than 2,000 buckets cover every value to within about two percent.
LEVELS_PER_DOUBLING = 32


def build_contract_day_features(
    silver_df: DataFrame, oui_lookup_df: DataFrame, limit: int = DEVICE_LIMIT
) -> DataFrame:
    """Compute daily features for each valid contract from silver rows.

    Days over the device limit are excluded: the rule already flags them, and they are not normal usage.
    """
    group_keys = ["event_date", "contract_id"]
    # Each row aggregates either a device or an app. Each grouping set covers the day's full watch time.
    usage_df = (
        filter_valid_contracts(silver_df)
        .groupingSets(
            [[*group_keys, "device_mac"], [*group_keys, "app_name"]],
            *group_keys,
            "device_mac",
            "app_name",
        )
        .agg(when(grouping("app_name") == 0, sum_valid_seconds()).alias("app_seconds"))
    )
    known_manufacturer = nullif("device_manufacturer", lit(DEFAULT_MANUFACTURER))
    manufacturer = when(
        is_canonical_mac(col("device_mac")), coalesce(known_manufacturer, "mac_oui")
    )
    return (
        with_manufacturer(usage_df, oui_lookup_df)
        .groupBy(group_keys)
        .agg(
            F.count("device_mac").alias("device_count"),
            count_distinct(manufacturer).alias("maker_count"),
            F.count("app_name").alias("app_count"),
            (F.sum("app_seconds") / 3600).alias("watch_hours"),
        )
        .filter(col("device_count") <= limit)
    )


def _bucketize(feature: str) -> Column:
    value = zeroifnull(feature)
    steps = LEVELS_PER_DOUBLING
    return (
        when(value < steps, value)
        .otherwise(steps * (1 + log2(value / steps)))
        .cast("int")
    )


@dataclass(frozen=True)
class SharingModel(StoredModel):
    """Tail scores (negative log tail probabilities) per feature bucket, and the anomaly threshold."""

    surprise: dict[str, list[float]]
    threshold: float | None

    @classmethod
    def fit(cls, features_df: DataFrame, alert_rate: float = 0.01) -> SharingModel:
        """Fit on `build_contract_day_features` rows so about `alert_rate` of them exceed the threshold."""
        buckets = explode_records(
            {"feature": name, "level": _bucketize(name)} for name in FEATURES
        )
        bucket_counts = count_by_keys(
            features_df.select(buckets), "feature", "level"
        ).collect()
        # Reserve an empty overflow bucket for values larger than any seen in training.
        num_buckets = max((row.level for row in bucket_counts), default=0) + 2
        histograms = {name: [0] * num_buckets for name in FEATURES}
        for feature, bucket, count in bucket_counts:
            histograms[feature][bucket] = count

        def compute_tail_scores(histogram: list[int]) -> list[float]:
            tail_counts = list(accumulate(reversed(histogram)))[::-1]
            return [
                math.log((tail_counts[0] + 1) / (count + 1)) for count in tail_counts
            ]

        model = cls(
            {
                name: compute_tail_scores(histogram)
                for name, histogram in histograms.items()
            },
            None,
        )
        score = sum(model._signals().values())
        (threshold,) = features_df.agg(percentile_approx(score, 1 - alert_rate)).first()
        return replace(model, threshold=threshold)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add score, top_signal (the feature that contributes most) and is_anomaly.

        Single-device days are never anomalies, because one device cannot be shared between homes.
        """
        signals = self._signals()
        top_signal = greatest(
            *(
                struct(signal, lit(name).alias("name"))
                for name, signal in signals.items()
            )
        )
        exceeds_threshold = (col("score") > lit(self.threshold)).eqNullSafe(True)
        return features_df.withColumns(
            {"score": sum(signals.values()), "top_signal": top_signal["name"]}
        ).withColumn("is_anomaly", exceeds_threshold & (col("device_count") > 1))

    def _signals(self) -> dict[str, Column]:
        def lookup_score(name: str, scores: list[float]) -> Column:
            lookup_table = expr(
                f"array({', '.join(f'{value!r}D' for value in scores)})"
            )
            return coalesce(get(lookup_table, _bucketize(name)), lit(scores[-1]))

        return {
            name: lookup_score(name, scores) for name, scores in self.surprise.items()
        }
