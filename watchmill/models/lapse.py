"""Predict which subscribers will be inactive in the coming week."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    least,
    lit,
    log1p,
    try_divide,
    when,
)

from watchmill.functions.numbers import total
from watchmill.models.stored import StoredModel
from watchmill.operators import activity
from watchmill.operators.frames import explode_records
from watchmill.sources import scratch

HORIZON = timedelta(days=7)

# No feature scales with history length, because the training history is one week shorter.
FEATURES = [
    "log_idle_days",
    "recent_activity",
    "last_week_share",
    "regularity",
    "missed_days",
]


def get_active_days(clean_df: DataFrame) -> DataFrame:
    """Return the distinct (contract_id, event_date) pairs in clean events, materialized for reuse."""
    monthly_df = scratch.materialize(
        activity.aggregate_by_month(clean_df, ["contract_id"]), "active_months"
    )
    return activity.explode_to_days(monthly_df)


def get_last_active_date(active_days_df: DataFrame) -> date:
    """Return the latest event_date, or today if the input is empty."""
    return active_days_df.agg(F.max("event_date")).first()[0] or date.today()


def build_feature_snapshot(active_days_df: DataFrame, cutoff: date) -> DataFrame:
    """Compute idle_days, the features and the `lapsed` label for each contract seen by the cutoff.

    Only the label uses data after the cutoff.
    """
    age_days = datediff(lit(cutoff), "event_date")
    observed_age_days = when(age_days >= 0, age_days)
    history_df = active_days_df.groupBy("contract_id").agg(
        F.min(observed_age_days).alias("idle_days"),
        F.max(observed_age_days).alias("tenure"),
        count(observed_age_days).alias("days"),
        count_if(observed_age_days < 7).alias("last_week"),
        F.sum(F.pow(0.5, observed_age_days / 2)).alias("recent_activity"),
        (count_if(age_days.between(-HORIZON.days, -1)) == 0).alias("lapsed"),
    )
    idle_days = col("idle_days")
    regularity = col("days") / (col("tenure") - idle_days + 2)
    return history_df.filter(idle_days.isNotNull()).select(
        "contract_id",
        idle_days,
        "lapsed",
        log1p(idle_days).alias("log_idle_days"),
        "recent_activity",
        (col("last_week") / least(col("tenure") + 2, lit(7))).alias("last_week_share"),
        regularity.alias("regularity"),
        # Inactivity is a stronger signal for a daily viewer than for an occasional one.
        log1p(idle_days * regularity).alias("missed_days"),
    )


@dataclass(frozen=True)
class LapseModel(StoredModel):
    """A logistic regression on `FEATURES`."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, active_days_df: DataFrame, cutoff: date) -> LapseModel:
        """Train on lapses in the week ending at the cutoff. Later data is excluded."""
        snapshot_df = build_feature_snapshot(
            active_days_df.filter(col("event_date") <= cutoff), cutoff - HORIZON
        )
        with scratch.temp_workspace(active_days_df.sparkSession, "lapse") as workspace:
            snapshot_df = scratch.materialize(snapshot_df, "examples", workspace.path)
            contract_count, lapsed_count = snapshot_df.agg(
                count("*"), count_if("lapsed")
            ).first()
            if lapsed_count in (0, contract_count):
                # Coefficients cannot be fitted on a single class, so use idle days as the prior.
                log_odds = math.log(
                    (lapsed_count + 1) / (contract_count - lapsed_count + 1)
                )
                return cls(log_odds, {"log_idle_days": 1.0})
            training_df = snapshot_df.select(
                array_to_vector(array(*FEATURES)).alias("features"),
                col("lapsed").cast("double").alias("label"),
            )
            lr_model = LogisticRegression(
                regParam=1 / contract_count, maxIter=50, tol=1e-5
            ).fit(training_df)
        return cls(
            lr_model.intercept,
            dict(zip(FEATURES, lr_model.coefficients.toArray().tolist())),
        )

    def predict(self, snapshot_df: DataFrame) -> DataFrame:
        """Add lapse_probability to the output of `build_feature_snapshot` and drop the features."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        probability = 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        return snapshot_df.withColumn("lapse_probability", probability).drop(*FEATURES)


def evaluate(predictions_df: DataFrame) -> Row:
    """Compute ROC AUC and mean squared error, with a baseline for each.

    The baselines are ranking by idle days and the best constant probability. AUC is computed from
    score histograms, with probabilities in 100,000 bins, to avoid sorting the predictions.
    """
    probability = col("lapse_probability")
    label = col("lapsed").cast("double")
    scores = {
        "model": floor(probability * 100_000),
        "idle": col("idle_days").cast("bigint"),
    }
    histogram_df = (
        predictions_df.select(
            "*",
            explode_records(
                {"by": name, "score": score} for name, score in scores.items()
            ),
        )
        .groupBy("by", "score")
        .agg(
            F.sum(label).alias("lapsed"),
            F.sum(1 - label).alias("stayed"),
            F.sum((probability - label) ** 2).alias("error"),
        )
    )
    cumulative_negatives = F.sum("stayed").over(
        Window.partitionBy("by").orderBy("score")
    )
    negatives_below = cumulative_negatives - col("stayed") / 2
    ranked_df = histogram_df.withColumn("wins", col("lapsed") * negatives_below)
    is_model = col("by") == "model"
    pair_count = total("lapsed", is_model) * total("stayed", is_model)
    contract_count = total("lapsed", is_model) + total("stayed", is_model)
    return ranked_df.agg(
        try_divide(total("wins", is_model), pair_count).alias("auc"),
        try_divide(total("wins", ~is_model), pair_count).alias("idle_days_auc"),
        try_divide(total("error", is_model), contract_count).alias(
            "mean_squared_error"
        ),
        try_divide(pair_count, contract_count**2).alias("constant_mean_squared_error"),
    ).first()
