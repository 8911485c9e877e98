"""Detect outlier contracts by their Mahalanobis distance from the mean activity."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_samp, lit, log1p

from watchmill.models.stored import StoredModel

# Columns from `sharing.summarize_contract_activity`. The model applies log1p to reduce their skew.
FEATURES = ["row_count", "period_devices", "max_daily_devices", "valid_seconds"]

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_SCORE = 18.47

_SINGULAR_EIGENVALUE_RATIO = 1e-12


@dataclass(frozen=True)
class OutlierModel(StoredModel):
    """Feature means and sample covariance. The covariance is None if it is not invertible."""

    mean: list[float | None]
    covariance: list[list[float]] | None

    @classmethod
    def fit(cls, activity_df: DataFrame) -> OutlierModel:
        """Estimate the mean and covariance in a single aggregation."""
        log_features = [log1p(name) for name in FEATURES]
        contract_count, mean, covariance = activity_df.agg(
            count("*"),
            array(*map(avg, log_features)),
            array(
                *(
                    array(*(covar_samp(x, y) for y in log_features))
                    for x in log_features
                )
            ),
        ).first()
        if contract_count <= len(FEATURES):
            return cls(mean, None)
        min_eigval, *_, max_eigval = np.linalg.eigvalsh(covariance)
        return cls(
            mean,
            (
                covariance
                if min_eigval > max_eigval * _SINGULAR_EIGENVALUE_RATIO
                else None
            ),
        )

    def score(self, activity_df: DataFrame) -> DataFrame:
        """Return each contract's features, score (squared Mahalanobis distance) and is_outlier."""
        score = lit(None).cast("double")
        if self.covariance is not None:
            centred = [log1p(name) - mean for name, mean in zip(FEATURES, self.mean)]
            whitening_matrix = np.linalg.inv(
                np.linalg.cholesky(self.covariance)
            ).tolist()
            whitened = (
                sum(x * weight for x, weight in zip(centred, row))
                for row in whitening_matrix
            )
            score = sum(z**2 for z in whitened)
        scored_df = activity_df.select("contract_id", *FEATURES, score.alias("score"))
        return scored_df.withColumn(
            "is_outlier", (col("score") > OUTLIER_SCORE).eqNullSafe(True)
        )
