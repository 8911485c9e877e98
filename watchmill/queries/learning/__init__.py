"""Queries that train, save and apply machine learning models.

Pass the `model_path` of an earlier run to reuse that model instead of fitting a new one.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchmill.models import forecast, lapse, outliers, segments, sharing_anomalies
from watchmill.models.lapse import LapseModel
from watchmill.models.outliers import OutlierModel
from watchmill.models.segments import SegmentModel
from watchmill.models.sharing_anomalies import SharingModel
from watchmill.operators import sharing, silver
from watchmill.queries import inputs
from watchmill.sources import files, scratch
from watchmill.sources.dataset import Dataset

log = logging.getLogger(__name__)


def _resolve_model_path(spark: SparkSession, model_path: str) -> str:
    return model_path or files.join(
        scratch.create_temp_folder(spark, "model"), "model.json"
    )


def contract_outlier_scores(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Score contracts for volume and device outliers, complementing the fixed device limit."""
    activity_df = sharing.summarize_contract_activity(
        inputs.load_validated_events(spark, data_dir)
    )
    activity_df = scratch.materialize(
        activity_df.select("contract_id", *outliers.FEATURES), "activity"
    )
    path = _resolve_model_path(spark, model_path)
    return OutlierModel.load_or_fit(
        spark, path, lambda: OutlierModel.fit(activity_df)
    ).score(activity_df)


def fraud_anomaly_model(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Score landing contracts for sharing within the device limit, training on the lake's data."""
    oui_lookup_df = inputs.load_oui_lookup(spark, data_dir)

    def fit_model() -> SharingModel:
        training_df = sharing_anomalies.build_contract_day_features(
            inputs.load_validated_events(spark, data_dir), oui_lookup_df
        )
        with scratch.temp_workspace(spark, "training") as workspace:
            return SharingModel.fit(
                scratch.materialize(training_df, "days", workspace.path)
            )

    model = SharingModel.load_or_fit(
        spark, _resolve_model_path(spark, model_path), fit_model
    )
    incoming_df = silver.validate_and_deduplicate(
        Dataset(spark, data_dir).landing().events()
    )
    return model.score(
        sharing_anomalies.build_contract_day_features(incoming_df, oui_lookup_df)
    )


def viewer_segments(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Build viewing features and assign each subscriber to one of five learned segments."""
    features_df = segments.build_viewing_features(
        inputs.load_clean_events(spark, data_dir)
    )
    path = _resolve_model_path(spark, model_path)
    return SegmentModel.load_or_fit(
        spark, path, lambda: SegmentModel.fit(features_df)
    ).assign(features_df)


def _predict_lapses(days: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    spark = days.sparkSession
    path = _resolve_model_path(spark, model_path)
    model = LapseModel.load_or_fit(spark, path, lambda: LapseModel.fit(days, cutoff))
    return model.predict(lapse.build_feature_snapshot(days, cutoff))


def lapse_prediction(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Return predicted and actual subscriber inactivity for the held-out final week."""
    active_days_df = lapse.get_active_days(inputs.load_clean_events(spark, data_dir))
    cutoff = lapse.get_last_active_date(active_days_df) - lapse.HORIZON
    predictions_df = scratch.materialize(
        _predict_lapses(active_days_df, cutoff, model_path), "predictions"
    )
    log.info(
        "held-out week after %s: %s", cutoff, lapse.evaluate(predictions_df).asDict()
    )
    return predictions_df


def lapse_watchlist(
    spark: SparkSession, data_dir: str, model_path: str = ""
) -> DataFrame:
    """Predict each subscriber's probability of inactivity in the week after the data ends."""
    active_days_df = lapse.get_active_days(inputs.load_clean_events(spark, data_dir))
    return _predict_lapses(
        active_days_df, lapse.get_last_active_date(active_days_df), model_path
    ).drop("lapsed")


def app_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's daily watch hours per app for capacity planning."""
    return forecast.forecast_app_hours(inputs.load_clean_events(spark, data_dir))
