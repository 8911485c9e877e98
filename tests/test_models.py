"""Tests for the ML models using NumPy references, synthetic cases and holdout weeks."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.compare import collect_multiset, collect_by_key, run_reference_sql, values
from tests.samples import (
    april,
    make_event,
    create_df,
    mac,
    make_upload_rows,
    write_inputs,
)
from watchmill.models import lapse, outliers, segments
from watchmill.models.sharing_anomalies import SharingModel
from watchmill.queries import learning

ACTIVITY_SQL = """
-- uses: valid_contract_rows
SELECT contract_id, count(*), count(DISTINCT device_mac), max(daily_devices),
    sum(if(total_duration_seconds BETWEEN 1 AND 86400, total_duration_seconds, 0))
FROM valid_contract_rows GROUP BY ALL
"""

HABITS_SQL = """
-- uses: clean_events
SELECT contract_id,
    count(DISTINCT event_date) / (SELECT count(DISTINCT event_date) FROM clean_events),
    avg(seconds) / 86400,
    sum(if(app_name = 'CHANNEL', seconds, 0)) / sum(seconds),
    sum(if(app_name = 'VOD', seconds, 0)) / sum(seconds),
    sum(if(app_name = 'CHILD', seconds, 0)) / sum(seconds)
FROM clean_events GROUP BY ALL
"""

CHURN_SQL = """
-- uses: clean_events
SELECT contract_id, min(age) FILTER (age >= 0) AS idle_days, min(age) >= 0
FROM (SELECT *, max(event_date) OVER () - 7 - event_date AS age FROM clean_events)
GROUP BY ALL HAVING idle_days IS NOT NULL
"""

INGESTED_DAYS_SQL = """
-- uses: landing_silver, cleaned_register
SELECT event_date, contract_id, count(DISTINCT device_mac) AS device_count,
    count(DISTINCT coalesce(manufacturer, left(device_mac, 6)))
        FILTER (regexp_full_match(device_mac, '[[:xdigit:]]{12}')) AS maker_count,
    count(DISTINCT app_name) AS app_count,
    sum(if(total_duration_seconds BETWEEN 1 AND 86400, total_duration_seconds, 0)) / 3600
        AS watch_hours
FROM landing_silver LEFT JOIN cleaned_register ON oui_hex = left(device_mac, 6)
WHERE regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+')
GROUP BY ALL HAVING device_count <= 10
"""

APP_HOURS_SQL = """
-- uses: clean_events
SELECT app_name, event_date, sum(seconds) / 3600 FROM clean_events GROUP BY ALL
"""


@pytest.mark.parametrize("folder", ["given", "odd"], indirect=True)
def test_outlier_scores_are_squared_mahalanobis_distances(spark, folder):
    actual = sorted(learning.contract_outlier_scores(spark, folder).collect())
    assert [row[:5] for row in actual] == sorted(
        run_reference_sql(ACTIVITY_SQL, folder)
    )
    log_features = np.log1p([row[1:5] for row in actual])
    centred = log_features - log_features.mean(axis=0)
    distances = (centred @ np.linalg.inv(np.cov(log_features.T)) * centred).sum(axis=1)
    assert [row.score for row in actual] == pytest.approx(distances)
    assert [row.is_outlier for row in actual] == list(distances > 18.47)


def test_singular_covariance_returns_null_scores(spark):
    schema = ", ".join(
        ["contract_id string", *(f"{name} bigint" for name in outliers.FEATURES)]
    )
    activity_df = create_df(
        spark, schema, [(f"HN{n}", n, n % 3, n % 3, n * n % 7) for n in range(20)]
    )
    scored_df = outliers.OutlierModel.fit(activity_df).score(activity_df)
    assert collect_multiset(scored_df.select("score", "is_outlier")) == {
        (None, False): 20
    }


@pytest.mark.parametrize("folder", ["larger", "odd"], indirect=True)
def test_segments_are_compact_and_numbered_by_size(spark, folder):
    rows = sorted(learning.viewer_segments(spark, folder).collect())
    expected = sorted(run_reference_sql(HABITS_SQL, folder))
    features = np.array([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert [row[0] for row in rows] == [row[0] for row in expected]
    np.testing.assert_allclose(features, [row[1:] for row in expected])

    sizes = np.bincount(labels)[1:].tolist()
    assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
    centroids = np.array(
        [features[labels == label].mean(axis=0) for label in range(1, 6)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels - 1]
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum() <= ((features - features.mean(axis=0)) ** 2).sum() / 2
    )


def test_rare_feature_vectors_get_own_segments_despite_many_duplicates(spark):
    schema = ", ".join(f"{name} double" for name in segments.FEATURES)
    rows = [(0.5,) * 5] * 2000 + [
        (0.5 + n / 1000, 0.5, 0.5, 0.5, 0.5) for n in range(1, 5)
    ]
    features_df = create_df(spark, schema, rows)
    assigned_df = segments.SegmentModel.fit(features_df).assign(features_df)
    assert values(assigned_df, "segment_no") == [1] * 2000 + [2, 3, 4, 5]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def test_churn_model_meets_baselines_on_holdout_week(spark, larger_folder):
    predictions_df = learning.lapse_prediction(spark, larger_folder)
    assert sorted(row[:3] for row in predictions_df.collect()) == sorted(
        run_reference_sql(CHURN_SQL, larger_folder)
    )
    pandas_df = predictions_df.toPandas()
    probabilities = pandas_df["lapse_probability"]
    labels = pandas_df["lapsed"]
    metrics = {
        "auc": roc_auc(probabilities, labels),
        "idle_days_auc": roc_auc(pandas_df["idle_days"], labels),
        "mean_squared_error": ((probabilities - labels) ** 2).mean(),
        "constant_mean_squared_error": labels.var(ddof=0),
    }
    assert probabilities.between(0, 1).all()
    assert metrics["auc"] >= metrics["idle_days_auc"] - 0.02
    assert metrics["mean_squared_error"] < metrics["constant_mean_squared_error"]
    assert lapse.evaluate(predictions_df).asDict() == pytest.approx(metrics, abs=1e-4)


def test_data_after_cutoff_does_not_leak_into_churn_predictions(spark, tmp_path):
    rng = Random(4)
    events = [
        make_event(contract=f"HN{contract_no}", day=april(day))
        for contract_no in range(60)
        for day in range(1, min(contract_no, 28) + 1)
        if rng.random() < 0.7
    ]
    events_to_cutoff = [event for event in events if event.day <= april(21)]
    full_folder = write_inputs(tmp_path / "all", bronze_events=events)
    cutoff_folder = write_inputs(tmp_path / "known", bronze_events=events_to_cutoff)
    columns = "contract_id", "lapse_probability"
    assert collect_by_key(
        learning.lapse_prediction(spark, full_folder), *columns
    ) == pytest.approx(
        collect_by_key(learning.lapse_watchlist(spark, cutoff_folder), *columns),
        rel=1e-4,
    )


def test_detects_sharing_below_device_limit_and_reuses_saved_model(spark, tmp_path):
    rng = Random(2)

    def make_household_events(day: int) -> list:
        return [
            make_event(
                contract=f"HN{contract_no}",
                mac=mac(2 * contract_no + (contract_no % 10 == 0 and session_no % 2)),
                app=rng.choice(["CHANNEL", "CHANNEL", "VOD"]),
                seconds=rng.randrange(1, 9000),
                day=april(day),
            )
            for contract_no in range(200)
            for session_no in range(rng.randrange(1, 4))
        ]

    def make_sharing_events(contract: str, device_count: int) -> list:
        ouis = [f"{i:06X}" for i in range(device_count)]
        return [
            make_event(contract=contract, mac=mac(1, oui), seconds=9000) for oui in ouis
        ]

    upload_rows = make_upload_rows(
        "20220406.json",
        [
            *make_household_events(6),
            *make_sharing_events("SG1", 6),
            *make_sharing_events("SG2", 11),
        ],
    )
    history = [event for day in range(1, 6) for event in make_household_events(day)]
    training_folder = write_inputs(
        tmp_path / "first", bronze_events=history, landing_lines=upload_rows
    )
    model_path = str(tmp_path / "model.json")

    scored_df = learning.fraud_anomaly_model(spark, training_folder, model_path)
    actual = collect_by_key(scored_df, "contract_id", "is_anomaly", "score")
    assert max(actual, key=actual.get) == "SG1" and actual["SG1"][0]
    assert sum(is_anomaly for is_anomaly, _ in actual.values()) <= 0.04 * len(actual)
    assert "SG2" not in actual

    no_history_folder = write_inputs(tmp_path / "later", landing_lines=upload_rows)
    rescored_df = learning.fraud_anomaly_model(spark, no_history_folder, model_path)
    assert collect_by_key(rescored_df, "contract_id", "is_anomaly", "score") == actual


def test_sharing_score_is_strictly_increasing_for_large_values(spark):
    schema = "device_count long, maker_count long, app_count long, watch_hours double"
    hours = [2.0, 31.0, 32.0, 255.0, 300.0, 5000.0, 1e12]
    features_df = create_df(spark, schema, [(2, 1, 1, value) for value in hours])
    scores = collect_by_key(
        SharingModel.fit(features_df).score(features_df), "watch_hours", "score"
    )
    assert [scores[value] for value in hours] == sorted(set(scores.values()))


@pytest.mark.parametrize("folder", ["given", "odd"], indirect=True)
def test_forecast_matches_least_squares_fit(spark, folder):
    series_by_app = defaultdict(dict)
    for app, day, hours in run_reference_sql(APP_HOURS_SQL, folder):
        series_by_app[app][day] = hours
    last_day = max(day for series in series_by_app.values() for day in series)
    forecast_days = [last_day + timedelta(days=offset) for offset in range(1, 8)]

    def build_design_matrix(days) -> np.ndarray:
        return np.array(
            [[1, (day - last_day).days, day.weekday() >= 5] for day in days]
        )

    expected = {}
    for app, series in series_by_app.items():
        if app is not None and len(series) >= 14:
            weights, *_ = np.linalg.lstsq(
                build_design_matrix(series), list(series.values())
            )
            for day, hours in zip(
                forecast_days, build_design_matrix(forecast_days) @ weights
            ):
                expected[app, day, len(series)] = max(hours, 0)
    actual = {
        row[:3]: row[3] for row in learning.app_hours_forecast(spark, folder).collect()
    }
    assert expected and actual == pytest.approx(expected)


@pytest.mark.parametrize(
    "query",
    [
        learning.contract_outlier_scores,
        learning.fraud_anomaly_model,
        learning.viewer_segments,
        learning.lapse_prediction,
        learning.lapse_watchlist,
        learning.app_hours_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
