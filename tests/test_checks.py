"""Test that data quality checks and audits detect injected faults."""

from __future__ import annotations

from tests.compare import collect_by_key
from tests.samples import (
    april,
    create_clean_events_df,
    make_event,
    create_events_df,
    create_df,
)
from watchmill.functions.keys import unpack_keys
from watchmill.operators import audits, checks, staging, star
from watchmill.plans.data_tests import WAREHOUSE_TESTS


def test_each_check_type_reports_failure_count_and_status(spark):
    models = {
        "child": create_df(spark, "key int", zip([1, 1, 1, 2, 9, 9, 12, None, None])),
        "parent": create_df(spark, "key int", zip([1, 2, 2, 7, None])),
    }
    check_suite = [
        checks.Unique("child", "key"),
        checks.NotNull("child", "key", severity=checks.WARN),
        checks.AcceptedRange("child", "key", 2, 9),
        checks.AcceptedValues("child", "key", ("1", "2", "9", "12")),
        checks.Relationship("child", "key", "parent"),
    ]
    results_df = checks.run_checks(check_suite, models.get)
    assert collect_by_key(results_df, "test_name", "failures", "status") == {
        "unique": (2, "fail"),
        "not_null": (2, "warn"),
        "accepted_range": (4, "fail"),
        "accepted_values": (0, "pass"),
        "relationships": (3, "fail"),
    }
    assert not checks.passed(results_df)
    assert checks.passed(
        checks.run_checks([check_suite[1], check_suite[3]], models.get)
    )


def test_values_shared_across_models_are_deduplicated(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        checks,
        "unpack_keys",
        lambda df, key: captured_dfs.append(df) or unpack_keys(df, key),
    )
    check_suite = [
        checks.Unique("child", "id"),
        checks.Unique("parent", "id"),
        checks.Relationship("child", "id", "parent"),
    ]
    assert checks.passed(checks.run_checks(check_suite, lambda _: spark.range(100)))
    assert captured_dfs[0].count() == 100


def test_null_and_duplicate_failures_are_scoped_to_their_model(spark):
    keys_by_model = {"dirty": [1, 1, 50, None, None], "sound": [1, 2], "empty": []}
    check_suite = [
        check
        for model in keys_by_model
        for check in (
            checks.Unique(model, "key"),
            checks.NotNull(model, "key"),
            checks.AcceptedRange(model, "key", 1, 2),
            checks.AcceptedValues(model, "key", ("1", "2")),
            checks.Relationship(model, "key", "sound"),
        )
    ]
    results_df = checks.run_checks(
        check_suite,
        lambda model: create_df(spark, "key int", zip(keys_by_model[model])),
    )
    assert collect_by_key(
        results_df.filter("failures > 0"), "test_name", "model_name", "failures"
    ) == {
        "unique": ("dirty", 1),
        "not_null": ("dirty", 2),
        "accepted_range": ("dirty", 1),
        "accepted_values": ("dirty", 1),
        "relationships": ("dirty", 1),
    }


def test_warehouse_declares_25_distinct_tests():
    assert len({(test.model, test.column, test.name) for test in WAREHOUSE_TESTS}) == 25


def test_reconciliation_flags_each_day_with_a_layer_mismatch(spark):
    faults = [
        "none",
        "in both views",
        "swapped",
        "enriched twice",
        "not in fact",
        "null key",
    ]
    events = [
        make_event(id=fault, day=april(day))
        for day, fault in enumerate(faults, start=1)
    ]
    silver_df = create_clean_events_df(spark, events)
    staged_df = staging.stage_clean(silver_df)
    fact_df = star.fact_views(staged_df.filter("event_id != 'not in fact'"))

    report_df = audits.reconcile_layers(
        create_events_df(spark, events),
        silver_df,
        valid=staged_df.replace("swapped", "another"),
        fraud=staged_df.filter("event_id = 'in both views'"),
        enriched=staged_df.union(staged_df.filter("event_id = 'enriched twice'")),
        fact=fact_df.selectExpr(
            "date_key", "IF(date_key = 20220406, NULL, app_key) AS app_key"
        ),
    )

    assert collect_by_key(report_df, "batch_date", "balanced") == {
        f"2022040{day}": fault == "none" for day, fault in enumerate(faults, start=1)
    }
