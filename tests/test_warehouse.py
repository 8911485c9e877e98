"""Tests for full and incremental warehouse builds."""

from __future__ import annotations

import pytest

from tests.compare import collect_multiset, list_parquet_files, collect_by_key, values
from tests.faults import stopped_at
from tests.samples import (
    april,
    create_clean_events_df,
    make_event,
    create_events_df,
    create_df,
    create_lookup_dfs,
    mac,
)
from watchmill.days import DateRange
from watchmill.operators import star
from watchmill.plans import catalog, seeds
from watchmill.plans.warehouse import MODELS, Warehouse

EVENTS = [
    make_event(id="steady", contract="HN1", day=april(1)),
    make_event(id="withdrawn", contract="HN2", mac=mac(2), day=april(2)),
    make_event(id="last of HN2", contract="HN2", day=april(3)),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.history.replace(create_clean_events_df(spark, EVENTS))
    warehouse.seeds.store(*create_lookup_dfs(spark))
    return warehouse


def reload_day(warehouse: Warehouse, day: int, **fields: object) -> None:
    events_df = create_clean_events_df(
        warehouse.spark, [make_event(day=april(day), **fields)]
    )
    warehouse.history.replace_days(events_df, april(day))


def test_incremental_build_keeps_wide_table_in_sync_with_fact(spark, warehouse):
    def verify_and_count_contracts() -> dict:
        dimensions = {
            name: warehouse.read(name) for name in star.DIMENSION_BY_KEY.values()
        }
        expected_df = star.one_big_table(warehouse.fact.read(), dimensions).drop(
            "date_key"
        )
        assert collect_multiset(warehouse.read("one_big_table")) == collect_multiset(
            expected_df
        )
        return collect_multiset(warehouse.read("one_big_table").select("contract_id"))

    warehouse.build()
    catalog.register(warehouse, prefix="follow_")
    first_day_files = {
        path
        for path in list_parquet_files(warehouse.folder)
        if "=20220401" in str(path)
    }

    reload_day(warehouse, 2, contract="HN3")
    warehouse.build(merge_days=april(2))
    assert verify_and_count_contracts() == {("HN1",): 1, ("HN2",): 2, ("HN3",): 1}

    # HN2 is dropped from its dimension, which orphans the withdrawn event in another partition.
    reload_day(warehouse, 3, id="last of HN2", contract="HN3")
    warehouse.build(merge_days="2022-04-03")
    assert verify_and_count_contracts() == {("HN1",): 1, (None,): 1, ("HN3",): 2}
    assert values(warehouse.orphan_keys(), "key_column") == [
        "contract_key",
        "device_key",
    ]
    assert first_day_files <= list_parquet_files(warehouse.folder)

    catalog.register(warehouse, prefix="follow_")
    for name, model in MODELS.items():
        stored_df = warehouse.read(name)
        assert collect_multiset(
            spark.table(f"follow_{model.layer}.{name}")[stored_df.columns]
        ) == collect_multiset(stored_df)


def test_moved_event_does_not_rewrite_old_fact_or_wide_table_partition(
    spark, warehouse
):
    def list_first_day_files() -> set:
        return {
            path
            for path in list_parquet_files(warehouse.folder)
            if "key=20220401" in str(path)
        }

    warehouse.build()
    files_before = list_first_day_files()
    reload_day(warehouse, 4, id="steady")
    warehouse.build(merge_days=april(4))
    assert list_first_day_files() == files_before

    for _ in range(2):
        catalog.register(warehouse, prefix="moved_")
        for wide_df in warehouse.read("one_big_table"), spark.table(
            "moved_mart.one_big_table"
        ):
            assert values(wide_df, "event_date") == [april(2), april(3), april(4)]
        fact_df = warehouse.fact.read()
        assert collect_multiset(
            spark.table("moved_mart.fact_views")[fact_df.columns]
        ) == collect_multiset(fact_df)
        warehouse.compact()
    assert warehouse.fact.removed().isEmpty()


def test_reloaded_partitions_are_not_rewritten_by_later_runs(spark, warehouse):
    wide_table_path = warehouse.path_of("one_big_table")
    warehouse.build()
    reload_day(warehouse, 2, id="leaves a stale row")
    warehouse.build(merge_days=april(2))
    files_before = list_parquet_files(wide_table_path)

    warehouse.history.replace(warehouse.history.read())
    warehouse.merge_fact([april(1), april(2), april(3)])
    reload_day(warehouse, 4)
    warehouse.build(merge_days=april(4))
    assert {
        path.parent.name for path in list_parquet_files(wide_table_path) ^ files_before
    } == {"date_key=20220404"}


def test_classifies_devices_as_inserted_updated_or_unchanged(spark):
    schema = "device_key string, manufacturer string, country_code string"
    before = [
        ("same", "Acme", None),
        ("renamed", "Acme", "US"),
        ("moved", "Acme", None),
    ]
    after = [
        before[0],
        ("renamed", "Apex", "US"),
        ("moved", "Acme", "KR"),
        ("new", None, None),
    ]
    changes_df = star.detect_device_changes(
        create_df(spark, schema, before), create_df(spark, schema, after)
    )
    assert collect_by_key(changes_df, "device_key", "change_type") == {
        "same": "unchanged",
        "renamed": "updated",
        "moved": "updated",
        "new": "inserted",
    }


def test_rebuild_replaces_models_and_applies_new_seeds_and_calendar(spark, warehouse):
    def collect_model_stats() -> dict:
        return collect_by_key(
            warehouse.summary(), "model_name", "row_count", "total_seconds"
        )

    warehouse.build()
    stats_before = collect_model_stats()

    warehouse.seeds.store(*create_lookup_dfs(spark, maker="Renamed"))
    warehouse.build(DateRange(april(2), april(3)))

    assert collect_model_stats() == stats_before | {"dim_date": (2, None)}
    assert set(values(warehouse.read("enriched_views"), "device_manufacturer")) == {
        "Renamed"
    }
    assert collect_by_key(
        warehouse.read("one_big_table"), "event_date", "manufacturer"
    ) == dict.fromkeys([None, april(2), april(3)], "Renamed")
    assert collect_multiset(spark.table("staging_valid")) == collect_multiset(
        warehouse.read("staging_valid")
    )


def test_audit_accepts_merged_fact_but_flags_missing_events(spark, warehouse):
    warehouse.build()
    reload_day(warehouse, 4, id="steady")
    reload_day(warehouse, 5, id="never merged")
    warehouse.build(merge_days=april(4))

    audit_df = warehouse.audit(create_events_df(spark, EVENTS))

    results_by_date = collect_by_key(audit_df, "batch_date", "balanced", "sound")
    assert results_by_date.pop("20220401") == (False, True)
    assert results_by_date.pop("20220405") == (False, False)
    assert set(results_by_date.values()) == {(True, True)}


def test_build_rejects_partially_written_seeds(spark, warehouse):
    with stopped_at(seeds, "write_csv"):
        warehouse.seeds.store(*create_lookup_dfs(spark))
    with pytest.raises(ValueError, match="seeds"):
        warehouse.build()
