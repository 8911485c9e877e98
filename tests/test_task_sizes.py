"""Tests that warehouse task counts scale with data size without manual session tuning."""

from __future__ import annotations

import pytest

from tests.compare import collect_multiset, list_parquet_files
from tests.samples import create_clean_events_df, make_event, create_lookup_dfs, mac
from watchmill import session
from watchmill.plans.warehouse import Warehouse

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_large_history_scales_beyond_session_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.shuffle.partitions", "1")
    # Large enough to broadcast the app and date dimensions, but not contracts or devices.
    isolated_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    isolated_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
    )
    events = [make_event(contract=f"HN{i}", mac=mac(i)) for i in range(3000)]
    events += [
        make_event(id=None, contract=None, mac=None, app=None),
        *[make_event(id="twice")] * 2,
    ]

    def build_warehouse(name: str) -> tuple[int, dict]:
        warehouse = Warehouse(isolated_spark, str(tmp_path / name))
        warehouse.history.replace(create_clean_events_df(isolated_spark, events))
        warehouse.seeds.store(*create_lookup_dfs(isolated_spark))
        warehouse.build()
        task_count = len(list_parquet_files(warehouse.path_of("one_big_table")))
        return task_count, collect_multiset(warehouse.read("one_big_table"))

    baseline_task_count, baseline_rows = build_warehouse("fits")
    monkeypatch.setattr(session, "_SHUFFLE_BYTES_PER_TASK", 1024)
    scaled_task_count, scaled_rows = build_warehouse("does_not_fit")
    assert baseline_task_count == 1 and scaled_task_count > 3
    assert scaled_rows == baseline_rows


def test_small_tasks_respects_explicit_config_and_restores_settings(spark):
    isolated_spark = spark.newSession()
    isolated_spark.conf.set(MAX_PARTITION_BYTES_KEY, "1g")

    def get_settings() -> list:
        return [
            isolated_spark.conf.get(key, None)
            for key in (
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
                INITIAL_PARTITION_NUM_KEY,
            )
        ]

    with pytest.raises(OSError), session.small_tasks(isolated_spark, 8 << 30):
        with session.small_tasks(isolated_spark):
            pass
        assert get_settings() == ["1g", str(8 << 20), "1024"]
        raise OSError
    assert get_settings() == ["1g", None, None]
