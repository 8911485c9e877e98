"""Test that silver output is independent of day partitioning and partitions stay balanced."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.compare import collect_multiset, collect_by_key, values
from tests.samples import april, make_event, create_events_df, mac
from tests.traffic import get_plan_node_schemas, shuffles, get_shuffled_types
from watchmill.operators import day_parts, silver


@pytest.fixture
def small_parts(monkeypatch) -> int:
    monkeypatch.setattr(day_parts, "ROWS_PER_PART", 100)
    return 100


def test_events_are_not_reshuffled_after_deduplication(cluster):
    events_df = create_events_df(cluster, [make_event(), make_event(day=april(2))])
    for result_df in silver.to_silver(events_df), silver.clean_events(events_df):
        assert not get_shuffled_types("event_id", shuffles(result_df))


def test_device_count_join_does_not_sort_events_again(cluster):
    silver_df = silver.to_silver(
        create_events_df(cluster, [make_event(), make_event(day=april(2))])
    )
    assert not get_shuffled_types("event_id", get_plan_node_schemas(silver_df, "Sort"))


@pytest.mark.parametrize("rows", [10**8, 10**10])
def test_two_sorted_partition_copies_fit_in_128_mb_at_any_daily_volume(cluster, rows):
    sorted_row_bytes = 256
    partitioner = day_parts.DayPartitioner(cluster, {0: rows})
    assert 2 * sorted_row_bytes * rows / partitioner.count <= 128 << 20


def test_device_count_join_handles_null_keys_and_duplicates(cluster):
    events = [
        *[make_event(id="twice", contract="HN2")] * 2,
        make_event(id=None, contract="HN2", mac=mac(2)),
        make_event(id=None, contract="HN2", mac=mac(3)),
        make_event(id="no contract", contract=None),
        make_event(id="empty", contract="", mac=""),
        make_event(id="no device", contract="HN3", mac=None),
        make_event(id="plain"),
    ]
    silver_df = silver.to_silver(create_events_df(cluster, events), device_limit=2)
    assert collect_by_key(silver_df, "event_id", "device_flag") == {
        **dict.fromkeys(["twice", None, "no device"], "multi_device"),
        **dict.fromkeys(["no contract", "empty"], "fraud_suspect"),
        "plain": "normal",
    }
    assert silver.to_silver(create_events_df(cluster, [])).isEmpty()


def test_daily_devices_are_counted_across_partitions(cluster, small_parts):
    rng = Random(1)
    events = []
    devices = defaultdict(set)
    for _ in range(900):
        contract_no = rng.randrange(40)
        day = april(rng.randint(1, 2))
        mac_address = rng.choice([None, *map(mac, range(contract_no % 8))])
        events.append(make_event(contract=f"HN{contract_no}", mac=mac_address, day=day))
        devices[day, f"HN{contract_no}"] |= {mac_address} - {None}

    def get_expected_flag(count: int) -> str:
        return (
            "fraud_suspect" if count > 3 else "normal" if count == 1 else "multi_device"
        )

    events_df = create_events_df(cluster, events)
    silver_df = silver.to_silver(events_df, 3).localCheckpoint()
    expected = {
        event.id: get_expected_flag(len(devices[event.day, event.contract]))
        for event in events
    }
    assert collect_by_key(silver_df, "event_id", "device_flag") == expected
    for limit in 1, 5:
        assert collect_multiset(
            silver.reapply_device_limit(silver_df, limit)
        ) == collect_multiset(silver.to_silver(events_df, limit))


def test_skewed_day_is_split_and_small_days_share_a_partition(cluster, small_parts):
    events = [make_event() for _ in range(950)] + [
        make_event(day=april(2 + n % 5)) for n in range(50)
    ]
    silver_df = silver.to_silver(create_events_df(cluster, events))
    assignments = silver_df.select("event_date", spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        < 1.5 * small_parts
    )
    assert (
        len({partition_id for day, partition_id in assignments if day > april(1)}) == 1
    )


@pytest.mark.parametrize("repeated", ["again", None])
def test_hot_key_is_partially_deduplicated_before_shuffle(
    cluster, monkeypatch, repeated
):
    monkeypatch.setattr(silver, "_LINES_PER_PROBE", 8)
    monkeypatch.setattr(silver, "ROWS_PER_SLICE", 100)
    duplicates = [
        make_event(id=repeated, line_no=line_no, seconds=line_no)
        for line_no in range(1000, 0, -1)
    ]
    events_df = create_events_df(
        cluster, [*duplicates, make_event(id=repeated, day=april(2), line_no=5000)]
    )
    assert silver._repartition_events(events_df)[0].count() < 100
    assert values(silver.to_silver(events_df), "total_duration_seconds") == [1, 60]
