"""Tests for the silver layer's validation, normalisation and deduplication rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import odd_data
from tests.compare import collect_multiset, collect_by_key, values
from tests.samples import april, make_event, create_events_df, mac
from watchmill.operators import silver

COLUMNS = [
    *(
        "event_id",
        "contract_id",
        "total_duration_seconds",
        "app_name",
        "batch_date",
        "event_date",
    ),
    *("fraud_reasons", "device_mac", "device_flag", "is_fraudulent"),
]


def test_reports_all_fraud_reasons_without_dropping_events(spark):
    cases = {
        make_event(contract="AB1", seconds=86_400, app=None): "",
        make_event(contract="ABCDE2", seconds=1, app="bhd", id=""): "",
        make_event(contract="AB3", id=None): "Missing event_id",
        make_event(contract="AB4", mac=" "): "Missing device_mac",
        make_event(contract="AB5", mac=mac(1) + "\n"): "Invalid MAC format",
        make_event(contract="AB6", seconds=0): "Invalid total_duration_seconds",
        make_event(contract="AB7", seconds=86_401): "Invalid total_duration_seconds",
        make_event(contract="AB8", app="BHD"): "Test app BHD",
        make_event(contract="  "): "Missing contract_id, Too many devices",
        make_event(contract="\t"): "Invalid contract_id format, Too many devices",
        make_event(contract="ABCDEF1", mac="box", seconds=None, app="BHD"): (
            "Invalid total_duration_seconds, Test app BHD, Invalid contract_id format, "
            "Invalid MAC format, Too many devices"
        ),
    }
    silver_df = silver.to_silver(create_events_df(spark, cases))
    assert collect_by_key(silver_df, "event_id", "fraud_reasons", "is_fraudulent") == {
        event.id: (reasons, reasons != "") for event, reasons in cases.items()
    }


def test_normalises_only_valid_mac_addresses(spark):
    cases = {
        "00:0b:Cd:00:00:0f": "000BCD00000F",
        "a0b1c200000f": "A0B1C200000F",
        **{
            invalid: invalid
            for invalid in ["a0-b1-c2-00-00-0f", " a0b1c200000f", "a0:b1", "", None]
        },
    }
    events = [make_event(id=str(address), mac=address) for address in cases]
    actual = collect_by_key(
        silver.validate_and_deduplicate(create_events_df(spark, events)),
        "event_id",
        "device_mac",
    )
    assert actual == {str(address): expected for address, expected in cases.items()}


def test_deduplication_keeps_lowest_line_number_per_day_and_id(spark):
    events = [
        make_event(id="a", line_no=2**33, seconds=1),
        *[make_event(id="a", line_no=7, seconds=2)] * 2,
        make_event(id="a", day=april(2), seconds=3),
        make_event(id="A", seconds=4),
        make_event(id=None, line_no=9, seconds=5),
        make_event(id=None, line_no=8, seconds=6),
    ]
    deduplicated_df = silver.validate_and_deduplicate(create_events_df(spark, events))
    assert values(deduplicated_df, "total_duration_seconds") == [2, 3, 4, 6]


def test_counts_devices_per_day_after_deduplication(spark):
    def make_device_events(contract: str, addresses: list, **fields: object) -> list:
        return [
            make_event(contract=contract, mac=address, **fields)
            for address in addresses
        ]

    events = [
        *make_device_events("SAME1", [mac(10), mac(10).lower(), None]),
        *make_device_events("NONE1", [None]),
        *make_device_events("LIMIT1", [mac(1), mac(2), ""]),
        *make_device_events("OVER1", [mac(1), mac(2), "", "box"]),
        *make_device_events("RETRY1", [mac(n) for n in range(4)], id="retried"),
        *(make_event(contract="DAILY1", mac=mac(n), day=april(n)) for n in range(1, 6)),
    ]
    silver_df = silver.to_silver(create_events_df(spark, events), device_limit=3)
    assert set(collect_multiset(silver_df.select("contract_id", "device_flag"))) == {
        *[(contract, "normal") for contract in ("SAME1", "RETRY1", "DAILY1")],
        *[(contract, "multi_device") for contract in ("NONE1", "LIMIT1")],
        ("OVER1", "fraud_suspect"),
    }


def test_clean_events_match_unflagged_silver_rows(spark):
    events_df = create_events_df(spark, odd_data.lake_events())
    clean_df = silver.clean_events(events_df, device_limit=2)
    unflagged_df = silver.clean_rows(silver.to_silver(events_df, device_limit=2))
    assert collect_multiset(clean_df) == collect_multiset(
        unflagged_df.select(clean_df.columns)
    )


def test_rejects_device_limit_below_one(spark):
    with pytest.raises(ValueError, match="device limit"):
        silver.to_silver(create_events_df(spark, []), device_limit=0)
