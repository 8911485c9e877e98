"""Tests for daily runs and backfills: reruns, interruption, resumption and locking."""

from __future__ import annotations

import os
import time
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_multiset, list_parquet_files, values
from tests.samples import april, make_event, create_landing_zone, mac, make_upload_rows
from watchmill.days import DateRange
from watchmill.operators import silver
from watchmill.plans.backfill import backfill
from watchmill.plans.daily import run_day
from watchmill.plans.warehouse import MODELS, Warehouse
from watchmill.queries import inputs
from watchmill.sources import bronze
from watchmill.sources.dataset import Dataset

ARCHIVED_EVENTS = [
    make_event(id="moves", day=april(1), seconds=1),
    make_event(id="stays", day=april(1), seconds=2),
    make_event(id="hidden", day=april(2)),
    make_event(id="stays", day=april(4), app="BHD"),
    make_event(id="moves", day=april(4), seconds=8),
]


@pytest.fixture(scope="module")
def landing(spark):
    # The corrupt lines are synthetic.
    upload_rows = make_upload_rows(
        "20220402.json",
        [make_event(id="moves"), "{cut", make_event(id="fresh", seconds=4)],
    )
    return create_landing_zone(
        spark, upload_rows, make_upload_rows("20220404.json", ["unreadable"])
    )


def snapshot_tables(warehouse: Warehouse) -> dict:
    return {name: collect_multiset(warehouse.read(name)) for name in MODELS}


def test_daily_run_keeps_fact_write_amplification_below_2x(spark, larger_folder):
    calendar = DateRange.of(*inputs.CALENDAR)
    lakehouse = inputs.build_lakehouse(spark, larger_folder, calendar)
    warehouse = lakehouse.warehouse
    files_before = list_parquet_files(lakehouse.root)

    run_day(lakehouse, Dataset(spark, larger_folder).landing(), april(27), calendar)

    new_files = list_parquet_files(warehouse.fact.folder) - files_before
    batch_size = warehouse.clean_events([april(27)]).count()
    assert (
        batch_size
        <= sum(pq.read_metadata(path).num_rows for path in new_files)
        < 2 * batch_size
    )
    new_files = list_parquet_files(warehouse.path_of("one_big_table")) - files_before
    assert {path.parent.name for path in new_files} == {"date_key=20220427"}


def test_backfill_rejects_start_date_after_end_date():
    with pytest.raises(ValueError, match="after the end"):
        backfill(Mock(), Mock(), "20220402", "20220401")
