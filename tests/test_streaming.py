"""Tests that streams match batch results regardless of arrival order, batch sizes and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from queue import Queue

import pytest
from pyspark.sql import DataFrame

from tests import odd_data
from tests.compare import assert_matches_sql, collect_by_key, values
from tests.faults import stopped_at
from tests.samples import april, make_event, mac, write_parquet
from watchmill.queries import specification, streams
from watchmill.sources import files
from watchmill.sources.dataset import Dataset
from watchmill.streaming import arrivals
from watchmill.streaming.alerts import alert_table, maintain_sharing_alerts
from watchmill.streaming.arrivals import (
    ROCKSDB_STATE_STORE_CONF,
    read_event_stream,
    consume,
)


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with few shuffle partitions to limit the state stores opened per batch."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def run_stream_deliveries(
    run_stream: Callable[[], DataFrame],
    folder: Path,
    table: str,
    batches: list,
    crash: tuple[object, str],
) -> DataFrame:
    """Run the stream after each of three input batches, crashing the second run after its write."""
    for index, batch in enumerate(batches):
        write_parquet(folder / f"{table}.parquet" / f"{index}.parquet", table, batch)
        if index == 1:
            with stopped_at(*crash, after=True):
                run_stream()
        else:
            result_df = run_stream()
    return result_df


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_dedup_events,
        streams.stream_daily_usage,
        streams.stream_sharing_alerts,
    ],
)
def test_stream_matches_reference_sql_despite_out_of_order_events_and_crash(
    session, tmp_path, query
):
    events = odd_data.lake_events()
    input_folder = str(tmp_path)
    write_parquet(tmp_path / "app_segments.parquet", "app_segments", odd_data.SEGMENTS)
    result_df = run_stream_deliveries(
        lambda: query(session, input_folder, str(tmp_path / "stream")),
        tmp_path,
        "bronze_events",
        [events[start::3] for start in range(3)],
        crash=(files, "publish_text"),
    )
    assert_matches_sql(
        result_df, specification.load_statement(query.__name__), input_folder
    )


def test_deduplication_state_excludes_payload(session, tmp_path):
    write_parquet(
        tmp_path / "bronze_events.parquet/0.parquet",
        "bronze_events",
        [make_event(id="a")],
    )
    streams.stream_dedup_events(session, str(tmp_path), str(tmp_path / "stream"))
    reader_session = session.newSession()
    for key, value in ROCKSDB_STATE_STORE_CONF.items():
        reader_session.conf.set(key, value)
    state = (
        reader_session.read.format("statestore")
        .load(str(tmp_path / "stream/_checkpoint"))
        .first()
    )
    assert (*state.key, *state.value) == ("a", 1, april(1), april(1))


def test_alert_is_raised_once_in_first_batch_exceeding_device_limit(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(arrivals, "BYTES_PER_BATCH", 1)
    for index, devices in enumerate([[1, 2, 2], [1, 3], [4]]):
        path = tmp_path / f"bronze_events.parquet/{index}.parquet"
        write_parquet(
            path, "bronze_events", [make_event(mac=mac(device)) for device in devices]
        )
        os.utime(path, (index, index))
    folder = str(tmp_path / "stream")
    events_df = read_event_stream(Dataset(session, str(tmp_path)))

    maintain_sharing_alerts(events_df, folder, device_limit=2)

    alerts_df = alert_table(session, folder).read()
    assert collect_by_key(
        alerts_df, "contract_id", "device_count", "raised_in_batch"
    ) == {"HN1": (4, 1)}
    assert not any(session.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONF)


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    session, tmp_path
):
    dataset = Dataset(session, str(tmp_path))
    batches = Queue()
    write_parquet(
        tmp_path / "bronze_events.parquet/0.parquet",
        "bronze_events",
        [make_event(id="a")],
    )
    write_parquet(tmp_path / "later.parquet", "bronze_events", [make_event(id="b")])

    def record_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batches.put(values(batch_df, "_id"))

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            consume,
            read_event_stream(dataset),
            dataset.path("run"),
            record_batch,
            "1 second",
        )
        try:
            assert batches.get(timeout=60) == ["a"]
            os.link(
                tmp_path / "later.parquet", tmp_path / "bronze_events.parquet/1.parquet"
            )
            assert batches.get(timeout=60) == ["b"]
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()
