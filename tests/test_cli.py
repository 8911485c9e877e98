"""Test the CLI against a folder of raw JSON Lines and CSV source files."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from tests import odd_data
from tests.compare import collect_by_key, values
from tests.samples import april, make_event, write_upload_file, write_parquet
from watchmill import cli
from watchmill.queries import streams, usage


def write_csv(path: Path, header: list[str], rows: list[tuple]) -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])


@pytest.fixture
def run(spark, tmp_path):
    """Return a subcommand runner for a folder with two daily files and the lookup tables."""
    write_upload_file(
        tmp_path / "landing/20220401.json",
        [make_event(id="a"), make_event(id="b", app="BHD")],
    )
    write_upload_file(
        tmp_path / "landing/20220402.json", [make_event(id="c", seconds=90)]
    )
    write_csv(tmp_path / "app_segments.csv", ["Apps", "Segment"], odd_data.SEGMENTS)
    write_csv(
        tmp_path / "oui_registry.csv",
        ["Registry", "Assignment", "Organization Name", "Organization Address"],
        [("MA-L", *row) for row in odd_data.OUI_REGISTRY_ROWS],
    )
    return lambda command, *args: cli.main([command, str(tmp_path), *map(str, args)])


def test_reports_read_warehouse_only_when_given_its_path(spark, run, tmp_path):
    bronze_events = [make_event(day=april(day)) for day in range(1, 28)]
    write_parquet(tmp_path / "bronze_events.parquet", "bronze_events", bronze_events)
    assert run("daily", "2022-04-27", "--refresh-report") == 0

    assert usage.daily_app_mart(spark, str(tmp_path)).count() == 27
    warehouse_mart_df = usage.daily_app_mart(spark, str(tmp_path / "warehouse"))
    assert values(warehouse_mart_df, "batch_date") == ["20220427"]


def test_uploads_can_be_profiled_before_promotion_to_bronze(spark, run, tmp_path):
    assert run("profile") == 0
    summary_df = spark.read.parquet(str(tmp_path / "profiles/headline_metrics"))
    metrics = collect_by_key(summary_df, "metric", "metric_value")
    assert (metrics["total_rows"], metrics["files_read"]) == (3, 2)
    assert not (tmp_path / "bronze").exists()


def test_superseded_command_lists_old_streaming_table_versions(
    spark, run, tmp_path, capsys
):
    for i in range(2):
        path = tmp_path / f"bronze_events.parquet/{i}.parquet"
        write_parquet(path, "bronze_events", [make_event()])
        streams.stream_daily_usage(spark, str(tmp_path), str(tmp_path / "usage"))
    assert run("superseded", "--stream", tmp_path / "usage") == 0
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert superseded_path.startswith(str(tmp_path / "usage/totals/load=n1-"))
