"""Tests for atomic table commits and the use and cleanup of shared scratch directories."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.compare import collect_multiset, list_parquet_files, collect_by_key, values
from tests.faults import stopped_at
from tests.samples import create_df
from watchmill.sources import files, scratch
from watchmill.sources.csv_files import read_csv, write_csv
from watchmill.sources.lake import DerivedPartitions
from watchmill.sources.tables import DayPartitionedTable, SnapshotTable

SCHEMA = "key string, day string"
FIRST = "20220401"
SECOND = "20220402"
THIRD = "20220403"
START = {"a": FIRST, "b": SECOND, "c": THIRD}


def create_days_df(spark, **days: str):
    return create_df(spark, SCHEMA, days.items())


@pytest.fixture
def table(spark, tmp_path) -> DayPartitionedTable:
    table = DayPartitionedTable(spark, str(tmp_path), SCHEMA, "day", key="key")
    table.replace(create_days_df(spark, **START))
    return table


def test_replace_days_overwrites_or_drops_only_target_partitions(spark, table):
    before_df = table.read()
    unchanged_path = table.locations()[FIRST]
    table.replace_days(create_days_df(spark, d=SECOND), ["2022-04-02", THIRD])
    assert collect_by_key(table.read(), "key", "day") == {"a": FIRST, "d": SECOND}
    assert table.locations()[FIRST] == unchanged_path
    assert collect_by_key(before_df, "key", "day") == START
    assert [Path(path).name for path in table.superseded()] == [
        f"day={SECOND}",
        f"day={THIRD}",
    ]


def test_interrupted_merge_leaves_table_unchanged_and_retry_succeeds(spark, table):
    updates_df = create_days_df(spark, a=THIRD)
    unchanged_path = table.locations()[SECOND]
    with stopped_at(files, "publish_text"):
        table.merge(updates_df)
    assert collect_by_key(table.read(), "key", "day") == START

    assert table.merge(updates_df) == [THIRD]
    assert collect_by_key(table.read(), "key", "day") == START | {"a": THIRD}
    assert table.locations()[SECOND] == unchanged_path


def test_merge_keeps_tombstones_for_moved_rows_until_compaction(spark, table):
    locations_before = table.locations()
    table.merge(create_days_df(spark, a=THIRD))
    table.merge(create_days_df(spark, b=THIRD))
    assert collect_by_key(table.removed(), "key", "day") == {"a": FIRST, "b": SECOND}
    assert [table.locations()[day] for day in (FIRST, SECOND)] == [
        locations_before[FIRST],
        locations_before[SECOND],
    ]

    files_before = list_parquet_files(table.folder)
    assert table.merge(create_days_df(spark, b=THIRD)) == []
    assert list_parquet_files(table.folder) == files_before

    table.merge(create_days_df(spark, a=FIRST))
    expected = START | {"b": THIRD}
    assert collect_by_key(table.read(), "key", "day") == expected
    assert table.compact() == [SECOND, THIRD]
    assert collect_by_key(table.read(), "key", "day") == expected
    assert table.days() == [FIRST, THIRD] and table.removed().isEmpty()
    assert [Path(path).name for path in table.superseded()].count("removed") == 3


def test_second_of_two_concurrent_commits_is_rejected(spark, table, monkeypatch):
    original_publish = files.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        DayPartitionedTable(spark, table.folder, SCHEMA, "day").replace_days(
            create_days_df(spark, rival=FIRST)
        )
        original_publish(*args)

    monkeypatch.setattr(files, "publish_text", publish_after_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.replace_days(create_days_df(spark, late=SECOND))
    assert values(table.read(), "key") == ["b", "c", "rival"]


def test_snapshot_supports_self_referencing_overwrite(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert not snapshot.exists()
    for new_df in create_days_df(spark, a=FIRST), create_days_df(spark, b=FIRST):
        snapshot.replace(snapshot.read().union(new_df))
    assert values(snapshot.read(), "key") == ["a", "b"]
    assert len(snapshot.superseded()) == 1


def test_derived_partitions_are_recomputed_only_when_input_changes(spark, tmp_path):
    derived = DerivedPartitions(spark, str(tmp_path / "derived"), "day")

    def update(versions: dict[str, str]) -> list[str]:
        def build_partitions(days):
            return create_df(
                spark, SCHEMA, [(versions[day], day) for day in days if day in versions]
            )

        return derived.update(versions, build_partitions)

    assert update({FIRST: "1", SECOND: "2", THIRD: "3"}) == [FIRST, SECOND, THIRD]
    assert update({FIRST: "1", SECOND: "new"}) == [SECOND, THIRD]
    assert update({FIRST: "1", SECOND: "new"}) == []
    assert values(spark.read.parquet(derived.folder), "key") == ["1", "new"]


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "\0",
        "007",
        "1E4",
        'a "b", c',
        '""',
        "back\\",
        "#",
        "null",
        "Hà ",
    ]
    texts += [
        f"two{line_break}lines{line_break}" for line_break in ("\n", "\r", "\r\n")
    ]
    source_df = create_df(
        spark, "left string, right string", [(x, y) for x in texts for y in texts]
    )
    path = write_csv(source_df, str(tmp_path), "texts")
    assert collect_multiset(read_csv(spark, path)) == collect_multiset(source_df)


def test_temp_workspace_uses_shared_folder_and_is_deleted_on_exit(spark):
    with scratch.temp_workspace(spark, "test") as workspace:
        materialized_df = scratch.materialize(
            create_days_df(spark, **START), "rows", workspace.path
        )
        assert Path(workspace.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert list_parquet_files(workspace.path) and materialized_df.count() == len(
            START
        )
    assert not Path(workspace.path).exists()


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
