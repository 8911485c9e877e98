"""Stateful Parquet tables with atomic commits.

An in-place overwrite deletes before it writes, so a failure in between loses rows that may exist
nowhere else. Instead, each change writes a new load folder and then publishes a small commit file
with a manifest of the active folders. Readers see the previous snapshot until that file appears.
"""

from __future__ import annotations

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit, lpad, xxhash64

from watchmill.days import Day, compact, parse_days
from watchmill.operators.frames import (
    collect_distinct_days,
    empty_frame,
    repartition_by_day,
)
from watchmill.session import small_tasks
from watchmill.sources import files, scratch

# Manifest key for the tombstones (deleted-row markers), and their folder name within a load.
_REMOVED = "removed"


def _generate_load_name(commit_id: int) -> str:
    return f"load=n{commit_id}-{uuid.uuid4().hex[:8]}"


class _CommittedTable(ABC):
    def __init__(
        self, spark: SparkSession, folder: str, schema: str, order: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._schema = schema
        self._order = order
        self._commits = files.join(folder, "_commits")

    @cached_property
    def _empty(self) -> DataFrame:
        return empty_frame(self.spark, self._schema)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(files.names(self.spark, self._commits))

    def last_commit(self) -> int:
        """Return the latest commit ID, which equals the number of commits so far."""
        return self._latest()[0]

    def superseded(self) -> list[str]:
        """List folders not in the latest manifest, for the storage retention policy to expire."""
        load_names = [
            name
            for name in files.names(self.spark, self.folder)
            if name.startswith("load=")
        ]
        stored_paths = {
            path
            for load_name in load_names
            for path in self._parts_of(load_name).values()
        }
        active_paths = set(self._latest()[1].values())
        return [
            files.join(self.folder, path)
            for path in sorted(stored_paths - active_paths)
        ]

    @abstractmethod
    def _parts_of(self, load_name: str) -> dict[str, str]:
        """Return a load's manifest entries, mapping each part of the table to its folder."""

    def _latest(self) -> tuple[int, dict[str, str]]:
        """Return the latest commit ID and its manifest of paths relative to the table root."""
        commit_files = files.names(self.spark, self._commits)
        if not commit_files:
            return 0, {}
        manifest_json = files.read_text(
            self.spark, files.join(self._commits, commit_files[-1])
        )
        return int(commit_files[-1].removesuffix(".json")), json.loads(manifest_json)

    def _commit(self, commit_id: int, manifest: dict[str, str]) -> None:
        manifest_json = json.dumps(manifest, indent=1, sort_keys=True)
        files.publish_text(
            self.spark, self._commits, f"{commit_id:010}.json", manifest_json
        )

    def _write_load(self, df: DataFrame, commit_id: int, *partition_by: str) -> str:
        load_name = _generate_load_name(commit_id)
        if self._order:
            df = df.sortWithinPartitions(*partition_by, *self._order)
        writer = df.select(self._empty.columns).write.partitionBy(*partition_by)
        writer.parquet(
            files.join(self.folder, load_name), compression=files.PARQUET_CODEC
        )
        return load_name


class SnapshotTable(_CommittedTable):
    """A table that is overwritten in full, possibly with data derived from its own contents."""

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        _, manifest = self._latest()
        if not manifest:
            return self._empty
        path = files.join(self.folder, manifest["all"])
        return self.spark.read.schema(self._empty.schema).parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        commit_id = self.last_commit() + 1
        self._commit(commit_id, self._parts_of(self._write_load(df, commit_id)))

    def _parts_of(self, load_name: str) -> dict[str, str]:
        return {"all": load_name}


class DayPartitionedTable(_CommittedTable):
    """A table partitioned by a yyyyMMdd column that rewrites only the partitions receiving rows.

    Setting a `key`, which must be unique within each day, enables upserts through `merge`. Rows
    that a merge deletes from other days are tombstoned and remain in their files until `compact`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        day_column: str,
        key: str | None = None,
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, folder, schema, order)
        self.day_column = day_column
        self.key = key
        # Load folders are immutable, so their file listings are safe to cache.
        self._scan = lru_cache(maxsize=4)(self._scan)

    def versions(self) -> dict[str, str]:
        """Map each day with data to a version string that changes whenever it is rewritten."""
        return {day: path for day, path in self._latest()[1].items() if day != _REMOVED}

    def locations(self) -> dict[str, str]:
        """Map each day with data to its current partition path."""
        return {
            day: files.join(self.folder, path) for day, path in self.versions().items()
        }

    def days(self) -> list[str]:
        """Return the sorted days that have data."""
        return sorted(self.versions())

    def read(self, days: Day | Iterable[Day] | None = None) -> DataFrame:
        """Read a snapshot of the given days (all by default), unaffected by later commits."""
        manifest = self._latest()[1]
        selected_days = manifest.keys() - {_REMOVED}
        selected_days &= (
            selected_days if days is None else set(map(compact, parse_days(days)))
        )
        if not selected_days:
            return self._empty
        df = self._scan(
            *(files.join(self.folder, manifest[day]) for day in sorted(selected_days))
        )
        return self._without_removed(df, manifest)

    def removed(self) -> DataFrame:
        """Return the day and key of tombstoned rows still present in the active data files."""
        return self._removals(self._latest()[1]).drop("version")

    def without_removed(self, df: DataFrame) -> DataFrame:
        """Filter tombstoned rows out of any DataFrame that has the day and key columns."""
        return self._without_removed(df, self._latest()[1])

    def replace(self, df: DataFrame, *, gathered: bool = False) -> None:
        """Overwrite the entire table. Set `gathered` if `df` is already partitioned by day."""
        with small_tasks(self.spark):
            self._change(self.last_commit(), {}, df, gathered)

    def replace_days(
        self, df: DataFrame, days: Day | Iterable[Day] = (), *, gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `days`."""
        self._replace_days(
            self._latest(), df, set(map(compact, parse_days(days))), gathered
        )

    def merge(
        self, source_df: DataFrame, within: Iterable[Day] | None = None
    ) -> list[str]:
        """Upsert `source_df`, deleting existing rows with matching keys and inserting the new ones.

        Only days with new or changed rows are rewritten and returned, so repeating a merge writes
        nothing. `within` limits the search for existing rows when the caller knows which days can
        contain the keys. `source_df` is read several times, so materialize it first.
        """
        (commit_id, manifest), source_df = self._latest(), source_df.select(
            self._empty.columns
        )
        days_to_write = self._days_of(source_df)
        if existing_days := days_to_write & manifest.keys():
            overlap_df = source_df.filter(
                col(self.day_column).isin(sorted(existing_days))
            )
            days_to_write -= existing_days - self._days_of(
                overlap_df.subtract(self.read(existing_days))
            )
        search_days = (
            manifest.keys() - {_REMOVED} if within is None else map(compact, within)
        )

        manifest_updates = self._list_moved_rows(
            source_df, set(search_days) - days_to_write, commit_id + 1, manifest
        )
        if days_to_write:
            unmatched_df = self.read(days_to_write).join(
                source_df, self.key, "left_anti"
            )
            merged_df = unmatched_df.unionByName(
                source_df.filter(col(self.day_column).isin(sorted(days_to_write)))
            )
            partitioned_df = repartition_by_day(
                merged_df, self.day_column, len(days_to_write)
            )
            load_name = self._write_load(partitioned_df, commit_id + 1, self.day_column)
            manifest_updates |= self._parts_of(load_name)
        if manifest_updates:
            self._commit(commit_id + 1, manifest | manifest_updates)
        return sorted(days_to_write)

    def compact(self) -> list[str]:
        """Purge tombstoned rows so reads need no anti join, and return the rewritten days."""
        commit_id, manifest = self._latest()
        if _REMOVED not in manifest:
            return []
        days = self._days_of(self.removed())
        self._replace_days(
            (commit_id, manifest), self.read(days), days | {_REMOVED}, gathered=False
        )
        return sorted(days)

    def _days_of(self, df: DataFrame) -> set[str]:
        return {str(day).zfill(8) for day in collect_distinct_days(df, self.day_column)}

    def _removals(self, manifest: dict[str, str]) -> DataFrame:
        """Return active tombstones. Each is tied to a partition version and expires on rewrite."""
        empty_df = self._empty.select(
            self.day_column, self.key, lit("").alias("version")
        )
        if _REMOVED not in manifest:
            return empty_df
        path = files.join(self.folder, manifest[_REMOVED])
        tombstones_df = self.spark.read.schema(empty_df.schema).parquet(path)
        return tombstones_df.filter(col("version").isin(list(manifest.values())))

    def _without_removed(self, df: DataFrame, manifest: dict[str, str]) -> DataFrame:
        if _REMOVED not in manifest:
            return df
        active_df = df.join(
            self._removals(manifest), [self.day_column, self.key], "left_anti"
        )
        return active_df.select(df.columns)

    def _list_moved_rows(
        self,
        source_df: DataFrame,
        days: set[str],
        commit_id: int,
        manifest: dict[str, str],
    ) -> dict[str, str]:
        """Add tombstones for rows in `days` whose key appears on a different day in `source_df`.

        Only hashes of the stored keys are shuffled. A hash collision just produces a tombstone for
        a row that does not exist.
        """
        if not (days := days & manifest.keys()):
            return {}
        day_col = col(self.day_column)
        version_map = create_map(
            *(lit(value) for day in days for value in (day, manifest[day]))
        )
        key_hash = xxhash64(self.key).alias("_hash")
        moved_df = (
            self.read(days)
            .select(day_col, key_hash)
            .join(
                source_df.select(self.key, key_hash, day_col.alias("_new_day")), "_hash"
            )
            .filter(day_col != col("_new_day"))
            .select(
                day_col,
                self.key,
                version_map[lpad(day_col.cast("string"), 8, "0")].alias("version"),
            )
        )
        with scratch.temp_workspace(self.spark, "moved") as workspace:
            moved_df = scratch.materialize(moved_df, "moved", workspace.path)
            if moved_df.isEmpty():
                return {}
            tombstone_path = files.join(_generate_load_name(commit_id), _REMOVED)
            tombstones_df = (
                self._removals(manifest).unionByName(moved_df).hint("rebalance")
            )
            tombstones_df.write.parquet(
                files.join(self.folder, tombstone_path), compression=files.PARQUET_CODEC
            )
        return {_REMOVED: tombstone_path}

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(self._empty.schema).option(
            "basePath", self.folder
        )
        return reader.parquet(*paths).select(self._empty.columns)

    def _replace_days(
        self,
        base_commit: tuple[int, dict[str, str]],
        df: DataFrame,
        days: set[str],
        gathered: bool,
    ) -> None:
        commit_id, manifest = base_commit
        retained_entries = {
            day: path for day, path in manifest.items() if day not in days
        }
        self._change(commit_id, retained_entries, df, gathered or len(days) == 1)

    def _change(
        self,
        base_commit_id: int,
        retained_entries: dict[str, str],
        df: DataFrame,
        gathered: bool,
    ) -> None:
        partitioned_df = df if gathered else repartition_by_day(df, self.day_column)
        load_name = self._write_load(
            partitioned_df, base_commit_id + 1, self.day_column
        )
        self._commit(base_commit_id + 1, retained_entries | self._parts_of(load_name))

    def _parts_of(self, load_name: str) -> dict[str, str]:
        prefix = f"{self.day_column}="
        entries = files.names(self.spark, files.join(self.folder, load_name))
        if _REMOVED in entries:
            return {_REMOVED: files.join(load_name, _REMOVED)}
        partition_names = (name for name in entries if name.startswith(prefix))
        return {
            name.removeprefix(prefix).zfill(8): files.join(load_name, name)
            for name in partition_names
        }
