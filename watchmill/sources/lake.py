"""Plain Parquet outputs that can be rebuilt from their inputs, in full or by daily partition."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill.days import Day, parse_days
from watchmill.operators.frames import empty_frame, repartition_by_day
from watchmill.sources import files


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the Parquet table `name` in `folder` and read it back."""
    path = files.join(folder, name)
    rows.write.mode("overwrite").parquet(path, compression=files.PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame,
    folder: str,
    partition_columns: Sequence[str],
    expected_paths: Iterable[str] = (),
) -> None:
    """Overwrite only the partitions present in `rows`.

    Dynamic partition overwrite skips partitions that receive no rows, so any such partitions in
    `expected_paths` are truncated afterwards.
    """
    spark = rows.sparkSession
    old_files_by_path = {path: files.names(spark, path) for path in expected_paths}
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(
        folder, compression=files.PARQUET_CODEC
    )
    for path, old_files in old_files_by_path.items():
        if old_files and files.names(spark, path) == old_files:
            rows.drop(*partition_columns).limit(0).write.mode("overwrite").parquet(path)


class DatePartitionedTable:
    """A Parquet table partitioned as year=yyyy/month=MM/day=dd and overwritten in whole days."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        date_column: str,
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.date_column = date_column
        self._schema = schema
        self._order = order

    @cached_property
    def _empty(self) -> DataFrame:
        return empty_frame(self.spark, self._schema)

    def path_of(self, day: date) -> str:
        """Return the partition path for a day."""
        return files.join(
            self.folder, f"year={day.year:04}/month={day.month:02}/day={day.day:02}"
        )

    def days(self) -> list[date]:
        """Return the sorted days that have a partition."""

        def list_partitions(column: str, *parents: str) -> list[str]:
            entries = files.names(self.spark, files.join(self.folder, *parents))
            return [name for name in entries if name.startswith(f"{column}=")]

        return [
            date(*(int(name.partition("=")[2]) for name in (year, month, day)))
            for year in list_partitions("year")
            for month in list_partitions("month", year)
            for day in list_partitions("day", year, month)
        ]

    def read(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing any other partitions."""
        paths = map(self.path_of, self.days() if days is None else parse_days(days))
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        if not existing_paths:
            return self._empty
        return self.spark.read.schema(self._empty.schema).parquet(*existing_paths)

    def replace_days(
        self, rows: DataFrame, days: Iterable[Day] = (), *, gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in `rows` and truncate any others listed in `days`."""
        paths = [self.path_of(day) for day in parse_days(days)]
        partitioned_df = (
            rows
            if gathered or len(paths) == 1
            else repartition_by_day(rows, self.date_column)
        )
        date_str = col(self.date_column).cast("string")
        partition_columns = {
            "year": date_str.substr(1, 4),
            "month": date_str.substr(6, 2),
            "day": date_str.substr(9, 2),
        }
        output_df = partitioned_df.select(self._empty.columns).withColumns(
            partition_columns
        )
        sorted_df = output_df.sortWithinPartitions(*partition_columns, *self._order)
        overwrite_partitions(sorted_df, self.folder, list(partition_columns), paths)


class DayStateFile:
    """A JSON state file mapping yyyyMMdd days to strings. Losing it only causes reprocessing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def read(self) -> dict[str, str]:
        """Return the state, or an empty dict if the file is missing or partially written."""
        if not files.exists(self._spark, self._path):
            return {}
        try:
            return json.loads(files.read_text(self._spark, self._path))
        except json.JSONDecodeError:
            return {}

    def write(self, state: Mapping[str, str]) -> None:
        """Overwrite the entire state."""
        files.write_text(
            self._spark, self._path, json.dumps(state, indent=1, sort_keys=True)
        )


class DerivedPartitions:
    """A Parquet table partitioned by day or month that tracks each partition's input version."""

    def __init__(self, spark: SparkSession, folder: str, day_column: str) -> None:
        self.folder = folder
        self.day_column = day_column
        self._made_from = DayStateFile(spark, files.join(folder, "_made_from.json"))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`, which should already be partitioned by day."""
        rows.write.partitionBy(self.day_column).option(
            "partitionOverwriteMode", "static"
        ).parquet(self.folder, mode="overwrite", compression=files.PARQUET_CODEC)

    def update(
        self,
        input_versions: Mapping[str, str],
        build_partitions: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        """Rebuild the days whose input version changed using `build_partitions`, and return them.

        `input_versions` must cover every day the table should contain.
        """
        stored_versions = self._made_from.read()
        stale_days = sorted(
            day
            for day in {*stored_versions, *input_versions}
            if stored_versions.get(day) != input_versions.get(day)
        )
        if set(stored_versions) <= set(stale_days):
            self.replace(build_partitions(stale_days))
        elif stale_days:
            self._made_from.write(
                stored_versions | dict.fromkeys(stale_days, "being written")
            )
            paths = [
                files.join(self.folder, f"{self.day_column}={day}")
                for day in stale_days
            ]
            overwrite_partitions(
                build_partitions(stale_days), self.folder, [self.day_column], paths
            )
        self._made_from.write(input_versions)
        return stale_days
