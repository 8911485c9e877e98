"""Bronze layer: the raw daily exports, stored as delivered."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill import schemas
from watchmill.days import Day, compact, parse_day, parse_days
from watchmill.operators import landing
from watchmill.operators.frames import collect_distinct_days, union_all
from watchmill.operators.landing import Upload
from watchmill.sources import files
from watchmill.sources.lake import DatePartitionedTable


class Bronze:
    """Date-partitioned raw lines promoted from landing, plus an optional flattened event archive.

    A promoted day takes precedence over the same day in the archive, which is never copied or
    modified.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.archive = archive
        self.lines = DatePartitionedTable(
            spark, folder, schemas.DATED_LINES, "file_date"
        )
        self._consumed = files.join(folder, "_consumed")

    def consumed(self) -> dict[date, Upload]:
        """Return the latest ingested upload for each promoted day."""
        markers = (name.split("_") for name in files.names(self.spark, self._consumed))
        uploads = sorted(Upload(parse_day(day), int(micros)) for day, micros in markers)
        return {upload.day: upload for upload in uploads}

    def mark_consumed(self, upload: Upload) -> None:
        """Write a marker file for an ingested upload. Landing files are not modified."""
        marker_name = f"{compact(upload.day)}_{upload.micros}"
        files.write_text(self.spark, files.join(self._consumed, marker_name))

    def events(self, days: Day | Iterable[Day] | None = None) -> DataFrame:
        """Return flattened events, optionally filtered to `days`."""
        requested_days = None if days is None else parse_days(days)
        promoted_days = [
            day
            for day in self.lines.days()
            if requested_days is None or day in requested_days
        ]
        dfs = []
        if self.archive is not None and requested_days != promoted_days:
            day = col("file_date")
            archive_df = self.archive.filter(~day.isin(promoted_days))
            dfs.append(
                archive_df
                if requested_days is None
                else archive_df.filter(day.isin(requested_days))
            )
        if promoted_days or not dfs:
            dfs.append(landing.parse_events(self.lines.read(promoted_days)))
        return union_all(dfs)

    def days(self, among: Iterable[Day] | None = None) -> list[date]:
        """Return the sorted days with promoted or archived data, optionally limited to `among`."""
        promoted_days = set(self.lines.days())
        archive_df = self.archive
        if among is not None:
            requested_days = set(parse_days(among))
            promoted_days &= requested_days
            if archive_df is not None:
                archive_df = archive_df.filter(
                    col("file_date").isin(requested_days - promoted_days)
                )
        return sorted(
            promoted_days.union(
                []
                if archive_df is None
                else collect_distinct_days(archive_df, "file_date")
            )
        )
