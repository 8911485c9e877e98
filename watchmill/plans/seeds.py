"""Seed lookup tables for warehouse builds, stored alongside the models as human-readable CSV."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchmill import schemas
from watchmill.session import run_concurrently
from watchmill.sources import files
from watchmill.sources.csv_files import read_csv, write_csv


class Seeds:
    """Storage for the app segment and device manufacturer lookup tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._version_file = files.join(folder, "_version")

    def store(self, segments: DataFrame, oui_lookup: DataFrame) -> None:
        """Overwrite both lookup tables. The next build applies them to every day."""
        seeds = {"app_segments": segments, "oui_lookup": oui_lookup}
        write_jobs = {
            name: partial(write_csv, df, self.folder, name)
            for name, df in seeds.items()
        }
        files.write_text(self.spark, self._version_file, "")
        run_concurrently(self.spark, write_jobs)
        files.write_text(self.spark, self._version_file, uuid.uuid4().hex)

    def version(self) -> str:
        """Return a version ID that changes on each `store`; empty unless the last one completed."""
        has_version_file = files.exists(self.spark, self._version_file)
        return (
            files.read_text(self.spark, self._version_file) if has_version_file else ""
        )

    def segments(self) -> DataFrame:
        """Read the mapping from app to content segment."""
        return read_csv(
            self.spark, files.join(self.folder, "app_segments"), schemas.APP_SEGMENTS
        )

    def oui_lookup(self) -> DataFrame:
        """Read the mapping from MAC address prefix (OUI) to manufacturer and country."""
        return read_csv(
            self.spark, files.join(self.folder, "oui_lookup"), schemas.OUI_LOOKUP
        )
