"""Readers for the input tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from watchmill import schemas
from watchmill.days import Day, parse_days
from watchmill.errors import UsageError
from watchmill.operators.events import flatten
from watchmill.operators.frames import empty_frame
from watchmill.sources import files
from watchmill.sources.bronze import Bronze
from watchmill.sources.csv_files import read_csv, read_oui_register
from watchmill.sources.landing_zone import LandingFolder, LandingZone


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read nested export records from Parquet and flatten them into events."""
    return flatten(spark.read.schema(schemas.BRONZE_EVENTS).parquet(path))


class Dataset:
    """A folder of input tables, each stored as NAME.parquet or in its raw source format.

    The raw formats are a `landing` folder of JSON Lines files and NAME.csv for lookup tables.
    The folder may also be the root under which the jobs write their layers. Passing its `warehouse`
    subfolder instead resolves to the same inputs and makes reports read the stored history.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder, self.warehouse = folder, None
        parent, _, name = str(folder).rstrip("/").rpartition("/")
        if name == "warehouse" and self.has("staging"):
            self.folder = parent or "."
            self.warehouse = folder

    def path(self, name: str) -> str:
        """Return the path of a file or subfolder in the dataset."""
        return files.join(self.folder, name)

    def has(self, name: str) -> bool:
        """Return whether the file or subfolder exists."""
        return files.exists(self.spark, self.path(name))

    def archive(self) -> DataFrame | None:
        """Return flattened events delivered as Parquet rather than through landing, if present."""
        name = "bronze_events.parquet"
        return read_events(self.spark, self.path(name)) if self.has(name) else None

    def has_lake(self) -> bool:
        """Return whether any archived or promoted exports exist."""
        return self.has("bronze") or self.has("bronze_events.parquet")

    def events(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return flattened archived and promoted events, optionally filtered to `days`."""
        archive_df = self.archive()
        if self.has("bronze"):
            return Bronze(self.spark, self.path("bronze"), archive_df).events(days)
        if archive_df is None:
            raise UsageError(
                f"{self.folder} holds neither bronze nor bronze_events.parquet"
            )
        return (
            archive_df
            if days is None
            else archive_df.filter(archive_df.file_date.isin(parse_days(days)))
        )

    def landing(self) -> LandingZone:
        """Return the landing zone, which may be empty."""
        if self.has("landing"):
            return LandingFolder(self.spark, self.path("landing"))
        if self.has("landing_lines.parquet"):
            return LandingZone(self._parquet("landing_lines", schemas.LANDING_LINES))
        return LandingZone(empty_frame(self.spark, schemas.LANDING_LINES))

    def oui_registry(self) -> DataFrame:
        """Read the raw OUI registry of MAC address prefixes."""
        if self.has("oui_registry.csv"):
            return read_oui_register(self.spark, self.path("oui_registry.csv"))
        return self._parquet("oui_registry", schemas.OUI_REGISTRY)

    def app_segments(self) -> DataFrame:
        """Read the lookup table that maps apps to content segments."""
        return self._lookup("app_segments", schemas.APP_SEGMENTS)

    def contract_regions(self) -> DataFrame:
        """Read the lookup table that maps two-letter contract prefixes to regions."""
        return self._lookup("contract_regions", schemas.CONTRACT_REGIONS)

    def _lookup(self, name: str, schema: str) -> DataFrame:
        if self.has(f"{name}.csv"):
            return read_csv(self.spark, self.path(f"{name}.csv"), schema)
        return self._parquet(name, schema)

    def _parquet(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(f"{name}.parquet"))
