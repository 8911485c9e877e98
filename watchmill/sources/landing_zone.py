"""Landing zone for uploads awaiting ingestion: a table of lines or a folder of JSON Lines files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, monotonically_increasing_id

from watchmill.days import Day
from watchmill.functions.dates import file_date
from watchmill.operators import landing
from watchmill.operators.landing import Upload
from watchmill.sources import scratch

_FILE_METADATA_COLUMNS = (
    "_metadata.file_name",
    "_metadata.file_modification_time AS uploaded_at",
    "_metadata.file_path",
)


class LandingZone:
    """A landing zone backed by a DataFrame of uploaded lines (`schemas.LANDING_LINES`)."""

    def __init__(self, lines_df: DataFrame) -> None:
        self.spark = lines_df.sparkSession
        self.scan = lines_df
        self._listing = lines_df

    @cached_property
    def lines(self) -> DataFrame:
        """All lines, repartitioned for parsing if there are too few splits to use the cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        needs_repartition = 2 * self.scan.rdd.getNumPartitions() < parallelism
        return self.scan.repartition(parallelism) if needs_repartition else self.scan

    def latest_uploads(self, days: Iterable[Day] | None = None) -> list[Upload]:
        """Return the latest upload of each daily file, optionally filtered to `days`."""
        listing_df = (
            self._listing
            if days is None
            else landing.filter_by_days(self._listing, days)
        )
        return landing.latest_uploads(listing_df)

    def count_names(self) -> tuple[int, int]:
        """Count the distinct file names that do and do not match the daily file pattern."""
        is_daily = file_date(col("file_name")).isNotNull()
        names_df = self._names().distinct()
        return tuple(names_df.agg(count_if(is_daily), count_if(~is_daily)).first())

    def _names(self) -> DataFrame:
        return self.scan.select("file_name")

    def has_events(self, upload: Upload) -> bool:
        """Return whether the upload contains any events, stopping at the first match."""
        return not landing.filter_json_object_lines(
            landing.filter_by_uploads(self.scan, [upload])
        ).isEmpty()

    def read(
        self, uploads: Iterable[Upload], scratch_folder: str | None = None
    ) -> DataFrame:
        """Read the uploads' lines with line numbers and file dates (`schemas.DATED_LINES`).

        If numbering requires materializing the lines, `scratch_folder` is used when provided.
        """
        return landing.with_file_date(landing.filter_by_uploads(self.lines, uploads))

    def events(self, days: Iterable[Day] | None = None) -> DataFrame:
        """Return flattened events from each day's latest upload, optionally filtered to `days`."""
        return landing.parse_events(self.read(self.latest_uploads(days)))


class LandingFolder(LandingZone):
    """A landing zone backed by JSON Lines files. `line_no` is only assigned by `read`.

    A file's modification time is its upload time. Files with the same name in different subfolders
    are separate uploads of one file, or parts of a single upload if their timestamps match. File
    dates are never derived from folder names.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        # The binaryFile source does not open files unless the content column is selected.
        files_df = spark.read.load(
            folder, format="binaryFile", recursiveFileLookup=True
        )
        super().__init__(
            with_file_metadata(spark.read.text(folder, recursiveFileLookup=True))
        )
        self._listing = files_df.filter(col("length") > 0).selectExpr(
            *_FILE_METADATA_COLUMNS
        )

    def read(
        self, uploads: Iterable[Upload], scratch_folder: str | None = None
    ) -> DataFrame:
        return landing.with_file_date(
            number_lines(landing.filter_by_uploads(self.scan, uploads), scratch_folder)
        )

    def _names(self) -> DataFrame:
        # Use Spark's file listing because, unlike a scan, it includes empty files.
        file_names = sorted(
            {path.rpartition("/")[2] for path in self.scan.inputFiles()}
        )
        return self.spark.createDataFrame(
            pa.table({"file_name": pa.array(file_names, pa.string())})
        )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add source file and input split metadata to each line of a batch or streaming text scan."""
    return text_df.selectExpr(
        *_FILE_METADATA_COLUMNS,
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def number_lines(lines_df: DataFrame, scratch_folder: str | None = None) -> DataFrame:
    """Assign 1-based line numbers within each upload without shuffling a file into a single task.

    Each task numbers its own splits, and cumulative split sizes give the offsets that convert those
    positions to line numbers. Lines are materialized in between so both steps see the same splits.
    """
    indexed_df = lines_df.withColumn("position", monotonically_increasing_id())
    materialized_df = scratch.materialize(indexed_df, "lines", scratch_folder)
    split_keys = ["file_name", "uploaded_at", "file_path", "split_start"]
    cumulative_window = Window.partitionBy(split_keys[:2]).orderBy(split_keys[2:])
    offsets_df = (
        materialized_df.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("position").alias("last"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last")).alias("shift"),
        )
    )
    # Materialize the offsets so the planner knows how small they are before shuffling the lines.
    offsets_df = scratch.materialize(offsets_df, "shifts", scratch_folder)
    line_no = (col("position") + col("shift")).alias("line_no")
    return materialized_df.join(offsets_df, split_keys).select(
        "file_name", "uploaded_at", line_no, "line_text"
    )
