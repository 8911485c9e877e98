"""Incrementally update the silver layer as landing files arrive."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from watchmill import schemas
from watchmill.days import compact
from watchmill.operators import landing
from watchmill.operators.landing import Upload
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.plans.ingest import read_landing
from watchmill.plans.silver_job import silver_folders, write_silver
from watchmill.sources import files, scratch
from watchmill.sources.lake import DayStateFile, overwrite_partitions
from watchmill.sources.landing_zone import LandingFolder, LandingZone, number_lines
from watchmill.streaming.arrivals import consume


class _UploadStore:
    """Stores raw lines partitioned by date and batch ID, and builds silver partitions from them."""

    def __init__(self, spark: SparkSession, folder: str, device_limit: int) -> None:
        self._spark = spark
        self._device_limit = device_limit
        self._raw = files.join(folder, "raw")
        self._quarantine = files.join(folder, "quarantine")
        self.silver = silver_folders(spark, files.join(folder, "silver"))
        # Timestamp of the upload that each daily silver partition was last built from.
        self._times = DayStateFile(spark, files.join(folder, "_upload_times.json"))
        self._busy = Lock()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch and rebuild the affected days. A replay overwrites its own partitions."""
        with self._busy, scratch.temp_workspace(self._spark, "arrivals") as workspace:
            if "line_no" not in batch.columns:
                batch = number_lines(batch, workspace.path)
            if uploads := landing.latest_uploads(batch):
                lines = landing.with_file_date(
                    landing.filter_by_uploads(batch, uploads)
                )
                self._take(uploads, lines, lit(batch_id))

    def take_overwritten(self, landing_zone: LandingFolder) -> None:
        """Rebuild days whose file changed after ingestion, as a stream reads each path only once."""
        with self._busy, scratch.temp_workspace(self._spark, "arrivals") as workspace:
            upload_times = self._times.read()
            uploads = [
                upload
                for upload in landing_zone.latest_uploads()
                if upload.micros
                > int(upload_times.get(compact(upload.day), upload.micros))
            ]
            if uploads:
                self._take(
                    uploads,
                    landing_zone.read(uploads, workspace.path),
                    -unix_micros("uploaded_at"),
                )

    def _take(
        self, uploads: list[Upload], lines: DataFrame, batch_id_col: Column
    ) -> None:
        overwrite_partitions(
            lines.withColumn("batch_id", batch_id_col),
            self._raw,
            ["file_date", "batch_id"],
        )
        upload_times = self._times.read()
        latest_uploads = [
            Upload(day, max(micros, int(upload_times.get(compact(day), micros))))
            for day, micros in uploads
        ]
        reader = self._spark.read.schema(schemas.LANDING_LINES).option(
            "recursiveFileLookup", True
        )
        raw_zone = LandingZone(reader.parquet(*map(self._folder_of, latest_uploads)))
        events = read_landing(raw_zone, self._quarantine)
        days = [upload.day for upload in latest_uploads]
        write_silver(events, self.silver.folder, days, self._device_limit)
        self._times.write(
            upload_times | {compact(day): str(micros) for day, micros in latest_uploads}
        )

    def _folder_of(self, upload: Upload) -> str:
        """Return the raw partition path that contains `upload`.

        An upload read in full has a dedicated batch partition. Any other upload may span all of
        the day's batches, so the date partition is returned instead.
        """
        day_path = files.join(self._raw, f"file_date={upload.day}")
        full_upload_path = files.join(day_path, f"batch_id=-{upload.micros}")
        return (
            full_upload_path
            if files.exists(self._spark, full_upload_path)
            else day_path
        )


def maintain_silver(
    lines: DataFrame,
    folder: str,
    device_limit: int = DEVICE_LIMIT,
    *,
    every: str = "",
    landing_folder: str | None = None,
) -> DataFrame:
    """Stream landing lines into daily silver partitions under `folder` and return the full table.

    Deduplication and device counts need the complete upload, which may span batches or be
    replaced. Raw lines are therefore stored, and each batch uses them to rebuild only the affected
    days. If `landing_folder` is given, files overwritten there are also detected and reprocessed.
    """
    store = _UploadStore(lines.sparkSession, folder, device_limit)

    def reprocess_overwritten_files() -> None:
        if landing_folder:
            store.take_overwritten(LandingFolder(lines.sparkSession, landing_folder))

    consume(
        lines, folder, store.take_batch, every, meanwhile=reprocess_overwritten_files
    )
    return store.silver.read()
