"""Generate all data profiling reports for the raw logs in a single run."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from watchmill.operators import events as flat
from watchmill.operators import landing, profiling
from watchmill.operators.audits import compute_daily_volume
from watchmill.operators.frames import count_by_keys, unsplit_if_tiny
from watchmill.session import run_concurrently
from watchmill.sources import scratch
from watchmill.sources.lake import write_table
from watchmill.sources.landing_zone import LandingFolder, LandingZone

log = logging.getLogger(__name__)


def drop_incomplete_events(events: DataFrame) -> DataFrame:
    """Return the complete events with strings trimmed, and log the number of rows dropped."""
    counts = flat.summarize_completeness(events).first()
    log.info("completeness: %d rows before, %d after, %d removed", *counts)
    return flat.filter_complete_events(events)


def profile(
    events: DataFrame, output: str, counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Write each report as a table under `output` and return the summary metrics plus `counts`.

    The events are scanned several times with different projections, so use a columnar source.
    """
    reports = run_concurrently(
        events.sparkSession,
        {
            "values": partial(_write_value_reports, events, output),
            "durations": partial(_write_duration_reports, events, output),
        },
    )
    summary_df = profiling.headline_metrics(
        reports["values"] | reports["durations"], counts or {}
    )
    return write_table(summary_df, output, "headline_metrics")


def profile_parsed_once(events: DataFrame, output: str) -> DataFrame:
    """Materialize events as Parquet so raw lines are parsed only once, then run `profile`."""
    with scratch.temp_workspace(events.sparkSession, "parsed") as workspace:
        return profile(
            scratch.materialize(events.drop("line_no"), "events", workspace.path),
            output,
        )


def profile_landing(zone: LandingZone, output: str) -> DataFrame:
    """Run `profile` on the latest upload of each daily file, before promotion to bronze.

    The raw text is read and parsed once. The metrics also include file counts and the number of
    blank and corrupt lines.
    """
    lines = landing.with_file_date(
        landing.filter_by_uploads(zone.lines, zone.latest_uploads())
    )
    # No report needs line numbers, and computing them would require copying a directory's raw text.
    parsed_df = landing.parse_lines(lines.withColumn("line_no", lit(0))).drop("line_no")
    with scratch.temp_workspace(zone.spark, "parsed") as workspace:
        parsed_df = scratch.materialize(parsed_df, "lines", workspace.path)
        kind_counts = dict(count_by_keys(parsed_df, "kind").collect())
        counts = dict(zip(("files_read", "files_ignored"), zone.count_names()))
        counts |= {
            f"{kind}_lines": kind_counts.get(kind, 0)
            for kind in (landing.BLANK, landing.CORRUPT)
        }
        return profile(parsed_df.filter(col("kind") == landing.EVENT), output, counts)


def profile_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Run `profile_landing` on a plain directory of daily JSON Lines files without modifying it."""
    return profile_landing(LandingFolder(spark, folder), output)


def _write_duration_reports(events: DataFrame, output: str) -> dict[str, DataFrame]:
    complete_df = flat.filter_complete_events(events)
    reports = {
        "daily_volume": compute_daily_volume(events),
        "duration_statistics": profiling.compute_duration_statistics(complete_df),
        "duration_percentiles": profiling.duration_percentiles(complete_df),
    }
    return _write_all(reports, output)


def _write_value_reports(events: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write twelve reports from two shared aggregates, so the logs are shuffled only twice.

    Households repeat the same combination of string values every day, so that aggregate is small.
    """
    aggregates = {
        "census": profiling.compact_value_profile(
            profiling.build_value_profile(
                events, ["_id", "_score", "total_duration", "file_date"]
            )
        ),
        "texts": count_by_keys(
            events, *flat.TEXT_COLUMNS, flat.is_complete().alias("complete")
        ),
    }
    with scratch.temp_workspace(events.sparkSession, "profile") as workspace:
        value_profile, text_counts = map(
            unsplit_if_tiny,
            scratch.materialize_all(aggregates, workspace.path).values(),
        )
        complete_df = flat.trim_text_columns(text_counts.filter("complete"))

        def extend_value_profile(*columns: str) -> DataFrame:
            return unsplit_if_tiny(
                value_profile.unionByName(
                    profiling.build_value_profile(text_counts, columns)
                )
            )

        reports = {
            "column_profile": profiling.profile_columns(
                extend_value_profile(*flat.TEXT_COLUMNS)
            ),
            "constant_columns": profiling.detect_constant_columns(
                extend_value_profile("_index")
            ),
            "event_id_check": profiling.check_event_ids(value_profile),
            "duplicate_ids_top": profiling.get_top_duplicate_ids(value_profile),
            "format_validity": profiling.check_formats(complete_df),
            "invalid_values_top": profiling.get_top_invalid_values(complete_df),
            "contract_prefix_histogram": profiling.build_contract_prefix_histogram(
                complete_df
            ),
            "mac_prefix_histogram": profiling.mac_prefix_histogram(complete_df),
            "contract_device_cardinality": profiling.compute_contract_device_cardinality(
                complete_df
            ),
            "top_contracts_by_devices": profiling.get_top_contracts_by_devices(
                complete_df
            ),
            "type_app_crosstab": profiling.build_type_app_crosstab(complete_df),
            "app_frequency": profiling.compute_app_frequency(complete_df),
        }
        return _write_all(reports, output)


def _write_all(reports: Mapping[str, DataFrame], output: str) -> dict[str, DataFrame]:
    spark = next(iter(reports.values())).sparkSession
    write_jobs = {
        name: partial(write_table, df, output, name) for name, df in reports.items()
    }
    return run_concurrently(spark, write_jobs)
