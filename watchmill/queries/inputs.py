"""Input loaders and warehouse setup helpers shared across queries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from watchmill.days import DateRange, Day
from watchmill.operators import makers, staging
from watchmill.operators import silver as rules
from watchmill.operators.events import filter_complete_events
from watchmill.plans.lakehouse import Lakehouse
from watchmill.plans.silver_job import silver_folders, write_silver
from watchmill.plans.warehouse import Warehouse
from watchmill.session import run_concurrently
from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset
from watchmill.sources.lake import DatePartitionedTable

# Inclusive (start, end) dates. CALENDAR is the default range of the date dimension.
Calendar = tuple[Day, Day]
CALENDAR: Calendar = ("2022-04-01", "2022-04-30")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load flattened events from the lake."""
    return Dataset(spark, data_dir).events()


def load_complete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lake events that have all required fields, with whitespace trimmed."""
    return filter_complete_events(events(spark, data_dir))


def _read_stored_history(spark: SparkSession, data_dir: str) -> DataFrame | None:
    warehouse_path = Dataset(spark, data_dir).warehouse
    return Warehouse(spark, warehouse_path).history.read() if warehouse_path else None


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the lake, or read viewing history if `data_dir` specifies a warehouse."""
    history_df = _read_stored_history(spark, data_dir)
    return (
        rules.to_silver(events(spark, data_dir)) if history_df is None else history_df
    )


def load_validated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as `silver`, possibly without the account-sharing flags."""
    history_df = _read_stored_history(spark, data_dir)
    return (
        rules.validate_and_deduplicate(events(spark, data_dir))
        if history_df is None
        else history_df
    )


def load_clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `silver` rows that are not flagged as fraudulent."""
    history_df = _read_stored_history(spark, data_dir)
    if history_df is None:
        return rules.clean_events(events(spark, data_dir))
    return rules.clean_rows(history_df)


def load_oui_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full cleaned OUI registry. Unused prefixes do not affect join results."""
    return makers.clean_register(Dataset(spark, data_dir).oui_registry())


def load_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load clean events enriched with app segment, device manufacturer and country."""
    valid_df = staging.stage_clean(load_clean_events(spark, data_dir))
    segments_df = Dataset(spark, data_dir).app_segments()
    return staging.enrich(valid_df, segments_df, load_oui_lookup(spark, data_dir))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new temporary folder."""
    return Warehouse(spark, scratch.create_temp_folder(spark, "warehouse"))


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse and populate its history table with the lake's silver rows."""
    warehouse = create_empty_warehouse(spark)
    warehouse.history.replace(silver(spark, data_dir), gathered=True)
    return warehouse


def load(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Load the lake's silver rows and the lookup tables into a warehouse before a build."""
    spark = warehouse.spark
    lookups = Dataset(spark, data_dir).app_segments(), load_oui_lookup(spark, data_dir)
    writes = {
        "history": lambda: warehouse.history.replace(
            silver(spark, data_dir), gathered=True
        ),
        "seeds": lambda: warehouse.seeds.store(*lookups),
    }
    run_concurrently(spark, writes)
    return warehouse


def build_lakehouse(
    spark: SparkSession,
    data_dir: str,
    calendar: DateRange,
    *,
    with_reports: bool = False,
) -> Lakehouse:
    """Create a temporary lakehouse over the lake's events and fully build its warehouse."""
    lakehouse = Lakehouse(
        spark, scratch.create_temp_folder(spark, "lakehouse"), events(spark, data_dir)
    )
    builds = {"models": partial(load(lakehouse.warehouse, data_dir).build, calendar)}
    if with_reports:
        builds["reports"] = lakehouse.reports.refresh_days
    run_concurrently(spark, builds)
    return lakehouse


def prepare_history_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DatePartitionedTable]:
    """Create a warehouse with history and stage the landing files as pending silver partitions."""
    batches = silver_folders(spark, scratch.create_temp_folder(spark, "silver"))
    landing = Dataset(spark, data_dir).landing()
    writes = {
        "warehouse": lambda: create_warehouse_with_history(spark, data_dir),
        "batches": lambda: write_silver(landing.events(), batches.folder),
    }
    return run_concurrently(spark, writes)["warehouse"], batches
