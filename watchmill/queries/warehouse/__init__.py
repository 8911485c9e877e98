"""Queries that build individual models or the full warehouse."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchmill.days import DateRange, Day
from watchmill.operators import checks, staging, star
from watchmill.operators.frames import collect_distinct_days
from watchmill.plans.warehouse import HISTORY
from watchmill.queries import inputs
from watchmill.queries.inputs import CALENDAR, Calendar
from watchmill.session import run_concurrently
from watchmill.sources import scratch
from watchmill.sources.dataset import Dataset
from watchmill.sources.lake import write_table

log = logging.getLogger(__name__)


def _get_staging_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staging.register_views(inputs.silver(spark, data_dir))[name]


def _materialize_model(name: str, df: DataFrame) -> DataFrame:
    return write_table(df, scratch.create_temp_folder(df.sparkSession, "models"), name)


def staging_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base view of all viewing history events, with duration minutes and date parts."""
    return _get_staging_view(spark, data_dir, "staging_all")


def staging_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view of clean events that all reports are built on."""
    return _get_staging_view(spark, data_dir, "staging_valid")


def staging_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit view of invalid and suspect events, with their flag reasons."""
    return _get_staging_view(spark, data_dir, "staging_fraud")


def enriched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize clean events enriched with content segment, manufacturer and its country."""
    return _materialize_model(
        "enriched_views", inputs.load_enriched_events(spark, data_dir)
    )


def dim_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the app dimension."""
    segments_df = Dataset(spark, data_dir).app_segments()
    return _materialize_model(
        "dim_app",
        star.build_dim_app(inputs.load_clean_events(spark, data_dir), segments_df),
    )


def dim_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contract dimension."""
    return _materialize_model(
        "dim_contract",
        star.build_dim_contract(inputs.load_clean_events(spark, data_dir)),
    )


def dim_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device dimension, including manufacturer and country."""
    oui_lookup_df = inputs.load_oui_lookup(spark, data_dir)
    return _materialize_model(
        "dim_device",
        star.build_dim_device(inputs.load_clean_events(spark, data_dir), oui_lookup_df),
    )


def dim_date(
    spark: SparkSession, data_dir: str, start: Day = CALENDAR[0], end: Day = CALENDAR[1]
) -> DataFrame:
    """Build the date dimension and indicate which dates have logs."""
    dim_date_df = _materialize_model(
        "dim_date", star.dim_date(spark, DateRange.of(start, end))
    )
    return star.with_log_coverage(dim_date_df, inputs.events(spark, data_dir))


def fact_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full viewing fact table, which later batches can be upserted into."""
    fact_table = inputs.create_empty_warehouse(spark).fact
    fact_table.replace(
        star.fact_views(staging.stage_clean(inputs.load_clean_events(spark, data_dir))),
        gathered=True,
    )
    return fact_table.read()


def one_big_table(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Denormalize the fact table and its four dimensions into a dashboard table sorted by date."""
    warehouse = inputs.create_empty_warehouse(spark)
    clean_df = scratch.materialize(
        inputs.load_clean_events(spark, data_dir), "clean", dense=True
    )
    valid_df = staging.stage_clean(clean_df)
    days = collect_distinct_days(clean_df, "batch_date")
    lookups = Dataset(spark, data_dir).app_segments(), inputs.load_oui_lookup(
        spark, data_dir
    )
    dimensions = star.build_dimensions(valid_df, *lookups, DateRange.of(*calendar))
    writes = {
        name: partial(warehouse.store, name, df) for name, df in dimensions.items()
    }
    wide_df = star.one_big_table(
        star.fact_views(valid_df), run_concurrently(spark, writes)
    )
    return warehouse.store("one_big_table", star.sort_by_date(wide_df, len(days)))


def warehouse_build(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build all layers in dependency order and return summary counts for each model."""
    warehouse = inputs.load(inputs.create_empty_warehouse(spark), data_dir)
    warehouse.build(DateRange.of(*calendar))
    return warehouse.summary().filter(col("model_name") != HISTORY)


def data_test_suite(
    spark: SparkSession, data_dir: str, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the models under test, run the declared data tests and log the overall status."""
    warehouse = inputs.load(inputs.create_empty_warehouse(spark), data_dir)
    warehouse.build_star(DateRange.of(*calendar))
    test_results_df = warehouse.test()
    log.info(
        "data tests: %s", checks.PASS if checks.passed(test_results_df) else checks.FAIL
    )
    return test_results_df
