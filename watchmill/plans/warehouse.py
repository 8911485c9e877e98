"""Warehouse layers: the viewing history and its downstream models."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring
from pyspark.sql.types import StructType

from watchmill import schemas
from watchmill.days import DateRange, Day, compact, parse_days
from watchmill.errors import UsageError
from watchmill.functions.keys import pack_keys
from watchmill.functions.numbers import total
from watchmill.operators import audits, staging, star
from watchmill.operators.checks import run_checks
from watchmill.operators.frames import (
    explode_records,
    collect_distinct_days,
    empty_frame,
    estimate_source_bytes,
    union_all,
    unsplit_if_tiny,
)
from watchmill.plans.data_tests import WAREHOUSE_TESTS
from watchmill.plans.incremental import fact_table, merge_fact
from watchmill.plans.seeds import Seeds
from watchmill.session import run_concurrently, small_tasks
from watchmill.sources import files
from watchmill.sources.lake import DayStateFile, DerivedPartitions, write_table
from watchmill.sources.tables import DayPartitionedTable


@dataclass(frozen=True)
class Model:
    """A model's layer and materialization. `seconds` names its clean watch time column, if any."""

    layer: str
    materialization: str
    schema: str | None = None
    seconds: str | None = None


HISTORY = "viewing_history"

# In dependency order.
MODELS = {
    HISTORY: Model("staging", "source"),
    "staging_all": Model("staging", "view"),
    "staging_valid": Model("staging", "view", seconds="total_duration_seconds"),
    "staging_fraud": Model("staging", "view"),
    "enriched_views": Model(
        "intermediate", "table", schemas.ENRICHED, "total_duration_seconds"
    ),
    "dim_app": Model("mart", "table", schemas.DIM_APP),
    "dim_contract": Model("mart", "table", schemas.DIM_CONTRACT),
    "dim_device": Model("mart", "table", schemas.DIM_DEVICE),
    "dim_date": Model("mart", "table", schemas.DIM_DATE),
    "fact_views": Model("mart", "incremental", seconds="duration_seconds"),
    "one_big_table": Model("mart", "table", schemas.ONE_BIG_TABLE, "duration_seconds"),
}


class Warehouse:
    """Manages the models in `MODELS`, each stored under folder/layer/name."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.history = DayPartitionedTable(
            spark,
            self.path_of(HISTORY),
            schemas.SILVER,
            "batch_date",
            order=schemas.SILVER_SORT_COLUMNS,
        )
        self.fact = fact_table(spark, self.path_of("fact_views"))
        self.day_tables = {HISTORY: self.history, "fact_views": self.fact}
        self.derived = {
            "enriched_views": DerivedPartitions(
                spark, self.path_of("enriched_views"), "batch_date"
            ),
            "one_big_table": DerivedPartitions(
                spark, self.path_of("one_big_table"), "date_key"
            ),
        }
        self.seeds = Seeds(spark, files.join(folder, "seeds"))
        self._members = DerivedPartitions(
            spark, files.join(folder, "intermediate", "members"), "month"
        )
        # Maps each fact partition to a history version that contains all of its events.
        self._fact_origins = DayStateFile(
            spark, files.join(self.fact.folder, "_origins.json")
        )

    def path_of(self, name: str) -> str:
        """Return the model's storage path."""
        return files.join(self.folder, MODELS[name].layer, name)

    def has(self, name: str) -> bool:
        """Return whether the model has been built. Always true for views."""
        return name in staging.VIEWS or files.exists(self.spark, self.path_of(name))

    def read(self, name: str) -> DataFrame:
        """Read the model's current rows, or return an empty DataFrame if it has not been built."""
        if name in self.day_tables:
            return self.day_tables[name].read()
        if view := staging.VIEWS.get(name):
            return view.of(self.read(view.source))
        if not self.has(name):
            return empty_frame(self.spark, MODELS[name].schema)
        schema = StructType.fromDDL(MODELS[name].schema)
        df = self.spark.read.schema(schema).parquet(self.path_of(name))
        # The wide table's partitions mirror the fact table's files, so the same deletes apply.
        if name == "one_big_table" and self.fact.day_column in df.columns:
            df = self.fact.without_removed(df)
        return df.select(schema.names)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a model that is materialized as a table, and read it back."""
        if name not in self.derived:
            return write_table(df, files.join(self.folder, MODELS[name].layer), name)
        self.derived[name].replace(df)
        return self.read(name)

    def clean_events(self, days: Iterable[Day]) -> DataFrame:
        """Return the staging_valid rows for the given days."""
        staged_df = staging.VIEWS["staging_all"].of(self.history.read(days))
        return staging.VIEWS["staging_valid"].of(staged_df)

    def build(
        self,
        calendar: DateRange | None = None,
        merge_days: Day | Iterable[Day] | None = None,
    ) -> None:
        """Refresh all models from the history and seeds in dependency order.

        The result is equivalent to a full rebuild, but the two wide tables only rewrite partitions
        whose inputs changed. With `merge_days`, only those days are merged into an existing fact
        table instead of rebuilding it. The calendar defaults to the full years the history spans.
        """
        calendar = calendar or DateRange.whole_years(self.history.days())
        with small_tasks(self.spark, estimate_source_bytes(self.history.read())):
            dimensions = self.build_star(calendar, merge_days)

            def build_wide_partitions(days: list[str]) -> DataFrame:
                wide_df = star.one_big_table(self.fact.read(days), dimensions)
                return star.sort_by_date(wide_df, len(days))

            versions = self._wide_table_versions(calendar, dimensions)
            self.derived["one_big_table"].update(versions, build_wide_partitions)

    def build_star(
        self, calendar: DateRange, merge_days: Day | Iterable[Day] | None = None
    ) -> dict[str, DataFrame]:
        """Run the `build` steps up to and including the star schema, and return the dimensions."""
        if not (seed_version := self.seeds.version()):
            raise UsageError(
                f"the seeds of {self.folder} must be stored before a build"
            )
        lookups = self.seeds.segments(), self.seeds.oui_lookup()
        staging.register_views(self.history.read())

        def enrich() -> None:
            self.derived["enriched_views"].update(
                {
                    day: f"{version} {seed_version}"
                    for day, version in self.history.versions().items()
                },
                lambda days: staging.enrich(self.clean_events(days), *lookups),
            )

        def write_dimensions() -> dict[str, DataFrame]:
            dimensions = star.build_dimensions(
                self._update_members(), *lookups, calendar
            )
            write_jobs = {
                name: partial(self.store, name, df) for name, df in dimensions.items()
            }
            return run_concurrently(self.spark, write_jobs)

        def enrich_and_build_fact() -> None:
            enrich()
            self.build_fact()

        if merge_days is not None and self.fact.exists():
            jobs = {"enriched": enrich, "fact": partial(self.merge_fact, merge_days)}
        else:
            jobs = {"fact": enrich_and_build_fact}
        return run_concurrently(self.spark, jobs | {"dimensions": write_dimensions})[
            "dimensions"
        ]

    def build_fact(self) -> None:
        """Fully rebuild the fact table from the enriched table, dropping any stale fact rows."""
        self.fact.replace(star.fact_views(self.read("enriched_views")), gathered=True)
        self._fact_origins.write(self.history.versions())

    def merge_fact(self, days: Day | Iterable[Day]) -> None:
        """Merge the history's clean events for the given days into the fact table."""
        days = [compact(day) for day in parse_days(days)]
        reloaded_days = sorted(set(days) & set(self.fact.days()))
        merge_fact(self.fact, self.clean_events(days), days)
        stale_days = set()
        if reloaded_days:
            source_df = pack_keys(
                star.fact_views(self.clean_events(reloaded_days)), self.fact.key
            )
            target_df = pack_keys(self.fact.read(reloaded_days), self.fact.key)
            stale_df = target_df.join(
                source_df, ["date_key", self.fact.key], "left_anti"
            )
            stale_days = {
                f"{day:08}" for day in collect_distinct_days(stale_df, "date_key")
            }
        versions = self.history.versions()
        synced_versions = {
            day: versions[day] for day in (versions.keys() & days) - stale_days
        }
        self._fact_origins.write(self._fact_origins.read() | synced_versions)

    def compact(self, calendar: DateRange | None = None) -> list[str]:
        """Rewrite the fact and wide table partitions that contain rows deleted by merges."""
        days = self.fact.compact()
        self.build(calendar, merge_days=[])
        return days

    def test(self) -> DataFrame:
        """Run the declared data tests, then write and return the results."""
        with small_tasks(self.spark, estimate_source_bytes(self.history.read())):
            return write_table(
                run_checks(WAREHOUSE_TESTS, self.read), self.folder, "test_results"
            )

    def reconcile(self, events: DataFrame) -> DataFrame:
        """Reconcile the stored layers against the flattened source events for each day."""
        layers = (
            HISTORY,
            "staging_valid",
            "staging_fraud",
            "enriched_views",
            "fact_views",
        )
        return audits.reconcile_layers(events, *map(self.read, layers))

    def audit(self, events: DataFrame) -> DataFrame:
        """Write and return the `reconcile` results with a per-day status adjusted for merges."""
        enriched_df = self.read("enriched_views")
        audit_df = audits.adjust_for_merges(
            self.reconcile(events), enriched_df, self.fact.read()
        )
        return write_table(audit_df, self.folder, "reconciliation")

    def orphan_keys(self) -> DataFrame:
        """Return the fact table's foreign key values that have no matching dimension row."""
        dimensions = {
            key: self.read(name) for key, name in star.DIMENSION_BY_KEY.items()
        }
        return audits.orphan_keys(self.fact.read(), dimensions)

    def summary(self) -> DataFrame:
        """Return layer, materialization, row count and clean watch seconds for history and models."""
        combined_df = union_all(
            self.read(name).selectExpr(
                f"{index} AS model", f"{model.seconds or '0L'} AS seconds"
            )
            for index, (name, model) in enumerate(MODELS.items())
        )
        counts = combined_df.groupBy("model").agg(
            count("*").alias("rows"), F.sum("seconds").alias("seconds")
        )

        def build_summary_record(index: int, name: str) -> dict[str, object]:
            model = MODELS[name]
            matches_model = col("model") == index
            return {
                "model_name": name,
                "layer": model.layer,
                "materialization": model.materialization,
                "row_count": total("rows", matches_model),
                "total_seconds": (
                    total("seconds", matches_model) if model.seconds else None
                ),
            }

        return counts.select(
            explode_records(build_summary_record(*entry) for entry in enumerate(MODELS))
        )

    def _update_members(self) -> DataFrame:
        """Refresh each month's distinct natural keys so dimension builds avoid a full scan."""
        versions: dict[str, dict[str, str]] = {}
        for day, version in self.history.versions().items():
            versions.setdefault(day[:6], {})[day] = version
        natural_keys = list(star.NATURAL_KEYS.values())

        def build_members(months: list[str]) -> DataFrame:
            clean_df = self.clean_events(
                day for month in months for day in versions.get(month, ())
            )
            return clean_df.select(
                *natural_keys, substring("batch_date", 1, 6).alias("month")
            ).distinct()

        self._members.update(
            {month: str(days) for month, days in versions.items()}, build_members
        )
        schema = ", ".join(f"{name} string" for name in natural_keys)
        return unsplit_if_tiny(
            self.spark.read.schema(schema).parquet(self._members.folder)
        )

    def _wide_table_versions(
        self, calendar: DateRange, dimensions: Mapping[str, DataFrame]
    ) -> dict[str, str]:
        """Return a version per fact partition that changes with its rows or their dimension rows.

        A dimension row is determined by its key and the seeds, so the only other thing that can
        change for a stored partition is which keys are orphaned. Keys present in that day's history
        are always in the dimensions, so only partitions with stale rows need to be checked.
        """
        history_versions = self.history.versions()
        source_versions = self._fact_origins.read()
        synced_days = {
            day
            for day, version in history_versions.items()
            if source_versions.get(day) == version
        }
        fact_versions, seed_version, orphan_hashes = (
            self.fact.versions(),
            self.seeds.version(),
            {},
        )
        if days_to_check := fact_versions.keys() - synced_days:
            orphan_hashes = dict(
                star.hash_orphan_keys(
                    self.fact.read(days_to_check), dimensions
                ).collect()
            )
        return {
            day: f"{version} {seed_version} {day in calendar} {orphan_hashes.get(int(day), 0)}"
            for day, version in fact_versions.items()
        }
