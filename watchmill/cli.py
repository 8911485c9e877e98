"""Command-line interface with one subcommand per job, plus `query` to run a report by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from watchmill.days import DateRange, parse_day
from watchmill.errors import ConcurrentRunError, UsageError
from watchmill.operators import checks, makers
from watchmill.operators.silver import DEVICE_LIMIT
from watchmill.plans import catalog, incremental, ingest, silver_job
from watchmill.plans.backfill import backfill
from watchmill.plans.catch_up import catch_up
from watchmill.plans.daily import run_day
from watchmill.plans.lakehouse import Lakehouse
from watchmill.plans.maker_lookup import refresh_lookup
from watchmill.plans.profiling_suite import (
    profile,
    profile_landing,
    profile_parsed_once,
)
from watchmill.plans.reports import REPORT_TABLES
from watchmill.plans.restate import restate
from watchmill.queries.index import get_all_queries
from watchmill.session import build_session
from watchmill.sources.dataset import Dataset
from watchmill.sources.lake import write_table
from watchmill.sources.landing_zone import LandingFolder
from watchmill.streaming.alerts import alert_table
from watchmill.streaming.dedup import event_table
from watchmill.streaming.usage import usage_table

log = logging.getLogger(__name__)

# Exit codes. Python itself exits with 1 on an unhandled exception.
BAD_ARGUMENTS, BUSY, CHECKS_FAILED = 2, 3, 4
MAX_DISPLAY_ROWS = 100


class Commands:
    """One subcommand per public method, with its docstring as help. Some return an exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.data = Dataset(spark, options.folder)

    def files(self) -> None:
        """List daily files in the landing zone, either for a date range or the latest N."""
        options = self.options
        landing = self.data.landing()
        if options.start:
            files_df = ingest.select_files(landing, options.start, options.end)
        else:
            files_df = ingest.select_last_files(landing, options.last)
        _show(files_df.orderBy("file_date"))

    def promote(self) -> None:
        """Copy new uploads from landing into bronze."""
        lakehouse = self._lakehouse()
        landing = self.data.landing()
        days = self.options.dates
        with lakehouse.lock():
            if self.options.validate:
                lakehouse.admit(landing, days or None, validate=True)
                _show(
                    lakehouse.decisions.read().orderBy("uploaded_at", ascending=False)
                )
            else:
                ingest.promote(landing, lakehouse.bronze, days or None)

    def silver(self) -> None:
        """Flag, normalize and deduplicate bronze partitions, and write them to silver."""
        lakehouse = self._lakehouse()
        with lakehouse.lock():
            days = self.options.dates or lakehouse.bronze.days()
            silver_job.report_quality(lakehouse.refine(days, self.options.device_limit))

    def load(self) -> None:
        """Overwrite date partitions of the viewing history with their silver data."""
        lakehouse = self._lakehouse()
        with lakehouse.lock():
            silver_days = lakehouse.silver.days()
            if missing_days := sorted(set(self.options.dates) - set(silver_days)):
                raise UsageError(f"there is no silver data for {missing_days[0]}")
            days = self.options.dates or silver_days
            incremental.load_history(
                lakehouse.warehouse.history, lakehouse.silver, days
            )

    def seed(self) -> None:
        """Store the app segments and the cleaned OUI registry as seeds for later builds."""
        lakehouse = self._lakehouse()
        lookups = self.data.app_segments(), makers.clean_register(
            self.data.oui_registry()
        )
        with lakehouse.lock():
            lakehouse.warehouse.seeds.store(*lookups)

    def build(self) -> None:
        """Build the warehouse models. If dates are given, merge only those into the fact table."""
        lakehouse = self._seeded_lakehouse()
        with lakehouse.lock():
            lakehouse.warehouse.build(self._calendar(), self.options.dates or None)
        _show(lakehouse.warehouse.summary())

    def test(self) -> int:
        """Run the data tests on the built warehouse."""
        return _checks_exit_code(self._lakehouse().warehouse.test())

    def audit(self) -> int:
        """Show orphan keys in the fact table and dates with missing or duplicated rows."""
        lakehouse = self._lakehouse()
        _show(lakehouse.warehouse.orphan_keys().orderBy("fact_rows", ascending=False))
        audit_df = lakehouse.warehouse.audit(lakehouse.bronze.events())
        _show(audit_df.orderBy("sound", "batch_date"))
        return 0 if audit_df.filter("NOT sound").isEmpty() else CHECKS_FAILED

    def refresh(self) -> None:
        """Incrementally refresh a report table from the viewing history for the given dates."""
        lakehouse = self._seeded_lakehouse()
        with lakehouse.lock():
            _show(
                lakehouse.reports.refresh(
                    self.options.table, self.options.dates or None
                )
            )

    def compact(self) -> None:
        """Rewrite the fact and wide table partitions that have rows deleted by merges."""
        lakehouse = self._seeded_lakehouse()
        with lakehouse.lock():
            log.info(
                "compacted %d days", len(lakehouse.warehouse.compact(self._calendar()))
            )

    def superseded(self) -> None:
        """Print the table folders that are no longer current and may be expired."""
        lakehouse = self._lakehouse()
        tables = [
            *lakehouse.warehouse.day_tables.values(),
            *lakehouse.reports.tables.values(),
        ]
        tables.append(lakehouse.decisions)
        for folder in self.options.stream:
            tables += [
                get_table(self.spark, folder)
                for get_table in (event_table, usage_table, alert_table)
            ]
        with lakehouse.lock():
            for table in tables:
                for path in table.superseded():
                    print(path)

    def register(self) -> None:
        """Register the built models in the metastore."""
        if self.spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            raise UsageError(
                "the names would not last; set spark.sql.catalogImplementation=hive"
            )
        catalog.register(self._lakehouse().warehouse, self.options.prefix)

    def daily(self) -> int:
        """Process one date from landing through bronze, silver, the warehouse and data tests."""
        options = self.options
        results_df = run_day(
            self._seeded_lakehouse(),
            self.data.landing(),
            options.date,
            self._calendar(),
            options.device_limit,
            validate=options.validate,
            refresh_report=options.refresh_report,
        )
        return 0 if results_df is None else _checks_exit_code(results_df)

    def catch_up(self) -> int:
        """Run the daily pipeline for all pending uploads and refresh the main report table."""
        options = self.options
        results_df = catch_up(
            self._seeded_lakehouse(),
            self.data.landing(),
            options.date,
            self._calendar(),
            device_limit=options.device_limit,
            validate=options.validate,
        )
        return _checks_exit_code(results_df)

    def restate(self) -> None:
        """Restate the viewing history, models and report tables with a new device limit."""
        _show(
            restate(
                self._seeded_lakehouse(), self.options.device_limit, self._calendar()
            )
        )

    def backfill(self) -> None:
        """Backfill silver, history and the fact table for a date range, resuming if interrupted."""
        options = self.options
        report_df = backfill(
            self._lakehouse(),
            self.data.landing(),
            options.start,
            options.end,
            reset=options.reset,
            days_per_step=options.days_per_step,
            device_limit=options.device_limit,
            validate=options.validate,
        )
        _show(report_df.orderBy("batch_date"))

    def profile(self) -> None:
        """Write all profiling reports for the lake, or for the daily files if no lake exists."""
        dataset = self.data
        output_path = self.options.output or self.data.path("profiles")
        if dataset.has_lake() and not self.options.landing:
            job = profile_parsed_once if dataset.has("bronze") else profile
            _show(job(dataset.events(), output_path))
        elif dataset.has("landing") or dataset.has("landing_lines.parquet"):
            _show(profile_landing(dataset.landing(), output_path))
        elif self.options.output:
            _show(
                profile_landing(LandingFolder(self.spark, dataset.folder), output_path)
            )
        else:
            raise UsageError(
                "a plain folder of daily files is left unchanged, so name an --output"
            )

    def makers(self) -> None:
        """Write the manufacturer lookup for active OUI prefixes, plus the unmatched prefixes."""
        output_path = self.options.output or self.data.path("makers")
        refresh_lookup(self.data.oui_registry(), self.data.events(), output_path)

    def query(self) -> None:
        """Show or save a report, model scores or streaming results; see `list` for query names."""
        name = self.options.name
        query = get_all_queries()[name]
        df = query(
            self.spark,
            self.data.folder,
            **_parse_query_parameters(query, self.options.parameters),
        )
        _show(write_table(df, self.options.output, name) if self.options.output else df)

    def _lakehouse(self) -> Lakehouse:
        return Lakehouse(
            self.spark, self.options.root or self.data.folder, self.data.archive()
        )

    def _seeded_lakehouse(self) -> Lakehouse:
        lakehouse = self._lakehouse()
        if not lakehouse.warehouse.seeds.version():
            self.seed()
        return lakehouse

    def _calendar(self) -> DateRange | None:
        return DateRange(*self.options.calendar) if self.options.calendar else None


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _checks_exit_code(results_df: DataFrame) -> int:
    _show(results_df)
    return 0 if checks.passed(results_df) else CHECKS_FAILED


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _list_queries() -> None:
    for module, queries in groupby(get_all_queries().values(), key=inspect.getmodule):
        print(f"\n{module.__doc__.splitlines()[0]}")
        for query in queries:
            print(f"  {query.__name__:29}{query.__doc__.splitlines()[0]}")
            if parameters := ", ".join(_get_query_defaults(query)):
                print(f"  {'':29}Takes {parameters}.")


def _parse_query_parameters(
    query: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    """Parse NAME=VALUE arguments using the query defaults' types; lists are comma-separated."""
    defaults = _get_query_defaults(query)
    values: dict[str, object] = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in defaults:
            raise UsageError(f"{query.__name__} takes {sorted(defaults)}, not {name!r}")
        default = defaults[name]
        try:
            if isinstance(default, tuple):
                values[name] = tuple(
                    map(type(default[0]) if default else str, text.split(","))
                )
            else:
                values[name] = (
                    type(default)(text) if isinstance(default, int | float) else text
                )
        except ValueError as error:
            raise UsageError(f"{text!r} is no value for {name}") from error
    return values


_SHARED_ARGUMENTS = {
    "table": {"choices": REPORT_TABLES},
    "dates": {
        "nargs": "*",
        "type": parse_day,
        "help": "yyyyMMdd or yyyy-MM-dd; by default all",
    },
    "--root": {"help": "where the layers are kept, if not in the input folder"},
    "--output": {"help": "the folder to write into"},
    "--validate": {
        "action": "store_true",
        "help": "leave uploads that fail validation in landing",
    },
    "--device-limit": {
        "type": int,
        "default": DEVICE_LIMIT,
        "help": "the most devices that a contract may use in a day (default: %(default)s)",
    },
    "--calendar": {
        "nargs": 2,
        "type": parse_day,
        "metavar": ("START", "END"),
        "help": "the days of the date dimension; by default the history's whole years",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="watchmill", description="Viewing-log analytics."
    )
    parser.add_argument("--master", help="the Spark master, if spark-submit names none")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name and describe the queries.")

    def add_command(name: str, *shared_arguments: str) -> argparse.ArgumentParser:
        help_text = getattr(Commands, name.replace("-", "_")).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("folder", help="the folder that holds the inputs")
        for argument in shared_arguments:
            subparser.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return subparser

    files_parser = add_command("files")
    selection_group = files_parser.add_mutually_exclusive_group(required=True)
    selection_group.add_argument("--start", type=parse_day)
    selection_group.add_argument("--last", type=int, metavar="N")
    files_parser.add_argument("--end", type=parse_day, help="by default today")

    add_command("promote", "dates", "--root", "--validate")
    add_command("silver", "dates", "--root", "--device-limit")
    add_command("load", "dates", "--root")
    add_command("seed", "--root")
    add_command("build", "dates", "--root", "--calendar")
    add_command("test", "--root")
    add_command("audit", "--root")
    add_command("refresh", "table", "dates", "--root")
    add_command("compact", "--root", "--calendar")
    add_command("superseded", "--root").add_argument(
        "--stream",
        action="append",
        default=[],
        help="also look into this folder of a stream",
    )
    add_command("register", "--root").add_argument(
        "--prefix", default="", help="of the database names"
    )
    add_command("restate", "--root", "--calendar").add_argument(
        "device_limit", type=int
    )

    daily_parser = add_command(
        "daily", "--root", "--calendar", "--device-limit", "--validate"
    )
    daily_parser.add_argument("date", type=parse_day)
    daily_parser.add_argument(
        "--refresh-report", action="store_true", help="update the main report too"
    )

    catch_up_parser = add_command(
        "catch-up", "--root", "--calendar", "--device-limit", "--validate"
    )
    catch_up_parser.add_argument(
        "date", nargs="?", type=parse_day, help="by default all waiting days"
    )

    backfill_parser = add_command("backfill", "--root", "--device-limit", "--validate")
    backfill_parser.add_argument("start", type=parse_day)
    backfill_parser.add_argument("end", type=parse_day)
    backfill_parser.add_argument(
        "--reset", action="store_true", help="also redo the finished days"
    )
    backfill_parser.add_argument(
        "--days-per-step", type=int, default=31, help="days per Spark job"
    )

    profile_parser = add_command("profile", "--output")
    profile_parser.add_argument(
        "--landing", action="store_true", help="profile the uploads instead"
    )
    add_command("makers", "--output")
    query_parser = add_command("query", "--output")
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("parameters", nargs="*", metavar="PARAMETER=VALUE")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("watchmill").setLevel(logging.INFO)
    commands = Commands(build_session(options.master), options)
    try:
        return getattr(commands, options.command.replace("-", "_"))() or 0
    except (UsageError, ConcurrentRunError) as error:
        log.error("%s", error)
        return BUSY if isinstance(error, ConcurrentRunError) else BAD_ARGUMENTS
