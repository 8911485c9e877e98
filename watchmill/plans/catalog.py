"""Register the warehouse in the metastore for SQL users and dashboards."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from watchmill.errors import UsageError
from watchmill.operators.staging import VIEWS
from watchmill.plans.warehouse import MODELS, Warehouse
from watchmill.sources import files
from watchmill.sources.lake import write_table
from watchmill.sources.tables import DayPartitionedTable


def register(warehouse: Warehouse, prefix: str = "") -> None:
    """Register each built model as `<prefix><layer>.<model>`. Call again after a load or build.

    The tables are external, so dropping one never deletes its data. The fact table and wide table
    are exposed as views over `<model>_files` that filter out rows deleted by merges.
    """
    if not re.fullmatch(r"\w*", prefix):
        raise UsageError(f"{prefix!r} cannot be part of a database name")
    spark = warehouse.spark
    full_names = {
        name: f"{prefix}{model.layer}.{name}" for name, model in MODELS.items()
    }
    for layer in {model.layer for model in MODELS.values()}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {prefix}{layer}")
    deletes_table = f"{full_names['fact_views']}_removed"
    _register_deleted_rows(warehouse, deletes_table)
    for name, full_name in full_names.items():
        if view := VIEWS.get(name):
            spark.sql(
                f"CREATE OR REPLACE VIEW {full_name} AS {view.sql(full_names[view.source])}"
            )
        elif name in ("fact_views", "one_big_table"):
            _register_table(warehouse, name, f"{full_name}_files")
            spark.sql(
                f"CREATE OR REPLACE VIEW {full_name} AS SELECT stored.* FROM {full_name}_files "
                f"stored ANTI JOIN {deletes_table} USING (date_key, fact_view_key)"
            )
        else:
            _register_table(warehouse, name, full_name)


def _register_deleted_rows(warehouse: Warehouse, full_name: str) -> None:
    """Register a snapshot of deleted fact rows that stays consistent with the registered files."""
    deleted_df = write_table(
        warehouse.fact.removed(), warehouse.folder, "registered_removals"
    )
    warehouse.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({deleted_df.schema.toDDL()}) "
        f"USING parquet LOCATION {_quote_sql_string(files.join(warehouse.folder, 'registered_removals'))}"
    )
    warehouse.spark.catalog.refreshTable(full_name)


def _register_table(warehouse: Warehouse, name: str, full_name: str) -> None:
    spark = warehouse.spark
    partitioned_table = warehouse.day_tables.get(name) or warehouse.derived.get(name)
    df, partition_clause = warehouse.read(name), ""
    if partitioned_table:
        partition_clause = f"PARTITIONED BY ({partitioned_table.day_column})"
        if partitioned_table.day_column not in df.columns:
            df = df.selectExpr(
                "*", f"CAST(NULL AS INT) AS {partitioned_table.day_column}"
            )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {full_name} ({df.schema.toDDL()}) "
        f"USING parquet {partition_clause} LOCATION {_quote_sql_string(warehouse.path_of(name))}"
    )
    if isinstance(partitioned_table, DayPartitionedTable):
        _sync_partitions(spark, full_name, partitioned_table)
    elif partitioned_table:
        spark.sql(f"REPAIR TABLE {full_name} SYNC PARTITIONS")
    spark.catalog.refreshTable(full_name)


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _sync_partitions(
    spark: SparkSession, name: str, table: DayPartitionedTable
) -> None:
    locations = table.locations()
    registered_days = {
        spec.partition("=")[2]
        for (spec,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    for day in sorted(registered_days | set(locations)):
        partition = f"PARTITION ({table.day_column} = '{day}')"
        if day not in locations:
            spark.sql(f"ALTER TABLE {name} DROP {partition}")
        elif day in registered_days:
            spark.sql(
                f"ALTER TABLE {name} {partition} SET LOCATION {_quote_sql_string(locations[day])}"
            )
        else:
            spark.sql(
                f"ALTER TABLE {name} ADD {partition} LOCATION {_quote_sql_string(locations[day])}"
            )
