"""Builders for small test inputs. All contracts, addresses and manufacturers are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchmill import schemas
from watchmill.days import compact
from watchmill.sources.landing_zone import LandingZone

FLAT_EVENTS_SCHEMA = """
    _index string, _type string, _id string, _score double, contract string, mac string,
    total_duration bigint, app_name string, file_date date, line_no bigint"""

_STRING_TYPE = pa.string()
_PAYLOAD_TYPE = pa.struct(
    {
        "Contract": _STRING_TYPE,
        "Mac": _STRING_TYPE,
        "TotalDuration": pa.int64(),
        "AppName": _STRING_TYPE,
    }
)
_INPUT_COLUMNS = {
    "bronze_events": {
        **dict.fromkeys(["_id", "_index", "_type"], _STRING_TYPE),
        "_score": pa.float64(),
        "_source": _PAYLOAD_TYPE,
        "file_date": pa.date32(),
        "line_no": pa.int64(),
    },
    "landing_lines": {
        "file_name": _STRING_TYPE,
        "uploaded_at": pa.timestamp("us", "UTC"),
        "line_no": pa.int64(),
        "line_text": _STRING_TYPE,
    },
    "oui_registry": dict.fromkeys(
        ["assignment", "organization_name", "organization_address"], _STRING_TYPE
    ),
    "app_segments": dict.fromkeys(["apps", "segment"], _STRING_TYPE),
    "contract_regions": dict.fromkeys(["prefix", "region_name"], _STRING_TYPE),
}
_event_counter = count(1)


class Event(NamedTuple):
    """A flattened event record."""

    source_index: str | None
    type: str | None
    id: str | None
    score: float | None
    contract: str | None
    mac: str | None
    seconds: int | None
    app: str | None
    day: date
    line_no: int

    def record(self) -> dict:
        """Return the event in export format. The payload is null if all its fields are null."""
        values = self.contract, self.mac, self.seconds, self.app
        payload = (
            dict(zip(_PAYLOAD_TYPE.names, values)) if set(values) != {None} else None
        )
        return {
            "_id": self.id,
            "_index": self.source_index,
            "_type": self.type,
            "_score": self.score,
            "_source": payload,
        }


def april(day: int) -> date:
    """Return the given day of April 2022; out-of-range days roll over into other months."""
    return date(2022, 3, 31) + timedelta(days=day)


def mac(number: int, prefix: str = "A0B1C2") -> str:
    """Return a well-formed MAC address."""
    return f"{prefix}{number:06X}"


def make_event(**overrides: object) -> Event:
    """Build a valid event with a unique ID and increasing line number, then apply overrides."""
    line_no = next(_event_counter)
    default_event = Event(
        "log", "vod", f"e{line_no}", 0.0, "HN1", mac(1), 60, "VOD", april(1), line_no
    )
    return default_event._replace(**overrides)


def _serialize_lines(lines: Iterable[Event | str]) -> list[str]:
    return [
        line if isinstance(line, str) else json.dumps(line.record()) for line in lines
    ]


def _upload_time(hour: int) -> datetime:
    return datetime(2022, 5, 10, tzinfo=UTC) + timedelta(hours=hour)


def make_upload_rows(
    file_name: str, lines: Iterable[Event | str], hour: int = 0
) -> list[tuple]:
    """Build the `landing_lines` rows for one upload."""
    numbered_lines = enumerate(_serialize_lines(lines), start=1)
    return [
        (file_name, _upload_time(hour), line_no, text)
        for line_no, text in numbered_lines
    ]


def write_upload_file(path: Path, lines: Iterable[Event | str], hour: int = 0) -> None:
    """Write one upload as a JSON Lines file, with the upload time as its modification time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{text}\n" for text in _serialize_lines(lines)), encoding="utf-8"
    )
    os.utime(path, (_upload_time(hour).timestamp(),) * 2)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Create a DataFrame of flattened events."""
    return create_df(spark, FLAT_EVENTS_SCHEMA, events)


def create_clean_events_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    """Create a silver DataFrame, treating every event as clean."""
    rows = [
        (
            e.id,
            e.contract,
            e.seconds,
            e.app,
            compact(e.day),
            e.day,
            "",
            e.mac,
            "normal",
            False,
        )
        for e in events
    ]
    return create_df(spark, schemas.SILVER, rows)


def create_lookup_dfs(
    spark: SparkSession, maker: str = "Acme"
) -> tuple[DataFrame, DataFrame]:
    """Create app segment and manufacturer lookups that match the `make_event` defaults."""
    return (
        create_df(spark, schemas.APP_SEGMENTS, [("VOD", "Film")]),
        create_df(
            spark, schemas.OUI_LOOKUP, [("A0B1C2", maker, "US", "Springfield US")]
        ),
    )


def create_landing_zone(spark: SparkSession, *uploads: list[tuple]) -> LandingZone:
    """Create a landing zone containing the given uploads."""
    rows = [row for upload in uploads for row in upload]
    return LandingZone(create_df(spark, schemas.LANDING_LINES, rows))


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    arrow_schema = pa.schema(_INPUT_COLUMNS[table_name])
    if table_name == "bronze_events":
        rows = [(*row.record().values(), row.day, row.line_no) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        ),
        path,
    )


def write_inputs(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to the folder and return its path. Omitted tables are empty."""
    for table_name in _INPUT_COLUMNS:
        write_parquet(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)
