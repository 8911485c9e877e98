"""Landing-zone operators: select uploads, parse their lines into events and validate them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    inline,
    lit,
    octet_length,
    struct,
    transform,
    unix_micros,
    when,
)

from watchmill.days import DateRange, Day, compact, parse_days
from watchmill.functions import json_text
from watchmill.functions.dates import file_date, from_batch_date
from watchmill.functions.formats import is_missing, matches
from watchmill.operators.events import PAYLOAD_FIELDS, flatten

# Values of the `kind` column that classifies each line.
EVENT = "event"
BLANK = "blank"
CORRUPT = "corrupt"

DECLARED_PATHS = [
    *("_index", "_type", "_id", "_score", "_source"),
    *(f"_source.{field}" for field in PAYLOAD_FIELDS.values()),
]


class Upload(NamedTuple):
    """One upload of a daily file, with its timestamp in microseconds since the epoch."""

    day: date
    micros: int

    def __str__(self) -> str:
        return f"{daily_file_name(self.day)}@{self.micros}"


def daily_file_name(day: Day) -> str:
    """Return the required file name for a day's export."""
    return f"{compact(day)}.json"


def filter_by_days(lines: DataFrame, days: Iterable[Day]) -> DataFrame:
    """Keep the lines of all uploads for the given days. The filter is pushed down to the scan."""
    return lines.filter(
        col("file_name").isin([daily_file_name(day) for day in parse_days(days)])
    )


def latest_uploads(lines: DataFrame) -> list[Upload]:
    """Return the latest upload of each correctly named file, at most one per calendar day."""
    latest = (
        lines.groupBy("file_name")
        .agg(unix_micros(F.max("uploaded_at")).alias("micros"))
        .select(file_date(col("file_name")).alias("day"), "micros")
        .filter(col("day").isNotNull())
    )
    return sorted(Upload(*row) for row in latest.collect())


def filter_by_uploads(lines: DataFrame, uploads: Iterable[Upload]) -> DataFrame:
    """Keep the lines that belong to the given uploads."""
    uploads = list(uploads)
    upload_key = concat_ws("@", "file_name", unix_micros("uploaded_at"))
    candidate_lines = filter_by_days(lines, [day for day, _ in uploads])
    return candidate_lines.filter(upload_key.isin([str(upload) for upload in uploads]))


def with_file_date(lines: DataFrame) -> DataFrame:
    """Add a file_date column parsed from the daily file's name."""
    return lines.withColumn("file_date", from_batch_date(col("file_name")))


def filter_json_object_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that consist of a single complete JSON object."""
    return lines.filter(json_text.is_json_object(col("line_text")))


def parse_events(dated_lines: DataFrame) -> DataFrame:
    """Parse each JSON object line into a flattened event."""
    record = json_text.parse_event(col("line_text"))
    return _parse_typed_events(filter_json_object_lines(dated_lines), record)


def parse_lines(dated_lines: DataFrame) -> DataFrame:
    """Parse every line into a flattened event with a `kind` column.

    Event fields are null for blank and corrupt lines.
    """
    text = col("line_text")
    is_plain = col("plain")
    kind = when(is_plain | json_text.is_json_object(text), EVENT).when(
        is_missing(text), BLANK
    )
    flagged = dated_lines.withColumn("plain", json_text.is_plain_record(text))
    record = when(is_plain, json_text.parse_plain_event(text)).when(
        col("kind") == EVENT, json_text.parse_event(text)
    )
    return _parse_typed_events(
        flagged.withColumn("kind", kind.otherwise(CORRUPT)), record, "kind"
    )


def _parse_typed_events(
    lines: DataFrame, record: Column, *passthrough_columns: str
) -> DataFrame:
    # Use a generator to parse each line once. Spark would inline a projection into every filter.
    records = lines.select(
        inline(array(record)), "file_date", "line_no", *passthrough_columns
    )
    return flatten(records, *passthrough_columns).withColumns(
        {
            "_score": col("_score").try_cast("double"),
            "total_duration": json_text.parse_whole_seconds(col("total_duration")),
        }
    )


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that are neither blank nor a single JSON object."""
    text = col("line_text")
    return lines.filter(~is_missing(text) & ~json_text.is_json_object(text))


def list_daily_files(lines: DataFrame, period: DateRange | None = None) -> DataFrame:
    """Return the date, upload time and size of each daily file's latest upload in the period."""
    if period:
        first_file = daily_file_name(period.start)
        last_file = daily_file_name(period.end)
        lines = lines.filter(col("file_name").between(first_file, last_file))
    uploads = lines.groupBy("file_name", "uploaded_at").agg(
        F.count("*").alias("line_count"),
        F.sum(octet_length("line_text") + 1).alias("size_bytes"),
    )
    return (
        uploads.groupBy("file_name")
        .agg(F.max(struct("uploaded_at", "line_count", "size_bytes")).alias("latest"))
        .select("file_name", file_date(col("file_name")).alias("file_date"), "latest.*")
        .filter(col("file_date").isNotNull())
    )


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Return one validation result per upload, with line counts for each type of error.

    An upload is accepted if it has a valid file name, at least one event and no corrupt lines.
    """
    text, record = col("line_text"), col("record")
    parsed = lines.select(
        "file_name",
        "uploaded_at",
        is_missing(text).alias("blank"),
        when(json_text.is_json_object(text), json_text.parse_event(text)).alias(
            "record"
        ),
    )
    has_missing_field = record["_id"].isNull()
    for field in PAYLOAD_FIELDS.values():
        has_missing_field |= record["_source"][field].isNull()
    duration = record["_source"]["TotalDuration"]
    counts = {
        "line_count": F.count("*"),
        "blank_lines": count_if("blank"),
        "object_lines": F.count(record),
        "corrupt_lines": count_if(record.isNull() & ~col("blank")),
        "incomplete_lines": count_if(record.isNotNull() & has_missing_field),
        "non_digit_durations": count_if(
            duration.isNotNull() & ~matches(duration, "[0-9]+")
        ),
    }
    uploads = parsed.groupBy("file_name", "uploaded_at").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    name_ok = file_date(col("file_name")).isNotNull()
    latest_uploaded_at = F.max("uploaded_at").over(Window.partitionBy("file_name"))
    return uploads.select(
        "file_name",
        "uploaded_at",
        name_ok.alias("name_ok"),
        (col("uploaded_at") == latest_uploaded_at).alias("is_latest"),
        *counts,
        (name_ok & (col("corrupt_lines") == 0) & (col("object_lines") > 0)).alias(
            "accepted"
        ),
    )


def with_upload_decision(validation_results: DataFrame) -> DataFrame:
    """Add each upload's decision (promoted, superseded or rejected) and any rejection reason."""
    accepted = col("accepted")
    uploaded_at = col("uploaded_at")
    latest_accepted = F.max(when(accepted, uploaded_at)).over(
        Window.partitionBy("file_name")
    )
    decision = when(~accepted, "rejected").when(
        uploaded_at == latest_accepted, "promoted"
    )
    reason = (
        when(~col("name_ok"), "bad_name")
        .when(col("corrupt_lines") > 0, "corrupt_lines")
        .when(col("object_lines") == 0, "no_events")
    )
    return validation_results.withColumns(
        {"decision": decision.otherwise("superseded"), "reject_reason": reason}
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Profile the JSON types of each top-level and _source key to detect schema drift.

    Lines are first aggregated by JSON skeleton, so only the few distinct skeletons are parsed.
    """
    text = col("line_text")
    skeletons = (
        lines.filter(json_text.is_json_object(text))
        .groupBy("file_name", json_text.json_skeleton(text).alias("skeleton"))
        .agg(F.count("*").alias("lines"))
    )
    top_level = skeletons.select(
        "file_name", "lines", inline(json_text.json_entries(col("skeleton")))
    )
    key, value = col("key"), col("value")
    payload = when((key == "_source") & value.startswith("{"), value).otherwise("{}")
    nested = transform(
        json_text.json_entries(payload),
        lambda entry: entry.withField("key", concat(lit("_source."), entry["key"])),
    )
    fields = top_level.select(
        "file_name", "lines", inline(array_append(nested, struct(key, value)))
    )
    return (
        fields.groupBy(
            key.alias("field_path"), json_text.infer_json_type(value).alias("json_type")
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count_distinct("file_name").alias("file_count"),
        )
        .withColumn("is_declared", col("field_path").isin(DECLARED_PATHS))
    )
