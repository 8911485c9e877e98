"""Tests for JSON Lines parsing against Python's JSON parser. Malformed lines are synthetic."""

from __future__ import annotations

import json
import re
from collections import Counter

from tests.compare import collect_by_key, values
from tests.samples import create_landing_zone, make_upload_rows
from watchmill.operators import landing
from watchmill.operators.events import filter_complete_events
from watchmill.sources.dataset import Dataset

VALID_LINE = (
    '{"_index":"log","_type":"vod","_id":"e1","_score":0,'
    '"_source":{"Contract":"HN1","Mac":"A0B1","TotalDuration":120,"AppName":"VOD"}}'
)
DURATIONS = [
    *(
        "7",
        '"7"',
        "-7.9",
        '"7.9"',
        "-0",
        "0.5",
        '"007"',
        "12345678.5",
        "1e3",
        "1.0E3",
        '"1e3"',
    ),
    *(
        '"+7"',
        '" 7"',
        '"7."',
        '".5"',
        '"7\\n"',
        '"٧"',
        '""',
        "true",
        "null",
        "[7]",
        "07",
        "NaN",
    ),
    *(str(2**63 - 1), str(2**63), str(-(2**63)), f"{2**63 - 1}.9", "9" * 40),
]
EDGE_CASE_LINES = [
    *(
        "",
        "   ",
        "\t",
        "{}",
        " {} ",
        "[]",
        "[{}]",
        "null",
        '"text"',
        "{}{}",
        "{},{}",
        "{}]",
        "{},",
    ),
    *(
        "{'_id': 'a'}",
        '{_id: "a"}',
        '{"_id": "a",}',
        '{"_id": "a"} // note',
        '{"~end": 1}',
    ),
    *(
        '{"_source": 5}',
        '{"_source": ""}',
        '{"_source": [{"Mac": "a"}], "_id": "after"}',
    ),
    '{"_ID": "a", "_source": {"contract": "HN1", "AppName": " \\u00ca\\"\\\\\\/\\ud83d\\udcfa "}}',
    '{"_id": 1.50, "_type": false, "_source": {"Contract": 1e3, "Mac": ["a"]}}',
    '{"_id": "first", "_id": "last", "x": {"y": {"_id": "deep"}}}',
    '{"_id": "{\\"Mac\\": 1.5}", "_source": {"Mac": "tab\there"}}',
    '{"_id": "{\\"Mac\\": 1.5}", "_score": 1.5}',
    json.dumps({"_id": 'long \\ "' * 20_000}),
    json.dumps({f"key{i}": i for i in range(3000)}),
    *(VALID_LINE.replace("120", duration) for duration in DURATIONS),
]
MUTATED_LINES = [
    VALID_LINE[:offset] + inserted + VALID_LINE[offset + delete_count :]
    for offset in range(len(VALID_LINE) + 1)
    for inserted in ["", *'"{}[],:\\ 0.-']
    for delete_count in (0, 1, len(VALID_LINE))
]
LINES = list(dict.fromkeys([VALID_LINE, *EDGE_CASE_LINES, *MUTATED_LINES]))


class JsonInteger(str):
    """The raw text of a JSON integer."""


class JsonNumber(str):
    """The raw text of a JSON number with a fraction or exponent."""


def parse_record(line: str) -> dict | None:
    try:
        record = json.loads(
            line, parse_int=JsonInteger, parse_float=JsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def get_payload(record: dict) -> dict:
    return record["_source"] if isinstance(record.get("_source"), dict) else {}


def flatten_record(record: dict) -> tuple:
    def to_text(value: object) -> str | None:
        return value if value is None or isinstance(value, str) else json.dumps(value)

    payload = get_payload(record)
    match = re.fullmatch(
        r"(-?[0-9]+)(\.[0-9]+)?", to_text(payload.get("TotalDuration")) or ""
    )
    return (
        *(to_text(record.get(name)) for name in ("_index", "_type", "_id")),
        *(to_text(payload.get(name)) for name in ("Contract", "Mac", "AppName")),
        int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None,
    )


RECORDS = {line_no: parse_record(line) for line_no, line in enumerate(LINES, start=1)}
OBJECTS = {line_no: record for line_no, record in RECORDS.items() if record is not None}


def test_parsed_events_match_python_parser(spark):
    events_df = create_landing_zone(
        spark, make_upload_rows("20220401.json", LINES)
    ).events()
    columns = "_index", "_type", "_id", "contract", "mac", "app_name", "total_duration"
    assert collect_by_key(events_df, "line_no", *columns) == {
        n: flatten_record(record) for n, record in OBJECTS.items()
    }


def test_valid_edge_cases_preserve_raw_values(spark):
    digits = "7" * 1200
    cases = {
        '{"_id":"a","_source":{"AppName":{"Mac":1.5}}}': ('{"Mac":1.5}', None),
        '{"_id":"a","_source":{"AppName":[1.50,"2.50",-0]}}': (
            '[1.50,"2.50",-0]',
            None,
        ),
        '{"_id":"a","_score":1.5,"~end":1}': (None, None),
        '{"_id":"a","~end":{"x":[1.0]}}': (None, None),
        '{"_id":"a","_source":{"TotalDuration":'
        + digits
        + ',"AppName":"VOD"}}': ("VOD", None),
        '{"_score":0.' + digits + ',"_id":"a"}': (None, None),
        '{"_id":"a","_source":{"AppName":' + digits + "}}": (digits, None),
        '{"_id":"a","_source":{"Total\\u0044uration":1e3}}': (None, None),
        '{"_id":"a","_source":{"Total\\u0044uration":12345678.5}}': (None, 12345678),
    }
    landing_zone = create_landing_zone(spark, make_upload_rows("20220401.json", cases))
    actual = collect_by_key(
        landing_zone.events(), "line_no", "_id", "app_name", "total_duration"
    )
    assert actual == {
        line_no: ("a", *row) for line_no, row in enumerate(cases.values(), start=1)
    }
    assert landing.validate_uploads(landing_zone.lines).first().accepted


def test_event_filters_do_not_reparse_json(spark, given_folder):
    def count_from_json_calls(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toString().count("from_json")

    events_df = Dataset(spark, given_folder).landing().events()
    assert count_from_json_calls(
        filter_complete_events(events_df)
    ) == count_from_json_calls(events_df)


def test_non_object_lines_are_corrupt_unless_blank(spark):
    corrupt_df = landing.corrupt_lines(
        create_landing_zone(spark, make_upload_rows("20220401.json", LINES)).lines
    )
    assert values(corrupt_df, "line_text") == sorted(
        line for line in LINES if line.strip(" ") and parse_record(line) is None
    )


def test_field_types_match_python_parser(spark):
    json_types = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }
    expected = Counter(
        (prefix + key, json_types.get(type(value), type(value).__name__.lower()))
        for record in OBJECTS.values()
        for prefix, fields in [("", record), ("_source.", get_payload(record))]
        for key, value in fields.items()
    )
    actual = landing.profile_field_types(
        create_landing_zone(spark, make_upload_rows("any name", LINES)).lines
    ).collect()
    assert {
        (row.field_path, row.json_type): row.line_count for row in actual
    } == expected
