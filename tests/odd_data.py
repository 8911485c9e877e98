"""Small synthetic input tables with a high share of dirty data and edge cases."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

from tests.samples import Event, april, make_event, mac, make_upload_rows, write_inputs

DAYS = [april(day) for day in range(-2, 33) if day not in (12, 19, 30)]
DEFAULT_MAC = "000000000000"
OUI_PREFIXES = ["A0B1C2", "0231E4", "062790", "FFEE00", "ABCDEF", "123456"]
APPS = ["CHANNEL", "CHANNEL", "CHANNEL", "VOD", "CHILD", "SPORT", "APP"]

DIRTY_VALUES = {
    "id": [None, "", " ", "x", "X", "again", "ид", "a b", "e1\n", "\U0001f4fa", "～"],
    "source_index": [None, " log", "other"],
    "type": [None, "", " vod ", "VOD", "sport"],
    "score": [None, 1.5, -0.0],
    "contract": [
        *(
            None,
            "",
            "  ",
            "\t",
            " HN1 ",
            "hn1",
            "HN1\n",
            "000000",
            "000000",
            "GUEST",
            "10.0.0.1",
        ),
        *("H1", "ABCDE1", "ABCDEF1", "ABCDEFG1", "HN", "HÑ1", "HN١", "HN" + "7" * 3000),
        "AB0123456789",
    ],
    "mac": [
        *(
            None,
            "",
            " ",
            " ",
            f" {mac(1)}",
            mac(1).lower(),
            "a0:b1:c2:00:00:01",
            mac(1) + "\n",
        ),
        *(
            "A0-B1-C2-00-00-01",
            "A0B1C2",
            mac(1) + "/40",
            ",".join(map(mac, range(200))),
        ),
        *(DEFAULT_MAC, "AB0123456789", "G0B1C2000001"),
    ],
    "seconds": [None, 0, -1, 1, 86_400, 86_401, -889_575_165, 2**40, 2**63 - 1, 2**62],
    "app": [
        None,
        "",
        " ",
        " VOD",
        "vod",
        "BHD",
        "bhd",
        " BHD ",
        "KÊNH",
        "\U0001f4fa",
        "～",
    ],
}

OUI_REGISTRY_ROWS = [
    ("A0B1C2", "Zeta  Boxes", "1 Main St\nSpringfield  US 95054"),
    ("A0B1C2", ' Alpha, "The" Box Co ', "Suwon\tKR 440-818 "),
    ("A0B1C2", None, "Nowhere DE"),
    ("0231E4", "Two Words Ltd", "Poole GB BH12 4AL"),
    ("0231E4", "Two Words Ltd", None),
    ("062790", " ", "Hà Nội VN số10"),
    ("FFEE00", "Back\\slash\r\nInc", "ÉUS 1"),
    ("abcdef", "Lower Case", "Paris FR"),
    ("999999", "Unused", ""),
]
SEGMENTS = [
    ("CHANNEL", "TV"),
    ("VOD", 'Film, "new"'),
    ("CHILD", "TV"),
    ("", "Blank"),
    ("NONE", ""),
]
REGIONS = [("HN", "North"), ("HP", "North"), ("SG", "South"), ("ZZ", "Unused")]


def _generate_household_events(rng: Random) -> list[Event]:
    events = []
    for household_id in range(1, 46):
        contract = f"{rng.choice(['HN', 'HPX', 'SGFD', 'DN'])}{household_id}"
        devices = [
            mac(household_id * 4 + i, rng.choice(OUI_PREFIXES))
            for i in range(household_id % 3 + 1)
        ]
        start, stop = sorted(rng.sample(range(len(DAYS) + 1), 2))
        for day in DAYS[start:stop]:
            for _ in range(rng.randrange(4)):
                app = rng.choice(APPS)
                seconds = rng.choice([18, 90, rng.randrange(1, 9000)])
                event_fields = {
                    "app": app,
                    "type": app.lower(),
                    "seconds": seconds,
                    "day": day,
                }
                events.append(
                    make_event(
                        contract=contract, mac=rng.choice(devices), **event_fields
                    )
                )
    return events


def _generate_sharing_events() -> list[Event]:
    """Generate account-sharing edge cases.

    Covers accounts at and over the device limit, contracts chained by shared devices,
    overlapping device sets and an always-on device.
    """
    devices_by_day = {3: 10, 4: 11, 27: 25, 28: 2}
    shared_account = [
        ("SG900", 900 + n, day)
        for day, size in devices_by_day.items()
        for n in range(size)
    ]
    chained = [
        (f"CH{n}", 924 + n + offset, 2 + n % 8) for n in range(14) for offset in (0, 1)
    ]
    overlapping = [(f"TW{n}", 2000 + i, 5 + n) for n in range(4) for i in range(2 + n)]
    sharing_events = [
        make_event(contract=c, mac=mac(n), day=april(day))
        for c, n, day in shared_account + chained + overlapping
    ]
    malformed_mac_events = [
        make_event(contract="SG901", mac=f"box {n}", day=april(6)) for n in range(11)
    ]
    null_mac_events = [make_event(contract="SG902", mac=None)]
    always_on_events = [
        make_event(contract="ON1", mac=mac(3000), seconds=86_400, day=day)
        for day in DAYS
    ]
    return sharing_events + malformed_mac_events + null_mac_events + always_on_events


def _inject_dirty_values(events: list[Event], rng: Random) -> list[Event]:
    """Return a copy of the events with dirty values injected at random and duplicates added."""
    events = list(events)
    for field, values in DIRTY_VALUES.items():
        for value in values * (1 + len(events) // 250):
            index = rng.randrange(len(events))
            events[index] = events[index]._replace(**{field: value})
    retries = [
        original._replace(line_no=original.line_no + offset, seconds=77)
        for original, offset in zip(rng.sample(events, 20), [2**33, -(2**33)] * 10)
    ]
    return events + retries + rng.sample(events, 10)


def lake_events() -> list[Event]:
    """Generate the events already ingested into the data lake."""
    rng = Random(7)
    events = (
        _inject_dirty_values(_generate_household_events(rng), rng)
        + _generate_sharing_events()
    )
    late_events = [
        original._replace(day=rng.choice(DAYS), line_no=2**40 + i)
        for i, original in enumerate(rng.sample(events, 40))
    ]
    events += [
        *late_events,
        make_event(contract=None, mac=None, seconds=None, app=None),
    ]
    rng.shuffle(events)
    return events


def landing_lines(events: list[Event]) -> list[tuple]:
    """Generate landing rows for new, late-arriving, re-exported, corrupt and misnamed files."""
    rng = Random(8)
    ingested = sorted(
        (event for event in events if event.day == april(27)),
        key=lambda event: event.line_no,
    )
    updated = [event._replace(seconds=5) for event in ingested[:3]]
    corrupt_lines = [
        "",
        "   ",
        "\t",
        "not json",
        "[1]",
        "7",
        json.dumps(ingested[0].record())[:-9],
    ]
    schema_drift_lines = [
        '{"_source": {"TotalDuration": "12.9", "Contract": 17, "Extra": [1]}, "_id": "q\\u0031"}',
        '{"_id": 5, "_source": "none", "_version": 1.5}',
        '{"_id": "big", "_source": {"TotalDuration": 99999999999999999999, "Mac": true}}',
        "{}",
    ]
    return [
        *make_upload_rows("20220427.json", [*ingested[:5], corrupt_lines[-1]]),
        *make_upload_rows(
            "20220427.json",
            [
                *updated,
                *ingested[3:-16],
                *events[:30],
                *corrupt_lines,
                *schema_drift_lines,
            ],
            hour=1,
        ),
        *make_upload_rows("20220412.json", _inject_dirty_values(events[20:140], rng)),
        *make_upload_rows(
            "20220409.json", [make_event(app="BHD"), make_event(contract="0")]
        ),
        *make_upload_rows("20220405.json", corrupt_lines),
        *make_upload_rows(
            "20220503.json",
            [*events[100:160], make_event(contract="NEW1", mac=mac(1, "999999"))],
        ),
        *make_upload_rows("20220231.json", events[:2]),
        *make_upload_rows("20220401.JSON", events[:2]),
        *make_upload_rows("20220402.json\n", events[:2]),
        *make_upload_rows("old/20220403.json", events[:2]),
    ]


def write(folder: Path) -> str:
    """Write all input tables to the folder."""
    events = lake_events()
    return write_inputs(
        folder,
        bronze_events=events,
        landing_lines=landing_lines(events),
        oui_registry=OUI_REGISTRY_ROWS,
        app_segments=SEGMENTS,
        contract_regions=REGIONS,
    )
