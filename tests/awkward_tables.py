"""Generate raw tables covering edge cases. All IDs, titles and malformed payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_payload

USERS = [
    "user_1000043",
    "",
    " ",
    "a",
    "a-b",
    "A",
    "é",
    "📺",
    "\uff5e",
    'say "hi"',
    "x,y",
    "#1",
    "null",
    "two\nlines",
    "two\r\nlines",
    "back\\slash",
    " padded ",
    "ghost",
    7,
]
EPISODES = [
    "c",
    "b-c",
    "",
    "E",
    "e1",
    "e2",
    "e3",
    "e4",
    "📺",
    "\uff5e",
    'a,"b"',
    "cr\rhere",
    "lost",
]
COUNTRIES = ["US", "us", " US", "NA", "", None, "DE"]
SHOWS = ["p1", "p2", "p3", "", None, "catalogue"]
TITLES = [
    "Plain",
    ' a, "b" ',
    "c:\\dir\\",
    "one\ntwo",
    "one\r\ntwo",
    "end\r",
    "",
    None,
    "ß📺",
    '"',
]
DATES = [
    "2025-06-10",
    " 2025-06-25 ",
    "2025-07-01",
    "2024-02-29",
    "2025-02-29",
    "06-10",
    "2025",
    "",
    "2025-6-1",
    "2025-06-10T00:00:00",
    "\t2025-06-10",
    "0000-01-01",
    None,
]
LENGTHS = ["600", " 90 ", "+30", "0", "-1", "12:30", "1.0", "2147483648", "", None]
DURATIONS = [0, 30, 90, 600, 601, -5, "45", " +7 ", None, 2147483647, -2147483648]
TIME_GAPS_SECONDS = [
    0,
    0,
    1,
    60,
    300,
    900,
    1800,
    1800,
    1800.000001,
    3600,
    86400,
    86400.000001,
]
ZONE_OFFSETS = ["Z", "Z", "", "+02:00", "-05:30", "+0530", "-03"]
# Times just before query cutoffs, year boundaries and DST transitions.
START_TIMES = [
    datetime(1969, 12, 31, 23, 10),
    datetime(2023, 12, 31, 23, 30),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 5, 20),
    datetime(2025, 5, 31, 23, 30),
    datetime(2025, 6, 14, 23),
    datetime(2025, 6, 24),
    datetime(2025, 6, 30, 23, 30),
    datetime(2025, 7, 9, 23, 30),
    datetime(2025, 7, 30, 23, 30),
    datetime(2025, 7, 31, 23, 30),
    datetime(2025, 11, 2, 0, 30),
]
EDGE_CASE_PAYLOADS = [
    "[]",
    "null",
    "7",
    "true",
    '"text"',
    "{}",
    f"[{make_payload()}]",
    json.dumps(make_payload()),
    json.dumps({"event": json.loads(make_payload())}),
    make_payload(kind="PLAY"),
    make_payload(kind="play "),
    make_payload(kind=""),
    make_payload(kind=3),
    make_payload(kind=None),
    make_payload(time=""),
    make_payload(time=None),
    make_payload(time=" "),
    make_payload(time=1751364000),
    make_payload(time="2025-07-01 10:00:00"),
    make_payload(time="٢٠٢٥-07-01T10:00:00"),
    make_payload(time="2025-02-30T10:00:00"),
    make_payload(time="2025-07-01T24:00:00"),
    make_payload(time="2025-07-01T23:59:60"),
    make_payload(time="0000-01-01T00:00:00"),
    make_payload(time="2025-07-01T10:00:00Z\n"),
    make_payload(time="2025-07-01T10:00:00."),
    make_payload(time="2025-07-01T10:00:00 UTC"),
    make_payload(time="2025-07-01T10:00:00.9999999999Z"),
    make_payload(user=None),
    make_payload(episode=None),
    make_payload(user=True),
    make_payload(duration=120.0),
    make_payload(duration=""),
    make_payload(duration="\t1"),
    make_payload(duration=2147483648),
    make_payload(duration=[1]),
    make_payload(duration=False),
    make_payload(
        context={"user_id": "nested", "duration": 1.5}, tags=["a", {"b": None}]
    ),
    make_payload()[:-1] + ', "event_type": "pause", "user_id": null}',
    make_payload(kind=None)[:-1]
    + ', "event_type" : "seek", "\\u0064uration":\t5, "": 0, "Device": 1}',
    make_payload(user="escaped", time="2025-06-20T10:00:00").replace("pl", "\\u0070l"),
    make_payload(time="2025-06-21T10:00:00", kind="complete").replace(
        "-06", "\\u002d06"
    ),
    f"  {make_payload(debug='x' * 50_000)} ",
]
NON_JSON_LINES = [
    "",
    " \t",
    "\u00a0\u3000",
    "{'user_id': 'u'}",
    make_payload()[:30],
    make_payload() + " ok",
    make_payload() + make_payload(),
    "1, 2",
    "1]",
    "plain text",
    "007",
]
FILE_PATHS = [
    "raw_events/20250801/a.jsonl",
    "raw_events/20250802/a.jsonl",
    "raw_events/top.jsonl",
    "raw_events/20250802/with space+plus%20.jsonl",
    "raw_events/20250803/[b]{c,d}*.jsonl",
    "raw_events/day=3/é.jsonl",
    "raw_events/20250803/_underscore.jsonl",
    "raw_events/_late/.dot.jsonl",
    "raw_events/_late/in_hidden_folder.jsonl",
    "raw_events/20250804/a.JSONL",
    "raw_events/20250804/a.jsonl.tmp",
    "raw_events_old/a.jsonl",
    "replay/raw_events/a.jsonl",
    "_manifest.txt",
]
EXTRACT_DATES = [
    date(2025, *month_day) for month_day in [(6, 1), (6, 15), (7, 1), (7, 31), (8, 1)]
]

_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_USER_COLUMNS = dict.fromkeys(["user_id", "signup_date", "country"], _TEXT)
_EPISODE_COLUMNS = dict.fromkeys(
    ["episode_id", "podcast_id", "title", "release_date", "duration_seconds"], _TEXT
)
TABLE_SCHEMAS = {
    "raw_event_files": {
        "data": _TEXT,
        "source_file_loaded_at": _INSTANT,
        "source_file_name": _TEXT,
    },
    "landing_lines": {
        "file_path": _TEXT,
        "line_no": pa.int64(),
        "line": _TEXT,
        "arrived_at": _INSTANT,
    },
    "producer_records": {
        "record_id": pa.int64(),
        "received_at": _INSTANT,
        "payload": _TEXT,
    },
    "raw_users": _USER_COLUMNS,
    "raw_episodes": _EPISODE_COLUMNS,
    "user_extracts": {"extract_date": pa.date32(), **_USER_COLUMNS},
    "episode_extracts": {"extract_date": pa.date32(), **_EPISODE_COLUMNS},
}


def generate_payloads(seed: int = 0, visits: int = 120) -> list[str]:
    """Generate shuffled events with ties, boundary gaps, conflicting duplicates and all issue types."""
    rng = random.Random(seed)
    payloads = list(EDGE_CASE_PAYLOADS)
    for _ in range(visits):
        user_id = rng.choice(USERS)
        episode_id = rng.choice(EPISODES)
        event_time = rng.choice(START_TIMES)
        for _ in range(rng.randint(1, 14)):
            event_time += timedelta(seconds=rng.choice(TIME_GAPS_SECONDS))
            episode_id = rng.choice([episode_id, episode_id, rng.choice(EPISODES)])
            event_type = rng.choice(
                ["play"] * 3 + ["pause", "seek", "complete", "ad_impression"]
            )
            raw_timestamp = event_time.isoformat() + rng.choice(ZONE_OFFSETS)
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                extra_fields = {
                    "duration": rng.choice(DURATIONS),
                    "seek_to": rng.choice(
                        [0, 59, 60, "125", 4000, -1, 1.5, "end", None]
                    ),
                    "device": rng.choice(["phone", "Phone", "", None]),
                    "ad_id": rng.choice(["ad1", "ad2", None]),
                }
                payloads.append(
                    make_payload(
                        user_id, episode_id, raw_timestamp, event_type, **extra_fields
                    )
                )
    rng.shuffle(payloads)
    return payloads


def write(folder: Path, empty: bool = False, seed: int = 0) -> str:
    """Write all raw tables to a folder and return its path."""
    for name, rows in _generate_tables(seed).items():
        records = (
            []
            if empty
            else [dict(zip(TABLE_SCHEMAS[name], row, strict=True)) for row in rows]
        )
        table = pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp_near(*days: tuple[int, int]) -> datetime:
        jitter = timedelta(seconds=choice([0, -0.000001, 3600, -7200.5]))
        return datetime(2025, *choice(days), tzinfo=UTC) + jitter

    def make_user() -> tuple:
        return choice([*USERS[:-2], None]), choice(DATES[:3] + DATES), choice(COUNTRIES)

    def make_episode() -> tuple:
        return (
            choice([*EPISODES[:-1], None]),
            choice(SHOWS),
            choice(TITLES),
            choice(DATES),
            choice(LENGTHS),
        )

    users = [make_user() for _ in range(30)]
    episodes = [make_episode() for _ in range(22)]
    arrival_times = {
        path: random_timestamp_near((8, 2), (8, 8), (8, 14)) for path in FILE_PATHS
    }
    lines = generate_payloads(seed + 1, visits=60) + NON_JSON_LINES
    multiline_payloads = [
        payload.replace(", ", ",\r\n")
        for payload in generate_payloads(seed + 2, visits=3)
    ]
    records = [
        (record_id, random_timestamp_near((8, 15), (8, 16), (8, 24)), payload)
        for record_id, payload in enumerate([*lines, *multiline_payloads, " \n"])
    ]
    return {
        "raw_event_files": [
            (payload, loaded_at, choice(["", "B", "é", f"month-{loaded_at.month}"]))
            for payload in generate_payloads(seed)
            for loaded_at in [
                random_timestamp_near((5, 2), (6, 1), (6, 15), (7, 1), (7, 25), (8, 1))
            ]
        ],
        "landing_lines": [
            (path, line_no, line, arrival_times[path])
            for line_no, line in enumerate(lines, start=1)
            for path in [choice(FILE_PATHS)]
        ],
        "producer_records": records + rng.sample(records, len(records) // 3),
        "raw_users": [*users, users[0], (None, None, None), ("", "", "")],
        "raw_episodes": [*episodes, episodes[0], (None,) * 5],
        "user_extracts": [
            (extract_date, *row)
            for extract_date in EXTRACT_DATES
            for row in rng.choices(users, k=30)
        ],
        "episode_extracts": [
            (extract_date, *row)
            for extract_date in EXTRACT_DATES
            for row in rng.choices(episodes, k=20)
        ],
    }
