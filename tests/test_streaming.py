"""Streaming jobs that fail mid-batch recover to the same result as a single batch job."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from time import monotonic, sleep

import pytest

from listenlake.sources.event_files import RawEventTable
from listenlake.sources.inputs import (
    PRODUCER_RECORDS_SCHEMA,
    RAW_EVENTS_SCHEMA,
    create_dataframe,
)
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from listenlake.sources.tables import LogTable
from listenlake.streaming import feeds, figures
from listenlake.streaming.flow import RecordsToDashboard
from listenlake.streaming.ingest import FileIngestion, RecordLanding
from listenlake.streaming.job import read_table_stream
from tests.support import (
    LOADED_AT,
    data_files,
    make_payload,
    make_raw_events,
    sorted_rows,
    count_scanned_rows,
    stopped_at,
)

TEN, HALF_PAST, ELEVEN = (
    datetime(2025, 3, 1, *time) for time in [(10,), (10, 30), (11,)]
)
FAR_FUTURE = datetime(9999, 12, 31, 23)
FIRST_BATCH = [
    make_payload(time=ELEVEN.isoformat(), kind="complete", duration=1),
    make_payload(time=TEN.isoformat(), duration=2),
    make_payload(time=FAR_FUTURE.isoformat(), user="v", duration=4),
]
LATE_BATCH = [
    make_payload(time=HALF_PAST.isoformat(), duration=8),
    FIRST_BATCH[1],
    make_payload(time="yesterday"),
]


def hourly_activity(folder):
    users_df = create_dataframe(
        folder.spark, [("u", "DE")], "user_id string, country string"
    )
    return figures.HourlyCountryActivity(folder, users_df)


EXPECTED_RESULTS = {
    feeds.FactFeed: (["duration"], [(1,), (2,), (4,), (8,)]),
    feeds.SessionFeed: (
        ["*"],
        [("u", TEN, ELEVEN, 13, 4), ("v", FAR_FUTURE, FAR_FUTURE, 4, 1)],
    ),
    feeds.TopEpisodesFeed: (["*"], [("e", 2, 1, 0.5)]),
    figures.InvalidMonitor: (
        ["*"],
        [(LOADED_AT, 6, 1, 1 / 6, "malformed_timestamp", True)],
    ),
    figures.PlayMatches: (
        ["play_ts", "complete_ts"],
        [(TEN, ELEVEN), (HALF_PAST, ELEVEN), (FAR_FUTURE, None)],
    ),
    hourly_activity: (
        ["*"],
        [
            (TEN, "DE", 2, 2, 0, 1),
            (ELEVEN, "DE", 1, 0, 1, 1),
            (FAR_FUTURE, None, 1, 1, 0, 1),
        ],
    ),
}


def records(spark, *payloads: str, start: int = 0):
    received_at = datetime(2025, 3, 2, 0, 30, tzinfo=UTC)
    rows = [
        (record_id, received_at, payload)
        for record_id, payload in enumerate(payloads, start)
    ]
    return create_dataframe(spark, rows, PRODUCER_RECORDS_SCHEMA)


def wait_until(condition: Callable[[], bool], timeout_seconds: int = 120) -> None:
    deadline = monotonic() + timeout_seconds
    while not condition():
        assert monotonic() < deadline, "The stream did not get there in time"
        sleep(0.5)


@pytest.mark.parametrize("make_job", EXPECTED_RESULTS)
def test_replaying_late_event_batch_is_idempotent(spark, folder, make_job):
    raw_table = LogTable(folder / "raw", RAW_EVENTS_SCHEMA)
    job = make_job(folder / "job")
    stream = read_table_stream(raw_table.location, RAW_EVENTS_SCHEMA)
    raw_table.append(make_raw_events(spark, FIRST_BATCH), "first")
    job.catch_up(stream)
    raw_table.append(make_raw_events(spark, LATE_BATCH), "late")
    with stopped_at(job, "apply", after=True):
        job.catch_up(stream)

    restarted_job = make_job(folder / "job")
    restarted_job.catch_up(stream)
    columns, expected_rows = EXPECTED_RESULTS[make_job]
    assert sorted_rows(restarted_job.read().select(columns)) == expected_rows
    assert sorted_rows(restarted_job.quarantine.read().select("timestamp")) == [
        ("yesterday",)
    ]


@pytest.mark.parametrize("call, after", [(1, False), (2, False), (2, True)])
def test_dashboard_counts_each_listener_once_after_merge_failure(
    spark, folder, call, after
):
    job = figures.DailyDashboard(folder)
    first_batch_df = make_raw_events(
        spark, [make_payload(), make_payload(time="0001-01-01T00:00:00")]
    )
    with stopped_at(KeyedTable, "merge", after, call):
        job.apply(first_batch_df, "first")
    job.apply(first_batch_df, "first")
    later_payloads = [make_payload(user, time=ELEVEN.isoformat()) for user in "uv"]
    job.apply(make_raw_events(spark, later_payloads), "later")
    assert sorted_rows(job.read()) == [
        (date.min, "play", 1, 1),
        (TEN.date(), "play", 3, 2),
    ]


def test_dashboard_late_listener_lookup_avoids_full_day_scan(spark, folder):
    job = figures.DailyDashboard(folder, buckets=8)
    job.apply(
        make_raw_events(spark, [make_payload(f"u{n}") for n in range(400)]), "crowd"
    )
    job.apply(
        make_raw_events(spark, [make_payload(time="yesterday")]), "no-valid-event"
    )
    listener_key = ("u7", TEN.date(), "play")
    late_keys_df = create_dataframe(
        spark, [listener_key], "user_id string, event_date date, event_type string"
    )
    counted_df = job.counted_among(late_keys_df, [TEN.date()])
    assert 0 < count_scanned_rows(counted_df) < 100
    assert sorted_rows(counted_df) == [listener_key]


def test_landing_delivers_each_record_exactly_once(spark, folder):
    # The truncated JSON record is synthetic test data.
    source = LogTable(folder / "in", PRODUCER_RECORDS_SCHEMA)
    job = RecordLanding(folder, folder / "out")
    stream = read_table_stream(
        source.location, PRODUCER_RECORDS_SCHEMA, max_bytes=10**6
    )
    source.append(records(spark, "[1,\r\n2]", '{"cut', "7"), "first")
    with stopped_at(Location, "move_to", call=2):
        job.catch_up(stream)
    with stopped_at(job, "apply", after=True):
        job.catch_up(stream)
    source.append(records(spark, '{"cut', "7", "7", "\u3000", start=1), "again")
    job.catch_up(stream)
    assert sorted_rows(job.landed_lines()) == [
        ("raw_events/20250302", line) for line in ("7", "7", "[1,  2]")
    ]
    assert {file.suffix for file in data_files(folder / "out")} == {".jsonl"}
    dead_letters_df = job.dead_letters.read().select("record_id", "reason")
    assert sorted_rows(dead_letters_df) == [(1, "bad_json"), (4, "blank")]


def test_ingestion_shares_raw_table_with_batch_loads(spark, folder):
    raw_table = RawEventTable(folder / "raw")
    landing_dir = folder / "landing"
    raw_table.append(make_raw_events(spark, ["0"]), "earlier")
    job = FileIngestion(folder / "job", landing_dir, raw_table)
    (landing_dir / "raw_events/20250302/a.jsonl").write_text("1\nnot JSON\n")
    with stopped_at(job, "apply", after=True):
        job.catch_up(job.triggers())
    (landing_dir / "raw_events/20250301/a.jsonl").write_text("2\n")
    (landing_dir / "raw_events/20250301/a.jsonl.tmp").write_text("3\n")
    for _ in range(2):
        job.catch_up(job.triggers())
    assert sorted_rows(raw_table.read().select("data")) == [("0",), ("1",), ("2",)]
    assert raw_table.rejected.read().count() == 1


def test_running_ingestion_accepts_any_jsonl_filename_and_ignores_other_files(
    folder, tmp_path
):
    raw_table = RawEventTable(folder / "raw")
    day_dir = tmp_path / "landing/raw_events/20250301"
    day_dir.mkdir(parents=True)
    (day_dir / "note-10:00.txt").write_text("0\n")
    (day_dir / "a.jsonl").write_text("1\n")
    job = FileIngestion(folder / "job", folder / "landing", raw_table)
    query = job.start(job.triggers(), interval="200 milliseconds")
    try:
        wait_until(lambda: raw_table.read().count() == 1)
        (day_dir / "_late.jsonl").write_text("2\n")
        wait_until(lambda: raw_table.read().count() == 2)
    finally:
        query.stop()
    assert sorted_rows(raw_table.read().select("data")) == [("1",), ("2",)]


def test_flow_resumes_in_background_after_failure_before_dashboard_update(
    spark, folder
):
    source = LogTable(folder / "in", PRODUCER_RECORDS_SCHEMA)
    flow = RecordsToDashboard(folder / "lake")
    stream = read_table_stream(source.location, PRODUCER_RECORDS_SCHEMA)
    source.append(records(spark, *FIRST_BATCH), "first")
    with stopped_at(KeyedTable, "merge"):
        flow.catch_up(stream)
    source.append(records(spark, *FIRST_BATCH, *LATE_BATCH), "all")
    queries = flow.start(stream, interval="200 milliseconds")
    try:
        wait_until(lambda: flow.raw.read().count() == len(FIRST_BATCH + LATE_BATCH))
        queries[-1].processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sorted_rows(flow.read()) == [
        (TEN.date(), "complete", 1, 1),
        (TEN.date(), "play", 2, 1),
        (date.max, "play", 1, 1),
    ]
