"""Test that parsed events are stored losslessly, sorted by user and without redundant timestamps."""

from itertools import product

import pyarrow.parquet as pq

from listenlake.models import staging
from listenlake.plans.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    make_payload,
    make_raw_events,
    sorted_rows,
    make_staged_events,
)

CANONICAL_TIMESTAMPS = [
    "0001-01-01T00:00:00Z",
    "2025-03-09T02:30:00Z",
    "2025-03-01T10:00:00.25Z",
]
NON_CANONICAL_TIMESTAMPS = [
    "2025-03-01T10:00:00",
    "2025-03-01T10:00:00+02:00",
    "2025-03-01T10:00:00.250Z",
    "2025-03-01T10:00:00.1234567Z",
    # Synthetic case: an invalid calendar date.
    "2025-02-30T10:00:00Z",
]


def test_parsed_rows_are_sorted_by_user_and_store_only_non_canonical_timestamps(
    spark, folder, tmp_path
):
    timestamps = [*CANONICAL_TIMESTAMPS, *NON_CANONICAL_TIMESTAMPS, None]
    payloads = [make_payload(user, time=ts) for ts in timestamps for user in "ba"]
    warehouse = Warehouse(folder)
    warehouse.raw_events.append(make_raw_events(spark, payloads).coalesce(1), "load")
    warehouse.rebuild()
    (file,) = (tmp_path / "staging" / "parsed_events").rglob("*.parquet")
    stored = pq.ParquetFile(file).read(["user_id", "timestamp"]).to_pydict()
    assert stored["user_id"] == sorted("ab" * len(timestamps))
    assert set(stored["timestamp"]) == {*NON_CANONICAL_TIMESTAMPS, None}
    restored = (
        warehouse.events.parsed_events().filter("user_id = 'a'").select("timestamp")
    )
    assert sorted_rows(restored) == [
        (ts,) for ts in [None, *sorted(CANONICAL_TIMESTAMPS + NON_CANONICAL_TIMESTAMPS)]
    ]
    assert_tables_equal(
        warehouse.models()["stg_user_events"], make_staged_events(spark, payloads)
    )


def test_event_encoding_round_trips(spark):
    timestamps = [
        *CANONICAL_TIMESTAMPS,
        *NON_CANONICAL_TIMESTAMPS,
        "1969-12-31T23:59:59.5Z",
        "9999-12-31T23:59:59Z",
    ]
    event_types = [*staging.EVENT_TYPES, "share"]
    durations = [None, 0, -1, 2**31 - 1, -(2**31)]
    payloads = [
        make_payload(time=t, kind=k, duration=d)
        for t, k, d in product(timestamps, event_types, durations)
    ]
    events = staging.select_valid_events_with_raw_timestamp(
        staging.parse_events(make_raw_events(spark, payloads), event_types)
    )
    encoded = staging.encode_events(events)
    assert (
        encoded.filter("timestamp IS NULL AND event_type IS NULL").count() == 3 * 4 * 5
    )
    assert_tables_equal(staging.decode_events(encoded).select(*events.columns), events)
