"""Test that as-of joins shuffle the unhashed event key instead of the hashed event ID."""

from listenlake.analytics import queries
from listenlake.models.marts import deduplicate_events, deduplicate_unhashed_events
from listenlake.models.staging import (
    parse_events,
    select_valid_events_with_raw_timestamp,
)
from tests.support import (
    assert_tables_equal,
    make_payload,
    make_raw_events,
    shuffled_columns,
)


def test_shuffles_exclude_event_ids(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffles = shuffled_columns(
        queries.events_with_dimensions_as_of(session, awkward_dir)
    )
    assert shuffles
    assert not any("event_id" in columns for columns in shuffles)


def test_deduplication_by_unhashed_key_matches_deduplication_by_id(spark):
    colliding_payloads = [
        make_payload("a-b", "c"),
        make_payload("a", "b-c"),
        make_payload(duration=1),
        make_payload(duration=2),
    ]
    raw_events = make_raw_events(
        spark, [*colliding_payloads, make_payload(time="2025-03-01T10:00:00.0Z")]
    )
    events = select_valid_events_with_raw_timestamp(parse_events(raw_events))
    assert_tables_equal(deduplicate_unhashed_events(events), deduplicate_events(events))
