"""Test the models on a small dataset against hand-computed results."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from listenlake.models import marts, staging
from listenlake.models.catalog import define_models
from listenlake.models.sessions import int_user_sessions
from listenlake.quality.suite import ChecksFailedError, run_checks
from listenlake.sources.inputs import (
    RAW_EPISODES_SCHEMA,
    RAW_USERS_SCHEMA,
    create_dataframe,
)
from tests.support import make_payload, make_raw_events, sorted_rows, make_staged_events

VALID_PAYLOADS = [
    make_payload("user_1", "ep_1", "2025-03-01T10:00:00Z", duration=100),
    make_payload("user_1", "ep_1", "2025-03-01T10:00:00Z", duration=100),
    make_payload("user_1", "ep_1", "2025-03-01T10:30:00Z", "pause"),
    make_payload("user_1", "ep_1", "2025-03-01T11:00:01Z", "complete", duration=900),
    make_payload("user_2", "ep_1", "2025-03-01T23:50:00Z", duration=60),
    make_payload("user_2", "ep_2", "2025-03-02T00:10:00Z", "seek", seek_to=300),
    make_payload("user_2", "ep_2", "2025-03-02T00:20:00Z", "complete", duration=500),
    make_payload("user_3", "ep_1", "2025-03-02T08:00:00+02:00", duration="45"),
    make_payload("user_3", "ep_3", "2025-03-03T08:00:00Z", "complete", duration=30),
    make_payload("user_3", "ep_3", "2025-03-03T09:00:00Z"),
    make_payload("user_999", "ep_999", "2023-12-31T23:59:59Z", duration=10),
]
# Synthetic payloads for each validation rule. If a row fails two, the first sets its issue type.
INVALID_PAYLOADS = {
    "[1,2]": "missing_event_type",
    make_payload(user=None, kind="PLAY"): "invalid_event_type",
    make_payload(time=""): "missing_timestamp",
    make_payload(time="2025-03-01 10:00:00"): "malformed_timestamp",
    make_payload(user=None, time="2025-13-01T10:00:00"): "missing_user_id",
    make_payload(episode=None): "missing_episode_id",
    make_payload(time="2025-13-01T10:00:00"): "other_issue",
    make_payload(duration=120.0): "other_issue",
}


@pytest.fixture(scope="module")
def models(spark):
    users = [(f"user_{n}", "2023-01-01", "DE") for n in (1, 2, 3)]
    episodes = [(f"ep_{n}", "show", "Title", "2023-01-01", "900") for n in (1, 2, 3)]
    return define_models(
        staging.parse_events(
            make_raw_events(spark, [*VALID_PAYLOADS, *INVALID_PAYLOADS])
        ),
        create_dataframe(spark, users, RAW_USERS_SCHEMA),
        create_dataframe(spark, episodes, RAW_EPISODES_SCHEMA),
    )


def test_every_raw_row_is_staged_or_quarantined(models):
    assert models["stg_user_events"].count() == len(VALID_PAYLOADS)
    assert (
        dict(
            sorted_rows(models["stg_user_events_invalid"].select("data", "issue_type"))
        )
        == INVALID_PAYLOADS
    )


def test_quarantine_preserves_raw_values(spark):
    payload = (
        '{"user_id":[1, 2],"timestamp":1e9,"event_type":{"a": 1},"duration":12.50}'
    )
    assert sorted_rows(
        staging.stg_user_events_invalid(make_raw_events(spark, [payload]))
    ) == [(payload, "[1, 2]", None, "1e9", '{"a": 1}', "12.50", "invalid_event_type")]


def test_strict_staging_raises_only_on_cast_failures(spark):
    tolerated_payloads = [
        payload for payload, issue in INVALID_PAYLOADS.items() if issue != "other_issue"
    ]
    assert (
        staging.stg_user_events(
            make_raw_events(spark, VALID_PAYLOADS + tolerated_payloads), strict=True
        ).count()
        == 11
    )
    with pytest.raises(PySparkException, match="120.0"):
        staging.stg_user_events(
            make_raw_events(spark, [make_payload(duration=120.0)]), strict=True
        ).count()


def test_surrogate_keys_hash_raw_values(models):
    event_id = md5(b"user_1-ep_1-2025-03-01T10:00:00Z-play").hexdigest()
    fact_row = (event_id, datetime(2025, 3, 1, 10), "user_1", "ep_1", "play", 100)
    assert sorted_rows(models["fact_user_events"]).count(fact_row) == 1
    assert (md5(b"user_3-3").hexdigest(),) in sorted_rows(
        models["int_user_sessions"].select("session_id")
    )


def test_session_boundaries_and_durations(models):
    def march_ts(day, *time):
        return datetime(2025, 3, day, *time)

    new_years_eve = datetime(2023, 12, 31, 23, 59, 59)
    assert sorted_rows(models["int_user_sessions"].drop("session_id")) == [
        ("user_1", march_ts(1, 10), march_ts(1, 10, 30), 200),
        ("user_1", march_ts(1, 11, 0, 1), march_ts(1, 11, 0, 1), 900),
        ("user_2", march_ts(1, 23, 50), march_ts(2, 0, 20), 560),
        ("user_3", march_ts(2, 8), march_ts(2, 8), 45),
        ("user_3", march_ts(3, 8), march_ts(3, 8), 30),
        ("user_3", march_ts(3, 9), march_ts(3, 9), 0),
        ("user_999", new_years_eve, new_years_eve, 10),
    ]


def test_session_gap_is_configurable(models):
    assert int_user_sessions(models["stg_user_events"], timedelta(days=1)).count() == 4
    with pytest.raises(ValueError, match="positive"):
        int_user_sessions(models["stg_user_events"], timedelta(0))


def test_user_session_metrics_mart(models):
    assert sorted_rows(models["mart_user_session_metrics"]) == [
        ("user_1", 550.0, 2, date(2025, 3, 1), date(2025, 3, 1)),
        ("user_2", 560.0, 1, date(2025, 3, 1), date(2025, 3, 2)),
        ("user_3", 25.0, 3, date(2025, 3, 2), date(2025, 3, 3)),
        ("user_999", 10.0, 1, date(2023, 12, 31), date(2023, 12, 31)),
    ]


def test_episode_mart_ignores_completions_without_a_play(models):
    assert sorted_rows(models["mart_top_episodes"]) == [
        ("ep_1", 3, 1, 0.333),
        ("ep_3", 1, 1, 1.0),
        ("ep_999", 1, 0, 0.0),
    ]


def test_out_of_range_orphan_event_fails_three_checks(models):
    outcome = run_checks(models)
    assert outcome.report.count() == 24
    assert [
        (row.column_name, row.check_name, row.failures) for row in outcome.failed
    ] == [
        ("Episode ID", "relationships", 1),
        ("Event Timestamp", "accepted_range", 1),
        ("User ID", "relationships", 1),
    ]
    with pytest.raises(ChecksFailedError, match="3 checks failed"):
        outcome.raise_if_failed()


def test_deduplication_keeps_longest_duration_per_raw_timestamp(spark):
    duplicates = [
        make_payload(duration=duration) for duration in (10, None, 20, -(2**31))
    ]
    non_canonical = [
        make_payload(time="2025-03-01T10:00:00", duration=duration)
        for duration in (None, -1)
    ]
    fact = marts.deduplicate_events(
        make_staged_events(spark, duplicates + non_canonical)
    )
    assert sorted_rows(fact.select("duration")) == [(-1,), (20,)]


def test_extra_fields_and_event_types_are_configurable(spark):
    raw = make_raw_events(
        spark, [make_payload(kind="share", **{"app.build": "12", "until": "soon"})]
    )
    events = staging.extend_events(
        raw, {"app.build": "int", "until": "date"}, ["share"]
    )
    assert [row[-4:] for row in sorted_rows(events)] == [("share", None, 12, None)]
    with pytest.raises(ValueError, match="binary"):
        staging.extend_events(raw, {"until": "binary"})
