"""Test each report on a few synthetic events against hand-computed results."""

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from listenlake.analytics import engagement, flows, listeners, point_in_time
from listenlake.incremental.history import (
    EPISODES,
    USERS,
    change_feed,
    build_scd2_history,
)
from listenlake.models import dimensions
from listenlake.models.marts import TOP_EPISODES_SCHEMA
from listenlake.models.sessions import int_user_sessions, session_events
from listenlake.models.staging import parse_events, stg_user_events
from listenlake.quality import audits, monitoring
from listenlake.sources.inputs import RAW_EVENTS_SCHEMA, SCHEMAS, create_dataframe
from tests.support import (
    LOADED_AT,
    make_payload,
    make_raw_events,
    sorted_rows,
    make_staged_events,
)

MONDAY = date(2025, 3, 3)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def payload_on_day(
    offset: int, user="a", episode="e1", kind="play", at="10:00:00", **extra_fields
) -> str:
    return make_payload(user, episode, f"{day(offset)}T{at}", kind, **extra_fields)


@pytest.fixture
def users(spark):
    return create_dataframe(
        spark,
        [("a", MONDAY, "DE"), ("b", MONDAY, "DE"), ("c", None, None)],
        USERS.schema,
    )


@pytest.fixture
def episodes(spark):
    rows = [
        ("e1", "p", "One", day(0), 100),
        ("e2", "p", "Two", day(7), 0),
        ("e3", None, "", None, 5),
    ]
    return create_dataframe(spark, rows, EPISODES.schema)


@pytest.fixture
def user_extracts(spark):
    snapshots = {0: {"a": "DE", "b": "US"}, 1: {"a": "FR"}, 5: {"a": "FR", "b": "US"}}
    rows = [
        (day(n), user, None, country)
        for n, snapshot in snapshots.items()
        for user, country in snapshot.items()
    ]
    return create_dataframe(spark, rows, SCHEMAS["user_extracts"])


@pytest.fixture
def episode_extracts(spark):
    rows = [
        (day(offset), "e1", podcast_id, "One", None, "9")
        for offset, podcast_id in enumerate("ppq")
    ]
    return create_dataframe(spark, rows, SCHEMAS["episode_extracts"])


def test_star_join_and_derived_dimensions(spark, users, episodes):
    fact = make_staged_events(
        spark, [payload_on_day(-1, "a", "lost"), payload_on_day(1, "ghost", "e1")]
    )
    joined = dimensions.star_join(fact, users, episodes)
    assert sorted_rows(
        joined.select("user_id", "country", "title", "user_known", "episode_known")
    ) == [
        ("a", "DE", None, True, False),
        ("ghost", None, "One", False, True),
    ]
    assert sorted_rows(dimensions.dim_country(users)) == [(None, 1), ("DE", 2)]
    assert sorted_rows(dimensions.dim_podcast(episodes)) == [
        ("p", 2, 100, day(0), day(7))
    ]
    assert sorted_rows(dimensions.dim_date(fact)) == [
        (day(-1), 2025, 1, 3, 2, 9, 7, True),
        (day(0), 2025, 1, 3, 3, 10, 1, False),
        (day(1), 2025, 1, 3, 4, 10, 2, False),
    ]


def test_events_with_equal_timestamps_share_session_attributes(spark):
    events = make_staged_events(
        spark,
        [
            payload_on_day(0),
            payload_on_day(0, kind="seek"),
            payload_on_day(0, at="10:30:00"),
            payload_on_day(0, at="11:00:01"),
        ],
    )
    session_attributes = session_events(events).selectExpr(
        "session_number", "minute(previous_ts)", "at_session_start"
    )
    assert sorted_rows(session_attributes) == [
        (1, None, True),
        (1, None, True),
        (1, 0, False),
        (2, 30, True),
    ]


def test_engagement_by_day_listener_podcast_and_release(spark, episodes):
    events = make_staged_events(
        spark,
        [
            payload_on_day(0, kind="complete"),
            payload_on_day(1),
            payload_on_day(1, "a", "e2"),
            payload_on_day(2),
            payload_on_day(2, "b"),
        ],
    )
    assert sorted_rows(
        engagement.daily_event_counts(events).filter("event_type != 'play'")
    ) == [
        (day(0), "all", 1, 1, 1),
        (day(0), "complete", 1, 1, 1),
        (day(1), "all", 2, 1, 2),
        (day(2), "all", 2, 2, 1),
    ]
    user_episodes = engagement.episode_engagement(events.union(events))
    assert sorted_rows(
        user_episodes.select("episode_id", "user_id", "plays", "completed")
    ) == [
        ("e1", "a", 2, 1),
        ("e1", "b", 1, 0),
        ("e2", "a", 1, 0),
    ]
    assert sorted_rows(engagement.podcast_engagement(user_episodes, episodes)) == [
        ("p", 2, 2, 1, 3, 1, 0.333)
    ]
    assert sorted_rows(engagement.episode_release_curve(user_episodes, episodes)) == [
        ("e1", 1, 1, 1, 0.5),
        ("e1", 2, 1, 2, 1.0),
        ("e2", -6, 1, 1, 1.0),
    ]


def test_event_id_collision_does_not_drop_user_episode_pairs(spark):
    user_episodes = engagement.episode_engagement(
        make_staged_events(
            spark, [payload_on_day(0, "a-b", "c"), payload_on_day(0, "a", "b-c")]
        )
    )
    assert sorted_rows(user_episodes.select("user_id", "plays")) == [
        ("a", 1),
        ("a-b", 1),
    ]


def test_top_episode_rankings_break_ties_by_id(spark, episodes):
    rows = [("lost", 10, 5, 0.5), ("e2", 1, 1, 1.0), ("e1", 10, 5, 0.5)]
    mart = create_dataframe(spark, rows, TOP_EPISODES_SCHEMA)
    assert sorted_rows(engagement.top_episodes_by_rate(mart, 2)) == [
        (1, *rows[1]),
        (2, *rows[2]),
    ]
    completed = engagement.top_completed_episodes(mart, episodes, 2)
    assert sorted_rows(completed.select("rank", "episode_id", "title")) == [
        (1, "e1", "One"),
        (2, "lost", None),
    ]


def test_previous_rank_is_null_after_skipped_chart_week(spark, users):
    plays = [
        payload_on_day(0),
        payload_on_day(0, "a", "e2"),
        payload_on_day(6, "b", "e2"),
        payload_on_day(7),
        payload_on_day(8),
        payload_on_day(21),
        payload_on_day(21, "c"),
    ]
    assert sorted_rows(
        engagement.country_weekly_charts(make_staged_events(spark, plays), users)
    ) == [
        (day(0), "DE", 1, "e2", 2, None),
        (day(0), "DE", 2, "e1", 1, None),
        (day(7), "DE", 1, "e1", 1, 2),
        (day(21), "DE", 1, "e1", 1, None),
    ]


def test_listen_through_rate_is_capped_at_one(spark, users, episodes):
    completions = [("a", "e1", 50), ("c", "e1", 300), ("b", "e1", -1), ("b", "e2", 10)]
    fact = make_staged_events(
        spark,
        [
            payload_on_day(0, *ids, "complete", duration=seconds)
            for *ids, seconds in completions
        ],
    )
    assert sorted_rows(
        engagement.listen_through_cube(dimensions.star_join(fact, users, episodes))
    ) == [
        ("country", None, None, 1, 1, 1.0),
        ("country", "DE", None, 1, 1, 0.5),
        ("country_podcast", None, "p", 1, 1, 1.0),
        ("country_podcast", "DE", "p", 1, 1, 0.5),
        ("podcast", None, "p", 2, 2, 0.75),
        ("total", None, None, 2, 2, 0.75),
    ]


def test_overnight_session_counts_on_start_date_but_delays_churn(spark):
    overnight = [
        payload_on_day(0, at="23:50:00", duration=5),
        payload_on_day(1, at="00:10:00", duration=7),
    ]
    sessions = int_user_sessions(
        make_staged_events(
            spark, [*overnight, payload_on_day(0, "b"), payload_on_day(31, "b")]
        )
    )
    assert sorted_rows(listeners.listening_time(sessions)) == [
        ("a", day(0), 1, 12),
        ("b", day(0), 1, 0),
        ("b", day(31), 1, 0),
    ]
    assert sorted_rows(listeners.retention_curve(sessions)) == [
        (day(0), 0, 2, 2, 1.0),
        (day(0), 31, 2, 1, 0.5),
    ]
    assert sorted_rows(listeners.churn(sessions, day(31))) == [
        ("a", 1, day(1), 30, False),
        ("b", 1, day(0), 31, True),
    ]


def test_monthly_active_window_includes_day_29_but_not_day_30(spark):
    events = make_staged_events(
        spark,
        [
            payload_on_day(0),
            *(payload_on_day(offset, "b") for offset in (6, 7, 29, 30)),
        ],
    )
    assert sorted_rows(listeners.active_listeners(events)) == [
        (day(0), 1, 1, 1, 1, 1.0),
        (day(6), 1, 2, 2, 1, 0.5),
        (day(7), 1, 1, 2, 0, 0.5),
        (day(29), 1, 1, 2, 0, 0.5),
        (day(30), 1, 1, 1, 0, 1.0),
    ]


def test_funnel_counts_return_on_day_29_but_not_day_30(spark, users):
    first_day = [
        payload_on_day(0, user, kind=kind)
        for user in "ab"
        for kind in ("play", "complete")
    ]
    events = make_staged_events(
        spark,
        [
            *first_day,
            payload_on_day(29, "a"),
            payload_on_day(30, "b"),
            payload_on_day(0, "c"),
        ],
    )
    assert sorted_rows(listeners.signup_activation_funnel(events, users)) == [
        (day(-2), "DE", 2, 2, 2, 1)
    ]


def test_inactivity_equal_to_gap_continues_session(spark):
    events = make_staged_events(
        spark,
        [
            payload_on_day(0, at=at, duration=2)
            for at in ("10:00:00", "10:05:00", "10:20:00")
        ],
    )
    assert sorted_rows(listeners.session_gap_sensitivity({"all": events}, [5, 15])) == [
        ("all", 5, 2, 1, 3.0, 150.0),
        ("all", 15, 1, 0, 6.0, 1200.0),
    ]


def test_episode_transitions_are_counted_only_within_sessions(spark):
    plays = [
        ("a", "e1", "10:00"),
        ("a", "e2", "10:30"),
        ("a", "e3", "11:01"),
        ("c", "e1", "10:00"),
    ]
    plays += [
        ("b", "e1", "10:00"),
        ("b", "e1", "10:01"),
        ("b", "e2", "10:02"),
        ("c", "e3", "10:00"),
    ]
    timeline = flows.play_timeline(
        make_staged_events(
            spark, [payload_on_day(0, *ids, at=f"{at}:00") for *ids, at in plays]
        )
    )
    assert sorted_rows(flows.episode_transitions(timeline)) == [
        ("e1", "e2", 2, 2, 2 / 3),
        ("e1", "e3", 1, 1, 1 / 3),
    ]
    assert sorted_rows(flows.episode_clusters(timeline, 2)) == [
        ("e1", "e1", 2),
        ("e2", "e1", 2),
        ("e3", "e3", 1),
    ]


def test_event_at_scd2_boundary_joins_new_version(
    spark, user_extracts, episode_extracts
):
    event_times = [
        (-1, "12:00:00"),
        (0, "23:59:59.999999"),
        (1, "00:00:00"),
        (2, "00:00:00"),
    ]
    fact = make_staged_events(
        spark,
        [payload_on_day(offset, at=at, duration=10) for offset, at in event_times],
    )
    users = build_scd2_history(USERS.reduce(user_extracts), USERS)
    episodes = build_scd2_history(EPISODES.reduce(episode_extracts), EPISODES)
    enriched = point_in_time.events_with_dimensions(fact, users, episodes)
    assert sorted_rows(enriched.select(F.day("event_ts"), "country", "podcast_id")) == [
        (2, None, None),
        (3, "DE", "p"),
        (4, "FR", "p"),
        (5, "FR", "q"),
    ]
    assert sorted_rows(point_in_time.country_listening(fact, users).drop("month")) == [
        (None, 1, 1, 10, 0),
        ("DE", 1, 1, 10, 1),
        ("FR", 2, 1, 20, 0),
    ]
    user_episodes = engagement.episode_engagement(fact.filter("day(event_ts) >= 4"))
    assert sorted_rows(
        point_in_time.show_country_engagement(user_episodes, users, episodes)
    ) == [("p", "FR", 1, 1, 0, 0.0)]


def test_change_feeds_and_truncated_extract_detection(user_extracts, episode_extracts):
    assert sorted_rows(
        change_feed(user_extracts, USERS).drop("old_signup_date", "new_signup_date")
    ) == [
        (day(0), "a", "insert", None, "DE"),
        (day(0), "b", "insert", None, "US"),
        (day(1), "a", "update", "DE", "FR"),
        (day(1), "b", "delete", "US", None),
        (day(5), "b", "insert", None, "US"),
    ]
    changes = change_feed(episode_extracts, EPISODES)
    assert sorted_rows(
        changes.select("extract_date", "old_podcast_id", "new_podcast_id")
    ) == [
        (day(0), None, "p"),
        (day(2), "p", "q"),
    ]
    ids = {"users": user_extracts.select("extract_date", "user_id")}
    for max_loss, expected in ((0.49, [(day(1), 1, 2)]), (0.5, [])):
        truncated = monitoring.extract_completeness(ids, max_loss).filter("cut_short")
        assert (
            sorted_rows(truncated.select("extract_date", "ids", "previous_ids"))
            == expected
        )


def test_outage_is_flagged_as_anomaly_and_freshness_uses_latest_load(spark):
    load_times = [
        LOADED_AT + timedelta(days=n)
        for n, row_count in enumerate([9, 10, 11, 0, 1])
        for _ in range(row_count)
    ]
    raw = create_dataframe(
        spark, [("{}", loaded_at, "f") for loaded_at in load_times], RAW_EVENTS_SCHEMA
    )
    volumes = sorted_rows(monitoring.daily_volume_anomalies(raw, baseline_days=3))
    assert volumes[3] == (date(2025, 3, 13), 0, 10.0, 1.0, True)
    assert [row[-1] for row in volumes] == [False, False, False, True, False]
    freshness = monitoring.source_freshness(
        {"raw": raw.select("source_file_loaded_at")}, date(2025, 3, 15)
    )
    assert sorted_rows(freshness) == [
        ("raw", datetime(2025, 3, 14, tzinfo=UTC), 86_400.0)
    ]


def test_event_is_late_only_when_delay_exceeds_one_day(spark):
    raw = make_raw_events(
        spark,
        [
            payload_on_day(5, at="23:59:59"),
            payload_on_day(6, at="00:00:00"),
            payload_on_day(7, at="00:00:01"),
        ],
    )
    profile = monitoring.late_arrival_profile(stg_user_events(raw, audits.PROVENANCE))
    assert sorted_rows(profile) == [(day(7), 3, 1, 1, 3, 86_400, 86_401, 86_401)]


def test_field_drift_uses_type_of_last_value_per_top_level_key(spark):
    nested_payload = f'{{"deep":{"[" * 1_500}{"]" * 1_500}}}'
    raw = make_raw_events(
        spark,
        [
            '{"id":1,"id":"x","box":{"inner":1}}',
            '{"id":""}',
            '{"id":null}',
            "[]",
            "{}",
            nested_payload,
        ],
    )
    drift = monitoring.payload_field_drift(raw, ("id",)).drop(
        "first_load_date", "last_load_date"
    )
    assert sorted_rows(drift) == [
        ("box", "object", 1, False),
        ("deep", "array", 1, False),
        ("id", "null", 1, True),
        ("id", "string", 2, True),
    ]


def test_event_type_duration_and_duplicate_audits(spark, episodes):
    first_load = [
        payload_on_day(0, duration=100),
        payload_on_day(1, duration=101),
        payload_on_day(2, kind="skip"),
        payload_on_day(-428, duration=-1),
    ]
    second_load = [
        payload_on_day(0, duration=40),
        payload_on_day(3),
        payload_on_day(-427, at="00:00:00", kind="seek", duration=1),
    ]
    raw = make_raw_events(spark, first_load, file="z").union(
        make_raw_events(spark, second_load, LOADED_AT + timedelta(1), "a")
    )
    parsed = parse_events(raw)
    events = stg_user_events(raw, audits.PROVENANCE)
    assert sorted_rows(audits.unaccepted_event_types(parsed)) == [
        ("skip", 1, LOADED_AT, LOADED_AT)
    ]
    assert sorted_rows(audits.events_before_range(events).select("event_ts")) == [
        (datetime(2023, 12, 31, 10),)
    ]
    assert sorted_rows(
        audits.duration_violations(events, episodes).select("duration", "violation")
    ) == [
        (None, "missing_duration"),
        (-1, "negative_duration"),
        (1, "unexpected_duration"),
        (101, "longer_than_episode"),
    ]
    assert sorted_rows(audits.duplicate_events(events).drop("event_id")) == [
        (2, 2, True, 40)
    ]
    assert [row[:5] for row in sorted_rows(audits.load_reconciliation(parsed))] == [
        ("a", 3, 0, 1, 2),
        ("z", 4, 1, 0, 3),
    ]
