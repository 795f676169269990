"""Incremental updates touch only affected data, recover from interruptions and match a full rebuild."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from listenlake.incremental import history, queries
from listenlake.incremental.episodes import EpisodeMart
from listenlake.incremental.fact import DailyFact, ListenerFact
from listenlake.incremental.periods import HourlyEventRanges
from listenlake.incremental.progress import LoadWatermark
from listenlake.incremental.sessions import NumberedSessions, TimeKeyedSessions
from listenlake.models.sessions import SESSION_COLUMNS, int_user_sessions
from listenlake.sources.inputs import (
    RAW_EVENTS_SCHEMA,
    SCHEMAS,
    create_dataframe,
    read_input,
)
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from tests.support import (
    assert_tables_equal,
    data_files,
    run_reference_sql,
    make_payload,
    make_raw_events,
    sorted_rows,
    count_scanned_rows,
    make_staged_events,
    stopped_at,
)


def payload_on_day(day: int, time: str = "10:00", **fields) -> str:
    return make_payload(time=f"2025-03-{day:02d}T{time}:00Z", **fields)


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    fact = DailyFact(folder / "fact")
    fact.rebuild(
        make_staged_events(
            spark,
            [
                payload_on_day(1, duration=1),
                payload_on_day(2, duration=2),
                payload_on_day(3, duration=30),
            ],
        )
    )
    first_day_files = data_files(fact.location / "event_date=2025-03-01")
    min_date_payload = make_payload(time="0001-01-01T00:00:00", duration=4)
    for _ in range(2):
        affected_dates = fact.upsert(
            make_staged_events(
                spark,
                [
                    payload_on_day(2, duration=20),
                    payload_on_day(3, duration=3),
                    min_date_payload,
                ],
            )
        )
        assert affected_dates == [date.min, date(2025, 3, 2), date(2025, 3, 3)]
        assert sorted_rows(fact.read().select("duration")) == [(1,), (4,), (20,), (30,)]
    assert data_files(fact.location / "event_date=2025-03-01") == first_day_files


def test_appends_preserve_existing_files_and_can_be_compacted(spark, folder):
    fact = DailyFact(folder / "fact")
    fact.append_new(make_staged_events(spark, [payload_on_day(1, duration=1)]))
    files_before = data_files(fact.location)
    fact.append_new(
        make_staged_events(
            spark,
            [payload_on_day(1, duration=9), payload_on_day(1, "11:00", duration=2)],
        )
    )
    assert files_before.items() < data_files(fact.location).items()
    assert [fact.compact(), fact.compact()] == [[date(2025, 3, 1)], []]
    assert len(data_files(fact.location)) == 1
    assert sorted_rows(fact.read().select("duration")) == [(1,), (2,)]


def make_single_day_events(spark, event_count: int):
    since_midnight = f"make_dt_interval(0, 0, int(id * 1440 / {event_count}))"
    return spark.range(event_count).selectExpr(
        *(
            "md5(string(id)) AS event_id",
            "string(id % 1000) AS user_id",
            "'e' AS episode_id",
        ),
        f"timestamp_ntz '2025-03-01' + {since_midnight} AS event_ts",
        *("'play' AS event_type", "1 AS duration"),
    )


def test_late_event_scan_is_pruned_and_compaction_splits_large_files(spark, folder):
    fact = DailyFact(folder / "fact")
    fact.rebuild(make_single_day_events(spark, 200_000))
    assert (
        count_scanned_rows(
            fact.during(
                HourlyEventRanges.of(make_staged_events(spark, [payload_on_day(1)]))
            )
        )
        <= 200_000 / 8
    )
    fact.compact(target_bytes=1_000_000)
    ((_, file_count, total_bytes, max_file_bytes),) = sorted_rows(fact.file_sizes())
    assert 250_000 <= total_bytes / file_count <= max_file_bytes <= 2_000_000
    assert fact.read().count() == 200_000


def test_lookup_skips_nonmatching_files_in_bucket(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    fact = ListenerFact(Location(session, str(tmp_path)))
    fact.rebuild(make_single_day_events(session, 8_000), buckets=1)
    user_events_df = fact.events_of("500")
    assert (user_events_df.count(), len(user_events_df.inputFiles())) == (8, 8)
    assert count_scanned_rows(user_events_df) < 8_000 / 3


def test_backfill_overwrites_date_range_including_empty_days(spark, folder):
    fact = DailyFact(folder / "fact")
    fact.rebuild(
        make_staged_events(
            spark, [payload_on_day(day, duration=day) for day in (1, 2, 3)]
        )
    )
    corrected_df = make_raw_events(
        spark,
        [
            payload_on_day(1, duration=10),
            payload_on_day(2, duration=0),
            payload_on_day(5, duration=50),
        ],
    )
    fact.backfill(corrected_df, date(2025, 3, 2), date(2025, 3, 4))
    assert sorted_rows(fact.read().select(F.day("event_date"), "duration")) == [
        (1, 1),
        (2, 0),
    ]
    with pytest.raises(ValueError, match="before it starts"):
        fact.backfill(corrected_df, date(2025, 3, 4), date(2025, 3, 2))


def test_lookups_read_single_partition(spark, folder):
    events_df = make_staged_events(
        spark,
        [payload_on_day(1 + n % 3, user=str(n)) for n in range(40)]
        + [payload_on_day(1, user="")],
    )
    daily_fact = DailyFact(folder / "days")
    listener_fact = ListenerFact(folder / "listeners")
    daily_fact.rebuild(events_df)
    listener_fact.rebuild(events_df, buckets=5)
    counts_df = daily_fact.count_day(date(2025, 3, 2), "seek")
    user_events_df = ListenerFact(folder / "listeners").events_of("")
    assert sorted_rows(counts_df) == [(date(2025, 3, 2), 13, 0)]
    assert sorted_rows(user_events_df.select("user_id")) == [("",)]
    assert len(counts_df.inputFiles()) == len(user_events_df.inputFiles()) == 1


def test_interrupted_batch_is_replayed_before_next_batch(spark, folder):
    raw_rows = [
        (payload_on_day(1, duration=day), datetime(2025, 4, day, tzinfo=UTC), "f")
        for day in (1, 2, 4)
    ]
    raw_df = create_dataframe(spark, raw_rows, RAW_EVENTS_SCHEMA)
    sessions = NumberedSessions(folder / "sessions")
    watermark = LoadWatermark(folder / "progress")
    with stopped_at(sessions, "add_events", after=True):
        watermark.advance(raw_df, sessions.add_events, date(2025, 4, 2))
    assert sorted_rows(sessions.read().select("session_duration")) == [(1,)]
    for cutoff in (None, None, date(2025, 4, 3)):
        watermark.advance(raw_df, sessions.add_events, cutoff)
    assert sorted_rows(sessions.read().select("session_duration")) == [(7,)]


def test_future_cutoff_does_not_skip_later_rows(spark, folder):
    raw_rows = [
        (payload_on_day(hour), datetime(2025, 4, 1, hour, tzinfo=UTC), "f")
        for hour in (8, 20)
    ]
    fact = DailyFact(folder / "fact")
    watermark = LoadWatermark(folder / "progress")
    for loaded_rows in (raw_rows[:1], raw_rows):
        raw_df = create_dataframe(spark, loaded_rows, RAW_EVENTS_SCHEMA)
        watermark.advance(
            raw_df, lambda events_df, _: fact.append_new(events_df), date(2025, 4, 2)
        )
    assert fact.read().count() == 2


@pytest.mark.parametrize("table", [NumberedSessions, TimeKeyedSessions])
def test_late_events_merge_and_prepend_sessions_for_affected_listener_only(
    spark, folder, table
):
    early_events = [
        payload_on_day(1, "23:40"),
        payload_on_day(2, "00:40"),
        payload_on_day(2, "01:40"),
        payload_on_day(9),
        payload_on_day(1, user="bystander"),
    ]
    late_events = [
        payload_on_day(2, "00:10", duration=5),
        payload_on_day(2, "01:10"),
        make_payload(time="0001-01-01T00:00:00"),
    ]
    sessions = table(folder)
    sessions.add_events(make_staged_events(spark, early_events), "early")
    for _ in range(2):
        sessions.add_events(make_staged_events(spark, late_events), "late")
    columns = [name for name in SESSION_COLUMNS if name in sessions.columns]
    expected_df = int_user_sessions(
        make_staged_events(spark, early_events + late_events)
    )
    assert_tables_equal(sessions.read().select(columns), expected_df.select(columns))
    updated_df = spark.read.parquet(folder.path).filter("_version > 1")
    assert sorted_rows(updated_df.select("user_id").distinct()) == [("u",)]


def test_episode_mart_recovers_from_interruption_between_merges(spark, folder):
    mart = EpisodeMart(folder)
    mart.add_events(
        make_staged_events(
            spark,
            [payload_on_day(1, user="a"), payload_on_day(1, user="b", kind="complete")],
        ),
        "first",
    )
    second_batch_df = make_staged_events(
        spark,
        [
            payload_on_day(2, user="a"),
            payload_on_day(2, user="b"),
            payload_on_day(2, user="c", kind="complete"),
        ],
    )
    with stopped_at(KeyedTable, "merge", call=2):
        mart.add_events(second_batch_df, "second")
    for _ in range(2):
        mart.add_events(second_batch_df, "second")
    assert sorted_rows(mart.read()) == [("e", 2, 1, 0.5)]


def test_history_ignores_identical_extract_and_rejects_older_extracts(
    spark, awkward_dir, folder
):
    queries.users_history_snapshot(spark, awkward_dir, out=folder.path)
    table = history.DimensionHistory(folder / "users_history", history.USERS)
    files_before = data_files(table.location)
    extracts_df = read_input(spark, awkward_dir, "user_extracts")
    table.apply(extracts_df.filter("extract_date = '2025-08-01'"))
    with pytest.raises(history.OutdatedExtractError, match="2025-06-01"):
        table.apply(extracts_df)
    assert data_files(table.location) == files_before
    assert_tables_equal(
        spark.table("current_users"), table.read().filter("valid_to IS NULL")
    )


def test_corrected_extract_supersedes_latest_extract(spark, folder):
    def make_extract(day: int, **countries: str):
        rows = [
            (date(2025, 3, day), user, None, country)
            for user, country in countries.items()
        ]
        return create_dataframe(spark, rows, SCHEMAS["user_extracts"])

    history_table = history.DimensionHistory(folder / "versions", history.USERS)
    latest_table = history.LatestDimension(folder / "latest", history.USERS)
    for table in (history_table, latest_table):
        table.apply(
            make_extract(1, a="DE", b="DE").union(make_extract(2, a="ZZ", stray="ZZ"))
        )
        table.apply(make_extract(2, a="DE", b="FR", c="US"))
    assert sorted_rows(
        history_table.read().selectExpr(
            "user_id", "country", "day(valid_from)", "day(valid_to)"
        )
    ) == [
        ("a", "DE", 1, None),
        ("b", "DE", 1, 2),
        ("b", "FR", 2, None),
        ("c", "US", 2, None),
    ]
    countries = dict(sorted_rows(latest_table.read().select("user_id", "country")))
    assert countries == {"a": "DE", "b": "FR", "c": "US", "stray": "ZZ"}


def test_latest_dimension_is_independent_of_extract_order(spark, awkward_dir, folder):
    extracts_df = read_input(spark, awkward_dir, "episode_extracts")
    table = history.LatestDimension(folder, history.EPISODES)
    for month in (8, 6, 7, 6):
        table.apply(extracts_df.filter(F.month("extract_date") == month))
    assert_tables_equal(
        table.with_presence(), run_reference_sql("dim_episodes_upsert", awkward_dir)
    )
