"""Queries that replay incremental updates over a folder of raw tables.

Each query builds a model as of a past cutoff, updates it with the later rows and returns the
stored result. This shows what an update changes and that it matches a full rebuild. Tables are
written to `out`, or to a scratch folder by default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, when, zeroifnull

from listenlake.functions.common import total
from listenlake.functions.times import date_literal
from listenlake.incremental import history
from listenlake.incremental.episodes import EpisodeMart
from listenlake.incremental.fact import (
    LISTENER_BUCKETS,
    DailyFact,
    ListenerFact,
    stored_events,
)
from listenlake.incremental.progress import LoadWatermark
from listenlake.incremental.sessions import NumberedSessions
from listenlake.models.dataset import Dataset
from listenlake.models.sessions import SESSION_COLUMNS
from listenlake.models.staging import (
    filter_by_value_prefix,
    parse_events,
    select_valid_events_with_raw_timestamp,
    stg_user_events,
)
from listenlake.sources.inputs import filter_by_load_time, read_input
from listenlake.sources.scratch import materialize, materialized, resolve_output_folder

FIRST_MERGE_DATE = date(2025, 7, 31)


def write_clustered_fact(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return the fact table, partitioned by day and clustered by event type."""
    return _write_fact(Dataset(spark, data_dir).raw_events, out).read()


def count_events_for_day(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 7, 1),
    event_type: str = "complete",
    out: str | None = None,
) -> DataFrame:
    """Write the daily fact table and count one day's events, reading only that partition."""
    return _write_fact(Dataset(spark, data_dir).raw_events, out).count_day(
        day, event_type
    )


def events_for_user(
    spark: SparkSession,
    data_dir: str,
    user_id: str = "user_1000043",
    buckets: int = LISTENER_BUCKETS,
    out: str | None = None,
) -> DataFrame:
    """Write the fact table bucketed by listener and look up one listener's events."""
    fact = ListenerFact(resolve_output_folder(spark, out) / "fact_by_listener")
    fact.rebuild(Dataset(spark, data_dir).events, buckets)
    return fact.events_of(user_id)


def incremental_fact_append(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2025, 6, 1), date(2025, 7, 1)),
    out: str | None = None,
) -> DataFrame:
    """Append to the fact table in one run per cutoff, plus a final run for the remaining rows.

    Among duplicates, the earliest loaded row is kept.
    """
    folder = resolve_output_folder(spark, out)
    raw = read_input(spark, data_dir, "raw_event_files")
    fact = DailyFact(folder / "appended_fact", ["loaded_at timestamp"])
    watermark = LoadWatermark(folder / "appended_fact_progress")
    for cutoff in (*cutoffs, None):
        watermark.advance(
            raw, lambda events, _: fact.append_new(events, ["loaded_at"]), cutoff
        )
    return fact.read()


def refresh_changed_days(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 25),
    out: str | None = None,
) -> DataFrame:
    """Upsert the rows loaded since `cutoff` into the fact table and flag the refreshed days."""
    raw = read_input(spark, data_dir, "raw_event_files")
    fact = _write_fact(filter_by_load_time(raw, before=cutoff), out)
    with stored_events(
        select_valid_events_with_raw_timestamp(
            parse_events(filter_by_load_time(raw, since=cutoff))
        )
    ) as events:
        days = fact.upsert(events)
    is_refreshed = col("event_date").isin([date_literal(day) for day in days])
    return fact.read().withColumn("day_refreshed", is_refreshed)


def backfill_fact_days(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 1),
    last: date = date(2025, 6, 30),
    cutoff: date = date(2025, 6, 15),
    out: str | None = None,
) -> DataFrame:
    """Backfill a date range in a fact table loaded up to `cutoff` and compare daily row counts."""
    raw = read_input(spark, data_dir, "raw_event_files")
    fact = _write_fact(filter_by_load_time(raw, before=cutoff), out)
    before = materialize(
        fact.read().groupBy("event_date").agg(count("*").alias("events_before"))
    )
    fact.backfill(raw, first, last)
    by_day = fact.read().groupBy("event_date")
    after = by_day.agg(
        count("*").alias("events_after"), total("duration").alias("duration_after")
    )
    compared = before.join(after, "event_date", "full").fillna(0)
    return compared.withColumn("rebuilt", col("event_date").between(first, last))


def incremental_sessions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 25),
    out: str | None = None,
) -> DataFrame:
    """Merge the rows loaded since `cutoff` into the sessions and label each one's change type."""
    folder = resolve_output_folder(spark, out)
    raw = read_input(spark, data_dir, "raw_event_files")
    sessions = NumberedSessions(folder / "sessions")
    watermark = LoadWatermark(folder / "sessions_progress")
    values = struct("session_start", "session_end", "session_duration")
    watermark.advance(raw, sessions.add_events, cutoff)
    before = sessions.read().select("session_id", values.alias("before"))
    watermark.advance(raw, sessions.add_events)
    change_type = when(isnull("before"), "insert").when(col("before") == values, "same")
    compared = sessions.read().join(before, "session_id", "left")
    return compared.select(
        *SESSION_COLUMNS, change_type.otherwise("update").alias("change_type")
    )


def incremental_top_episodes(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 7, 25),
    out: str | None = None,
) -> DataFrame:
    """Update the episode mart with the rows loaded since `cutoff` and report per-episode deltas."""
    folder = resolve_output_folder(spark, out)
    raw = filter_by_value_prefix(
        read_input(spark, data_dir, "raw_event_files"), "play", "complete"
    )
    mart = EpisodeMart(folder / "top_episodes")
    watermark = LoadWatermark(folder / "top_episodes_progress")
    watermark.advance(raw, mart.add_events, cutoff)
    before = (
        mart.read().drop("completion_rate").toDF("episode_id", "plays", "completions")
    )
    watermark.advance(raw, mart.add_events)
    after = mart.read()
    return after.join(before, "episode_id", "left").select(
        *after.columns,
        (col("unique_plays") - zeroifnull("plays")).alias("plays_added"),
        (col("unique_completions") - zeroifnull("completions")).alias(
            "completions_added"
        ),
    )


def users_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FIRST_MERGE_DATE,
    out: str | None = None,
) -> DataFrame:
    """Build the SCD type 2 user history and register current rows as view `current_users`."""
    table = history.DimensionHistory(
        resolve_output_folder(spark, out) / "users_history", history.USERS
    )
    _merge_daily_extracts(table, read_input(spark, data_dir, "user_extracts"), cutoff)
    table.current().createOrReplaceTempView("current_users")
    return table.read()


def episodes_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FIRST_MERGE_DATE,
    out: str | None = None,
) -> DataFrame:
    """Build the SCD type 2 episode history and register current rows as view `current_episodes`."""
    location = resolve_output_folder(spark, out) / "episodes_history"
    table = history.DimensionHistory(location, history.EPISODES)
    _merge_daily_extracts(
        table, read_input(spark, data_dir, "episode_extracts"), cutoff
    )
    table.current().createOrReplaceTempView("current_episodes")
    return table.read()


def dim_users_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FIRST_MERGE_DATE,
    out: str | None = None,
) -> DataFrame:
    """Return every user ever extracted, with latest attributes and first and last seen dates."""
    table = history.LatestDimension(
        resolve_output_folder(spark, out) / "latest_users", history.USERS
    )
    _merge_daily_extracts(table, read_input(spark, data_dir, "user_extracts"), cutoff)
    return table.with_presence()


def dim_episodes_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = FIRST_MERGE_DATE,
    out: str | None = None,
) -> DataFrame:
    """Return every episode ever extracted, with latest attributes and first and last seen dates."""
    table = history.LatestDimension(
        resolve_output_folder(spark, out) / "latest_episodes", history.EPISODES
    )
    _merge_daily_extracts(
        table, read_input(spark, data_dir, "episode_extracts"), cutoff
    )
    return table.with_presence()


def user_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between successive extracts of the users file."""
    return history.change_feed(
        read_input(spark, data_dir, "user_extracts"), history.USERS
    )


def episode_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between successive extracts of the episodes file."""
    return history.change_feed(
        read_input(spark, data_dir, "episode_extracts"), history.EPISODES
    )


def _write_fact(raw: DataFrame, out: str | None) -> DailyFact:
    fact = DailyFact(resolve_output_folder(raw.sparkSession, out) / "fact_by_day")
    with stored_events(
        select_valid_events_with_raw_timestamp(parse_events(raw))
    ) as events:
        fact.rebuild(events)
    return fact


def _merge_daily_extracts(
    table: history.DimensionHistory | history.LatestDimension,
    extracts: DataFrame,
    cutoff: date,
) -> None:
    """Load the extracts before `cutoff` in one batch, then merge the rest one date at a time.

    A table from an earlier run resumes from its latest extract date.
    """
    extract_date = col("extract_date")
    extracts = extracts.filter(
        extract_date >= date_literal(history.get_latest_extract_date(table))
    )
    table.apply(extracts.filter(extract_date < cutoff))
    for day in history.get_extract_dates(extracts.filter(extract_date >= cutoff)):
        table.apply(extracts.filter(extract_date == day))
