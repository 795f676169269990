"""Intermediate layer: sessionization of each listener's events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, isnull, lag

from listenlake.functions.common import surrogate_key
from listenlake.operators.joins import lookup
from listenlake.operators.sessionize import (
    activity_spans,
    merge_spans,
    assign_session_numbers,
    aggregate_slot_spans,
    with_slot,
)

# Inactivity timeout. Only a gap strictly longer than this starts a new session.
SESSION_GAP = timedelta(minutes=30)

SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_start",
    "session_end",
    "session_duration",
)


def with_session_id(df: DataFrame) -> DataFrame:
    """Add `session_id`, a surrogate key hashed from `user_id` and `session_number`."""
    return df.withColumn("session_id", surrogate_key("user_id", "session_number"))


def int_user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Aggregate events into one row per session, across all episodes and event types.

    `session_duration` is the listening time reported by the events, not end minus start. Duplicate
    events are each counted; deduplicate the input to count them once.
    """
    return with_session_id(merge_spans(activity_spans(events, gap), gap)).select(
        *SESSION_COLUMNS
    )


def session_events(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Tag every event with its session, for in-session behaviour analysis.

    `previous_ts` is the listener's latest timestamp strictly before the event, so events with the
    same listener and timestamp get the same session columns. `events` is read three times.
    """
    slotted = with_slot(events.select("user_id", "event_ts"), gap)
    spans = assign_session_numbers(aggregate_slot_spans(slotted), gap)
    previous_ts_in_slot = lag("event_ts").over(
        Window.partitionBy("user_id", "slot").orderBy("event_ts")
    )
    session_lookup = (
        slotted.distinct()
        .withColumn("before_in_slot", previous_ts_in_slot)
        .join(spans, ["user_id", "slot"])
        .select(
            "user_id",
            "event_ts",
            "session_number",
            coalesce("before_in_slot", "previous_end").alias("previous_ts"),
            (col("opens_session") & isnull("before_in_slot")).alias("at_session_start"),
        )
    )
    return with_session_id(
        lookup(events, session_lookup, ["user_id", "event_ts"])
    ).select(
        "event_id",
        "user_id",
        "event_ts",
        "session_number",
        "session_id",
        "previous_ts",
        "at_session_start",
    )
