"""Listener metrics over time: listening time, retention, churn, activity and activation.

All window functions run on rows pre-aggregated by day or time slot, so window partition size is
bounded by the date range rather than by event volume.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from listenlake.functions.times import timestamp_ntz_literal, seconds_between
from listenlake.operators.joins import union_by_name
from listenlake.operators.sessionize import activity_spans


def listening_time(sessions: DataFrame) -> DataFrame:
    """Aggregate session count and listening seconds per listener and session start date."""
    return sessions.groupBy("user_id", _session_start_date().alias("session_date")).agg(
        count("*").alias("sessions"),
        F.sum("session_duration").alias("listening_seconds"),
    )


def retention_curve(sessions: DataFrame) -> DataFrame:
    """Compute day-N retention from session starts, with cohorts defined by first session date."""
    active_days = sessions.select(
        "user_id", _session_start_date().alias("day")
    ).distinct()
    cohorts = (
        active_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("days_later"))
        .agg(count("*").alias("active_users"))
    )
    # The whole cohort is active on day 0, so the maximum active count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohorts.select(
        "cohort_date",
        "days_later",
        cohort_size.alias("cohort_size"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )


def churn(sessions: DataFrame, as_of: date, threshold_days: int = 30) -> DataFrame:
    """Flag listeners whose last session ended more than `threshold_days` days before `as_of`.

    Only sessions that started before `as_of` are considered.
    """
    days_inactive = greatest(datediff(lit(as_of), "last_session_date"), lit(0))
    return (
        sessions.filter(col("session_start") < timestamp_ntz_literal(as_of))
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.max("session_end").cast("date").alias("last_session_date"),
        )
        .withColumns(
            {"days_inactive": days_inactive, "churned": days_inactive > threshold_days}
        )
    )


def active_listeners(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU, new listeners and stickiness for each date with activity.

    On any date, only a listener's latest active day is counted, so the rolling metrics are plain
    sums and need no distinct count. Counts are pre-aggregated before exploding to later dates.
    """
    active_days = events.select(
        "user_id", col("event_ts").cast("date").alias("day")
    ).distinct()
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = least(datediff(lead("day").over(user_window), "day"), lit(30))
    exploded_intervals = (
        active_days.withColumns(
            {"length": interval_days, "first": lag("day").over(user_window).isNull()}
        )
        .groupBy("day", "length", "first")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("length") - 1)))
    )

    def count_listeners(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    days_inactive = col("age")
    return (
        exploded_intervals.groupBy(
            date_add("day", days_inactive).alias("activity_date")
        )
        .agg(
            *(
                count_listeners(days_inactive < period).alias(f"active_{period}d")
                for period in (1, 7, 30)
            ),
            count_listeners((days_inactive == 0) & col("first")).alias("new_listeners"),
        )
        .filter(col("active_1d") > 0)
        .withColumn("stickiness", col("active_1d") / col("active_30d"))
    )


def signup_activation_funnel(
    events: DataFrame, users: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count users reaching each funnel step within `window_days` days of signup.

    The steps are play, then complete, then play on a later day. Returns one row per signup month
    and country in the deduplicated `users`.
    """
    is_play = col("event_type") == "play"
    event_ts = col("event_ts")
    daily_activity = (
        events.filter(col("event_type").isin("play", "complete"))
        .groupBy(col("user_id").alias("listener"), event_ts.cast("date").alias("day"))
        .agg(
            F.min(when(is_play, event_ts)).alias("first_play"),
            F.max(when(~is_play, event_ts)).alias("last_complete"),
        )
    )
    in_activation_window = datediff("day", "signup_date").between(0, window_days - 1)
    first_play_ts = F.min("first_play").over(Window.partitionBy("user_id"))
    user_funnel = (
        users.filter(col("signup_date").isNotNull())
        .join(
            daily_activity,
            (col("user_id") == col("listener")) & in_activation_window,
            "left",
        )
        .withColumn("completes", col("last_complete") >= first_play_ts)
        .groupBy("user_id", "signup_date", "country")
        .agg(
            F.min(when(col("completes"), col("day"))).alias("completed_on"),
            F.max("first_play").cast("date").alias("last_played_on"),
        )
    )
    return user_funnel.groupBy(
        trunc("signup_date", "month").alias("signup_month"), "country"
    ).agg(
        count("*").alias("signups"),
        count("last_played_on").alias("played"),
        count("completed_on").alias("completed"),
        count_if(col("last_played_on") > col("completed_on")).alias("returned"),
    )


def session_gap_sensitivity(
    sources: Mapping[str, DataFrame], gap_minutes: Sequence[int] = (5, 15, 30, 60)
) -> DataFrame:
    """Compute session KPIs for each named event source and inactivity gap.

    Sessions are never built. Activity spans are computed once with the smallest gap; for every gap,
    the idle time before and after a span determines whether it starts, ends or continues a session.
    """
    tagged_events = union_by_name(
        events.withColumn("source", lit(name)) for name, events in sources.items()
    )
    partition_keys = ["source", "user_id"]
    user_window = Window.partitionBy(*partition_keys).orderBy("session_start")
    start = col("session_start")
    end = col("session_end")
    spans = activity_spans(
        tagged_events, timedelta(minutes=min(gap_minutes)), partition_keys
    ).withColumns(
        {
            "seconds": seconds_between(start, end),
            "pause_before": seconds_between(lag(end).over(user_window), start),
            "pause_after": seconds_between(end, lead(start).over(user_window)),
        }
    )
    starts_session, ends_session = (
        isnull(pause_col) | (col(pause_col) > col("gap_minutes") * 60)
        for pause_col in ("pause_before", "pause_after")
    )
    session_count = count_if(starts_session)
    total_seconds = F.sum(
        col("seconds") + when(starts_session, 0).otherwise(col("pause_before"))
    )
    return (
        spans.withColumn("gap_minutes", explode(lit(sorted(set(gap_minutes)))))
        .groupBy("source", "gap_minutes")
        .agg(
            session_count.alias("sessions"),
            count_if(starts_session & ends_session & (col("events") == 1)).alias(
                "single_event_sessions"
            ),
            (F.sum("session_duration") / session_count).alias("avg_session_duration"),
            (total_seconds.cast("double") / session_count).alias("avg_span_seconds"),
        )
    )


def _session_start_date() -> Column:
    return col("session_start").cast("date")
