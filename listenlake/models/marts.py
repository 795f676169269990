"""Mart layer: a star schema with business column names, plus episode and listener KPIs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, bool_or, col, concat_ws, count, count_if, desc

from listenlake.functions.common import rounded_rate
from listenlake.models.staging import pack_events, unpack_events
from listenlake.operators.ranking import first_per_key

# Maps staging column names to the star schema's business-facing names.
DISPLAY_NAMES = {
    "event_id": "Event ID",
    "event_ts": "Event Timestamp",
    "user_id": "User ID",
    "episode_id": "Episode ID",
    "event_type": "Event Type",
    "duration": "Duration",
    "signup_date": "Signup Date",
    "country": "Country",
    "podcast_id": "Podcast ID",
    "title": "Title",
    "release_date": "Release Date",
    "duration_seconds": "Duration (seconds)",
}
FACT_COLUMNS = (
    "event_id",
    "event_ts",
    "user_id",
    "episode_id",
    "event_type",
    "duration",
)

TOP_EPISODES_SCHEMA = "episode_id string, unique_plays bigint, unique_completions bigint, completion_rate double"
USER_SESSION_METRICS_SCHEMA = (
    "user_id string, avg_session_duration double, sessions bigint, first_session_date date, "
    "last_session_date date"
)


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename staging columns to their business names."""
    return df.withColumnsRenamed(DISPLAY_NAMES)


def with_staging_names(df: DataFrame) -> DataFrame:
    """Rename business columns back to their staging names."""
    return df.withColumnsRenamed(
        {display: name for name, display in DISPLAY_NAMES.items()}
    )


def dim_users(users: DataFrame) -> DataFrame:
    """Build the user dimension, keeping null and duplicate ids for data quality checks."""
    return with_display_names(users)


def dim_episodes(episodes: DataFrame) -> DataFrame:
    """Build the episode dimension, keeping null and duplicate ids for data quality checks."""
    return with_display_names(episodes)


def duration_desc_order() -> Column:
    """Return a sort key that ranks duplicate events by descending duration, nulls last."""
    return -col("duration").cast("bigint")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate by `event_id`, keeping the row with the longest duration."""
    return first_per_key(events, ["event_id"], [duration_desc_order()])


def deduplicate_unhashed_events(events: DataFrame) -> DataFrame:
    """Deduplicate by natural key, which compresses unlike its hash. Needs the raw `timestamp`."""
    packed = pack_events(events).withColumn(
        "pair", concat_ws("-", "user_id", "episode_id")
    )
    deduped = first_per_key(
        packed, ["pair", "timestamp", "event_type"], [duration_desc_order()]
    )
    return unpack_events(deduped).select(*events.columns)


def fact_user_events(events: DataFrame) -> DataFrame:
    """Build the fact table of deduplicated events with business column names."""
    return with_display_names(deduplicate_events(events.select(*FACT_COLUMNS)))


def listener_episode_pairs(events: DataFrame) -> DataFrame:
    """Aggregate play and complete events into flags per episode and listener."""
    event_type = col("event_type")
    return (
        events.filter(event_type.isin("play", "complete"))
        .groupBy("episode_id", "user_id")
        .agg(
            bool_or(event_type == "play").alias("played"),
            bool_or(event_type == "complete").alias("completed"),
        )
    )


def with_completion_rate(counts: DataFrame) -> DataFrame:
    """Add `completion_rate`: `unique_completions` / `unique_plays`, rounded to three decimals."""
    rate = rounded_rate(col("unique_completions"), col("unique_plays"))
    return counts.withColumn("completion_rate", rate)


def mart_top_episodes(events: DataFrame) -> DataFrame:
    """Compute unique plays, unique completions and completion rate per episode.

    A completion counts only if the same listener also played the episode, in either order.
    """
    return aggregate_episode_metrics(listener_episode_pairs(events))


def aggregate_episode_metrics(pairs: DataFrame) -> DataFrame:
    """Aggregate the output of `listener_episode_pairs` into the episode mart."""
    plays_by_episode = pairs.filter("played").groupBy("episode_id")
    return with_completion_rate(
        plays_by_episode.agg(
            count("*").alias("unique_plays"),
            count_if("completed").alias("unique_completions"),
        )
    )


def completion_rate_desc_order() -> list[Column]:
    """Return the episode mart's display order. The id tie-breaker spreads ties across tasks."""
    return [desc("completion_rate"), asc("episode_id")]


def mart_user_session_metrics(sessions: DataFrame) -> DataFrame:
    """Compute average session duration, session count and first and last date per listener."""
    return sessions.groupBy("user_id").agg(
        (F.sum("session_duration") / count("*")).alias("avg_session_duration"),
        count("*").alias("sessions"),
        F.min("session_start").cast("date").alias("first_session_date"),
        F.max("session_end").cast("date").alias("last_session_date"),
    )
