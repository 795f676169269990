"""Query entry points that build each model from a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from listenlake.models import dimensions, marts, sessions, staging
from listenlake.models.dataset import Dataset
from listenlake.sources.scratch import materialize, resolve_output_folder
from listenlake.sources.tables import publish


def stg_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed events with a surrogate key. Duplicates are kept."""
    return Dataset(spark, data_dir).events


def stg_user_events_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail validation, each with its fields and one failure reason."""
    return staging.stg_user_events_invalid(Dataset(spark, data_dir).raw_events)


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw user records with typed columns."""
    return Dataset(spark, data_dir).staged_users


def stg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw episode records with typed columns."""
    return Dataset(spark, data_dir).staged_episodes


def int_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's sessions, split on more than 30 minutes of inactivity."""
    return Dataset(spark, data_dir).sessions


def session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid event, tagged with its session."""
    events = Dataset(spark, data_dir).events.select("event_id", "user_id", "event_ts")
    return sessions.session_events(materialize(events))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension with business column names."""
    return marts.dim_users(Dataset(spark, data_dir).staged_users)


def dim_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episode dimension with business column names."""
    return marts.dim_episodes(Dataset(spark, data_dir).staged_episodes)


def fact_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events with business column names."""
    return marts.fact_user_events(Dataset(spark, data_dir).events)


def mart_top_episodes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and return each episode's unique plays, unique completions and completion rate."""
    mart = Dataset(spark, data_dir).top_episodes
    return publish(mart, resolve_output_folder(spark, out), "mart_top_episodes")


def mart_user_session_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish and return each listener's session KPIs."""
    mart = marts.mart_user_session_metrics(Dataset(spark, data_dir).sessions)
    return publish(mart, resolve_output_folder(spark, out), "mart_user_session_metrics")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the user and episode dimensions, returning one row per event."""
    dataset = Dataset(spark, data_dir)
    return dimensions.star_join(dataset.fact, dataset.users, dataset.episodes)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension with user counts."""
    return dimensions.dim_country(Dataset(spark, data_dir).users)


def dim_podcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the podcast dimension, derived from the episode catalogue."""
    return dimensions.dim_podcast(Dataset(spark, data_dir).episodes)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a date dimension spanning all events."""
    return dimensions.dim_date(Dataset(spark, data_dir).events)
