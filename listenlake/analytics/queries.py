"""Query entry points that run the analytics reports on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics import audiences, engagement, flows, listeners, point_in_time
from listenlake.incremental.history import EPISODES, USERS, build_scd2_history
from listenlake.models.dataset import Dataset
from listenlake.models.dimensions import star_join
from listenlake.models.marts import deduplicate_events, deduplicate_unhashed_events
from listenlake.models.staging import (
    filter_by_value_prefix,
    select_valid_events_with_raw_timestamp,
)
from listenlake.sources.scratch import materialize, resolve_output_folder
from listenlake.sources.tables import publish


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's event counts by day and event type, with daily totals."""
    return engagement.daily_event_counts(Dataset(spark, data_dir).fact)


def episode_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play count and completion status for each listener and played episode."""
    return engagement.episode_engagement(
        Dataset(spark, data_dir).events_of("play", "complete")
    )


def top_episodes_by_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` episodes by completion rate."""
    return engagement.top_episodes_by_rate(Dataset(spark, data_dir).top_episodes, k)


def top_completed_episodes(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top `k` episodes by unique completions."""
    dataset = Dataset(spark, data_dir)
    return engagement.top_completed_episodes(dataset.top_episodes, dataset.episodes, k)


def podcast_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listener, returning listener and completion metrics per podcast."""
    episodes = Dataset(spark, data_dir).episodes
    return engagement.podcast_engagement(episode_engagement(spark, data_dir), episodes)


def country_weekly_charts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` episodes per country and week."""
    dataset = Dataset(spark, data_dir)
    return engagement.country_weekly_charts(dataset.fact_of("play"), dataset.users, k)


def listen_through_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average listen-through rate of completions, cubed by country and podcast."""
    dataset = Dataset(spark, data_dir)
    completions = star_join(
        dataset.fact_of("complete"), dataset.users, dataset.episodes
    )
    return engagement.listen_through_cube(completions)


def episode_release_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and cumulative listeners per episode by days since release."""
    episodes = Dataset(spark, data_dir).episodes
    return engagement.episode_release_curve(
        episode_engagement(spark, data_dir), episodes
    )


def listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listening time per listener and day."""
    return listeners.listening_time(Dataset(spark, data_dir).sessions)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-N retention for each cohort."""
    return listeners.retention_curve(Dataset(spark, data_dir).sessions)


def churn(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 8, 1), days: int = 30
) -> DataFrame:
    """Return each listener's days of inactivity and churn flag as of the given date."""
    return listeners.churn(Dataset(spark, data_dir).sessions, as_of, days)


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily, weekly and monthly active listener counts."""
    return listeners.active_listeners(Dataset(spark, data_dir).events)


def signup_activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day activation funnel for each signup cohort."""
    dataset = Dataset(spark, data_dir)
    return listeners.signup_activation_funnel(
        dataset.events_of("play", "complete"), dataset.users
    )


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session KPIs for four inactivity gaps, before and after event deduplication."""
    events = materialize(
        Dataset(spark, data_dir).events.drop("episode_id", "event_type")
    )
    sources = {"staged": events, "deduplicated": deduplicate_events(events)}
    return listeners.session_gap_sensitivity(sources)


def episode_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episode-to-episode transitions within sessions."""
    return flows.episode_transitions(
        flows.play_timeline(Dataset(spark, data_dir).events)
    )


def episode_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's PageRank in the transition graph."""
    return flows.episode_flow_rank(episode_transitions(spark, data_dir))


def episode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of episodes that listeners play consecutively."""
    return flows.episode_clusters(flows.play_timeline(Dataset(spark, data_dir).events))


def approx_podcast_reach(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per podcast and day, then estimate reach from the sketches."""
    daily_sketches = audiences.daily_reach_sketches(
        _get_podcast_plays(Dataset(spark, data_dir))
    )
    return audiences.podcast_reach(
        publish(daily_sketches, resolve_output_folder(spark, out), "daily_reach")
    )


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate session duration percentiles per month and country."""
    dataset = Dataset(spark, data_dir)
    return audiences.session_percentiles(dataset.sessions, dataset.users)


def podcast_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return podcast pairs with high audience overlap."""
    return audiences.podcast_audience_overlap(
        _get_podcast_plays(Dataset(spark, data_dir))
    )


def events_with_dimensions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the user and episode attributes valid at event time."""
    dataset = Dataset(spark, data_dir)
    user_history = build_scd2_history(
        USERS.reduce(dataset.table("user_extracts")), USERS
    )
    episode_history = build_scd2_history(
        EPISODES.reduce(dataset.table("episode_extracts")), EPISODES
    )
    fact = deduplicate_unhashed_events(
        select_valid_events_with_raw_timestamp(dataset.parsed_events)
    )
    return point_in_time.events_with_dimensions(fact, user_history, episode_history)


def country_listening_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly listening metrics by the listener's country at event time."""
    dataset = Dataset(spark, data_dir)
    user_history = build_scd2_history(
        USERS.reduce(dataset.table("user_extracts")), USERS
    )
    return point_in_time.country_listening(dataset.fact_of("play"), user_history)


def _get_podcast_plays(data: Dataset) -> DataFrame:
    return audiences.get_podcast_plays(data.events_of("play"), data.episodes)
