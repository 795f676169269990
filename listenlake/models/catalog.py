"""Catalog of the ten warehouse models: their layers, upstream dependencies and definitions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from listenlake.models import marts, staging
from listenlake.models.sessions import int_user_sessions


@dataclass(frozen=True)
class Model:
    name: str
    layer: str
    reads: str

    @property
    def materialized(self) -> str:
        """The materialization type: tables for marts, for fast reads; views for upstream layers."""
        return "table" if self.layer == "marts" else "view"


MODELS = (
    Model("stg_user_events", "staging", reads="raw_event_files"),
    Model("stg_user_events_invalid", "staging", reads="raw_event_files"),
    Model("stg_users", "staging", reads="raw_users"),
    Model("stg_episodes", "staging", reads="raw_episodes"),
    Model("int_user_sessions", "intermediate", reads="stg_user_events"),
    Model("dim_users", "marts", reads="stg_users"),
    Model("dim_episodes", "marts", reads="stg_episodes"),
    Model("fact_user_events", "marts", reads="stg_user_events"),
    Model("mart_top_episodes", "marts", reads="stg_user_events"),
    Model("mart_user_session_metrics", "marts", reads="int_user_sessions"),
)
MART_NAMES = tuple(model.name for model in MODELS if model.materialized == "table")


def define_models(
    parsed_events: DataFrame, raw_users: DataFrame, raw_episodes: DataFrame
) -> dict[str, DataFrame]:
    """Return all ten models as lazy DataFrames, keyed by name."""
    events = staging.select_valid_events(parsed_events)
    users = staging.stg_users(raw_users)
    episodes = staging.stg_episodes(raw_episodes)
    sessions = int_user_sessions(events)
    return {
        "stg_user_events": events,
        "stg_user_events_invalid": staging.select_invalid_events(parsed_events),
        "stg_users": users,
        "stg_episodes": episodes,
        "int_user_sessions": sessions,
        "dim_users": marts.dim_users(users),
        "dim_episodes": marts.dim_episodes(episodes),
        "fact_user_events": marts.fact_user_events(events),
        "mart_top_episodes": marts.mart_top_episodes(events),
        "mart_user_session_metrics": marts.mart_user_session_metrics(sessions),
    }
