"""Access to the models built from a directory of raw tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from listenlake.models import staging
from listenlake.models.dimensions import deduplicate_dimension
from listenlake.models.marts import deduplicate_events, mart_top_episodes
from listenlake.models.sessions import int_user_sessions
from listenlake.sources.inputs import read_input


@dataclass(frozen=True)
class Dataset:
    """Lazy DataFrames for the raw tables in `data_dir` and for the models most jobs start from."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    @property
    def raw_events(self) -> DataFrame:
        return self.table("raw_event_files")

    @property
    def parsed_events(self) -> DataFrame:
        return staging.parse_events(self.raw_events)

    @property
    def events(self) -> DataFrame:
        """Valid events, including duplicates."""
        return staging.stg_user_events(self.raw_events)

    @property
    def fact(self) -> DataFrame:
        """Deduplicated events, with staging column names."""
        return deduplicate_events(self.events)

    def events_of(self, *event_types: str) -> DataFrame:
        """Return valid events of the given types. A prefilter skips parsing most other payloads."""
        candidates = staging.stg_user_events(
            staging.filter_by_value_prefix(self.raw_events, *event_types)
        )
        return candidates.filter(col("event_type").isin(*event_types))

    def fact_of(self, *event_types: str) -> DataFrame:
        """Return deduplicated events of the given types."""
        return deduplicate_events(self.events_of(*event_types))

    @property
    def sessions(self) -> DataFrame:
        return int_user_sessions(self.events)

    @property
    def top_episodes(self) -> DataFrame:
        return mart_top_episodes(self.events_of("play", "complete"))

    @property
    def staged_users(self) -> DataFrame:
        return staging.stg_users(self.table("raw_users"))

    @property
    def staged_episodes(self) -> DataFrame:
        return staging.stg_episodes(self.table("raw_episodes"))

    @property
    def users(self) -> DataFrame:
        """Users deduplicated by `user_id`."""
        return deduplicate_dimension(self.staged_users, "user_id")

    @property
    def episodes(self) -> DataFrame:
        """Episodes deduplicated by `episode_id`."""
        return deduplicate_dimension(self.staged_episodes, "episode_id")
