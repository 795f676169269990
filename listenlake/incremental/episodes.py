"""Incremental episode mart that maintains exact counts without rescanning earlier events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from listenlake.models.marts import (
    TOP_EPISODES_SCHEMA,
    aggregate_episode_metrics,
    listener_episode_pairs,
    with_completion_rate,
)
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialized


class EpisodeMart:
    """The materialized `mart_top_episodes` table.

    Distinct counts are not additive, so a state table tracks played and completed flags per user
    and episode. An update increments the mart's counts only when one of those flags becomes true.
    """

    def __init__(self, location: Location):
        self._mart = KeyedTable(location / "mart", TOP_EPISODES_SCHEMA, ["episode_id"])
        self._pairs = KeyedTable(
            location / "listeners",
            "user_id string, episode_id string, played boolean, completed boolean",
            ["user_id", "episode_id"],
        )

    def read(self) -> DataFrame:
        return self._mart.read()

    def rebuild(self, events_df: DataFrame) -> None:
        """Rebuild the mart from the given staged events."""
        self._pairs.replace(listener_episode_pairs(events_df))
        self._mart.replace(aggregate_episode_metrics(self._pairs.read()))

    def erase(self, user_ids_df: DataFrame) -> None:
        """Delete the given users and recompute the mart from the remaining ones."""
        self._pairs.remove(user_ids_df)
        self._mart.replace(aggregate_episode_metrics(self._pairs.read()))

    def add_events(self, events_df: DataFrame, token: str) -> None:
        """Apply staged events to the mart. If interrupted, retry with the same events and token."""
        if self._pairs.has(token):
            return
        with materialized(self._changed_pairs(events_df)) as changed_df:
            already_counted = col("had_played") & col("had_completed")
            plays_by_episode = changed_df.filter("played").groupBy("episode_id")
            increments_df = plays_by_episode.agg(
                count_if(~col("had_played")).alias("unique_plays"),
                count_if(col("completed") & ~already_counted).alias(
                    "unique_completions"
                ),
            )
            # Update the mart first: until the flags are committed, a retry finds the same changes.
            self._mart.add_counts(increments_df, token, with_completion_rate)
            self._pairs.merge(changed_df, token)

    def _changed_pairs(self, events_df: DataFrame) -> DataFrame:
        keys = self._pairs.keys
        incoming_df = listener_episode_pairs(events_df)
        existing_df = self._pairs.read(matching=incoming_df.select(*keys))
        return (
            incoming_df.join(
                existing_df.toDF(*keys, "had_played", "had_completed"), keys, "left"
            )
            .fillna(False)
            .filter("(played AND NOT had_played) OR (completed AND NOT had_completed)")
            .withColumn("played", col("played") | col("had_played"))
            .withColumn("completed", col("completed") | col("had_completed"))
        )
