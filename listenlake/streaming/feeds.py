"""Streaming jobs that incrementally update the warehouse models from raw events."""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from listenlake.functions.json_text import is_json
from listenlake.incremental.episodes import EpisodeMart
from listenlake.incremental.fact import DailyFact
from listenlake.incremental.periods import HourlyEventRanges
from listenlake.incremental.sessions import TimeKeyedSessions
from listenlake.models import staging
from listenlake.operators.sessionize import SPAN_COLUMNS
from listenlake.session import run_concurrently
from listenlake.sources.location import Location
from listenlake.sources.scratch import materialized
from listenlake.sources.tables import LogTable
from listenlake.streaming.job import StreamJob


def records_to_raw_events(records_df: DataFrame) -> DataFrame:
    """Convert producer records with valid JSON to raw events, for feeds that bypass landing files."""
    return records_df.filter(is_json(col("payload"))).select(
        col("payload").alias("data"), col("received_at").alias("source_file_loaded_at")
    )


class EventFeed(StreamJob):
    """Base class for raw event jobs. Parses each batch once and quarantines invalid rows."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        string_fields = (
            f"{name} string" for name in ("data", *staging.PAYLOAD_FIELDS, "issue_type")
        )
        schema = ", ".join([*string_fields, "source_file_loaded_at timestamp"])
        self.quarantine = LogTable(folder / "quarantine", schema)

    @abstractmethod
    def update(self, parsed_df: DataFrame, token: str) -> None:
        """Apply a batch of parsed events to the job's tables, once per token."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def apply(self, batch_df: DataFrame, token: str) -> None:
        parsed_df = staging.drop_valid_payloads(staging.parse_events(batch_df))
        with materialized(parsed_df) as materialized_df:
            invalid_df = staging.select_invalid_events(
                materialized_df, ["source_file_loaded_at"]
            ).hint("rebalance")
            write_quarantine = partial(self.quarantine.append, invalid_df, token)
            run_concurrently(
                self.spark,
                [write_quarantine, partial(self.update, materialized_df, token)],
            )


class FactFeed(EventFeed):
    """Appends deduplicated events to a fact table, tagging each with its source `batch`."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.fact = DailyFact(folder / "fact", ["batch string"])

    def update(self, parsed_df: DataFrame, token: str) -> None:
        self.append(staging.select_valid_events_with_raw_timestamp(parsed_df), token)

    def append(self, events_df: DataFrame, token: str) -> HourlyEventRanges:
        """Append new events to the fact table and return the time ranges of all input events."""
        return self.fact.append_new(events_df.withColumn("batch", lit(token)))

    def read(self) -> DataFrame:
        return self.fact.read().drop("batch")


class SessionFeed(EventFeed):
    """Maintains listening sessions. Late-arriving events extend or merge existing sessions."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.sessions = TimeKeyedSessions(folder / "sessions")

    def update(self, parsed_df: DataFrame, token: str) -> None:
        self.sessions.add_events(staging.select_valid_events(parsed_df), token)

    def read(self) -> DataFrame:
        return self.sessions.read().select(*SPAN_COLUMNS)


class TopEpisodesFeed(EventFeed):
    """Maintains the player count, completer count and completion rate for each episode."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.mart = EpisodeMart(folder / "top_episodes")

    def update(self, parsed_df: DataFrame, token: str) -> None:
        self.mart.add_events(staging.select_valid_events(parsed_df), token)

    def read(self) -> DataFrame:
        return self.mart.read()
