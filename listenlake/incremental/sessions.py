"""Session tables, updated incrementally as new and late events extend, merge or precede sessions.

A stored session holds all the state needed from its events, so an update never rereads earlier
events. It reads the sessions of listeners with new events and writes only the changed rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, raise_error

from listenlake.incremental.periods import HourlyEventRanges, event_minute
from listenlake.models.marts import (
    USER_SESSION_METRICS_SCHEMA,
    mart_user_session_metrics,
)
from listenlake.models.sessions import SESSION_GAP, with_session_id
from listenlake.operators.sessionize import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    activity_spans,
    chained_spans,
    merge_spans,
)
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from listenlake.sources.tables import as_they_lie, num_sort_partitions


class NumberedSessions(KeyedTable):
    """Sessions identified by `session_id`.

    Ids derive from a listener's session number in time order, so a late event that creates or
    merges earlier sessions renumbers the later ones. Only the number is stored and shuffled; it is
    hashed into the id on read.
    """

    def __init__(self, location: Location, gap: timedelta = SESSION_GAP):
        schema = f"{SPAN_SCHEMA}, session_number bigint"
        super().__init__(location, schema, ["user_id", "session_number"])
        self.columns = ["session_id", *self.columns]
        self.gap = gap

    def rebuild(self, events: DataFrame) -> None:
        """Rebuild the table from staged events, counting them first to size the partitions.

        This needs only one shuffle, because the tasks that number the sessions also write them.
        """
        spans = self.dealt_out(
            chained_spans(events, self.gap), num_sort_partitions(events.count())
        )
        self.replace(
            merge_spans(spans, self.gap, ["key_share", "user_id"]), as_they_lie
        )

    def add_events(self, events: DataFrame, token: str) -> None:
        """Merge staged events into the sessions. Idempotent per `token`."""
        before = self.read(matching=_distinct_user_ids(events))
        self.merge_difference(
            before, _merge_events_into_sessions(before, events, self.gap), token
        )

    def _completed(self, rows: DataFrame) -> DataFrame:
        missing_number_error = raise_error(
            "These sessions were stored without their numbers; rebuild them"
        )
        session_number = coalesce("session_number", missing_number_error)
        return with_session_id(rows.withColumn("session_number", session_number))


class TimeKeyedSessions(KeyedTable):
    """Sessions keyed by listener and start time, for frequent small updates.

    Without session numbers, an event can only affect adjacent sessions, so an update reads only
    the Parquet pages that cover its events' time ranges.
    """

    def __init__(self, location: Location, gap: timedelta = SESSION_GAP):
        schema = f"{SPAN_SCHEMA}, first_minute bigint, last_minute bigint"
        super().__init__(
            location, schema, ["user_id", "session_start"], sort="first_minute"
        )
        self.gap = gap

    def add_events(self, events: DataFrame, token: str) -> None:
        """Merge staged events into the sessions. Idempotent per `token`."""
        overlap_filter = (
            HourlyEventRanges.of(events)
            .widened(self.gap)
            .touch("first_minute", "last_minute")
        )
        before = self.read(where=overlap_filter, matching=_distinct_user_ids(events))
        after = _merge_events_into_sessions(before, events, self.gap).withColumns(
            {
                "first_minute": event_minute("session_start"),
                "last_minute": event_minute("session_end"),
            }
        )
        self.merge_difference(before, after, token)


class ListenerMart(KeyedTable):
    """The stored `mart_user_session_metrics`."""

    def __init__(self, location: Location):
        super().__init__(location, USER_SESSION_METRICS_SCHEMA, ["user_id"])

    def rebuild(self, sessions: NumberedSessions) -> None:
        self.replace(mart_user_session_metrics(sessions.read()))

    def refresh(
        self, sessions: NumberedSessions, events: DataFrame, token: str
    ) -> None:
        """Recompute metrics for the listeners in `events`, which `sessions` must already include."""
        self.merge(
            mart_user_session_metrics(
                sessions.read(matching=_distinct_user_ids(events))
            ),
            token,
        )


def _distinct_user_ids(events: DataFrame) -> DataFrame:
    return events.select("user_id").distinct()


def _merge_events_into_sessions(
    sessions: DataFrame, events: DataFrame, gap: timedelta
) -> DataFrame:
    return merge_spans(
        activity_spans(events, gap).unionByName(sessions.select(*SPAN_COLUMNS)), gap
    )
