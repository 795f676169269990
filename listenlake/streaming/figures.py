"""Streaming metrics for dashboards and alerts. All are exact, even with late-arriving events."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    when,
)

from listenlake.functions.common import decimal_literal
from listenlake.functions.times import (
    date_literal,
    truncate_to_hour,
    interval,
    utc_hour,
)
from listenlake.models.dimensions import with_country
from listenlake.models.staging import (
    ISSUE_TYPES,
    select_valid_events_with_raw_timestamp,
)
from listenlake.operators.joins import lookup, with_nearest
from listenlake.sources.keyed_table import KeyedTable
from listenlake.sources.location import Location
from listenlake.sources.scratch import MaterializationScope, materialized
from listenlake.streaming.feeds import EventFeed, FactFeed


class DailyDashboard(FactFeed):
    """Loads the fact table and counts its events and distinct listeners per day and event type.

    Counted listeners are tracked in a state table keyed by listener, so a late event does not
    trigger a rescan of its day. `buckets` sets that table's bucket count, which defaults to one
    per cluster core.
    """

    def __init__(self, folder: Location, buckets: int | None = None):
        super().__init__(folder)
        self.figures = KeyedTable(
            folder / "dashboard",
            "event_date date, event_type string, events bigint, listeners bigint",
            ["event_date", "event_type"],
            buckets=1,
        )
        self.counted = KeyedTable(
            folder / "counted_listeners",
            "user_id string, event_date date, event_type string",
            ["user_id", *self.figures.keys],
            sort="event_date",
            buckets=buckets,
        )

    def update(self, parsed_df: DataFrame, token: str) -> None:
        periods = self.append(select_valid_events_with_raw_timestamp(parsed_df), token)
        with MaterializationScope() as scope:
            batch_counts_df = scope.keep(
                _aggregate_batch(self.fact.during(periods), token, self.counted.keys)
            )
            activity_df = scope.keep(
                _flag_new_listeners(
                    batch_counts_df, self.counted_among(batch_counts_df, periods.days())
                )
            )
            # Update the listener state last, so a retried batch still sees these listeners as new.
            _add_activity(self.figures, activity_df, token)
            self.counted.merge(activity_df.filter("listeners = 1"), token)

    def counted_among(self, listeners_df: DataFrame, days: Sequence[date]) -> DataFrame:
        """Return the given (`user_id`, `event_date`, `event_type`) keys already counted on `days`."""
        date_filter = col("event_date").isin([date_literal(day) for day in days])
        return self.counted.read(
            date_filter, matching=listeners_df.select(*self.counted.keys)
        )

    def read(self) -> DataFrame:
        return self.figures.read()


class HourlyCountryActivity(FactFeed):
    """Counts events, plays, completes and distinct listeners per event hour and country.

    `users` must be deduplicated to one row per user, and is assumed to be static for the lifetime
    of the job's folder.
    """

    def __init__(self, folder: Location, users: DataFrame):
        super().__init__(folder)
        self.users = users
        self.figures = KeyedTable(
            folder / "hourly_activity",
            "hour_start timestamp_ntz, country string, events bigint, plays bigint, "
            "completes bigint, listeners bigint",
            ["hour_start", "country"],
            buckets=1,
        )

    def update(self, parsed_df: DataFrame, token: str) -> None:
        periods = self.append(select_valid_events_with_raw_timestamp(parsed_df), token)
        fact_df = self.fact.during(periods.widened(timedelta(hours=1)))
        hourly_df = fact_df.withColumn("hour_start", truncate_to_hour(col("event_ts")))
        activity_df = with_country(
            _new_activity(hourly_df, token, ["hour_start"]), self.users
        )
        _add_activity(self.figures, activity_df, token)

    def read(self) -> DataFrame:
        return self.figures.read()


class PlayMatches(FactFeed):
    """Matches each play to the next complete event for that listener and episode within `window`."""

    def __init__(self, folder: Location, window: timedelta = timedelta(hours=24)):
        super().__init__(folder)
        self.window = window
        self.matches = KeyedTable(
            folder / "matches",
            "event_id string, user_id string, episode_id string, play_ts timestamp_ntz, "
            "complete_ts timestamp_ntz, completed boolean",
            ["event_id"],
        )

    def update(self, parsed_df: DataFrame, token: str) -> None:
        join_keys = ["user_id", "episode_id"]
        events_df = select_valid_events_with_raw_timestamp(parsed_df).filter(
            col("event_type").isin("play", "complete")
        )
        periods = self.append(events_df, token).widened(self.window)
        affected_keys_df = events_df.select(*join_keys).distinct()
        candidates_df = lookup(
            self.fact.during(periods), affected_keys_df, join_keys, "left_semi"
        )

        is_play = col("event_type") == "play"
        complete_event = when(~is_play, struct("event_ts", "batch"))
        plays_df = with_nearest(
            candidates_df, join_keys, "event_ts", complete_event, "next", "forward"
        ).filter(is_play)
        time_to_complete = col("next.event_ts") - col("event_ts")
        is_completed = coalesce(time_to_complete <= interval(self.window), lit(False))
        # An existing match changes only if this batch contains a closer complete event.
        needs_upsert = (col("batch") == token) | (
            is_completed & (col("next.batch") == token)
        )
        matches_df = plays_df.filter(needs_upsert).withColumns(
            {
                "play_ts": col("event_ts"),
                "complete_ts": when(is_completed, col("next.event_ts")),
                "completed": is_completed,
            }
        )
        self.matches.merge(matches_df, token)

    def read(self) -> DataFrame:
        return self.matches.read()


class InvalidMonitor(EventFeed):
    """Tracks the share of invalid rows per UTC load hour, setting `alert` above `max_share`."""

    def __init__(self, folder: Location, max_share: float = 0.1):
        super().__init__(folder)
        self.max_share = max_share
        self.figures = KeyedTable(
            folder / "hourly_invalid",
            "hour_start timestamp, raw_rows bigint, invalid_rows bigint, invalid_share double, "
            "top_issue string, alert boolean, "
            + ", ".join(f"{issue} bigint" for issue in ISSUE_TYPES),
            ["hour_start"],
            buckets=1,
        )

    def update(self, parsed_df: DataFrame, token: str) -> None:
        counts_df = parsed_df.groupBy(
            utc_hour(col("source_file_loaded_at")).alias("hour_start")
        ).agg(
            count("*").alias("raw_rows"),
            *(
                count_if(col("issue_type") == issue).alias(issue)
                for issue in ISSUE_TYPES
            ),
        )
        self.figures.add_counts(counts_df, token, self._with_alert)

    def read(self) -> DataFrame:
        return self.figures.read().drop(*ISSUE_TYPES)

    def _with_alert(self, totals_df: DataFrame) -> DataFrame:
        invalid_count = sum(col(issue) for issue in ISSUE_TYPES)
        most_frequent = least(
            *(
                struct((-col(issue)).alias("order"), lit(issue).alias("issue"))
                for issue in ISSUE_TYPES
            )
        )
        return totals_df.withColumns(
            {
                "invalid_rows": invalid_count,
                "invalid_share": invalid_count / col("raw_rows"),
                "top_issue": when(invalid_count > 0, most_frequent["issue"]),
                "alert": invalid_count
                > col("raw_rows") * decimal_literal(self.max_share),
            }
        )


def _new_activity(
    fact_df: DataFrame, token: str, group_cols: Sequence[str]
) -> DataFrame:
    """Aggregate a batch's fact rows per group and listener; `listeners` is 1 if new to the group."""
    keys = [*group_cols, "user_id"]
    batch_counts_df = _aggregate_batch(fact_df, token, keys)
    existing_keys_df = fact_df.filter(col("batch") != token).select(*keys)
    return _flag_new_listeners(
        batch_counts_df,
        lookup(existing_keys_df, batch_counts_df, keys, "left_semi").distinct(),
    )


def _aggregate_batch(fact_df: DataFrame, token: str, keys: Sequence[str]) -> DataFrame:
    return (
        fact_df.filter(col("batch") == token)
        .groupBy(*keys)
        .agg(
            count("*").alias("events"),
            count_if(col("event_type") == "play").alias("plays"),
            count_if(col("event_type") == "complete").alias("completes"),
        )
    )


def _flag_new_listeners(batch_counts_df: DataFrame, counted_df: DataFrame) -> DataFrame:
    joined_df = batch_counts_df.join(
        counted_df.withColumn("listeners", lit(0)), counted_df.columns, "left"
    )
    return joined_df.fillna({"listeners": 1})


def _add_activity(
    metrics_table: KeyedTable, activity_df: DataFrame, token: str
) -> None:
    sums = [
        F.sum(name).alias(name)
        for name in metrics_table.columns
        if name not in metrics_table.keys
    ]
    with materialized(activity_df.groupBy(*metrics_table.keys).agg(*sums)) as counts_df:
        metrics_table.add_counts(counts_df, token)
