"""Data quality audits for invalid, duplicate and implausible events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from listenlake.functions.common import decimal_literal, total
from listenlake.functions.times import timestamp_ntz_literal
from listenlake.models.staging import ISSUE_TYPES, event_key, select_invalid_events
from listenlake.operators.joins import lookup
from listenlake.operators.ranking import first_per_key
from listenlake.quality.checks import verdict
from listenlake.quality.suite import EARLIEST_EVENT_TIME, Outcome
from listenlake.sources.scratch import materialize

PROVENANCE = ("source_file_loaded_at", "source_file_name")


def unaccepted_event_types(parsed: DataFrame) -> DataFrame:
    """Return each rejected event type with its record count and first and last load times."""
    return (
        select_invalid_events(parsed, ["source_file_loaded_at"])
        .filter(col("issue_type") == "invalid_event_type")
        .groupBy(col("event_type").alias("value"))
        .agg(
            count("*").alias("n_records"),
            F.min("source_file_loaded_at").alias("first_loaded_at"),
            F.max("source_file_loaded_at").alias("last_loaded_at"),
        )
    )


def check_invalid_row_share(parsed: DataFrame, max_share: float = 0.01) -> Outcome:
    """Check that at most `max_share` of the raw rows are quarantined for each issue type."""
    issue_counts = [
        struct(
            lit(issue_type).alias("issue_type"),
            count_if(col("issue_type") == issue_type).alias("invalid_rows"),
        )
        for issue_type in ISSUE_TYPES
    ]
    counts = parsed.agg(
        count("*").alias("raw_rows"), array(*issue_counts).alias("reasons")
    )
    threshold = col("raw_rows") * decimal_literal(max_share)
    return Outcome.of(
        counts.select("raw_rows", inline("reasons")).select(
            "issue_type",
            "invalid_rows",
            try_divide("invalid_rows", "raw_rows").alias("share"),
            verdict(col("invalid_rows") > threshold),
        )
    )


def events_before_range(
    events: DataFrame, earliest: datetime = EARLIEST_EVENT_TIME
) -> DataFrame:
    """Return distinct events dated before `earliest`, each with its earliest loaded source file.

    `events` must include the `PROVENANCE` columns.
    """
    early_events = events.filter(
        col("event_ts") < timestamp_ntz_literal(earliest)
    ).drop("duration")
    return first_per_key(early_events, ["event_id"], PROVENANCE).drop(
        "source_file_loaded_at"
    )


def duration_violations(fact: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return events whose duration violates a payload rule and distorts listening time."""
    duration = col("duration")
    episode_length = col("duration_seconds")
    requires_duration = col("event_type").isin("play", "complete")
    violation = (
        when(~requires_duration & duration.isNotNull(), "unexpected_duration")
        .when(requires_duration & duration.isNull(), "missing_duration")
        .when(duration < 0, "negative_duration")
        .when((episode_length > 0) & (duration > episode_length), "longer_than_episode")
    )
    return (
        lookup(fact, episodes.select("episode_id", episode_length), "episode_id")
        .select(
            "event_id",
            "event_type",
            duration,
            episode_length,
            violation.alias("violation"),
        )
        .filter(col("violation").isNotNull())
    )


def load_reconciliation(parsed: DataFrame) -> DataFrame:
    """Break down each file's row count into invalid rows, duplicates and new fact events.

    An event is attributed to the file it was first loaded from.
    """
    event_id = when(col("issue_type").isNull(), event_key()).alias("event_id")
    events = materialize(parsed.select(event_id, *PROVENANCE))
    file_stats = events.groupBy("source_file_name").agg(
        count("*").alias("raw_rows"),
        count("event_id").alias("valid_rows"),
        F.min("source_file_loaded_at").alias("first_loaded_at"),
        F.max("source_file_loaded_at").alias("last_loaded_at"),
    )
    first_loads = (
        events.dropna()
        .groupBy("event_id")
        .agg(F.min(struct(*PROVENANCE)).alias("copy"))
    )
    new_event_counts = first_loads.groupBy("copy.source_file_name").count()
    new_events = zeroifnull("count")
    return file_stats.join(new_event_counts, "source_file_name", "left").select(
        "source_file_name",
        "raw_rows",
        (col("raw_rows") - col("valid_rows")).alias("invalid_rows"),
        (col("valid_rows") - new_events).alias("duplicate_rows"),
        new_events.alias("new_events"),
        "first_loaded_at",
        "last_loaded_at",
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return events loaded more than once, with the listening time their duplicates add.

    Sessions count every duplicate, while the fact table keeps only the longest duration;
    `excess_duration` is the difference. `events` must include `source_file_name`.
    """
    per_file = events.groupBy("event_id", "source_file_name").agg(
        count("*").alias("copies"),
        count("duration").alias("timed_copies"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
        total("duration").alias("duration"),
    )
    n_rows = F.sum("copies")
    n_durations = F.sum("timed_copies")
    max_duration = F.max("longest")
    conflicting = (n_durations > 0) & (
        (n_durations < n_rows) | (F.min("shortest") < max_duration)
    )
    return (
        per_file.groupBy("event_id")
        .agg(
            n_rows.alias("copies"),
            count("*").alias("files"),
            conflicting.alias("conflicting"),
            (F.sum("duration") - coalesce(max_duration, lit(0))).alias(
                "excess_duration"
            ),
        )
        .filter(col("copies") > 1)
    )
