"""Sessionize events without sorting all of a listener's events in a single task.

Time is bucketed into slots as wide as the inactivity gap. Two events in the same slot cannot be
more than the gap apart, so a listener's events in a slot are pre-aggregated into one *span*
before the shuffle. Only spans are then sorted per listener. Their count is bounded by the time
range (48 per day for a 30-minute gap), which limits skew from busy shared accounts.

A span has the same columns as a session, so stored sessions can be merged with new spans.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from listenlake.functions.common import total
from listenlake.functions.times import interval, time_bucket

SPAN_COLUMNS = ("user_id", "session_start", "session_end", "session_duration", "events")
SPAN_SCHEMA = (
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "session_duration bigint, events bigint"
)
# An Arrow batch has 10,000 rows by default, so a task buffers tens of megabytes at a time.
_MAX_BUFFERED_BATCHES = 50


def with_slot(events: DataFrame, gap: timedelta) -> DataFrame:
    """Add a `slot` column with each event's time bucket."""
    return events.withColumn("slot", time_bucket(col("event_ts"), gap))


def aggregate_slot_spans(
    slotted_events: DataFrame, *aggregations: Column, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return one span per listener and slot, with its start, end and the given aggregations."""
    return slotted_events.groupBy(*keys, "slot").agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        *aggregations,
    )


def activity_spans(
    events: DataFrame, gap: timedelta, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Aggregate events into spans with their total duration and event count."""
    aggregations = total("duration").alias("session_duration"), count("*").alias(
        "events"
    )
    return aggregate_slot_spans(with_slot(events, gap), *aggregations, keys=keys).drop(
        "slot"
    )


def chained_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Build spans without a shuffle by sessionizing each listener's events within a partition.

    Spans from different partitions may overlap. A task emits at most one span per listener and
    slot for every `_MAX_BUFFERED_BATCHES` batches it reads.
    """
    aggregations = [
        ("event_ts", "min"),
        ("event_ts", "max"),
        ("duration", "sum"),
        ("chain", "count"),
    ]
    output_columns = [
        "user_id",
        *(f"{column}_{agg_func}" for column, agg_func in aggregations),
    ]

    def sessionize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered_batches := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            sort_keys = [("user_id", "ascending"), ("event_ts", "ascending")]
            table = (
                pa.Table.from_batches(buffered_batches)
                .combine_chunks()
                .sort_by(sort_keys)
            )
            timestamps = table["event_ts"].to_numpy()
            exceeds_gap = np.diff(timestamps, prepend=timestamps[:1]) > np.timedelta64(
                gap
            )
            numbered = table.append_column("chain", pa.array(exceeds_gap.cumsum()))
            spans = numbered.group_by(
                ["user_id", "chain"], use_threads=False
            ).aggregate(aggregations)
            yield from spans.select(output_columns).rename_columns(
                list(SPAN_COLUMNS)
            ).to_batches()

    projected_df = events.select("user_id", "event_ts", "duration").fillna(
        0, ["duration"]
    )
    return projected_df.mapInArrow(sessionize_partition, SPAN_SCHEMA)


def assign_session_numbers(
    spans: DataFrame, gap: timedelta, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Add a `session_number` to each span, starting at 1 per listener, and flag session starts.

    `previous_end` is the latest end time of the listener's preceding spans. `opens_session` is true
    for the first span and when the time since `previous_end` exceeds the gap. Spans may overlap.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    exceeds_gap = col("session_start") - col("previous_end") > interval(gap)
    return (
        spans.withColumn("previous_end", F.max("session_end").over(preceding_window))
        .withColumn("opens_session", coalesce(exceeds_gap, lit(True)))
        .withColumn("session_number", count_if("opens_session").over(window))
    )


def merge_spans(
    spans: DataFrame, gap: timedelta, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Merge spans that are at most `gap` apart into numbered sessions."""
    return (
        assign_session_numbers(spans, gap, keys)
        .groupBy(*keys, "session_number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("session_duration").alias("session_duration"),
            F.sum("events").alias("events"),
        )
    )
