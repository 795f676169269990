"""Audience reach, audience overlap and session duration percentiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
    unix_date,
    xxhash64,
)

from listenlake.models.dimensions import with_country, with_podcast
from listenlake.operators.overlap import similar_sets

# 2**14 registers: a sketch takes about 16 KB at most, and its standard error is under 1%.
SKETCH_PRECISION = 14


def get_podcast_plays(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return play events with their `podcast_id`, dropping those with no known podcast."""
    plays = events.filter(col("event_type") == "play")
    return with_podcast(plays, episodes).filter(col("podcast_id").isNotNull())


def daily_reach_sketches(plays: DataFrame) -> DataFrame:
    """Compute the exact play count and a HyperLogLog sketch of listeners per podcast and day."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids and must be counted.
    listener_sketch = hll_sketch_agg(xxhash64("user_id"), SKETCH_PRECISION)
    distinct_plays = plays.select(
        "podcast_id",
        col("event_ts").cast("date").alias("event_date"),
        "user_id",
        "event_id",
    ).distinct()
    return distinct_plays.groupBy("podcast_id", "event_date").agg(
        count("*").alias("plays"), listener_sketch.alias("listeners")
    )


def podcast_reach(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate unique listeners per podcast over trailing windows by merging daily sketches."""
    podcast_window = Window.partitionBy("podcast_id").orderBy(unix_date("event_date"))
    merged_sketch = hll_union_agg("listeners")
    estimates = {
        f"listeners_{days}d": hll_sketch_estimate(
            merged_sketch.over(podcast_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(estimates).drop("listeners")


def podcast_audience_overlap(
    plays: DataFrame, min_listeners: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    """Find all podcast pairs with similar audiences by Jaccard similarity, for cross-promotion."""
    audiences = plays.select("podcast_id", "user_id").toDF("set", "member")
    pairs = similar_sets(audiences, min_listeners, min_jaccard)
    return pairs.toDF("podcast_a", "podcast_b", "shared_listeners", "jaccard")


def session_percentiles(
    sessions: DataFrame, users: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 session duration per month and country.

    The relative rank error of each estimate is at most `1 / accuracy`.
    """
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        "session_duration", [p / 100 for p in percentiles], accuracy
    )
    month = trunc(col("session_start").cast("date"), "month").alias("month")
    return (
        with_country(sessions, users)
        .groupBy(month, "country")
        .agg(
            count("*").alias("sessions"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
