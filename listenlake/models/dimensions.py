"""Dimension deduplication, derived dimensions and the star join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    month,
    quarter,
    sequence,
    weekday,
    weekofyear,
    year,
)

from listenlake.operators.joins import lookup
from listenlake.operators.ranking import first_per_key


def deduplicate_dimension(
    staged: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per non-null key, so that joining to the dimension cannot fan out events.

    Source files contain duplicate ids. The row kept is the first when sorted by the remaining
    columns in schema order, nulls last. `within` lists additional columns to partition by, such as
    a date.
    """
    keys = [*within, key]
    attributes = [name for name in staged.columns if name not in keys]
    return first_per_key(staged.filter(col(key).isNotNull()), keys, attributes)


def with_country(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add the listener's `country` from deduplicated `users`; null for unknown listeners."""
    return lookup(df, users.select("user_id", "country"), "user_id")


def with_podcast(df: DataFrame, episodes: DataFrame) -> DataFrame:
    """Add the episode's `podcast_id` from deduplicated `episodes`; null for unknown episodes."""
    return lookup(df, episodes.select("episode_id", "podcast_id"), "episode_id")


def star_join(fact: DataFrame, users: DataFrame, episodes: DataFrame) -> DataFrame:
    """Join events to the deduplicated user and episode dimensions, keeping unmatched events."""
    with_user = lookup(fact, users.withColumn("user_known", lit(True)), "user_id")
    joined = lookup(
        with_user, episodes.withColumn("episode_known", lit(True)), "episode_id"
    )
    return joined.select(
        *fact.columns,
        *users.drop("user_id").columns,
        *episodes.drop("episode_id").columns,
        *(isnotnull(flag).alias(flag) for flag in ("user_known", "episode_known")),
    )


def dim_country(users: DataFrame) -> DataFrame:
    """Build one row per country, with its user count, from deduplicated `users`."""
    return users.groupBy("country").agg(count("*").alias("users"))


def dim_podcast(episodes: DataFrame) -> DataFrame:
    """Aggregate deduplicated `episodes` by podcast: count, total duration, release date range."""
    return (
        episodes.filter(col("podcast_id").isNotNull())
        .groupBy("podcast_id")
        .agg(
            count("*").alias("episodes"),
            F.sum("duration_seconds").alias("total_duration_seconds"),
            F.min("release_date").alias("first_release_date"),
            F.max("release_date").alias("last_release_date"),
        )
    )


def dim_date(events: DataFrame) -> DataFrame:
    """Build a date dimension with a row for every day from the first event to the last."""
    days = sequence(F.min("event_ts").cast("date"), F.max("event_ts").cast("date"))
    day = col("date_day")
    return (
        events.agg(days.alias("days"))
        .select(explode("days").alias("date_day"))
        .select(
            day,
            year(day).alias("year"),
            quarter(day).alias("quarter"),
            month(day).alias("month"),
            dayofmonth(day).alias("day_of_month"),
            weekofyear(day).alias("iso_week"),
            (weekday(day) + 1).alias("iso_weekday"),
            (weekday(day) >= 5).alias("is_weekend"),
        )
    )
