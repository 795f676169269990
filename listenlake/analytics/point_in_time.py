"""Point-in-time joins of events to the user and episode attributes valid at event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    trunc,
)

from listenlake.functions.common import total
from listenlake.models.marts import with_completion_rate
from listenlake.models.staging import event_key
from listenlake.operators.joins import lookup_as_of


def events_with_dimensions(
    fact: DataFrame, user_history: DataFrame, episode_history: DataFrame
) -> DataFrame:
    """Join each event to the user and episode versions valid at its timestamp.

    Attributes are null before an id's first version. For input from
    `select_valid_events_with_raw_timestamp`, event ids are computed after the joins, which greatly
    reduces shuffle size.
    """
    has_raw_timestamp = "timestamp" in fact.columns
    event_key_cols = ["timestamp", "event_type"] if has_raw_timestamp else ["event_id"]
    events = fact.select("event_ts", "user_id", "episode_id", *event_key_cols)
    events = lookup_as_of(
        events, user_history.drop("signup_date"), "user_id", "event_ts"
    )
    events = events.withColumnRenamed("valid_from", "user_valid_from")
    events = lookup_as_of(
        events, episode_history.drop("release_date"), "episode_id", "event_ts"
    )
    events = events.withColumnRenamed("valid_from", "episode_valid_from")
    event_id = event_key().alias("event_id") if has_raw_timestamp else "event_id"
    return events.select(event_id, *events.drop(*event_key_cols).columns)


def country_listening(fact: DataFrame, user_history: DataFrame) -> DataFrame:
    """Aggregate monthly plays by the listener's country at event time.

    `moved_plays` counts plays where that country differs from the listener's current country.
    """
    latest_first_window = Window.partitionBy("user_id").orderBy(desc("valid_from"))
    country_changed = ~col("country").eqNullSafe(
        first("country").over(latest_first_window)
    )
    plays = fact.filter(col("event_type") == "play")
    return (
        lookup_as_of(
            plays,
            user_history.withColumn("moved", country_changed),
            "user_id",
            "event_ts",
        )
        .groupBy(trunc(col("event_ts").cast("date"), "month").alias("month"), "country")
        .agg(
            count("*").alias("plays"),
            count_distinct("user_id").alias("listeners"),
            total("duration").alias("play_seconds"),
            count_if("moved").alias("moved_plays"),
        )
    )


def show_country_engagement(
    engagement: DataFrame, user_history: DataFrame, episode_history: DataFrame
) -> DataFrame:
    """Aggregate `episode_engagement` by podcast and country as of the first play."""
    enriched = engagement
    for history, join_key in (
        (user_history, "user_id"),
        (episode_history, "episode_id"),
    ):
        enriched = lookup_as_of(enriched, history, join_key, "first_play_ts").drop(
            "valid_from"
        )
    return with_completion_rate(
        enriched.groupBy("podcast_id", "country").agg(
            count_distinct("user_id").alias("listeners"),
            count("*").alias("unique_plays"),
            F.sum("completed").alias("unique_completions"),
        )
    )
