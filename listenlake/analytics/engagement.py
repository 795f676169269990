"""Play and completion metrics for episodes and podcasts.

`fact` holds deduplicated events with staging column names; `users` and `episodes` are deduplicated
to one row per id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    try_divide,
    weekday,
    when,
)

from listenlake.models.dimensions import with_country, with_podcast
from listenlake.models.marts import completion_rate_desc_order, with_completion_rate
from listenlake.operators.ranking import top, top_per_group


def daily_event_counts(fact: DataFrame) -> DataFrame:
    """Count events, listeners and episodes per day and event type, with daily totals as 'all'."""
    exploded = fact.withColumn("event_type", explode(array("event_type", lit("all"))))
    return exploded.groupBy(
        col("event_ts").cast("date").alias("event_date"), "event_type"
    ).agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("listeners"),
        count_distinct("episode_id").alias("episodes"),
    )


def episode_engagement(events: DataFrame) -> DataFrame:
    """Return the play count and completion status for each listener and played episode.

    Reads staged events because the fact table keeps only one event when event ids collide.
    """
    is_play = col("event_type") == "play"
    return (
        events.filter(col("event_type").isin("play", "complete"))
        .drop("duration")
        .distinct()
        .groupBy("episode_id", "user_id")
        .agg(
            count_if(is_play).alias("plays"),
            F.min(when(is_play, col("event_ts"))).alias("first_play_ts"),
            F.min(when(~is_play, col("event_ts"))).alias("first_complete_ts"),
        )
        .filter(col("plays") > 0)
        .withColumn("completed", isnotnull("first_complete_ts").cast("int"))
    )


def top_episodes_by_rate(mart: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` episodes in the episode mart by completion rate."""
    return top(mart, completion_rate_desc_order(), k)


def top_completed_episodes(
    mart: DataFrame, episodes: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` episodes by unique completions, with their podcast and title if known."""
    enriched = mart.join(
        episodes.select("episode_id", "podcast_id", "title"), "episode_id", "left"
    )
    reordered = enriched.select(
        "episode_id", "podcast_id", "title", *mart.drop("episode_id").columns
    )
    return top(reordered, [desc("unique_completions"), "episode_id"], k)


def podcast_engagement(engagement: DataFrame, episodes: DataFrame) -> DataFrame:
    """Aggregate `episode_engagement` by podcast. Returning listeners played at least 2 episodes."""
    # Unpivot each pair into a listener row and an episode row to aggregate both in one pass.
    unpivoted = with_podcast(engagement, episodes).select(
        "podcast_id", "completed", posexplode(array("user_id", "episode_id"))
    )
    entity_counts = unpivoted.groupBy(
        "podcast_id", (col("pos") == 0).alias("is_listener"), "col"
    ).agg(count("*").alias("pairs"), F.sum("completed").alias("completed"))
    is_listener = col("is_listener")
    return with_completion_rate(
        entity_counts.groupBy("podcast_id").agg(
            count_if(~is_listener).alias("episodes_played"),
            count_if(is_listener).alias("listeners"),
            count_if(is_listener & (col("pairs") > 1)).alias("returning_listeners"),
            F.sum(when(is_listener, col("pairs"))).alias("unique_plays"),
            F.sum(when(is_listener, col("completed"))).alias("unique_completions"),
        )
    )


def country_weekly_charts(fact: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` episodes by listeners per country and week, with the prior week's rank."""
    event_date = col("event_ts").cast("date")
    plays = fact.filter(col("event_type") == "play").select(
        date_sub(event_date, weekday(event_date)).alias("week_start"),
        "episode_id",
        "user_id",
    )
    listener_counts = (
        with_country(plays.distinct(), users)
        .filter(col("country").isNotNull())
        .groupBy("week_start", "country", "episode_id")
        .agg(count("*").alias("listeners"))
    )
    charts = top_per_group(
        listener_counts, ["week_start", "country"], [desc("listeners"), "episode_id"], k
    )
    chart_window = Window.partitionBy("country", "episode_id").orderBy("week_start")
    charted_last_week = (
        datediff("week_start", lag("week_start").over(chart_window)) == 7
    )
    previous_rank = when(charted_last_week, lag("rank").over(chart_window)).alias(
        "previous_rank"
    )
    return charts.select(
        "week_start", "country", "rank", "episode_id", "listeners", previous_rank
    )


def listen_through_cube(enriched_events: DataFrame) -> DataFrame:
    """Average the listen-through rate of completions by country, podcast, both and overall."""
    duration = col("duration")
    episode_duration = col("duration_seconds")
    grouping_levels = lit(["country_podcast", "country", "podcast", "total"])
    return (
        enriched_events.filter(
            (col("event_type") == "complete") & (duration >= 0) & (episode_duration > 0)
        )
        .cube("country", "podcast_id")
        .agg(
            get(grouping_levels, grouping_id().cast("int")).alias("level"),
            count("*").alias("completes"),
            count_distinct("user_id").alias("listeners"),
            avg(least(try_divide(duration, episode_duration), lit(1.0))).alias(
                "avg_listen_through"
            ),
        )
        .select(
            "level",
            "country",
            "podcast_id",
            "completes",
            "listeners",
            "avg_listen_through",
        )
    )


def episode_release_curve(engagement: DataFrame, episodes: DataFrame) -> DataFrame:
    """Count new and cumulative listeners per episode by days from release to first play."""
    daily_new_listeners = engagement.groupBy(
        "episode_id", col("first_play_ts").cast("date").alias("day")
    ).agg(count("*").alias("new_listeners"))
    release_dates = episodes.select("episode_id", "release_date").dropna()
    episode_window = Window.partitionBy("episode_id")
    running_total = F.sum("new_listeners").over(episode_window.orderBy("day"))
    return daily_new_listeners.join(release_dates, "episode_id").select(
        "episode_id",
        datediff("day", "release_date").alias("days_since_release"),
        "new_listeners",
        running_total.alias("cumulative_listeners"),
        (running_total / F.sum("new_listeners").over(episode_window)).alias(
            "audience_share"
        ),
    )
