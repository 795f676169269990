"""Predict whether a listener who starts an episode will complete it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    hour,
    lit,
    log,
    radians,
    sin,
    when,
    zeroifnull,
)

from listenlake.functions.times import timestamp_ntz_literal
from listenlake.learning.classifier import fit_logistic_regression
from listenlake.operators.joins import lookup
from listenlake.sources.scratch import materialize

# Smoothing weight for each key's completion rate, as a number of plays at the overall rate.
PRIOR_PLAYS = {"user_id": 5, "episode_id": 10, "podcast_id": 10}


def completion_scores(
    engagement: DataFrame, episodes: DataFrame, cutoff: date
) -> DataFrame:
    """Score the rows of `episode_engagement` that were first played on or after `cutoff`.

    The model is trained on earlier plays, labelled as of the cutoff. Features are the historical
    completion rates of the listener, episode and podcast, the episode length and the time of day.
    """
    is_before_cutoff = col("first_play_ts") < timestamp_ntz_literal(cutoff)
    completed_before_cutoff = is_before_cutoff & coalesce(
        col("first_complete_ts") < timestamp_ntz_literal(cutoff), lit(False)
    )
    plays = materialize(
        lookup(engagement, episodes, "episode_id").select(
            *PRIOR_PLAYS,
            "completed",
            when(col("duration_seconds") > 0, col("duration_seconds")).alias("length"),
            radians(hour("first_play_ts") * 15).alias("time_of_day"),
            is_before_cutoff.cast("int").alias("past"),
            completed_before_cutoff.cast("int").alias("finished"),
        )
    )
    training_plays = plays.filter("past = 1")
    overall_rate, mean_log_length = training_plays.agg(
        coalesce(avg("finished"), lit(0.5)), coalesce(avg(log("length")), lit(0.0))
    ).first()

    log_length = coalesce(log("length"), lit(mean_log_length))
    features = [log_length, sin("time_of_day"), cos("time_of_day")]
    for key, prior_plays in PRIOR_PLAYS.items():
        completion_stats = training_plays.groupBy(key).agg(
            count("*").alias(f"{key}_plays"), F.sum("finished").alias(f"{key}_finished")
        )
        plays = lookup(plays, completion_stats, key)
        features.append(smoothed_completion_rate(key, overall_rate, prior_plays))

    probability = fit_logistic_regression(
        plays.filter("past = 1"), features, col("finished")
    )
    return plays.filter("past = 0").select(
        "episode_id",
        "user_id",
        "completed",
        probability.alias("completion_probability"),
    )


def smoothed_completion_rate(key: str, overall_rate: float, prior_plays: int) -> Column:
    """Return the completion rate for `key`, smoothed towards the overall rate.

    Training plays use a leave-one-out rate to avoid target leakage. A play with a null key has no
    history and gets the overall rate regardless of its outcome.
    """
    plays = zeroifnull(col(f"{key}_plays") - col("past"))
    completions = zeroifnull(col(f"{key}_finished") - col("finished"))
    return (completions + overall_rate * prior_plays) / (plays + prior_plays)
