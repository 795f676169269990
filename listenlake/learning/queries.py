"""Query entry points that run the ML models on a directory of raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from listenlake.analytics.engagement import episode_engagement
from listenlake.learning import segments
from listenlake.learning.churn import churn_scores
from listenlake.learning.completion import completion_scores
from listenlake.learning.recommendations import recommend_episodes
from listenlake.models.dataset import Dataset

CUTOFF = date(2025, 7, 1)


def churn_model(spark: SparkSession, data_dir: str, cutoff: date = CUTOFF) -> DataFrame:
    """Predict the 30-day churn probability of each listener active before the cutoff."""
    return churn_scores(Dataset(spark, data_dir).events, cutoff)


def completion_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the completion probability of each episode started on or after the cutoff."""
    dataset = Dataset(spark, data_dir)
    engagement = episode_engagement(dataset.events_of("play", "complete"))
    return completion_scores(engagement, dataset.episodes, cutoff)


def episode_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend unplayed episodes to each listener, based on plays before the cutoff."""
    dataset = Dataset(spark, data_dir)
    return recommend_episodes(dataset.events_of("play"), dataset.episodes, cutoff, k)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listener's listening features and assign them to one of four segments."""
    return segments.listener_segments(Dataset(spark, data_dir).events)
