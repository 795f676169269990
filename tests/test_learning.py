"""ML models are accurate on held-out events and free of data leakage."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from listenlake.analytics.engagement import episode_engagement
from listenlake.functions.times import timestamp_ntz_literal
from listenlake.learning import queries, segments
from listenlake.learning.churn import churn_scores
from listenlake.learning.completion import completion_scores, smoothed_completion_rate
from listenlake.learning.queries import CUTOFF
from listenlake.learning.recommendations import recommend_episodes
from listenlake.models.dataset import Dataset
from listenlake.sources.inputs import create_dataframe
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    make_payload,
    sorted_rows,
    make_staged_events,
)


def area_under_roc(labels: pd.Series, probabilities: pd.Series) -> float:
    is_positive = labels.astype(bool)
    rank_sum = probabilities.rank()[is_positive].sum()
    positive_count = is_positive.sum()
    return (rank_sum - positive_count * (positive_count + 1) / 2) / (
        positive_count * (~is_positive).sum()
    )


def is_before_cutoff():
    return col("event_ts") < timestamp_ntz_literal(CUTOFF)


def test_churn_model_meets_auc_and_calibration_thresholds(spark, sample_dir):
    scores = queries.churn_model(spark, sample_dir).toArrow()
    assert_tables_equal(
        scores.drop_columns("churn_probability"),
        run_reference_sql("churn_outcomes", sample_dir),
    )
    scores_pdf = scores.to_pandas()
    assert scores_pdf.churn_probability.between(0, 1).all()
    assert area_under_roc(scores_pdf.churned, scores_pdf.churn_probability) >= 0.68
    assert scores_pdf.churn_probability.mean() == pytest.approx(
        scores_pdf.churned.mean(), abs=0.1
    )


def test_churn_scores_ignore_events_after_cutoff(spark, awkward_dir):
    events_df = Dataset(spark, awkward_dir).events
    full_scores, filtered_scores = (
        dict(sorted_rows(churn_scores(input_df, CUTOFF).drop("churned")))
        for input_df in (events_df, events_df.where(is_before_cutoff()))
    )
    assert len(set(full_scores.values())) > 1
    assert full_scores == pytest.approx(filtered_scores)


def test_churn_probability_defaults_to_half_without_history(spark):
    events_df = make_staged_events(spark, [make_payload(time="2025-06-30T23:59:59")])
    assert sorted_rows(churn_scores(events_df, CUTOFF)) == [("u", True, 0.5)]


def test_completion_model_meets_auc_threshold(spark, sample_dir):
    scores = queries.completion_model(spark, sample_dir).toArrow()
    engagement = sorted_rows(run_reference_sql("episode_engagement", sample_dir))
    assert sorted_rows(scores.drop_columns("completion_probability")) == [
        (episode, user, completed)
        for episode, user, _, start, _, completed in engagement
        if start.date() >= CUTOFF
    ]
    scores_pdf = scores.to_pandas()
    assert scores_pdf.completion_probability.between(0, 1).all()
    assert (
        area_under_roc(scores_pdf.completed, scores_pdf.completion_probability) >= 0.65
    )


def test_completion_scores_ignore_completions_after_cutoff(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)

    def predict_probabilities(fact_df) -> list[float]:
        scores_df = completion_scores(
            episode_engagement(fact_df), dataset.episodes, CUTOFF
        )
        return [row[-1] for row in sorted_rows(scores_df)]

    full_scores = predict_probabilities(dataset.fact)
    filtered_scores = predict_probabilities(
        dataset.fact.where(is_before_cutoff() | (col("event_type") == "play"))
    )
    assert len(set(full_scores)) > 1
    assert None not in full_scores
    assert full_scores == pytest.approx(filtered_scores)


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_recommendations_fill_top_k_and_beat_popularity_baseline(spark, data_dir):
    train_episodes = defaultdict(set)
    holdout_episodes = defaultdict(set)
    recommendations = defaultdict(list)
    for episode, user, _, start, *_ in sorted_rows(
        run_reference_sql("episode_engagement", data_dir)
    ):
        (train_episodes if start.date() < CUTOFF else holdout_episodes)[user].add(
            episode
        )
    for user, *entry in sorted_rows(queries.episode_recommendations(spark, data_dir)):
        recommendations[user].append(entry)
    listener_counts = Counter(
        episode for episodes in train_episodes.values() for episode in episodes
    )
    popular_episodes = sorted(
        listener_counts, key=lambda episode: (-listener_counts[episode], episode)
    )

    assert recommendations.keys() == {
        user
        for user in train_episodes
        if len(train_episodes[user]) < len(listener_counts)
    }
    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        ranks, episodes, scores = map(list, zip(*entries, strict=True))
        candidates = [
            episode
            for episode in popular_episodes
            if episode not in train_episodes[user]
        ]
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(episodes) & set(candidates)) == len(ranks)
        assert scores == sorted(scores, reverse=True)
        hits += not holdout_episodes[user].isdisjoint(episodes)
        baseline_hits += not holdout_episodes[user].isdisjoint(candidates[:10])
    assert len(recommendations) < 200 or hits >= 1.25 * baseline_hits > 0


def test_play_without_podcast_has_no_target_leakage(spark):
    schema = "past int, finished int, show_plays long, show_finished long"
    plays_df = create_dataframe(
        spark, [(1, 0, None, None), (1, 1, None, None), (1, 1, 1, 1)], schema
    )
    assert sorted_rows(
        plays_df.select(smoothed_completion_rate("show", 0.5, 10))
    ) == 3 * [(0.5,)]


def test_recommendations_ignore_events_after_cutoff(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    assert_tables_equal(
        recommend_episodes(dataset.events, dataset.episodes, CUTOFF),
        recommend_episodes(
            dataset.events.where(is_before_cutoff()), dataset.episodes, CUTOFF
        ),
    )


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_split_cost(points: np.ndarray) -> float:
    costs = []
    for seed in range(50):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(50):
            distances = squared_distances(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segment_cost_is_close_to_reference_kmeans(spark, sample_dir):
    result = queries.listener_segments(spark, sample_dir).toArrow()
    assert_tables_equal(
        result.drop_columns("segment"),
        run_reference_sql("listening_habits", sample_dir),
    )
    features = result.select(segments.FEATURES).to_pandas().to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array(result["segment"])
    distances = squared_distances(points, labels)
    assert set(labels) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert distances[np.arange(len(labels)), labels].sum() <= 1.1 * best_split_cost(
        points
    )


@pytest.mark.parametrize("kinds", [["play"] * 3, ["play", "play", "seek"]])
def test_listeners_with_identical_features_share_segment(spark, kinds):
    timestamp = datetime(2025, 3, 1).isoformat()
    events_df = make_staged_events(
        spark,
        [
            make_payload(str(n), time=timestamp, kind=kind)
            for n, kind in enumerate(kinds)
        ],
    )
    segments_df = (
        segments.listener_segments(events_df).select("seek_share", "segment").distinct()
    )
    assert sorted(segment for _, segment in sorted_rows(segments_df)) == list(
        range(len(set(kinds)))
    )
