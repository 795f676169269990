"""Approximate queries stay within their error bounds of the exact results."""

import pytest

from listenlake.analytics import queries
from tests.support import run_reference_sql, sorted_rows
from tests.test_operators import exact_page_rank

pytestmark = pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)


def test_session_percentiles_are_within_rank_error(spark, data_dir):
    estimates = sorted_rows(queries.approx_session_percentiles(spark, data_dir))
    groups = sorted_rows(run_reference_sql("sorted_session_durations", data_dir))
    for estimate, (month, country, durations) in zip(estimates, groups, strict=True):
        session_count = len(durations)
        assert estimate[:3] == (month, country, session_count)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:], strict=True):
            ranks = [
                rank for rank, duration in enumerate(durations, 1) if duration == value
            ]
            assert (
                min(abs(rank - quantile * session_count) for rank in ranks)
                <= 0.005 * session_count + 1
            )


def test_flow_rank_approximates_exact_page_rank(spark, data_dir):
    transitions = sorted_rows(run_reference_sql("episode_transitions", data_dir))
    ranked_rows = sorted_rows(queries.episode_flow_rank(spark, data_dir))
    exact_scores = exact_page_rank(
        [(source, target, share) for source, target, *_, share in transitions]
    )
    assert {episode: score for episode, score, _ in ranked_rows} == pytest.approx(
        exact_scores, rel=1e-3
    )
    for episode, _, incoming_count in ranked_rows:
        assert incoming_count == sum(
            count for _, target, count, *_ in transitions if target == episode
        )
