"""Test that each query with a SQL definition matches that definition's results in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from listenlake.registry import QUERIES
from tests.support import DEFINITIONS

# Approximate queries, ML models and job-level reports are tested separately.
JOB_REPORTS = {"observability_report", "publish_passing_rows", "erase_listeners"}
QUERIES_WITHOUT_SQL = JOB_REPORTS | {
    "approx_podcast_reach",
    "approx_session_percentiles",
    "episode_flow_rank",
    "churn_model",
    "completion_model",
    "episode_recommendations",
    "listener_segments",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    selected = (item for item in selected if item.module is request.module)
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected)

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL - JOB_REPORTS))
def test_query_without_sql_definition_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert name not in DEFINITIONS
    assert QUERIES[name](spark, empty_dir).isEmpty()
