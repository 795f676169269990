"""Test that every warehouse build job shuffles the fact table once, without event IDs."""

from unittest.mock import patch

import pytest

from listenlake.incremental.fact import DailyFact
from listenlake.plans import queries
from tests.support import shuffled_columns

BUILDS = [
    queries.publish_passing_rows,
    queries.build_and_test_models,
    queries.observability_report,
]


@pytest.mark.parametrize("build", BUILDS)
def test_fact_build_shuffles_once_without_event_ids(spark, awkward_dir, build):
    with patch.object(
        DailyFact, "_sorted", autospec=True, side_effect=DailyFact._sorted
    ) as sorted_spy:
        build(spark, awkward_dir)
    (columns,) = shuffled_columns(sorted_spy.call_args.args[1])
    assert "event_id" not in columns
