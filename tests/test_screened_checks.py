"""Test that prefiltering long keys by hash skips counting most values but finds all duplicates."""

from listenlake.quality import checks
from listenlake.quality.suite import UNIQUE_EVENTS
from listenlake.sources.inputs import create_dataframe
from tests.support import sorted_rows


def test_unique_check_counts_only_candidate_duplicate_ids(spark, monkeypatch):
    fact = create_dataframe(
        spark, [(key,) for key in [*"aaabbcd", None, None]], "`Event ID` string"
    )
    models = {"fact_user_events": fact}
    assert sorted_rows(fact.filter(UNIQUE_EVENTS.may_repeat(models)).distinct()) == [
        ("a",),
        ("b",),
    ]
    assert checks.check_report(models, [UNIQUE_EVENTS]).first().failures == 2
    monkeypatch.setattr(checks, "_LISTED_HASHES", 1)
    assert checks.check_report(models, [UNIQUE_EVENTS]).first().failures == 2
