"""An upsert rewrites a date partition only when it replaces an existing event."""

import pytest

from listenlake.incremental.fact import DailyFact
from listenlake.models.staging import (
    parse_events,
    select_valid_events_with_raw_timestamp,
)
from listenlake.operators import joins
from tests.support import (
    data_files,
    make_payload,
    make_raw_events,
    sorted_rows,
    stopped_at,
)


@pytest.mark.parametrize("keys", [1, 100])
def test_upsert_rewrites_only_partitions_with_superseded_events_even_after_failure(
    spark, folder, monkeypatch, keys
):
    def make_events(*rows):
        payloads = [
            make_payload(user, time=f"2025-03-0{day}T10:00:00Z", duration=duration)
            for user, day, duration in rows
        ]
        return select_valid_events_with_raw_timestamp(
            parse_events(make_raw_events(spark, payloads))
        )

    monkeypatch.setattr(joins, "BROADCAST_KEYS", keys)
    fact = DailyFact(folder)
    fact.rebuild(make_events(("a", 1, 5), ("a", 2, 1), ("b", 2, None), ("c", 2, 3)))
    first_day_files = data_files(folder / "event_date=2025-03-01")
    updates_df = make_events(
        ("a", 1, 4), ("b", 1, 6), ("a", 2, 7), ("b", 2, 8), ("d", 2, 9)
    )
    with stopped_at(fact, "append"):
        fact.upsert(updates_df)
    assert len(fact.upsert(updates_df)) == 2
    assert sorted_rows(fact.read().select("duration")) == [
        (3,),
        (5,),
        (6,),
        (7,),
        (8,),
        (9,),
    ]
    assert (
        first_day_files.items() < data_files(folder / "event_date=2025-03-01").items()
    )
