"""Test that a run's intermediate events are materialized without event IDs."""

from listenlake.incremental.progress import LoadWatermark
from listenlake.models.staging import EVENT_COLUMNS
from tests.support import make_payload, make_raw_events, sorted_rows, make_staged_events


def test_event_ids_are_passed_to_update_but_not_materialized(spark, folder):
    calls = []

    def update(events, token):
        stored_columns = spark.read.parquet(*events.inputFiles()).columns
        calls.append(
            ("event_id" in stored_columns, sorted_rows(events.select(*EVENT_COLUMNS)))
        )

    LoadWatermark(folder).advance(make_raw_events(spark, [make_payload()]), update)
    assert calls == [(False, sorted_rows(make_staged_events(spark, [make_payload()])))]
