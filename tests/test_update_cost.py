"""Incremental warehouse updates append files and avoid rewriting existing ones where possible."""

from listenlake.models.sessions import int_user_sessions
from listenlake.plans.warehouse import Warehouse
from tests.support import (
    assert_tables_equal,
    data_files,
    make_payload,
    make_raw_events,
    make_staged_events,
)


def test_incremental_load_rewrites_no_fact_partitions_and_does_not_store_session_id(
    spark, folder
):
    batches = [
        [make_payload(duration=5)],
        [make_payload(duration=1), make_payload(time="2025-03-01T07:00:00Z")],
    ]
    warehouse, file_snapshots = Warehouse(folder), []
    for batch_id, payloads in enumerate(batches):
        warehouse.raw_events.append(
            make_raw_events(spark, payloads), f"load-{batch_id}"
        )
        warehouse.catch_up()
        file_snapshots.append(data_files(warehouse.events.fact.location))
    assert file_snapshots[0].items() < file_snapshots[1].items()
    assert (
        "session_id"
        not in spark.read.parquet(warehouse.events.sessions.location.path).columns
    )
    expected_df = int_user_sessions(make_staged_events(spark, batches[0] + batches[1]))
    assert_tables_equal(warehouse.models()["int_user_sessions"], expected_df)
