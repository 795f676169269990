"""Tests for quarantine replay, listener erasure and publishing valid rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from listenlake.plans import queries
from listenlake.plans.maintenance import erase_listeners, replay_quarantine
from listenlake.plans.warehouse import RAW_TABLES, Warehouse
from listenlake.sources.inputs import SCHEMAS, create_dataframe
from tests.support import (
    data_files,
    make_payload,
    make_raw_events,
    sorted_rows,
    stopped_at,
)


@pytest.fixture(params=["awkward", "empty"])
def small_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def read_raw_tables(data_dir: str) -> dict[str, pa.Table]:
    return {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in RAW_TABLES}


def test_replay_recovers_rows_exactly_once_across_interruptions(spark, folder):
    recoverable_payload = make_payload(
        kind=" PLAY", time=" 2025-03-01 10:00:00Z", duration=10
    )
    other_payloads = [
        make_payload(duration=1),
        make_payload(kind="skip"),
        make_payload(time="2025-03-05T10:00:00Z", user="v"),
    ]
    warehouse = Warehouse(folder)
    warehouse.register_views()
    warehouse.raw_events.append(
        make_raw_events(spark, [recoverable_payload, *other_payloads]), "first"
    )
    warehouse.catch_up()
    unaffected_locations = [
        warehouse.raw_events.location,
        warehouse.events.fact.location / "event_date=2025-03-05",
    ]
    files_before = list(map(data_files, unaffected_locations))
    with stopped_at(warehouse.events.listeners, "refresh"):
        replay_quarantine(warehouse)
    assert replay_quarantine(warehouse).isEmpty()
    assert list(map(data_files, unaffected_locations)) == files_before

    warehouse.raw_events.append(make_raw_events(spark, [recoverable_payload]), "again")
    assert replay_quarantine(warehouse).count() == 1
    assert sorted_rows(spark.sql("SELECT event_type FROM stg_user_events_invalid")) == [
        ("skip",)
    ]
    assert sorted_rows(spark.sql("SELECT `Duration` FROM fact_user_events")) == [
        (None,),
        (10,),
    ]
    metrics_df = spark.sql(
        "SELECT user_id, avg_session_duration FROM mart_user_session_metrics"
    )
    assert sorted_rows(metrics_df) == [("u", 21.0), ("v", 0.0)]


def test_retried_erasure_removes_listener_and_preserves_other_data(spark, folder):
    # The listeners' first events share an event_id, and deduplication keeps the one from the listener being erased.
    erased_user, retained_user = "a-secret", "a"
    first_batch = [
        make_payload(erased_user, "c", duration=9),
        make_payload(retained_user, "secret-c"),
        make_payload(erased_user, kind="skip"),
    ]
    users_df = create_dataframe(
        spark,
        [(user, None, "DE") for user in (erased_user, retained_user, None)],
        SCHEMAS["raw_users"],
    )
    warehouse = Warehouse(folder)
    warehouse.store_raw("raw_users", users_df)
    warehouse.histories["users"].apply(
        users_df.selectExpr("date '2025-03-01' AS extract_date", "*")
    )
    for batch_id, payloads in {
        "first": first_batch,
        "second": [make_payload(erased_user), make_payload(retained_user)],
    }.items():
        warehouse.raw_events.append(make_raw_events(spark, payloads), batch_id)
        warehouse.catch_up()
    warehouse.register_views()

    erasure_ids_df = create_dataframe(
        spark, [(erased_user,), (erased_user,), (None,), ("A",)], "id string"
    )
    with stopped_at(warehouse.events.listeners, "rebuild"):
        erase_listeners(warehouse, erasure_ids_df)
    erase_listeners(warehouse, erasure_ids_df)
    file_contents = [
        pq.ParquetFile(file).read().to_pylist()
        for file in Path(folder.path).rglob("*.parquet")
    ]
    assert erased_user not in str(file_contents)
    assert sorted_rows(warehouse.mart("mart_top_episodes")) == [
        ("e", 1, 0, 0.0),
        ("secret-c", 1, 0, 0.0),
    ]
    assert (
        warehouse.raw_events.read().count()
        == warehouse.mart("fact_user_events").count()
        == 2
    )
    assert sorted_rows(spark.sql("SELECT `User ID` FROM dim_users")) == [
        (None,),
        (retained_user,),
    ]
    assert sorted_rows(spark.sql("SELECT user_id FROM users_history")) == [
        (retained_user,)
    ]
