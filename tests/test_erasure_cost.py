"""Erasure filters the stored files and avoids rebuilding data that can be reused."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from listenlake.incremental.fact import DailyFact
from listenlake.operators import joins
from listenlake.plans import queries
from listenlake.sources import tables
from listenlake.sources.inputs import SCHEMAS, create_dataframe
from tests.support import make_payload, make_raw_events, sorted_rows


@pytest.mark.parametrize(
    ("keys", "large", "shuffles"), [(9, 1, 0), (9, 1 << 30, 0), (0, 1, 1)]
)
def test_small_key_set_is_removed_without_shuffle(
    spark, folder, monkeypatch, keys, large, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_KEYS", keys)
    monkeypatch.setattr(tables, "_LARGE_PARTITION_BYTES", large)
    log_table = tables.LogTable(folder, "id bigint")
    log_table.append(spark.range(3), "007")
    log_table.append(spark.range(1, 2), "emptied")
    with patch.object(
        log_table.commits, "_arrange", wraps=log_table.commits._arrange
    ) as shuffle_spy:
        log_table.commits.remove(spark.range(1, 2))
    assert shuffle_spy.call_count == shuffles
    assert sorted_rows(log_table.commits.read()) == [(0, "007"), (2, "007")]


def test_erasure_restores_deduplicated_event_without_second_rebuild(spark, tmp_path):
    # The first two events share an event_id, and deduplication keeps the one from the listener being erased.
    events = [
        make_payload("a-b", "c", duration=9),
        make_payload("a", "b-c"),
        make_payload("a", "e"),
    ]
    users_df = create_dataframe(
        spark, [("a", None, "DE"), ("a-b", None, "DE")], SCHEMAS["raw_users"]
    )
    extract_date_expr = (
        "if(user_id = 'a', date '2025-03-02', date '2025-03-01') AS extract_date"
    )
    input_tables = {
        "raw_event_files": make_raw_events(spark, events),
        "raw_users": users_df,
        "raw_episodes": create_dataframe(spark, [], SCHEMAS["raw_episodes"]),
        "user_extracts": users_df.selectExpr(extract_date_expr, "*"),
    }
    for name, df in input_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    with patch.object(
        DailyFact, "rebuild", autospec=True, side_effect=DailyFact.rebuild
    ) as rebuild_spy:
        report = sorted_rows(
            queries.erase_listeners(spark, str(tmp_path), out=str(tmp_path / "out"))
        )
    assert rebuild_spy.call_count == 1
    assert {("fact_user_events", 2, 2, 1), ("stg_user_events", 3, 2, 0)} <= set(report)
    file_metadata = [
        pq.read_metadata(file) for file in (tmp_path / "out").rglob("*.parquet")
    ]
    assert {
        meta.row_group(0).column(0).compression
        for meta in file_metadata
        if meta.num_rows
    } == {"ZSTD"}
