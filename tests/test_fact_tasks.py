"""Fact table builds scale by adding tasks while keeping rows per task bounded."""

import pyarrow.parquet as pq

from listenlake.incremental.fact import DailyFact
from listenlake.models.staging import (
    parse_events,
    select_valid_events_with_raw_timestamp,
)
from listenlake.sources import tables
from tests.support import data_files, make_payload, make_raw_events


def test_rebuild_bounds_rows_per_task(spark, folder, tmp_path, monkeypatch):
    event_count = 400 * spark.sparkContext.defaultParallelism
    raw_df = make_raw_events(spark, [make_payload(str(i)) for i in range(event_count)])
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 100)
    DailyFact(folder).rebuild(
        select_valid_events_with_raw_timestamp(parse_events(raw_df))
    )
    rows_per_task = [
        pq.read_metadata(tmp_path / file).num_rows for file in data_files(folder)
    ]
    assert sum(rows_per_task) == event_count
    assert max(rows_per_task) <= 200
