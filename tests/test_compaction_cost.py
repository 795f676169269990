"""Test that compaction of daily partitions that fit in one file is shuffle-free and crash-safe."""

from unittest.mock import patch

import pyarrow.parquet as pq

from listenlake.incremental.fact import DailyFact
from tests.support import (
    data_files,
    make_payload,
    sorted_rows,
    shuffled_columns,
    make_staged_events,
    stopped_at,
)


def test_small_partitions_are_compacted_without_shuffle_even_after_crash(
    spark, folder, tmp_path
):
    fact = DailyFact(folder)
    event_types = ["seek", "pause", "play"]
    for event_type in event_types:
        timestamps = (f"2025-03-0{day}T10:00:00Z" for day in (1, 2, 3))
        fact.append_new(
            make_staged_events(
                spark, [make_payload(time=ts, kind=event_type) for ts in timestamps]
            )
        )
    rows_before = sorted_rows(fact.read())
    with patch.object(fact, "_sorted", wraps=fact._sorted) as sorted_spy:
        with stopped_at(fact, "_overwrite"):
            fact.compact()
        assert sorted_rows(fact.read()) == rows_before
        assert fact.compact()
    assert not any(shuffled_columns(call.args[0]) for call in sorted_spy.call_args_list)
    assert (sorted_rows(fact.read()), fact.compact()) == (rows_before, [])
    tables = [pq.ParquetFile(tmp_path / file).read() for file in data_files(folder)]
    assert [table["event_type"].to_pylist() for table in tables] == [
        sorted(event_types)
    ] * 3
