"""Test that sessions are built and stored with one shuffle, each task writing to one bucket."""

from unittest.mock import patch

from listenlake.incremental.sessions import NumberedSessions
from listenlake.models.sessions import SESSION_COLUMNS, SESSION_GAP, int_user_sessions
from listenlake.operators.sessionize import activity_spans, chained_spans, merge_spans
from listenlake.sources import tables
from tests.support import (
    assert_tables_equal,
    data_files,
    make_payload,
    shuffled_columns,
    make_staged_events,
)


def test_sessions_are_built_and_bucketed_with_one_shuffle(spark, folder, monkeypatch):
    num_buckets = spark.sparkContext.defaultParallelism
    timestamps = [f"2025-03-01T{time}:00Z" for time in ("10:20", "10:40", "12:00")]
    events = make_staged_events(
        spark,
        [
            make_payload(str(n), time=ts)
            for n in range(40 * num_buckets)
            for ts in timestamps
        ],
    )
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 60)
    sessions = NumberedSessions(folder)
    with patch.object(
        sessions._versions, "_sorted", wraps=sessions._versions._sorted
    ) as sort_spy:
        sessions.rebuild(events)
    assert len(shuffled_columns(sort_spy.call_args.args[0])) == 1
    assert len(data_files(folder)) == 2 * num_buckets
    assert_tables_equal(
        sessions.read().select(*SESSION_COLUMNS), int_user_sessions(events)
    )


def test_chained_spans_yield_same_sessions_regardless_of_partitioning(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    # Include gaps equal to the session gap, and gaps one microsecond longer or shorter.
    offset = "make_dt_interval(0, 0, 15 * pmod(hash(id), 400), pmod(hash(id, 1), 2) * 0.000001)"
    start = "if(id % 7 = 0, timestamp_ntz '0001-01-01', timestamp_ntz '2025-03-08')"
    events = session.range(0, 1_000, 1, 3).selectExpr(
        "string(id % 3) AS user_id",
        f"{start} + {offset} AS event_ts",
        "if(id % 2 = 0, NULL, 2147483647) AS duration",
    )
    chained, time_bucketed = (
        build_spans(events, SESSION_GAP)
        for build_spans in (chained_spans, activity_spans)
    )
    assert_tables_equal(
        merge_spans(chained, SESSION_GAP), merge_spans(time_bucketed, SESSION_GAP)
    )
