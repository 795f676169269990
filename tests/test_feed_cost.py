"""Writing a micro-batch to the fact table takes a single shuffle that excludes event_id."""

from unittest.mock import patch

from listenlake.streaming import feeds, figures
from tests.support import make_payload, make_raw_events, sorted_rows, shuffled_columns

BATCH = [
    make_payload(duration=1),
    make_payload(duration=2),
    make_payload(time="2025-03-01T10:00:00+02:00"),
]


def assert_one_shuffle_without_ids(job: feeds.FactFeed) -> None:
    with patch.object(job.fact, "_sorted", wraps=job.fact._sorted) as sort_spy:
        job.apply(make_raw_events(job.spark, BATCH), "first")
    (columns,) = shuffled_columns(sort_spy.call_args.args[0])
    assert "event_id" not in columns


def test_fact_feed_shuffles_batch_once(folder):
    job = feeds.FactFeed(folder)
    assert_one_shuffle_without_ids(job)
    assert sorted_rows(job.read().select("duration")) == [(None,), (2,)]


def test_hourly_activity_shuffles_batch_once_for_fact_write(spark, folder):
    job = figures.HourlyCountryActivity(
        folder, spark.sql("SELECT 'u' user_id, 'DE' country")
    )
    assert_one_shuffle_without_ids(job)
    assert sorted_rows(job.read().drop("hour_start")) == [("DE", 2, 2, 0, 1)]
