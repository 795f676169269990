"""Event fact tables, partitioned by day for dashboards and updates, or by listener for lookups."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial
from itertools import accumulate
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from listenlake.incremental.periods import HourlyEventRanges, event_minute
from listenlake.models import staging
from listenlake.models.marts import deduplicate_events, duration_desc_order
from listenlake.models.staging import (
    EVENT_COLUMNS,
    filter_by_value_prefix,
    stg_user_events,
)
from listenlake.operators.joins import fits_broadcast, lookup, sieve
from listenlake.operators.ranking import first_per_key
from listenlake.session import run_concurrently
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.location import Location
from listenlake.sources.scratch import MaterializationScope, materialized
from listenlake.sources.tables import PartitionedTable, as_they_lie, num_sort_partitions

EVENTS_SCHEMA = (
    "event_id string, user_id string, episode_id string, event_ts timestamp_ntz, "
    "event_type string, duration int"
)
TARGET_FILE_BYTES = 128 << 20
LISTENER_BUCKETS = 32


def date_range(first: date, last: date) -> list[date]:
    """Return the dates from `first` to `last`, inclusive."""
    if last < first:
        raise ValueError(
            f"The range of days ends on {last}, before it starts on {first}"
        )
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def with_partition_columns(events: DataFrame) -> DataFrame:
    """Add the columns that `DailyFact` uses for partitioning and data skipping."""
    event_date = col("event_ts").cast("date")
    return events.withColumns(
        {"event_date": event_date, "event_minute": event_minute()}
    )


@contextmanager
def stored_events(events: DataFrame) -> Iterator[DataFrame]:
    """Temporarily materialize the output of `select_valid_events_with_raw_timestamp`.

    Rows are stored via `compact_parsed_rows` and without `event_id`, which is recomputed on read.
    """
    with materialized(staging.compact_parsed_rows(events.drop("event_id"))) as stored:
        restored = staging.restore_raw_timestamp(stored).withColumn(
            "event_id", staging.event_key()
        )
        yield restored.select(*events.columns)


def deduplicate_for_fact(
    events: DataFrame,
    order_by: Sequence[str] = (),
    known: DataFrame | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Deduplicate events into the fact table's layout, ranking by `order_by`, then longest duration.

    Events whose id is in the single-column DataFrame `known` are excluded. One range shuffle on
    time co-locates both duplicates and events of the same day, and can split even a hot timestamp.
    Spark sizes partitions by compressed bytes, unless `tasks` exceeds the default parallelism.
    """
    has_raw_timestamp = "timestamp" in events.columns
    if known is not None:
        id_matches = (
            staging.event_key() if has_raw_timestamp else col("event_id")
        ) == col("_known")
        new_events = staging.pack_events(events).join(
            known.toDF("_known"), id_matches, "left_anti"
        )
        events = staging.unpack_events(new_events)
    partition_args = (
        [tasks] if tasks > events.sparkSession.sparkContext.defaultParallelism else []
    )
    # Duplicates share all of these keys. In this order, grouping also sorts the rows for writing.
    dedup_keys = ["event_date", "event_type", "event_ts", "event_id"]
    if has_raw_timestamp:
        pair_hash = xxhash64(concat_ws("-", "user_id", "episode_id"))
        shuffled = staging.encode_events(events).repartitionByRange(
            *partition_args, "moment", pair_hash
        )
        rows = staging.decode_events(shuffled).withColumn("_pair", pair_hash)
        dedup_keys += ["timestamp", "moment", "_pair"]
    else:
        rows = events.repartitionByRange(*partition_args, "event_ts", "event_id")
    deduplicated = first_per_key(
        with_partition_columns(rows), dedup_keys, [*order_by, duration_desc_order()]
    )
    return deduplicated.drop("moment", "_pair")


class DailyFact(PartitionedTable):
    """Deduplicated events, partitioned by `event_date` and sorted by type and time within files.

    Duplicates share a timestamp, so an update only scans the days and minutes that its events fall
    in, however late they arrive. The time is also stored as `event_minute`, because Spark does not
    push `timestamp_ntz` predicates down to Parquet. The update methods read their staged `events`
    more than once, so these should be materialized. Passing the output of
    `select_valid_events_with_raw_timestamp` cuts the shuffle size by more than half.
    """

    def __init__(self, location: Location, extra_columns: Sequence[str] = ()):
        schema = ", ".join(
            [EVENTS_SCHEMA, "event_date date", "event_minute bigint", *extra_columns]
        )
        super().__init__(
            location, schema, partition="event_date", sort=["event_type", "event_ts"]
        )

    def read(self) -> DataFrame:
        return super().read().drop("event_minute")

    def during(self, time_ranges: HourlyEventRanges) -> DataFrame:
        """Return a superset of the events in `time_ranges`, skipping other days and most pages."""
        return self.read_partitions(time_ranges.days()).filter(
            time_ranges.touch("event_minute")
        )

    def copies_of(self, events: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose `event_id` appears in `events`."""
        time_ranges = HourlyEventRanges.of(events)
        return _find_candidate_duplicates(
            self.read_partitions(time_ranges.days()), events, time_ranges
        )

    def rebuild(self, events: DataFrame) -> None:
        """Overwrite the whole table, using tasks small enough to sort in memory."""
        self.replace(
            deduplicate_for_fact(events, tasks=num_sort_partitions(events.count())),
            as_they_lie,
        )

    def append_new(
        self, events: DataFrame, order_by: Sequence[str] = ()
    ) -> HourlyEventRanges:
        """Append the events that are not stored yet and return the time ranges scanned.

        Existing rows never change. Among new duplicates, the first by `order_by` is kept.
        """
        time_ranges = HourlyEventRanges.of(events)
        with MaterializationScope() as scope:

            def select_new_events(existing: DataFrame) -> DataFrame:
                existing_ids = scope.keep(
                    _find_candidate_duplicates(existing, events, time_ranges).select(
                        "event_id"
                    )
                )
                return deduplicate_for_fact(events, order_by, existing_ids)

            self.insert(time_ranges.days(), select_new_events, as_they_lie)
        return time_ranges

    def upsert(self, events: DataFrame) -> list[date]:
        """Upsert events with the same result as a rebuild, and return the days they fall on.

        Only those partitions are touched. New events are appended, so a partition is rewritten
        only if one of its rows is superseded.
        """
        time_ranges = HourlyEventRanges.of(events)
        days = time_ranges.days()
        self.recover()
        if not days:
            return days
        with MaterializationScope() as scope:
            existing = scope.keep(
                _find_candidate_duplicates(
                    self.read_partitions(days), events, time_ranges
                )
            )
            existing_ids = existing.select("event_id")
            if count := existing_ids.count():
                matched = lookup(
                    sieve(events, existing_ids, count),
                    existing_ids,
                    "event_id",
                    "left_semi",
                )
                deduplicated = deduplicate_events(
                    existing.union(
                        with_partition_columns(matched).select(*self.columns)
                    )
                )
                self._exchange(scope.keep(deduplicated.subtract(existing)))
            self.append(deduplicate_for_fact(events, known=existing_ids), as_they_lie)
        return days

    def erase(self, user_ids: DataFrame, remaining: DataFrame) -> None:
        """Delete the given listeners' rows, matching a rebuild from the `remaining` events.

        Event ids for listener a-b and episode c collide with those for listener a and episode b-c,
        so deleting a row may require restoring an event that was dropped as its duplicate. If this
        is interrupted, the table must be rebuilt.
        """
        pair = concat_ws("-", "user_id", "episode_id").alias("pair")
        has_hyphen = col("user_id").contains("-") | col("episode_id").contains("-")
        self.recover()
        pairs = self.read().filter(has_hyphen).select("user_id", pair)
        to_delete = lookup(
            sieve(pairs, user_ids, user_ids.count()), user_ids, "user_id", "left_semi"
        )
        with materialized(to_delete.select("pair").distinct()) as deleted_pairs:
            self.remove(user_ids)
            if count := deleted_pairs.count():
                candidates = sieve(remaining.select("*", pair), deleted_pairs, count)
                with materialized(
                    lookup(candidates, deleted_pairs, "pair", "left_semi").drop("pair")
                ) as to_restore:
                    self.append_new(to_restore)

    def backfill(self, raw: DataFrame, first: date, last: date) -> None:
        """Rebuild a date range from the raw event table, regardless of load time."""
        events = stg_user_events(
            filter_by_value_prefix(raw, commonprefix([str(first), str(last)]))
        )
        in_range = with_partition_columns(events).filter(
            col("event_date").between(first, last)
        )
        self.rewrite(
            date_range(first, last), lambda existing: deduplicate_events(in_range)
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[date]:
        """Rewrite the partitions whose files are far from the target size and return their dates.

        A partition qualifies if one file exceeds twice the target, or if it has several that
        average under a quarter of it. Small files overstate the compacted size, so a second pass
        corrects the file count using the merged sizes.
        """
        has_small_files = (col("files") > 1) & (
            col("bytes") * 4 < col("files") * target_bytes
        )
        needs_compaction = has_small_files | (col("largest") > 2 * target_bytes)
        rewritten = set()
        for _ in range(2):
            sizes = (
                self.file_sizes()
                .filter(needs_compaction)
                .select("event_date", "bytes")
                .collect()
            )
            if not sizes:
                break
            files_per_day = {
                date.fromisoformat(day): math.ceil(size / target_bytes)
                for day, size in sizes
            }
            multi_file_days = {
                day: count for day, count in files_per_day.items() if count > 1
            }
            merge_jobs = [
                partial(self._merge_day, day)
                for day in files_per_day
                if day not in multi_file_days
            ]
            run_concurrently(self.spark, merge_jobs)
            self.rewrite(
                multi_file_days,
                lambda existing: existing,
                partial(_repartition_by_output_file, multi_file_days),
            )
            rewritten |= files_per_day.keys()
        return sorted(rewritten)

    def count_day(self, day: date, event_type: str) -> DataFrame:
        """Return one row with a day's total and `event_type` counts, reading only its partition."""
        return self.read_partitions([day]).select(
            lit(day).alias("event_date"),
            F.count("*").alias("all_events"),
            count_if(col("event_type") == event_type).alias("typed_events"),
        )

    def _merge_day(self, day: date) -> None:
        """Coalesce a partition into one file. A single task reads and writes it, with no shuffle."""
        self._overwrite(self.read_partitions([day]).coalesce(1), [self._folder(day)])

    def _exchange(self, rows: DataFrame) -> None:
        """Replace stored rows with `rows`, matching on `event_id`."""
        ids, arrange = rows.select("event_id"), None
        if fits_broadcast(ids):
            ids, arrange = broadcast(ids), as_they_lie

        def replace_matched_rows(existing: DataFrame) -> DataFrame:
            return existing.join(ids, "event_id", "left_anti").unionByName(
                self._arrange(rows)
            )

        self.rewrite(self.partitions_of(rows), replace_matched_rows, arrange)


class ListenerFact(PartitionedTable):
    """Deduplicated events, partitioned by `user_id` hash bucket and sorted by listener and time.

    A lookup reads one bucket. Its files hold separate ranges of listeners, so Parquet statistics
    skip every file and page but the listener's. The bucket count is stored with the table, so
    readers need not know it.
    """

    def __init__(self, location: Location):
        schema = f"{EVENTS_SCHEMA}, user_bucket int"
        super().__init__(
            location, schema, partition="user_bucket", sort=["user_id", "event_ts"]
        )
        self._bucket_count = location / "_buckets"

    def rebuild(self, events: DataFrame, buckets: int = LISTENER_BUCKETS) -> None:
        """Overwrite the whole table. About one bucket per gigabyte keeps a lookup to a few files."""
        self.replace(
            deduplicate_events(events).withColumn("user_bucket", _bucket(buckets))
        )
        self._bucket_count.write_text(str(buckets))

    def events_of(self, user_id: str) -> DataFrame:
        """Return all events for one listener."""
        lookup_key = create_dataframe(self.spark, [(user_id,)], "user_id string")
        bucket = lookup_key.select(
            _bucket(int(self._bucket_count.read_text()))
        ).first()[0]
        rows = self.read_partitions([bucket])
        return rows.filter(col("user_id") == user_id).select(*EVENT_COLUMNS)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition by bucket, listener and time, so even a hot key is split across files."""
        return rows.repartitionByRange(self.partition, *self.sort)


def _find_candidate_duplicates(
    existing: DataFrame, events: DataFrame, time_ranges: HourlyEventRanges
) -> DataFrame:
    """Return existing rows whose id hash matches an event's, prefiltering to limit the shuffle."""
    ids = events.select("event_id")
    id_hash = xxhash64("event_id")
    count = sum(span.events for span in time_ranges.spans)
    candidates = sieve(existing.filter(time_ranges.touch("event_minute")), ids, count)
    return candidates.join(
        ids.select(id_hash.alias("_code")), id_hash == col("_code"), "left_semi"
    )


def _repartition_by_output_file(
    files_per_day: dict[date, int], rows: DataFrame
) -> DataFrame:
    """Repartition rows into one Spark partition per output file planned for their day."""
    *offsets, total_files = accumulate(files_per_day.values(), initial=0)
    plan_rows = zip(files_per_day, files_per_day.values(), offsets, strict=True)
    file_plan = create_dataframe(
        rows.sparkSession, plan_rows, "event_date date, files int, first_file int"
    )
    partition_id = col("first_file") + pmod(F.hash("event_id"), "files")
    return (
        rows.join(file_plan, "event_date")
        .repartitionById(total_files, partition_id)
        .select(*rows.columns)
    )


def _bucket(buckets: int) -> Column:
    return pmod(xxhash64("user_id"), lit(buckets)).cast("int")
