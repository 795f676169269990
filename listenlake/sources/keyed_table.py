"""A merge-on-read table with one current row per key. Update cost scales with the rows changed."""

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StringType

from listenlake.operators.joins import sieve
from listenlake.sources.inputs import parse_schema
from listenlake.sources.journal import Journal
from listenlake.sources.location import Location
from listenlake.sources.tables import Transform, PartitionedTable, validate_token

_COMPACTED_VERSION = 0
_KEY_COUNT_THRESHOLD = 10_000


class _VersionState(NamedTuple):
    """The committed versions: all versions up to `latest`, excluding those in `aborted`.

    Keys are unique across the versions up to `base`. `token` identifies the latest write.
    """

    buckets: int
    base: int = _COMPACTED_VERSION
    latest: int = _COMPACTED_VERSION
    aborted: Sequence[int] = ()
    token: str | None = None


class KeyedTable:
    """A table of versioned upserts and deletes, hash-bucketed by the first key column.

    In a table keyed by listener or episode, a batch's changes are spread across all files, so
    copy-on-write would rewrite the whole table. Instead, a batch appends its changes and reads only
    the buckets containing its keys. Each write also compacts one in every `compact_every` buckets,
    round-robin, replacing their files. No bucket accumulates more than `compact_every` appends, and
    with five-minute batches the whole table is compacted about once a day.

    The number of `buckets` is fixed at the first write and defaults to the cluster's core count.
    Writes carry an idempotency token and are skipped if that token is already committed.
    """

    def __init__(
        self,
        location: Location,
        schema: str,
        keys: Sequence[str],
        sort: str | None = None,
        buckets: int | None = None,
        compact_every: int = 256,
    ):
        self.spark = location.spark
        self.location = location
        self.columns = parse_schema(schema).fieldNames()
        self.keys = list(keys)
        self.compact_every = compact_every
        self._values = [name for name in self.columns if name not in self.keys]
        self._empty = _VersionState(
            buckets or self.spark.sparkContext.defaultParallelism
        )
        self._journal = Journal(location / "_journal")
        storage_schema = f"{schema}, _deleted boolean, _version bigint, key_bucket int"
        self._versions = PartitionedTable(
            location, storage_schema, "key_bucket", [sort or self.keys[0]]
        )

    def has(self, token: str) -> bool:
        return self._marker(token).exists() or self.latest_token() == token

    def latest_token(self) -> str | None:
        return self._state().token

    def read(
        self, where: Column | str = "true", matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, applying the optional filters before any shuffle.

        `matching` must contain the first key column and may contain other key columns. `where` is
        pushed down to the scan; if it is true for one version of a row, it must be true for all
        later versions. Consume the result before the next write to the table.
        """
        state = self._state()
        if matching is None or state.token is None:
            versions_df = self._versions.read()
        else:
            versions_df = _join_null_safe(
                self._around(matching, state), matching, "left_semi"
            )
        return self._current(
            versions_df.filter(where), state, narrowed=matching is not None
        )

    def merge(self, df: DataFrame, token: str, delete: Column | None = None) -> None:
        """Upsert rows, deleting those that match the `delete` condition. Keys must be unique."""
        if self.has(token):
            return
        state, version = self._begin()
        self._versions.append(self._versioned(df, state, version, delete))
        base_version = version if state.token is None else state.base
        self._journal.append(
            state._replace(base=base_version, latest=version, token=token)
        )
        if version - base_version >= self.compact_every:
            self.compact(
                range(version % self.compact_every, state.buckets, self.compact_every)
            )

    def merge_difference(
        self, before_df: DataFrame, after_df: DataFrame, token: str
    ) -> None:
        """Diff the stored rows in `before_df` against `after_df` and merge only the changes."""
        values = struct(*self._values)
        old_df = before_df.select(*self.keys, values.alias("_old"))
        new_df = after_df.select(*self.keys, values.alias("_new"))
        diff_df = old_df.join(new_df, self.keys, "full").filter("NOT (_old <=> _new)")
        changes_df = diff_df.withColumn("_row", coalesce("_new", "_old")).select(
            "*", "_row.*"
        )
        self.merge(changes_df, token, delete=isnull("_new"))

    def add_counts(
        self, counts_df: DataFrame, token: str, derive: Transform = lambda df: df
    ) -> None:
        """Increment the stored counts for the given keys. `derive` computes the non-count columns."""
        stored_df = self.read(matching=counts_df.select(*self.keys)).select(
            *counts_df.columns
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in counts_df.columns
            if name not in self.keys
        ]
        self.merge(
            derive(stored_df.union(counts_df).groupBy(*self.keys).agg(*sum_exprs)),
            token,
        )

    def dealt_out(self, df: DataFrame, min_partitions: int) -> DataFrame:
        """Repartition into at least `min_partitions`, each holding one `key_share` of one bucket.

        Results grouped by `key_share` and the first key can be written without another shuffle.
        """
        num_buckets = self._state().buckets
        num_partitions = num_buckets * math.ceil(min_partitions / num_buckets)
        sharded_df = df.withColumn(
            "key_share", self._bucket(_VersionState(num_partitions))
        )
        return sharded_df.repartitionById(num_partitions, col("key_share"))

    def replace(self, df: DataFrame, repartition: Transform | None = None) -> None:
        """Overwrite the whole table with `df`. Keys must be unique."""
        state, version = self._begin()
        self._versions.replace(
            self._versioned(df, state, _COMPACTED_VERSION), repartition
        )
        self._journal.append(
            state._replace(base=version, latest=version, token="replaced")
        )

    def remove(self, keys: DataFrame) -> None:
        """Hard-delete all versions of the given keys, unlike `merge`, which writes tombstones."""
        self._versions.remove(keys)

    def compact(self, buckets: Collection[int]) -> None:
        """Rewrite the given buckets, keeping only the current rows."""
        state = self._state()
        self._versions.rewrite(
            buckets,
            lambda df: self._versioned(
                self._current(df, state), state, _COMPACTED_VERSION
            ),
        )

    def recover(self) -> None:
        """Complete an interrupted compaction. Call this before reading rows for an update."""
        self._versions.recover()

    def _state(self) -> _VersionState:
        return _VersionState(*self._journal.latest() or self._empty)

    def _begin(self) -> tuple[_VersionState, int]:
        """Allocate a new version, marked as aborted until a later journal entry commits it."""
        state = self._state()
        if state.token is not None:
            self._marker(state.token).touch()
        version = max([state.latest, *state.aborted]) + 1
        self._journal.append(state._replace(aborted=[*state.aborted, version]))
        return state, version

    def _marker(self, token: str) -> Location:
        return self.location / "_tokens" / validate_token(token)

    def _bucket(self, state: _VersionState) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(state.buckets)).cast("int")

    def _versioned(
        self,
        df: DataFrame,
        state: _VersionState,
        version: int,
        delete: Column | None = None,
    ) -> DataFrame:
        is_deleted = lit(False) if delete is None else delete
        return df.withColumns(
            {
                "_deleted": is_deleted,
                "_version": lit(version),
                "key_bucket": self._bucket(state),
            }
        )

    def _around(self, keys_df: DataFrame, state: _VersionState) -> DataFrame:
        """Read the buckets for the given keys, with a range filter on string keys to skip pages.

        Large key sets may not fit in a broadcast, so in that case pre-filter rows before the join.
        """
        key = col(self.keys[0])
        is_string_key = isinstance(keys_df.schema[self.keys[0]].dataType, StringType)
        bound_exprs = F.min(key.cast("string")).alias("low"), F.max(
            key.cast("string")
        ).alias("high")
        by_bucket = keys_df.groupBy(self._bucket(state).alias("bucket"))
        bucket_stats = by_bucket.agg(*bound_exprs, count("*").alias("wanted")).collect()
        self.recover()
        df = self._versions.read_partitions([row.bucket for row in bucket_stats])
        bounds = [
            bound
            for row in bucket_stats
            for bound in (row.low, row.high)
            if bound is not None
        ]
        if is_string_key and bounds:
            df = df.filter(key.between(min(bounds), max(bounds)) | key.isNull())
        if (
            key_count := sum(row.wanted for row in bucket_stats)
        ) >= _KEY_COUNT_THRESHOLD:
            return sieve(df, keys_df.to(df.select(*keys_df.columns).schema), key_count)
        return df

    def _current(
        self, versions_df: DataFrame, state: _VersionState, narrowed: bool = False
    ) -> DataFrame:
        version = col("_version")
        df = versions_df.filter(
            (version <= state.latest) & ~version.isin(list(state.aborted))
        )
        if state.latest > state.base and narrowed:
            df = self._latest(df)
        elif state.latest > state.base:
            # The base holds most of the rows, so anti-join it instead of aggregating it.
            base_df = df.filter(version <= state.base)
            changes_df = df.filter(version > state.base)
            unchanged_df = _join_null_safe(
                base_df, changes_df.select(*self.keys), "left_anti"
            )
            df = unchanged_df.drop("key_bucket").unionByName(self._latest(changes_df))
        return self._completed(df.filter("NOT _deleted")).select(*self.columns)

    def _completed(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to add any `columns` that are derived rather than stored."""
        return df

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest = F.max(struct("_version", "_deleted", *self._values)).alias("_latest")
        return (
            versions_df.groupBy(*self.keys).agg(latest).select(*self.keys, "_latest.*")
        )


def _join_null_safe(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Perform a null-safe semi- or anti-join on all columns of `keys`."""
    join_condition = " AND ".join(
        f"stored.`{name}` <=> wanted.`{name}`" for name in keys.columns
    )
    return df.alias("stored").join(keys.alias("wanted"), expr(join_condition), how)
