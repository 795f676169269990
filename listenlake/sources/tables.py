"""Parquet-backed tables that let a job be safely rerun after an interruption at any point.

Data is only replaced through Spark's staged overwrite, which writes to a staging folder and swaps
in whole partitions once every task has succeeded. A failed write therefore changes nothing.
All tables assume a single writer and, like Spark's own checkpoints, a file system with atomic
renames.
"""

import math
import random
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, regexp_extract

from listenlake.operators.joins import fits_broadcast, lookup
from listenlake.sources.inputs import create_dataframe, parse_schema
from listenlake.sources.journal import Journal
from listenlake.sources.location import Location

Transform = Callable[[DataFrame], DataFrame]

# Spark's default codec has no entropy coding, so it does not compress hex IDs and digits.
COMPRESSION = "zstd"
# Partitions of at least this size justify a separate write.
_LARGE_PARTITION_BYTES = 32 << 20
# A task can sort this many narrow rows in about 250 MB of memory.
ROWS_PER_TASK = 1_000_000


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged, skipping the shuffle for data already clustered by partition."""
    return rows


def num_sort_partitions(rows: int) -> int:
    """Return the number of partitions needed to sort this many rows without spilling to disk."""
    return max(1, math.ceil(rows / ROWS_PER_TASK))


def published_location(folder: Location, name: str) -> Location:
    """Return a published table's location. Spark only stages writes to `key=value` folders."""
    return folder / f"table={name}"


def publish(rows: DataFrame, folder: Location, name: str) -> DataFrame:
    """Create or overwrite an unpartitioned table, and read it back."""
    location = published_location(folder, name)
    replace_folder(rows, location)
    return folder.spark.read.schema(rows.schema).parquet(location.literal)


def replace_folder(
    rows: DataFrame,
    target: Location,
    sort_columns: Sequence[Column] = (),
    **options: object,
) -> None:
    """Create or overwrite a folder named `<column>=<value>`. The default format is Parquet."""
    partition_column, _, value = target.name.partition("=")
    sorted_df = rows.withColumn(partition_column, lit(value)).sortWithinPartitions(
        partition_column, *sort_columns
    )
    overwrite_partitions(
        sorted_df, target.parent, partition_column, [target], **options
    )
    if not any(target.glob("part-*")):
        # Readers need a file with the schema even when there are no rows.
        rows.limit(0).write.save(target.path, mode="append", **options)


def overwrite_partitions(
    rows: DataFrame,
    table: Location,
    partition: str,
    folders: Iterable[Location],
    **options: object,
) -> None:
    """Overwrite the partitions present in `rows`, and truncate any `folders` that get no rows."""
    old_files = [
        file for folder in folders if (file := next(folder.glob("part-*"), None))
    ]
    writer = rows.write.partitionBy(partition).option(
        "partitionOverwriteMode", "dynamic"
    )
    if "format" not in options:
        writer = writer.option("compression", COMPRESSION)
    writer.save(table.path, mode="overwrite", **options)
    for file in old_files:
        if file.exists():
            truncate(file.parent)


def truncate(location: Location) -> None:
    """Truncate a table if it exists, regardless of its layout."""
    if location.exists():
        # A partitioned write of an empty DataFrame produces no data files.
        empty_df = create_dataframe(location.spark, [], "part int, value int")
        writer = empty_df.write.partitionBy("part").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(location.path)


class Table:
    """A Parquet table with an explicit schema. It reads as empty until the first write."""

    def __init__(self, location: Location, schema: str):
        self.spark = location.spark
        self.location = location
        self.schema = schema
        self.columns = parse_schema(schema).fieldNames()

    def read(self) -> DataFrame:
        return self._scan([self.location])

    def _scan(self, folders: Iterable[Location]) -> DataFrame:
        paths = [folder.literal for folder in folders if folder.exists()]
        if not paths:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return self._conform(reader.parquet(*paths))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.to(parse_schema(self.schema))


class PartitionedTable(Table):
    """A table partitioned by one column, with rows sorted within each file."""

    def __init__(
        self, location: Location, schema: str, partition: str, sort: Sequence[str] = ()
    ):
        super().__init__(location, schema)
        self.partition = partition
        self.sort = tuple(sort)

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the given partitions without opening or listing any others."""
        return self._scan(map(self._folder, sorted(values)))

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values in `rows`. The list is small: one per folder."""
        return sorted(
            row[0] for row in rows.select(self.partition).distinct().collect()
        )

    def replace(self, rows: DataFrame, repartition: Transform | None = None) -> None:
        self.recover()
        self._overwrite(
            (repartition or self._arrange)(self._conform(rows)),
            self.location.glob("*=*"),
        )

    def append(self, rows: DataFrame, repartition: Transform | None = None) -> None:
        """Append rows. This is not atomic, so an interruption may leave a partial write."""
        self.recover()
        # A unique attempt ID prevents this write from committing files left by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(
                31
            )
        }
        partitioned_df = (repartition or self._arrange)(self._conform(rows))
        writer = self._sorted(partitioned_df).write.options(**options)
        writer.parquet(self.location.path, "append", self.partition, COMPRESSION)

    def insert(
        self,
        values: Collection,
        missing: Transform,
        repartition: Transform | None = None,
    ) -> None:
        """Pass the given partitions' stored rows to `missing` and append the new rows it returns.

        A retry sees any rows written by an interrupted attempt and appends only the remainder.
        """
        self.recover()
        if values:
            self.append(missing(self.read_partitions(values)), repartition)

    def rewrite(
        self,
        values: Collection,
        transform: Transform,
        repartition: Transform | None = None,
    ) -> None:
        """Apply `transform` to the given partitions and overwrite them, leaving others untouched.

        `repartition` controls how rows are grouped into files. Partitions are swapped in one at a
        time, so `transform` must be idempotent for an interrupted rewrite to be retried safely.
        """
        self.recover()
        if values:
            transformed_df = self._conform(transform(self.read_partitions(values)))
            self._overwrite(
                (repartition or self._arrange)(transformed_df),
                map(self._folder, values),
            )

    def remove(self, keys: DataFrame, with_keys: Transform = lambda rows: rows) -> None:
        """Delete rows by key, rewriting affected partitions. `with_keys` can derive key columns."""
        can_broadcast = fits_broadcast(keys)

        def join_with_keys(how: str, rows: DataFrame) -> DataFrame:
            return lookup(
                with_keys(rows),
                broadcast(keys) if can_broadcast else keys,
                keys.columns,
                how,
            )

        self.recover()
        affected_partitions = self.partitions_of(
            join_with_keys("left_semi", self._scan([self.location]))
        )
        rewrite = self._thin_out if can_broadcast else self.rewrite
        rewrite(affected_partitions, partial(join_with_keys, "left_anti"))

    def file_sizes(self) -> DataFrame:
        """Return the file count, total bytes and largest file size for each partition.

        Only file metadata is read. Partition values are returned as strings.
        """
        self.recover()
        self.location.make_folder()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_value = regexp_extract("path", "=([^/]*)/[^/]*$", 1).alias(
            self.partition
        )
        size_exprs = F.sum("length").alias("bytes"), F.max("length").alias("largest")
        files_by_partition = reader.load(self.location.literal).groupBy(partition_value)
        return files_by_partition.agg(count("*").alias("files"), *size_exprs)

    def recover(self) -> None:
        """Complete an interrupted partition swap. Writers call this before reading or writing.

        Spark deletes a partition before moving its replacement in, and a job can die in between.
        """
        for success_marker in self.location.glob(".spark-staging-*/_SUCCESS"):
            for staged_partition in success_marker.parent.glob("*=*"):
                if not (self.location / staged_partition.name).exists():
                    staged_partition.move_to(self.location / staged_partition.name)

    def _thin_out(self, values: Collection, filter_rows: Transform) -> None:
        """Filter and rewrite the given partitions without a shuffle.

        Spark sorts each task's rows by the partition column unless it is a literal. To avoid that
        sort, large partitions are written one at a time when the table has no sort columns.
        """
        large_partitions = set()
        if values and not self.sort:
            sizes_df = self.file_sizes().filter(col("bytes") >= _LARGE_PARTITION_BYTES)
            large_partitions = set(self.partitions_of(sizes_df))
        self.rewrite(
            [value for value in values if str(value) not in large_partitions],
            filter_rows,
            as_they_lie,
        )
        for value in (value for value in values if str(value) in large_partitions):
            self.rewrite(
                [value],
                filter_rows,
                methodcaller("withColumn", self.partition, lit(value)),
            )

    def _overwrite(
        self, partitioned_df: DataFrame, folders: Iterable[Location]
    ) -> None:
        overwrite_partitions(
            self._sorted(partitioned_df), self.location, self.partition, folders
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the partition column, splitting large partitions across tasks."""
        return rows.hint("rebalance", col(self.partition))

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(self.partition, *self.sort)

    def _folder(self, value: object) -> Location:
        return self.location / f"{self.partition}={value}"


class LogTable(Table):
    """An append log with one folder per write, each committed by an atomic rename.

    Each write carries an idempotency token, such as a micro-batch ID. Writes with an already
    committed token are skipped, so a replayed batch is stored once. Any Parquet reader can read
    the folder; `commits` exposes the same table with the token in a `commit` column.
    """

    def __init__(self, location: Location, schema: str):
        super().__init__(location, schema)
        self.commits = PartitionedTable(location, f"{schema}, commit string", "commit")
        self._incoming = location / "_incoming" / "rows"
        self._journal = Journal(location / "_journal")

    def has(self, token: str) -> bool:
        return self._folder(token).exists()

    def tokens(self) -> Iterator[str]:
        """Return the committed tokens, newest first. A retried write appears once per attempt."""
        return filter(self.has, self._journal.newest_first())

    def read_commits(self, tokens: Collection[str]) -> DataFrame:
        """Read the rows committed under the given tokens."""
        return self._scan(map(self._folder, set(tokens)))

    def append(self, rows: DataFrame, token: str) -> None:
        if not self.has(token):
            writer = self._conform(rows).write.mode("overwrite")
            writer.parquet(self._incoming.path, compression=COMPRESSION)
            self.adopt(self._incoming, token)

    def adopt(self, staged_folder: Location, token: str) -> None:
        """Commit a Parquet folder by moving it into the table. It must match the table's schema."""
        if not self.has(token):
            self._journal.append(token)
            staged_folder.move_to(self._folder(token))

    def replace(self, rows: DataFrame, token: str) -> None:
        """Overwrite the commit for `token` with `rows`, and truncate all other commits."""
        commit_df = self._conform(rows).withColumn("commit", lit(token))
        overwrite_partitions(
            commit_df, self.location, "commit", self.location.glob("commit=*")
        )
        self._journal.append(token)
        self._folder(token).make_folder()

    def _folder(self, token: str) -> Location:
        return self.location / f"commit={validate_token(token)}"


def validate_token(token: str) -> str:
    """Check that a token is safe to use as a path component, and return it."""
    if not token.replace("-", "").replace("_", "").isalnum():
        raise ValueError(
            f"A token consists of letters, digits, '-' and '_', unlike {token!r}"
        )
    return token
