"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from listenlake.sources.location import Location
from listenlake.sources.tables import COMPRESSION


def checkpoint_root(spark: SparkSession) -> Location:
    """The folder named in `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_folder = Location(spark, tempfile.mkdtemp(prefix="listenlake-"))
        temp_folder.file_system.deleteOnExit(temp_folder.hadoop_path)
        sc.setCheckpointDir(temp_folder.path)
        path = sc.getCheckpointDir()
    return Location(spark, path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """Create a unique scratch folder that is deleted when the application exits."""
    folder = checkpoint_root(spark) / f"listenlake-{purpose}-{uuid.uuid4().hex}"
    folder.make_folder()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder


def resolve_output_folder(spark: SparkSession, path: str | None) -> Location:
    """Return the folder for a query's tables: `path` if given, otherwise a new scratch folder."""
    return (
        Location(spark, str(path)) if path else create_scratch_folder(spark, "tables")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation.

    Storing it as Parquet enables column pruning downstream and gives Spark accurate size
    statistics for choosing broadcast joins.
    """
    return _copy(rows, create_scratch_folder(rows.sparkSession, "rows"))


class MaterializationScope:
    """A context manager that materializes intermediate results and deletes them on exit."""

    def __init__(self):
        self._folders: dict[DataFrame, Location] = {}

    def keep(self, rows: DataFrame) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession, "rows")
        materialized_df = _copy(rows, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def advance(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state, then release the previous one."""
        materialized_df = self.keep(rows)
        self.release(previous_df)
        return materialized_df

    def release(self, df: DataFrame) -> None:
        """Delete the files of a DataFrame that is no longer needed. Ignore untracked DataFrames."""
        if folder := self._folders.pop(df, None):
            folder.file_system.delete(folder.hadoop_path, True)
            folder.file_system.cancelDeleteOnExit(folder.hadoop_path)

    def hand_over(self, df: DataFrame) -> DataFrame:
        """Detach a materialized result so that it remains readable after the scope exits."""
        del self._folders[df]
        return df

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in list(self._folders):
            self.release(df)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, then delete its files."""
    with MaterializationScope() as scope:
        yield scope.keep(rows)


def _copy(rows: DataFrame, folder: Location) -> DataFrame:
    rows.write.mode("append").parquet(folder.path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)
