"""List landing files and read their lines, running both steps on the executors."""

import io
import math
import re
from collections.abc import Iterator, Sequence
from fnmatch import fnmatchcase
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from listenlake.operators.joins import union_by_name
from listenlake.sources.inputs import create_dataframe
from listenlake.sources.location import Location, escape_glob
from listenlake.workers import resolve_arrow_path, ship_package

# Producers deliver event files to <landing>/raw_events/yyyyMMdd/<name>.jsonl.
EVENT_FOLDER = "raw_events"
EVENT_FILE_PATTERN = "*.jsonl"

FILES_SCHEMA = "path string, arrived_at timestamp"
LINES_SCHEMA = "path string, line string"
_FILES_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "arrived_at": pa.timestamp("us", "UTC")}
)

# Spark's text source skips names that start with _ or . or end in ._COPYING_, cannot open
# names with a colon, and infers the compression codec from the file extension alone.
_ARROW_FALLBACK_PATH_PATTERN = re.compile(
    r"/[_.][^/]*$|\._COPYING_$|^[^/]*(//[^/]*)?+/.*:|\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?)$",
    re.DOTALL,
)
# Listing is bound by the file system's metadata service; limit parallelism to avoid overloading it.
_CORES_PER_LISTING = 4
# Magic bytes for each compression codec.
_COMPRESSION_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9]1AY&SY",
    "zstd": rb"\x28\xb5\x2f\xfd",
}


def list_files(source: Location, pattern: str = "*") -> DataFrame:
    """List `path` and `arrived_at` for one file, or recursively for a folder's non-empty files.

    The top two levels are expanded one at a time to distribute their subfolders across tasks.
    The listing is recomputed by every action on the result.
    """
    source.require()
    spark = source.spark
    ship_package(spark)
    expand = partial(_expand_directories, pattern)
    num_tasks = math.ceil(spark.sparkContext.defaultParallelism / _CORES_PER_LISTING)
    entries_df = create_dataframe(spark, [(source.qualified, None)], FILES_SCHEMA)
    for _ in range(2):
        entries_df = entries_df.mapInArrow(
            partial(expand, False), FILES_SCHEMA
        ).repartition(num_tasks, "path")
    return entries_df.mapInArrow(partial(expand, True), FILES_SCHEMA)


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files into one row per `line`, with its source `path`."""
    dfs = [create_dataframe(spark, [], LINES_SCHEMA)]
    if spark_paths := [
        escape_glob(path)
        for path in paths
        if not _ARROW_FALLBACK_PATH_PATTERN.search(path)
    ]:
        dfs.append(
            with_path(spark.read.option("recursiveFileLookup", True).text(spark_paths))
        )
    if fallback_paths := [
        (path,) for path in paths if _ARROW_FALLBACK_PATH_PATTERN.search(path)
    ]:
        ship_package(spark)
        dfs.append(
            create_dataframe(spark, fallback_paths, "path string").mapInArrow(
                _stream_lines, LINES_SCHEMA
            )
        )
    return union_by_name(dfs)


def with_path(text_df: DataFrame) -> DataFrame:
    """Select the file `path` and `line` for each row of a text source."""
    # The path is URI-encoded. Escape literal plus signs so they are not decoded as spaces.
    encoded_path = replace("_metadata.file_path", lit("+"), lit("%2B"))
    return text_df.select(
        url_decode(encoded_path).alias("path"), col("value").alias("line")
    )


def _expand_directories(
    pattern: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass files through and replace each entry whose `arrived_at` is null with its listing."""
    for batch in batches:
        yield batch.filter(batch["arrived_at"].is_valid()).cast(_FILES_ARROW_SCHEMA)
        for path in batch["path"].filter(batch["arrived_at"].is_null()).to_pylist():
            yield pa.RecordBatch.from_pylist(
                list(_list_entries(path, pattern, recursive)), _FILES_ARROW_SCHEMA
            )


def _list_entries(path: str, pattern: str, recursive: bool) -> Iterator[dict]:
    file_system, fs_path = resolve_arrow_path(path)
    path_info = file_system.get_file_info(fs_path)
    prefix = path.removesuffix(fs_path)
    selector = FileSelector(fs_path, allow_not_found=True, recursive=recursive)
    for entry in (
        [path_info] if path_info.is_file else file_system.get_file_info(selector)
    ):
        is_match = fnmatchcase(entry.base_name, pattern) and not _is_checksum_file(
            entry.base_name
        )
        if entry.is_file and entry.size and is_match:
            yield {"path": prefix + entry.path, "arrived_at": entry.mtime_ns // 1000}
        elif entry.type == FileType.Directory and not recursive:
            yield {"path": prefix + entry.path}


def _is_checksum_file(name: str) -> bool:
    """Detect the checksum sidecar files that Hadoop writes locally and hides from its listings."""
    return name.startswith(".") and name.endswith(".crc")


def _stream_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read files through Arrow's file system API, detecting compression from magic bytes."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        file_system, fs_path = resolve_arrow_path(path)
        with file_system.open_input_file(fs_path) as file:
            header = file.read(16)
        codecs = (
            codec
            for codec, magic in _COMPRESSION_SIGNATURES.items()
            if re.match(magic, header)
        )
        stream = file_system.open_input_stream(fs_path, compression=next(codecs, None))
        with io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace") as reader:
            while lines := [line.removesuffix("\n") for line in islice(reader, 10_000)]:
                yield pa.record_batch({"path": [path] * len(lines), "line": lines})
