"""Read and write WARC archives (ISO 28500) as DataFrames of records.

Tasks stream files through pyarrow one record at a time, so the folder can be on any file system
that pyarrow supports and all executors can access.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    replace,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from listenlake.llm.workers import BATCH_BYTES, prepare_workers
from listenlake.sources.location import Location
from listenlake.workers import resolve_arrow_path

_MANIFEST_SCHEMA = "path string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "headers": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31


def write_archives(
    records: DataFrame, folder: str, archive_bytes: int = 1 << 30
) -> DataFrame:
    """Write records to a new folder of `.warc.gz` files; return their `path`, `records`, `bytes`.

    Each record has `headers`, an array of (`name`, `value`), and a binary `block`. Content-Length
    is added, null-valued headers are omitted, line breaks in values are percent-encoded, and a null
    block is written as empty. Each record is a separate gzip member, and a file is rolled over once
    it reaches `archive_bytes`.

    Every task attempt uses unique file names. The folder's `manifest` table, committed by Spark,
    lists only the files of committed attempts, so orphan files from lost executors are excluded.
    """
    spark = records.sparkSession
    prepare_workers(spark)
    target = Location(spark, folder)
    target.make_folder()
    root = target.qualified

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uncompressed = (
            record for batch in batches for record in batch.column(0).to_pylist()
        )
        members = (zlib.compress(record, 1, _GZIP_WBITS) for record in uncompressed)
        for first_member in members:
            path = f"{root}/part-{uuid.uuid4().hex}.warc.gz"
            yield _write_archive(path, chain([first_member], members), archive_bytes)

    def format_header(header: Column) -> Column:
        value = header["value"]
        for character in "\r\n":
            value = replace(value, lit(character), lit(quote(character)))
        return concat(header["name"], lit(": "), value)

    block = coalesce("block", lit(b""))
    length_header = concat(lit("Content-Length: "), octet_length(block).cast("string"))
    warc_header = concat_ws(
        "\r\n", lit("WARC/1.1"), transform("headers", format_header), length_header
    )
    separator = lit(b"\r\n\r\n")
    serialised = records.select(
        concat(warc_header.cast("binary"), separator, block, separator).alias("record")
    )
    serialised.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        (target / "manifest").path
    )
    return list_archives(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's `path` from the folder's manifest, or recursively if there is none."""
    location = Location(spark, folder)
    if (location / "manifest").exists():
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (location / "manifest").literal
        )
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.format("binaryFile").load(location.literal).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records from the plain or gzipped archives listed in `path`, one file per task.

    The columns are `archive`, all `headers`, one column per common header (null if absent), the
    `http_headers` of an HTTP message, and the raw `payload` that follows them, with its
    `payload_bytes` and base32 SHA-1 `payload_digest`. A malformed or truncated file fails the job.
    """
    prepare_workers(archives.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for row, size in _read_archive(path):
                rows.append(row)
                buffered_bytes += size
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    def get_header_values(name: str) -> Column:
        return F.filter("headers", lambda header: header["name"] == name)["value"]

    paths = archives.select("path").dropna()
    repartitioned = paths.repartitionByRange(max(paths.count(), 1), "path")
    return repartitioned.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    ).withColumns(
        {
            "record_id": get(get_header_values("warc-record-id"), 0),
            "record_type": get(get_header_values("warc-type"), 0),
            "target_uri": get(get_header_values("warc-target-uri"), 0),
            "date": get(get_header_values("warc-date"), 0).try_cast("timestamp"),
            "refers_to": get(get_header_values("warc-refers-to"), 0),
            "concurrent_to": get_header_values("warc-concurrent-to"),
            "payload_bytes": octet_length("payload").cast("long"),
        }
    )


def _write_archive(
    path: str, members: Iterable[bytes], target_bytes: int
) -> pa.RecordBatch:
    """Write gzip members to a temporary file until it reaches `target_bytes`, then rename it."""
    file_system, fs_path = resolve_arrow_path(path)
    record_count = size = 0
    with file_system.open_output_stream(f"{fs_path}.open", None, BATCH_BYTES) as stream:
        for member in members:
            stream.write(member)
            record_count, size = record_count + 1, size + len(member)
            if size >= target_bytes:
                break
    file_system.move(f"{fs_path}.open", fs_path)
    return pa.record_batch({"path": [path], "records": [record_count], "bytes": [size]})


def _read_archive(path: str) -> Iterator[tuple[dict, int]]:
    """Yield each record as a row, with its approximate size in bytes."""
    file_system, fs_path = resolve_arrow_path(path)
    with file_system.open_input_file(fs_path) as file:
        is_gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    with file_system.open_input_stream(fs_path, "gzip" if is_gzipped else None) as raw:
        stream = io.BufferedReader(raw, BATCH_BYTES)
        for version in filter(bytes.strip, stream):
            if not version.startswith(b"WARC/"):
                raise ValueError(
                    f"{path} has {version[:40]!r} where a record should start"
                )
            headers = _read_headers(stream)
            header_map = dict(headers)
            length = header_map.get("content-length", "")
            if not length.isdecimal() or len(block := stream.read(int(length))) < int(
                length
            ):
                raise ValueError(
                    f"{path} has an incomplete record {header_map.get('warc-record-id')}"
                )
            http_headers, payload = _split_block(
                block, header_map.get("content-type", "")
            )
            digest = base64.b32encode(hashlib.sha1(payload).digest())
            row = dict(
                zip(
                    _RECORD_SCHEMA.names,
                    (path, headers, http_headers, payload, digest),
                    strict=True,
                )
            )
            yield row, len(block) + 64 * len(headers)


def _read_headers(stream: BinaryIO) -> list[tuple[str, str]]:
    """Parse headers into (lowercase name, value) pairs, unfolding indented continuation lines."""
    headers = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and headers:
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
        else:
            name, _, value = line.partition(":")
            headers.append((name.lower(), value.strip()))
    return headers


def _split_block(block: bytes, content_type: str) -> tuple[str | None, bytes]:
    if not content_type.lower().startswith("application/http"):
        return None, block
    http_headers, *payload = _BLANK_LINE.split(block, maxsplit=1)
    return http_headers.decode("latin-1"), b"".join(payload)
