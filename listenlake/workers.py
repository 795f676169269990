"""Utilities for Python workers: distributing this package and accessing the filesystem."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from urllib.parse import quote
from weakref import WeakSet

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

from listenlake.sources.scratch import create_scratch_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in tasks, even on executors where it is not installed."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files("listenlake"), "listenlake")
        zip_location = create_scratch_folder(spark, "code") / "listenlake-sources.zip"
        zip_location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.qualified)
        _shipped_contexts.add(spark.sparkContext)


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to a PyArrow filesystem and path."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )


def _add_sources(
    archive: zipfile.ZipFile, source_dir: Traversable, archive_path: str
) -> None:
    for entry in source_dir.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{archive_path}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())
