"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import cache, cached_property

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


@dataclass(frozen=True)
class Location:
    """A file or folder path, accessed using a Spark session's Hadoop configuration."""

    spark: SparkSession = field(repr=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.hadoop_path.getParent().toString())

    @property
    def qualified(self) -> str:
        """The fully qualified path, as required by executor tasks."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def literal(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob(self.path)

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return _path_class(self.spark._jvm)(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(self.path)

    def glob(self, pattern: str) -> Iterator[Location]:
        """Yield the locations under this folder that match `pattern`, sorted by path."""
        glob_path = Location(self.spark, self.literal) / pattern
        for status in self.file_system.globStatus(glob_path.hadoop_path) or ():
            yield Location(self.spark, status.getPath().toString())

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self.write_text("")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        with closing(self.file_system.create(self.hadoop_path, True)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self.file_system.open(self.hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")


@cache
def _path_class(jvm: JVMView) -> JavaClass:
    return getattr(jvm, "org.apache.hadoop.fs.Path")
