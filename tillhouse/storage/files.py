"""Paths on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def names(self) -> list[str]:
        """Return the sorted entry names of this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(target.path)
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        """Read a small text file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        fs, path = self._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def discard(self) -> None:
        """Delete this path recursively. Use only on paths the caller created in the same run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    @contextmanager
    def temporary(self) -> Iterator[Location]:
        """Yield a hidden temporary path in this directory and delete it on exit."""
        temp_path = self / f"_temp-{uuid4().hex}"
        try:
            yield temp_path
        finally:
            temp_path.discard()

    def publish_once(self, name: str, write: Callable[[Location], None]) -> None:
        """Atomically create ``name`` in this directory. If it exists, discard the new output."""
        with self.temporary() as staging_path:
            write(staging_path)
            if not (self / name).exists():
                staging_path.move_to(self / name)

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    """Return Hadoop's ``Path`` class and configuration, cached as each attribute lookup calls the JVM."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()
