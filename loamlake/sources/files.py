"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """File operations on paths relative to a root directory. Only deletes directories whose names it generated."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root.rstrip("/")
        self._new_path = self._hadoop("Path")
        self._system = self._new_path(self._root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified_root(self) -> str:
        """Return the fully qualified root path, including the file system scheme."""
        return self._system.makeQualified(self._new_path(self._root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> dict[str, int]:
        """Map each path matching a glob pattern to its modification time in milliseconds, sorted by path."""
        matches = (
            self._system.globStatus(
                self._new_path(f"{escape_glob(self._root)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        statuses = (matches[index] for index in range(len(matches)))
        return {
            "/".join(
                status.getPath().toString().split("/")[-depth:]
            ): status.getModificationTime()
            for status in statuses
        }

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source_path: str, target_path: str) -> None:
        """Rename a file or directory. Moving a file overwrites any existing file at the target path."""
        source = self._path(source_path)
        target = self._path(target_path)
        if self._system.exists(target):
            options = self._spark.sparkContext._gateway.new_array(
                self._hadoop("Options$Rename"), 1
            )
            options[0] = self._hadoop("Options$Rename").OVERWRITE
            file_context = self._hadoop("FileContext").getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            file_context.rename(source, target, options)
        elif not (
            self._system.mkdirs(target.getParent())
            and self._system.rename(source, target)
        ):
            raise OSError(f"could not create {self._root}/{target_path}")

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique directory name and delete the directory when the context exits."""
        name = _unique_name(prefix)
        try:
            yield name
        finally:
            self._system.delete(self._path(name), True)

    def application_folder(self, prefix: str) -> str:
        """Create a directory that is deleted when the Spark application exits, and return its name."""
        name = _unique_name(prefix)
        if not (
            self._system.mkdirs(self._path(name))
            and self._system.deleteOnExit(self._path(name))
        ):
            raise OSError(f"could not create {self._root}/{name}")
        return name

    def _hadoop(self, class_name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"
