"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """Manages paths and small files under a base path using the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return (
            self._system.makeQualified(self._hadoop_path(self / name))
            .toUri()
            .toASCIIString()
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self / name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._hadoop_path(self / pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._system.create(self._hadoop_path(self / temp_name))
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, src: str, dst: str) -> None:
        """Rename a file within the folder. Never overwrites an existing file."""
        dst_path = self._hadoop_path(self / dst)
        if self._system.exists(dst_path):
            raise FileExistsError(self / dst)
        if not self._system.rename(self._hadoop_path(self / src), dst_path):
            raise OSError(f"could not rename {self / src} to {dst}")

    def overwrite(self, src: str, dst: str) -> None:
        """Rename a file within the folder, overwriting the destination if it exists."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._system.getConf()
        )
        file_context.rename(
            *(
                self._system.makeQualified(self._hadoop_path(self / name))
                for name in (src, dst)
            ),
            options,
        )

    def temporary(self, prefix: str) -> str:
        """Create an empty subfolder that is deleted on application exit, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._hadoop_path(self / name))
        self._system.deleteOnExit(self._hadoop_path(self / name))
        return name

    @contextmanager
    def workspace(self, prefix: str) -> Iterator[str]:
        """Yield the name of a temporary subfolder that is deleted when the context exits."""
        name = self.temporary(prefix)
        try:
            yield name
        finally:
            self._system.delete(self._hadoop_path(self / name), True)
            self._system.cancelDeleteOnExit(self._hadoop_path(self / name))
