"""Helpers for small text files on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderloom.session import generate_output_path


class Files:
    """Hadoop FileSystem wrapper that resolves paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._new_path(root).getFileSystem(self._configuration)

    @classmethod
    @contextmanager
    def temporary_folder(cls, spark: SparkSession) -> Iterator[str]:
        """Yield a temporary directory accessible to all executors and delete it on exit."""
        temp_dir = generate_output_path(spark)
        files = cls(spark, temp_dir)
        hadoop_path = files._new_path(temp_dir)
        files._system.mkdirs(hadoop_path)
        try:
            yield temp_dir
        finally:
            files._system.delete(hadoop_path, True)

    def _path(self, name: str):
        return self._new_path(f"{self._root}/{name}")

    def qualified(self, location: str) -> str:
        """Return the fully qualified URI of `location`."""
        path = self._new_path(location)
        return path.getFileSystem(self._configuration).makeQualified(path).toString()

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return self._system.isFile(self._path(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._system.listStatus(self._path(name))
        return [
            f"{name}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]

    def read(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        if self.exists(new_name) or not self._system.rename(
            *map(self._path, (name, new_name))
        ):
            raise FileExistsError(f"{self._root}/{new_name} was written by another job")

    def publish(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file; fail if the destination exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
