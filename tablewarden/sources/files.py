"""Read and write small metadata files through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Provides access to files by path relative to a base directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._path(base_dir)
        self._system = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str) -> bool:
        return self._system.exists(self._path(self._folder, name))

    def subfolders(self, name: str) -> list[str]:
        entries = (
            self._system.listStatus(self._path(self._folder, name))
            if self.exists(name)
            else []
        )
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(self._folder, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        target_path = self._path(self._folder, name)
        temp_path = self._path(self._folder, f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def remove(self) -> None:
        """Recursively delete the base directory. Use only on directories created by the current run."""
        self._system.delete(self._folder, True)
