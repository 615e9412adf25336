"""Lightweight file operations on any Hadoop file system that Spark is configured to access."""

import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from pickcast.workspace import session_setting

# Writer options. On a mounted directory, Hadoop would add a hidden .crc file per data file, doubling the file count.
NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


class Folder:
    """A handle to a directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of all non-hidden files and subdirectories."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._files.getContentSummary(
            self._new_path(self._path, name)
        ).getLength()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a hidden temporary file and renaming it. Fails if the file exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by someone else"
            )

    def delete(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only for directories that the caller created."""
        self._files.delete(self._new_path(self._path, name), True)


def driver_side_listing(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap file listing parallelism. One task per directory is far more expensive for many small ones."""
    parallelism = spark.sparkContext.defaultParallelism
    return session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )
