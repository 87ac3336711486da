"""Inspect paths and read or write small files through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._storage = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._path_class(self._path, name)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._storage.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether this path is a file rather than a directory."""
        return self._storage.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._storage.getContentSummary(self._path).getLength()

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in this directory."""
        return self._storage.exists(self._file(name))

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        status = self._storage.getFileStatus(self._path)
        return f"{status.getLen()} bytes at {status.getModificationTime()}"

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry that matches a glob pattern, keyed by name."""
        paths = [
            status.getPath()
            for status in self._storage.globStatus(self._file(pattern)) or ()
        ]
        return {
            path.getName(): self._storage.getContentSummary(path).getLength()
            for path in paths
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        statuses = self._storage.globStatus(self._file(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read(self, name: str) -> str:
        """Read a file in this directory as text."""
        stream = self._storage.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str | bytes) -> None:
        """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._file(f"draft-{uuid.uuid4().hex}")
        stream = self._storage.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(name) or not self._storage.rename(temp_path, self._file(name)):
            raise FileExistsError(f"Another writer created {self._file(name)} first")
