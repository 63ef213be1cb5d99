"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that Spark can write to.
"""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._to_path(self.path).getFileSystem(conf)

    def child(self, *parts: str) -> str:
        """Return a path under this directory."""
        return posixpath.join(self.path, *parts)

    def has(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._to_path(self.child(name)))

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the two directories are the same or one contains the other."""
        shorter_uri, longer_uri = sorted((self._address(), other._address()), key=len)
        return longer_uri.startswith(shorter_uri)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        if not self.has(""):
            return []
        entries = self._files.listStatus(self._to_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._to_path(self.child(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically, so readers never see a partial write."""
        if self.has(name):
            raise FileExistsError(self.child(name))
        temp_path = self.child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(self._to_path(temp_path))
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.take_in(temp_path, name)

    def take_in(self, source_path: str, name: str) -> None:
        """Move a file or directory on the same file system here with a single rename."""
        self._files.mkdirs(self._to_path(self.path))
        if not self._files.rename(
            self._to_path(source_path), self._to_path(self.child(name))
        ):
            raise OSError(f"cannot move {source_path} to {self.child(name)}")

    def _address(self) -> str:
        return posixpath.join(
            self._files.makeQualified(self._to_path(self.path)).toString(), ""
        )
