"""Path utilities backed by the Hadoop FileSystem API that Spark uses."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently on every cluster node."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        return self._file_system.getContentSummary(self._path).getLength()

    def create_temporary_folder(self) -> None:
        """Create this folder and mark it for deletion on application exit. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    @contextmanager
    def as_passing_folder(self) -> Iterator[None]:
        """Create this folder and delete it when the context exits. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.uri())
        self._file_system.mkdirs(self._path)
        try:
            yield
        finally:
            self._file_system.delete(self._path, True)
