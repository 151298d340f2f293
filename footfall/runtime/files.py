"""I/O for small metadata files on any file system that Spark supports. Not used for table data."""

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_CREATE_LOCK = threading.Lock()


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def modified_at(self, path: str) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, directory: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def matching(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, path: str, content: str | bytes = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def create_once(self, path: str, content: str = "") -> bool:
        """Atomically create `path` with `content`. Return False if it already exists."""
        parent_dir, name = path.rsplit("/", 1)
        temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
        self.write(temp_path, content)
        with _CREATE_LOCK:
            created = not self.exists(path) and self._fs.rename(
                self._path(temp_path), self._path(path)
            )
        if not created:
            self._fs.delete(self._path(temp_path), False)
        return created

    def make_temporary_folder(self, directory: str) -> Callable[[], None]:
        """Create a new directory that is deleted on application exit. Return a callback to delete it earlier."""
        path = self._path(directory)
        if self._fs.exists(path):
            raise FileExistsError(directory)
        self._fs.mkdirs(path)
        self._fs.deleteOnExit(path)

        def cleanup() -> None:
            self._fs.cancelDeleteOnExit(path)
            self._fs.delete(path, True)

        return cleanup

    def last_numbered(self, directory: str) -> int:
        """Return the highest n among files 1, 2, ... n in `directory`, or 0 if none exist, in O(log n) lookups."""
        low, high = 0, 1
        while self.exists(f"{directory}/{high}"):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.exists(f"{directory}/{mid}"):
                low = mid
            else:
                high = mid
        return low
