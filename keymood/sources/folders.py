"""File system operations that Spark's readers and writers do not expose."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, a file stream silently skips files modified more than a week before the newest file it has seen.
FILES_OF_ANY_AGE = {"maxFileAge": "100000d"}


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def create_once(self, write_fn: Callable[[str], None]) -> None:
        """Run `write_fn` on a hidden staging directory and rename it into place. No-op if the target exists."""
        if self.exists():
            return
        staging_path = self._hadoop_path(
            self._path.getParent(), f"_pending-{uuid.uuid4().hex}"
        )
        write_fn(staging_path.toString())
        if self.exists() or not self._files.rename(staging_path, self._path):
            raise OSError(
                f"cannot create {self._path.toString()}; is another job writing there?"
            )

    @contextmanager
    def set_aside(self) -> Iterator[str]:
        """Move an uncommitted directory aside for a rewrite. Yield its temporary path and delete it on success."""
        temp_path = self._path.suffix("-draft")
        if not self._files.rename(self._path, temp_path):
            raise OSError(f"cannot rename {self._path.toString()}")
        yield temp_path.toString()
        self._files.delete(temp_path, True)

    def last_modified(self) -> int:
        """Return the latest modification time of any entry in epoch milliseconds, or 0 if there are no entries."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return max((status.getModificationTime() for status in statuses), default=0)

    def date_in_order(self, names: Sequence[str], start_time_ms: int) -> None:
        """Set the modification times of the named entries in 1 ms increments from `start_time_ms`."""
        for mtime, name in enumerate(names, start_time_ms):
            self._files.setTimes(self._hadoop_path(self._path, name), mtime, -1)

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def delete_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
