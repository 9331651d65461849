"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from copy import copy

from pyspark.sql import SparkSession


class SharedPath:
    """A path on any Hadoop-compatible file system, resolved with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._text, child._path = f"{self}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = self._system.listStatus(self._path, glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> int:
        """Return the size in bytes of a file, or the total size of a directory's contents."""
        return self._system.getContentSummary(self._path).getLength()

    def move_into(self, target_dir: SharedPath) -> None:
        """Move this file or directory into ``target_dir``, merging with any directory of the same name."""
        destination = target_dir / self.name
        if (
            self._system.getFileStatus(self._path).isDirectory()
            and destination.exists()
        ):
            for name in self.names():
                (self / name).move_into(destination)
        elif not self._system.rename(self._path, destination._path):
            raise OSError(f"could not move {self} into {target_dir}")

    def touch(self) -> None:
        self._system.create(self._path).close()

    def write_text(self, text: str) -> None:
        with closing(self._system.create(self._path)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path)


class DoubleBufferedFolder:
    """Two directories, ``a`` and ``b``, that alternate as the active version of a table.

    A new version is written to the inactive directory and committed with a marker for the next generation number.
    A failed write therefore leaves the old version active, and a query that started before the switch can finish.
    """

    _MARK = "_GENERATION-"

    def __init__(self, root: SharedPath) -> None:
        self._sides = [root / "b", root / "a"]

    def current(self) -> SharedPath | None:
        generation = self._generation()
        return self._sides[generation % 2] if generation else None

    def idle(self) -> SharedPath:
        return self._sides[(self._generation() + 1) % 2]

    def switch(self) -> None:
        """Promote the inactive directory to the active version."""
        next_generation = self._generation() + 1
        (self._sides[next_generation % 2] / f"{self._MARK}{next_generation}").touch()

    def _generation(self) -> int:
        markers = [
            name
            for buffer_dir in self._sides
            for name in buffer_dir.names(f"{self._MARK}*")
        ]
        return max(
            (int(marker.removeprefix(self._MARK)) for marker in markers), default=0
        )
