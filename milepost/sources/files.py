"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths can be local, on HDFS or in an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_PARALLEL_MOVES = 32


class Location:
    """A file or directory on a file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def data_names(self) -> list[str]:
        """Return the entry names that Spark reads as data, skipping hidden and metadata entries."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def read_text(self) -> str | None:
        """Return the contents of a small text file, or None if it does not exist."""
        if not self.exists():
            return None
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename_to(self, target: Location) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def move_files_to(self, folder: Location) -> None:
        """Move this directory's data files into `folder`, preserving the partition layout.

        A partition that does not exist in the target is moved with a single rename. Moves run in
        parallel because object stores implement each one as a copy.
        """
        moves = list(self._moves_to(folder))
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(lambda move: move[0].rename_to(move[1]), moves))

    def _moves_to(self, folder: Location) -> Iterator[tuple[Location, Location]]:
        self._fs.mkdirs(folder._path)
        for name in self.data_names():
            source, target = self / name, folder / name
            if "=" in name and target.exists():
                yield from source._moves_to(target)
            else:
                yield source, target


class WorkFolder(Location):
    """A new, uniquely named working directory. These are the only paths the library deletes."""

    def __init__(self, parent: Location):
        self.name = f"work-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self._fs.mkdirs(self._path)

    def discard(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._path, True)
