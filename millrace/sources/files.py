"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use with libraries other than Spark."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of the file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def file_sizes(self) -> Iterator[int]:
        """Lazily yield the sizes of files at or under this path, skipping hidden ones."""
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            entry = entries.next()
            name = entry.getPath().getName()
            if not name.startswith(("_", ".")):
                yield from (
                    (self / name).file_sizes()
                    if entry.isDirectory()
                    else [entry.getLen()]
                )

    def row_groups(self) -> int:
        """Return a Parquet file's row group count, which limits its read parallelism."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return reader.readFooter(self._system.getConf(), self._path).getBlocks().size()

    def rename(self, target: Location) -> None:
        """Move to ``target``, raising if it already exists so that concurrent writers fail."""
        self._system.mkdirs(target._path.getParent())
        moved = not target.exists() and self._system.rename(self._path, target._path)
        # If the target was created concurrently, Hadoop moves the source directory inside it.
        if not moved or (not target.is_file() and (target / self.name).exists()):
            raise FileExistsError(
                f"could not commit {target.path}; is another job writing it?"
            )

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Atomically create a small JSON file."""
        parent = Location(self.spark, self._path.getParent().toString())
        temp_path = parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.rename(self)

    def claim(self, content: dict) -> bool:
        """Create a small JSON file if it is missing, and return whether it matches ``content``."""
        if self.exists():
            return self.read_json() == content
        self.write_json(content)
        return True


class StagingDirectory:
    """A new hidden directory for staging output before committing it to its final path.

    Only staging directories can be discarded, so the library never deletes data that the current
    run did not create.
    """

    def __init__(self, parent: Location) -> None:
        self.folder = parent / f"_pending-{uuid.uuid4().hex}"

    def commit(self, target: Location) -> None:
        """Atomically rename the directory to ``target``, which must not exist."""
        self.folder.rename(target)
        self.folder = target

    def discard(self) -> None:
        """Delete the directory, even if it has been committed."""
        self.folder._system.delete(self.folder._path, True)
