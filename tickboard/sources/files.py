"""File utilities for any Hadoop-compatible file system.

Output is written to a hidden staging path and then renamed, so readers never see a partial write.
Like streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(self._text)
        self._files = self._path.getFileSystem(self._settings)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(
            self._spark, self._files.makeQualified(self._path).getParent().toString()
        )

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, so it resolves the same on every node."""
        return self._files.makeQualified(self._path).toString()

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``. Empty if the directory is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def highest_number(self, prefix: str) -> int:
        """Return the highest numeric suffix of entries starting with ``prefix``, or 0 if none."""
        return max(
            (int(name.removeprefix(prefix)) for name in self.names(prefix)), default=0
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Write a new file. Not atomic, so use it only for paths not yet visible to readers."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())

    def write_text(self, text: str) -> None:
        """Atomically write a small file, overwriting any existing content."""
        with self.parent.staging() as staging_path:
            staging_path.create_text(text)
            staging_path.rename(self, overwrite=True)

    def rename(self, target: HadoopPath, overwrite: bool = False) -> None:
        """Atomically rename to ``target``. Fails if it exists, unless ``overwrite`` is set."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if overwrite else rename_enum.NONE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(self._path, target._path, options)

    @contextmanager
    def staging(self) -> Iterator[StagingPath]:
        """Yield a new hidden staging path in this directory. Leftover files are deleted on exit."""
        staging_path = StagingPath(self._spark, f"{self}/_staging-{uuid.uuid4().hex}")
        try:
            yield staging_path
        finally:
            staging_path.discard()


class StagingPath(HadoopPath):
    """A path created by the current run. Only these paths are ever deleted."""

    def publish(self, target: HadoopPath) -> StagingPath:
        """Atomically rename to ``target``, which must not exist."""
        self.rename(target)
        return StagingPath(self._spark, str(target))

    def discard(self) -> None:
        """Recursively delete this path if it exists."""
        self._files.delete(self._path, True)
