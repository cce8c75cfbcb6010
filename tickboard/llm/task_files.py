"""Direct binary file I/O from Spark tasks, on storage shared by all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tickboard.sources.files import HadoopPath

_BUFFER_BYTES = 1024 * 1024


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must be missing or empty, and return its qualified path."""
    path = HadoopPath(spark, folder)
    if path.names():
        raise FileExistsError(f"{folder} is not empty")
    path.make_folder()
    return path.qualified


def open_stream(path: str) -> pa.NativeFile:
    """Open a qualified path for sequential reading."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_stream(fs_path, compression=None, buffer_size=_BUFFER_BYTES)


def read_range(path: str, offset: int, size: int) -> bytes:
    """Read a byte range from the file at a qualified path."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as file:
        return file.read_at(size, offset)


@contextmanager
def publishing(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``path`` on success.

    A failed task leaves no visible partial output, and a retried task overwrites the same file.
    """
    fs, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe=":/@")
    )
