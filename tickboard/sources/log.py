"""Append-only Parquet directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickboard.schemas import as_struct, conform_to_schema
from tickboard.session import create_empty_df
from tickboard.sources.files import HadoopPath

_SEGMENT_PREFIX = "segment="


class SegmentLog:
    """An append-only log of numbered Parquet segments, directly readable as a batch or a stream.

    Each segment is written atomically and at most once, so appending a micro-batch under its batch
    id is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark, self.schema = spark, as_struct(schema)
        self._root = HadoopPath(spark, path)
        self._last_seen: int | None = None

    def last_segment(self) -> int:
        """Return the highest segment number, or 0 if the log is empty.

        The directory is listed only once and then probed, so segment numbers must have no gaps.
        """
        if self._last_seen is None:
            self._last_seen = self._root.highest_number(_SEGMENT_PREFIX)
        while self._folder(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def append(self, df: DataFrame, segment: int) -> None:
        """Write ``df`` as the given segment, unless that segment already exists."""
        if not self._folder(segment).exists():
            self._write(df, segment)

    def extend(self, df: DataFrame) -> None:
        """Write ``df`` as the next segment. Fails if a concurrent writer commits it first."""
        self._write(df, self.last_segment() + 1)

    def read(self, segment: int | None = None) -> DataFrame:
        """Read one segment, or the whole log if ``segment`` is omitted."""
        if segment is None:
            return self.read_numbered().drop("segment")
        return self.spark.read.schema(self.schema).parquet(str(self._folder(segment)))

    def read_numbered(self) -> DataFrame:
        """Read all rows, including the ``segment`` partition column."""
        schema = StructType(list(self.schema)).add("segment", "integer")
        if not self._root.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(str(self._root))

    def stream(self) -> DataFrame:
        """Read the log as a stream, starting from the first segment."""
        self._root.make_folder()
        return stream_parquet(self.spark, str(self._root), self.schema)

    def _write(self, df: DataFrame, segment: int) -> None:
        with self._root.staging() as staging_dir:
            conform_to_schema(df, self.schema).write.parquet(str(staging_dir))
            staging_dir.publish(self._folder(segment))

    def _folder(self, segment: int) -> HadoopPath:
        return self._root / f"{_SEGMENT_PREFIX}{segment:010d}"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet file or an append-only Parquet directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)
