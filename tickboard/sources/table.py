"""Versioned Parquet tables with atomic commits, which plain Parquet directories lack.

Each change is written to a new ``version=N`` directory, with a manifest listing the directories
that make up that snapshot. Renaming the directory into place commits the change. Files are
immutable, so readers and interrupted jobs always see a consistent snapshot.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickboard.errors import ConcurrentWrite
from tickboard.schemas import as_struct, conform_to_schema
from tickboard.session import reliable_checkpoint, create_empty_df, sortable_splits
from tickboard.sources.files import StagingPath, HadoopPath
from tickboard.sources.small_folders import SMALL_BYTES, select_folders_to_compact
from tickboard.sources.spans import TimeRanges, partition_date

_VERSION_PREFIX = "version="
_PARTITION_COLUMN = "day"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST_FILE = "_manifest.json"
_REWRITTEN_DIR = "rewritten"
# The leading underscore hides the directory from streaming file sources.
_COMPACTED_DIR = "_merged"

# Matches paths of rewritten files, which duplicate rows that a stream has already consumed.
REWRITTEN_FILE_PATTERN = rf"/{_VERSION_PREFIX}\d+/{_REWRITTEN_DIR}/"

# A version is retained for this many subsequent commits.
KEPT_VERSIONS = 20

# Fall back to shuffling copied rows if their output files would average fewer rows than this.
_MIN_ROWS_PER_FILE = 10_000

# Ids and timestamps in time-sorted rows have small deltas, which suits Parquet v2 delta encoding.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Table:
    """A snapshot of a table taken when it was opened, plus commits made through this instance.

    A missing table reads as empty. Concurrent readers are supported, but only one writer at a
    time: a commit fails if another writer has changed the table since it was opened.

    Args:
        time_column: If given, rows are partitioned by its UTC date, and reads and rewrites can be
            pruned to the partitions that overlap a :class:`TimeRanges`.
        id_column: Tiebreaker for rows with equal timestamps. Set it if daily volume is unbounded:
            rows are then range-partitioned across tasks, each writing a narrow time range.

    Attributes:
        notes: Small metadata values committed with the data, such as the last processed batch id.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        time_column: str | None = None,
        id_column: str | None = None,
    ):
        self.spark, self.schema = spark, as_struct(schema)
        self.time_column = time_column
        self._id_column = id_column
        self._root = HadoopPath(spark, path)
        self.version = self._root.highest_number(_VERSION_PREFIX)
        manifest = {"folders": [], "notes": {}}
        if self.exists:
            latest_version_dir = self._root / _format_version_dir(self.version)
            manifest = json.loads((latest_version_dir / _MANIFEST_FILE).read_text())
        self._folders = manifest["folders"]
        self.notes = manifest["notes"]
        self._small: dict[str, int] = manifest.get("small", {})
        self._first_own = _format_version_dir(self.version + 1)
        self._written: dict[str, StagingPath] = {}
        self._recently_needed: deque[set[str]] = deque(maxlen=KEPT_VERSIONS + 1)

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self.version > 0

    @property
    def is_append_only(self) -> bool:
        """Whether no rows have ever been overwritten, so the files contain each row once."""
        return _REWRITTEN_DIR not in self.notes

    @property
    def partitions(self) -> set[date | None]:
        """The dates of non-empty partitions, with ``None`` for the null partition."""
        return set(map(_parse_partition_date, self._folders))

    def partitions_written_after(self, version: int) -> set[date | None]:
        """Return the :attr:`partitions` with files added after ``version``."""
        return {
            _parse_partition_date(folder)
            for folder in self._folders
            if folder >= _format_version_dir(version + 1)
        }

    def superseded_folders(self) -> list[str]:
        """List partition directories used only by older versions. Delete them to reclaim space."""
        version_dirs = self._root.names(_VERSION_PREFIX)
        subdirs = [
            f"{version_dir}/{name}"
            for version_dir in version_dirs
            for name in (_REWRITTEN_DIR, _COMPACTED_DIR)
        ]
        parent_dirs = subdirs if self.is_append_only else version_dirs + subdirs
        partition_dirs = {
            f"{parent}/{day}"
            for parent in parent_dirs
            for day in (self._root / parent).names(f"{_PARTITION_COLUMN}=")
        }
        return [
            f"{self._root}/{folder}"
            for folder in sorted(partition_dirs.difference(self._folders))
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this or a later micro-batch was committed, per ``notes["batch_id"]``."""
        return self.notes.get("batch_id", -1) >= batch_id

    def touched_by(self, rows: DataFrame, time_column: str) -> TimeRanges:
        """Return the time ranges affected by ``rows``. Skips the scan if the table is empty."""
        return TimeRanges.of(rows, time_column) if self._folders else TimeRanges()

    def read(self, spans: TimeRanges | None = None) -> DataFrame:
        """Read the whole table, or all rows of the partitions that overlap ``spans``."""
        return self._read(
            [folder for folder in self._folders if _overlaps_time_ranges(folder, spans)]
        )

    def read_around(self, spans: TimeRanges) -> DataFrame:
        """Read a superset of the rows in ``spans``, using partition pruning and data skipping."""
        return self.read(spans).filter(spans.may_hold(self.time_column))

    def append(self, rows: DataFrame, **notes) -> None:
        """Append ``rows``, compacting small directories as they accumulate to keep reads fast.

        Compacted files are hidden from streams, which read the retained original files.
        """
        del self._written[self._commit(rows, [], "", notes)]
        if folders_to_compact := select_folders_to_compact(
            self._small, _parse_partition_date
        ):
            self._commit(
                self._read(folders_to_compact),
                folders_to_compact,
                f"/{_COMPACTED_DIR}",
                {},
            )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], scope: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, replacing existing rows that match on ``keys``.

        ``scope`` lists the keys to delete when they are a superset of the keys in ``rows``. For a
        partitioned table, ``keys`` must include the time column.
        """
        if not self.exists:
            self.replace(rows)
            return
        rows = reliable_checkpoint(rows)
        delete_keys_df = (rows if scope is None else scope).select(*keys).distinct()
        spans = (
            TimeRanges.of(delete_keys_df, self.time_column)
            if self.time_column
            else None
        )
        unchanged_df = self.read(spans).join(delete_keys_df, list(keys), "left_anti")
        self.replace(unchanged_df.unionByName(rows), spans)

    def replace(
        self,
        rows: DataFrame,
        spans: TimeRanges | None = None,
        copied: DataFrame | None = None,
        **notes,
    ) -> None:
        """Overwrite the whole table, or the partitions that overlap ``spans``, with ``rows``.

        ``copied`` holds additional file-backed rows that are cheap to scan twice. They are written
        without a shuffle, unless that would produce many small files.
        """
        if replaced_folders := [
            folder for folder in self._folders if _overlaps_time_ranges(folder, spans)
        ]:
            notes[_REWRITTEN_DIR] = True
        subdir = f"/{_REWRITTEN_DIR}" if replaced_folders else ""
        with nullcontext() if copied is None else sortable_splits(self.spark):
            self._commit(
                rows, replaced_folders, subdir, notes, may_merge=False, copied=copied
            )

    def copy_from(self, source_df: DataFrame) -> None:
        """Overwrite the table with file-backed rows, passed as ``copied`` to :meth:`replace`."""
        self.replace(create_empty_df(self.spark, self.schema), copied=source_df)

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [f"{self._root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(self.schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _commit(
        self,
        rows: DataFrame,
        replaced_folders: list[str],
        subdir: str,
        notes: dict,
        may_merge: bool = True,
        copied: DataFrame | None = None,
    ) -> str:
        """Commit ``rows`` under ``subdir`` of a new version and return the version's name."""
        if not self.exists and any(map(_is_data_path, self._root.names())):
            raise ValueError(
                f"{self._root} holds other data, which a new table there would hide"
            )
        version_dir = _format_version_dir(self.version + 1)
        notes = {**self.notes, **notes}
        removed = set(replaced_folders)
        folders = [folder for folder in self._folders if folder not in removed]
        small_folders = {
            folder: size
            for folder, size in self._small.items()
            if folder not in removed
        }
        with self._root.staging() as staging_dir:
            for partition_dir in self._write(rows, copied, f"{staging_dir}{subdir}"):
                folders.append(version_dir + subdir + partition_dir)
                if may_merge:
                    small_folders[folders[-1]] = HadoopPath(
                        self.spark, f"{staging_dir}{subdir}{partition_dir}"
                    ).size()
            small_folders = {
                folder: size
                for folder, size in small_folders.items()
                if size < SMALL_BYTES
            }
            manifest = {"folders": folders, "small": small_folders, "notes": notes}
            (staging_dir / _MANIFEST_FILE).create_text(json.dumps(manifest))
            if self._has_moved_on():
                raise ConcurrentWrite(
                    f"{self._root} is no longer at version {self.version}"
                )
            self._written[version_dir] = staging_dir.publish(self._root / version_dir)
        self.version += 1
        self._folders, self._small, self.notes = folders, small_folders, notes
        self._discard_own_outdated_versions()
        return version_dir

    def _has_moved_on(self) -> bool:
        """Return whether another writer has committed since this instance's version.

        Only the first commit lists all versions. After that, checking the next version is enough:
        a concurrent writer must start there, and writers never delete their first version.
        """
        next_version_dir = _format_version_dir(self.version + 1)
        if next_version_dir == self._first_own:
            return self._root.highest_number(_VERSION_PREFIX) != self.version
        return (self._root / next_version_dir).exists()

    def _write(self, rows: DataFrame, copied: DataFrame | None, path: str) -> list[str]:
        rows = conform_to_schema(rows, self.schema)
        output_dir = HadoopPath(self.spark, path)
        if copied is not None and (
            self.time_column is None or self._is_scattered(copied)
        ):
            rows = rows.union(conform_to_schema(copied, self.schema))
            copied = None
        if self.time_column is None:
            rows.write.parquet(str(output_dir))
            return [""]
        day = partition_date(self.time_column)
        output_df = rows.withColumn(_PARTITION_COLUMN, day)
        if self._id_column:
            output_df = output_df.repartitionByRange(self.time_column, self._id_column)
        else:
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        if copied is not None:
            output_df = output_df.union(
                conform_to_schema(copied, self.schema).withColumn(
                    _PARTITION_COLUMN, day
                )
            )
        sorted_df = output_df.sortWithinPartitions(_PARTITION_COLUMN, self.time_column)
        sorted_df.write.options(**_PARQUET_WRITE_OPTIONS).partitionBy(
            _PARTITION_COLUMN
        ).parquet(str(output_dir))
        return [f"/{name}" for name in output_dir.names(f"{_PARTITION_COLUMN}=")]

    def _is_scattered(self, rows: DataFrame) -> bool:
        """Return whether writing one file per task and date would produce undersized files."""
        task_times_df = rows.select(
            F.spark_partition_id().alias("task"), self.time_column
        )
        rows_per_file_df = task_times_df.groupBy(
            "task", partition_date(self.time_column)
        ).count()
        return (
            rows_per_file_df.agg(F.avg("count")).first()[0] or 0
        ) < _MIN_ROWS_PER_FILE

    def _discard_own_outdated_versions(self) -> None:
        self._recently_needed.append(
            {folder.partition("/")[0] for folder in self._folders}
        )
        for version_dir in set(self._written).difference(*self._recently_needed):
            if (
                self._first_own
                < version_dir
                < _format_version_dir(self.version - KEPT_VERSIONS)
            ):
                self._written.pop(version_dir).discard()


def _format_version_dir(version: int) -> str:
    return f"{_VERSION_PREFIX}{max(version, 0):010d}"


def _is_data_path(name: str) -> bool:
    return ".parquet" in name or "=" in name


def _overlaps_time_ranges(folder: str, spans: TimeRanges | None) -> bool:
    return spans is None or spans.touch(_parse_partition_date(folder))


def _parse_partition_date(folder: str) -> date | None:
    value = folder.partition(f"/{_PARTITION_COLUMN}=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)
